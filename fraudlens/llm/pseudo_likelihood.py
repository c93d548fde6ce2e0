"""Scores texts by masked pseudo-likelihood: how well both sides of every word predict it.

A small network sees two words on either side of a hidden one. The vocabulary
is counted over all documents. Every part of the corpus then trains a copy of
the network in numpy, and the copies are averaged by the words they saw. Words
that share a code divide its probability by how often each occurs. The
sum of the conditional log-probabilities of all words scores a document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.staging import staged
from fraudlens.llm.words import word_chunks
from fraudlens.sources.tables import read_table

GROUP = 32
RARE = 63
WINDOW = (-2, -1, 1, 2)
STEP = 4096
COMMON_WORDS = 1 << 18


@dataclass
class Vocabulary:
    """Codes of words: 0 beyond the text, then one code per frequent word, then shared codes for all others."""

    frequent: np.ndarray
    # Logarithm of the occurrences of all words with each shared code and of one unseen word; 0 for other codes.
    log_totals: np.ndarray | None = None

    @property
    def size(self) -> int:
        return -(-(1 + len(self.frequent) + RARE) // GROUP) * GROUP

    def is_shared(self, codes: np.ndarray) -> np.ndarray:
        return codes > len(self.frequent)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        order = np.argsort(self.frequent)
        known = self.frequent[order]
        rare = 1 + len(known) + (hashes % np.uint64(RARE)).astype(np.int64)
        if not len(known):
            return rare
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, 1 + order[at], rare)


def _softmax(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numerators of the softmax of every column, and their sums, both relative to the column's largest value."""
    x = np.exp(x - x.max(axis=0))
    return x, x.sum(axis=0)


def _log_softmax_at(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Logarithm of the softmax of every column, at one row of each."""
    return x[rows, np.arange(x.shape[1])] - x.max(axis=0) - np.log(_softmax(x)[1])


def _loss_slope(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Slope of the negative log-probability of one row of each column."""
    slope, total = _softmax(x)
    slope /= total
    slope[rows, np.arange(x.shape[1])] -= 1
    return slope


def _by_group(codes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts codes of one group together, and every group's slice of it."""
    group = (codes // GROUP).astype(np.uint16)
    ends = np.cumsum(np.bincount(group)).tolist()
    return np.argsort(group, kind="stable"), [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]


class WindowNetwork:
    """Embeds the words around a hidden one and predicts first its group of codes, then the code within.

    Activations have one column per word, so that numpy reduces them along long rows.
    """

    def __init__(self, size: int, embedding: int = 16, hidden: int = 48, seed: int = 11):
        rng = np.random.default_rng(seed)
        n_groups = size // GROUP
        shapes = [(size, embedding), (len(WINDOW) * embedding, hidden), (hidden, n_groups), (n_groups, hidden, GROUP),
                  (n_groups,), (n_groups, GROUP)]
        self.parts = [(rng.standard_normal(s) * (0.1 if len(s) > 1 else 0)).astype(np.float32) for s in shapes]

    def _hidden(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.parts[0].take(around, axis=0).reshape(len(around), -1)
        hidden = self.parts[1].T @ inputs.T
        hidden /= 1 + np.abs(hidden)
        return inputs, hidden

    def _scores(self, hidden: np.ndarray, slices: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all groups, and of the codes within each word's own group."""
        _, _, groups, members, group_bias, member_bias = self.parts
        within = np.empty((GROUP, hidden.shape[1]), np.float32)
        for g, part in slices:
            within[:, part] = members[g].T @ hidden[:, part] + member_bias[g][:, None]
        return groups.T @ hidden + group_bias[:, None], within

    def log_chance(self, around: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Log-probability of each code given the codes around it."""
        order, slices = _by_group(codes)
        codes = codes[order]
        among, within = self._scores(self._hidden(around[order])[1], slices)
        out = np.empty(len(codes), np.float32)
        out[order] = _log_softmax_at(among, codes // GROUP) + _log_softmax_at(within, codes % GROUP)
        return out

    def learn(self, around: np.ndarray, codes: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the mean negative log-probability."""
        table, inner, groups, members, group_bias, member_bias = self.parts
        order, slices = _by_group(codes)
        around, codes = around[order], codes[order]
        inputs, hidden = self._hidden(around)
        among, within = self._scores(hidden, slices)
        among, within = _loss_slope(among, codes // GROUP), _loss_slope(within, codes % GROUP)
        rate /= len(codes)
        back = groups @ among
        groups -= rate * (hidden @ among.T)
        group_bias -= rate * among.sum(axis=1)
        for g, part in slices:
            back[:, part] += members[g] @ within[:, part]
            members[g] -= rate * (hidden[:, part] @ within[:, part].T)
            member_bias[g] -= rate * within[:, part].sum(axis=1)
        back *= np.square(1 - np.abs(hidden))
        to_inputs = (inner @ back).reshape(len(WINDOW), table.shape[1], -1)
        inner -= rate * (back @ inputs).T
        flat = around.T.ravel()
        for k in range(table.shape[1]):
            table[:, k] -= rate * np.bincount(flat, to_inputs[:, k].ravel(), len(table)).astype(np.float32)


def _windows(column: pa.Array, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    """(codes around, codes, first word of every row, word hashes) for runs of whole texts."""
    for chunk in word_chunks(column):
        hashes = chunk.hashes(lower=True)
        codes = vocabulary.codes(hashes)
        # Empty places between the texts keep them from seeing each other's words.
        gap = max(WINDOW)
        at = np.arange(len(codes)) + gap * (1 + chunk.rows_of_words())
        spaced = np.zeros(len(codes) + gap * (len(chunk.first) + 1), np.int64)
        spaced[at] = codes
        around = np.stack([spaced[at + shift] for shift in WINDOW], axis=1)
        yield around, codes, chunk.first, hashes


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Hash and count of every distinct word of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column(0)):
                words, counts = np.unique(chunk.hashes(lower=True), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    return (docs.select(text_col).mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _log_totals(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = vocabulary.codes(batch.column(0).to_numpy().view(np.uint64))
            sums = np.bincount(codes, batch.column(1).to_numpy(), vocabulary.size).astype(np.int64)
            found = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], ["code", "n"])

    totals = np.zeros(vocabulary.size)
    for row in counts.select("word", "n").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).collect():
        totals[row["code"]] = row["n"]
    return np.where(vocabulary.is_shared(np.arange(vocabulary.size)), np.log1p(totals), 0)


def fit_network(docs: DataFrame, text_col: str = "text", frequent_words: int = 960, rounds: int = 1,
                rate: float = 2.0) -> tuple[Vocabulary, WindowNetwork, DataFrame]:
    """Train on every word of all texts; the third result has the count of every word.

    The ``frequent_words`` most frequent words have codes of their own. Each
    partition starts from the network of the round before; the driver only
    receives a few partial averages of the size of the network.
    """
    spark = docs.sparkSession
    counts = staged(count_words(docs, text_col), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(frequent_words).collect()
    vocabulary = Vocabulary(np.array([r["word"] for r in top], np.int64).view(np.uint64))
    vocabulary.log_totals = _log_totals(counts, vocabulary)
    network = WindowNetwork(vocabulary.size)
    for _ in range(rounds):
        start = spark.sparkContext.broadcast((vocabulary, network))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, own = start.value
            seen = 0
            for batch in batches:
                for around, codes, *_ in _windows(batch.column(0), words):
                    # Neighbouring words go to different steps, so no step follows a single text.
                    steps = -(-len(codes) // STEP)
                    for step in range(steps):
                        own.learn(around[step::steps], codes[step::steps], rate)
                    seen += len(codes)
            if seen:
                flat = np.concatenate([p.ravel() for p in own.parts]).astype("<f4")
                yield pa.RecordBatch.from_arrays([pa.array([flat.tobytes()]), pa.array([seen])], ["weights", "seen"])

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = None, 0
            for batch in batches:
                for weights, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    part = np.frombuffer(weights, "<f4") * (n + 0.0)
                    total, seen = part if total is None else total + part, seen + n
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([(total / seen).astype("<f4").tobytes()]), pa.array([seen])],
                                                 ["weights", "seen"])

        fields = "weights binary, seen long"
        copies = staged(docs.select(text_col).mapInArrow(learn, fields), "network-copies")
        rows = copies.repartition(8).mapInArrow(average, fields).collect()
        if rows:
            seen = sum(r["seen"] for r in rows)
            flat = sum(np.frombuffer(r["weights"], "<f4") * (r["seen"] / seen) for r in rows)
            cuts = np.cumsum([p.size for p in network.parts])[:-1]
            network.parts = [part.reshape(old.shape).astype(np.float32)
                             for part, old in zip(np.split(flat, cuts), network.parts)]
    return vocabulary, network, counts


def _log_counts(hashes: np.ndarray, words: np.ndarray, logs: np.ndarray) -> np.ndarray:
    """Logarithm of each word's count by sorted ``words``; 0 for words that are not there."""
    if not len(words):
        return np.zeros(len(hashes))
    place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[place] == hashes, logs[place], 0)


def common_words(counts: DataFrame, vocabulary: Vocabulary, at_most: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sorted words with shared codes and the logarithms of their counts, for all that occur ``least`` times; and ``least``.

    That is the lowest power of two, from 2 on, that no more than ``at_most`` words reach.
    """
    least, total = 1 << 62, 0
    for row in counts.where("n > 1").groupBy(F.length(F.bin("n")).alias("bits")).count().orderBy(F.desc("bits")).collect():
        total += row["count"]
        if total > at_most:
            break
        least = 1 << (row["bits"] - 1)
    found = counts.where(F.col("n") >= least).select("word", "n").toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(words)
    order = order[vocabulary.is_shared(vocabulary.codes(words[order]))]
    return words[order], np.log(n[order]), least


def score_texts(docs: DataFrame, vocabulary: Vocabulary, network: WindowNetwork, counts: DataFrame, text_col: str = "text",
                shard_chars: int = 8_000_000, common_limit: int = COMMON_WORDS) -> DataFrame:
    """Add n_words and log_likelihood, the sum over all words of a whole text; 0 for a null or empty text.

    A word with a shared code has its code's probability times its share of
    the code's occurrences in ``counts``. Every task knows the counts of the
    most common words, ``common_limit`` at most. Texts are dealt into shards, and each shard only
    receives the counts of its own other words.
    """
    *common, least = common_words(counts, vocabulary, common_limit)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, network, common))
    n_chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    dealt = docs.withColumn("_shard", F.pmod(F.xxhash64(*docs.columns), F.lit(max(1, math.ceil(n_chars / shard_chars)))))
    kept = [f for f in docs.schema if f.name.lower() not in ("n_words", "log_likelihood")]

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = batch.column(0).to_numpy()
            for chunk in word_chunks(batch.column(1)):
                words, of = chunk.hashes(lower=True), shards[chunk.row + chunk.rows_of_words()]
                rare = shared.value[0].is_shared(shared.value[0].codes(words))
                words, of = words[rare], of[rare]
                rare = _log_counts(words, *shared.value[2]) == 0
                words, of = words[rare], of[rare]
                order = np.lexsort((words, of))
                words, of = words[order], of[order]
                new = np.ones(len(words), bool)
                new[1:] = (words[1:] != words[:-1]) | (of[1:] != of[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(of[new]), pa.array(words[new].view(np.int64))], ["_shard", "word"])

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        words, at = np.unique(known.column("word").to_numpy().view(np.uint64), return_index=True)
        logs = np.log(known.column("n").to_numpy()[at])
        sizes, sums = [np.zeros(0, np.int64)], [np.zeros(0)]
        for column in texts.column(text_col).chunks:
            for around, codes, first, hashes in _windows(column, shared.value[0]):
                chance = [shared.value[1].log_chance(around[i:i + STEP], codes[i:i + STEP]) for i in range(0, len(codes), STEP)]
                each = np.concatenate(chance or [[]]).astype(np.float64) - shared.value[0].log_totals[codes]
                each += _log_counts(hashes, *shared.value[2]) + _log_counts(hashes, words, logs)
                total = np.concatenate([[0.0], np.cumsum(each)])
                sizes.append(np.diff(first))
                sums.append(np.diff(total[first]))
        return (texts.select([f.name for f in kept]).append_column("n_words", pa.array(np.concatenate(sizes)))
                .append_column("log_likelihood", pa.array(np.concatenate(sums))))

    # A word that occurs once counts as much as one never seen, so its count is not needed.
    known = (dealt.select("_shard", text_col).mapInArrow(rare_words, "_shard long, word long")
             .join(counts.where((F.col("n") > 1) & (F.col("n") < least)), "word").select("_shard", "word", "n"))
    fields = T.StructType(kept + list(T._parse_datatype_string("n_words long, log_likelihood double")))
    return dealt.groupBy("_shard").cogroup(known.groupBy("_shard")).applyInArrow(score, fields)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document and its perplexity per word; the latter is null without words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_texts(docs, *fit_network(docs)).drop("text")
    return scored.withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_likelihood") / F.col("n_words"))))
