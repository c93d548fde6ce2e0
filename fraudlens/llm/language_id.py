"""Language identification with a linear-chain conditional random field over words.

Each word gets a score per language from its character n-grams, which include
the word's edges and so its affixes, and from a hashed lexicon. Learned
transitions tie neighbouring words together, and forward-backward gives every
word's language probabilities, also where a text switches languages. A
document has the language with the largest mean probability over its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.batches import with_batch_columns
from fraudlens.llm.words import LOWER, byte_chunks, span_hashes
from fraudlens.sources.tables import read_table

UNDETERMINED = "und"
TABLE_BITS = 16
GRAMS = (2, 3, 4)
# Letters A-Z in lower case and the bytes of other characters; the rest separates words.
FOLDED = np.where((np.arange(256) >= 0x80) | ((LOWER >= 0x61) & (LOWER <= 0x7A)), LOWER, 0x20).astype(np.uint8)


@dataclass
class FoldedWords:
    """Words of some texts: word i has the bytes [starts[i], ends[i]) of ``folded``; text r the words from first[r] on."""

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def fold_words(data: np.ndarray, offsets: np.ndarray) -> FoldedWords:
    """Words of all texts; texts are kept apart, and three separators follow the last one."""
    folded = np.append(np.insert(FOLDED[data], offsets, 0x20), np.full(3, 0x20, np.uint8))
    inside = folded != 0x20
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return FoldedWords(folded, starts, ends, np.searchsorted(starts, offsets + np.arange(len(offsets))))


def gram_numbers(near: list[np.ndarray]) -> list[np.ndarray]:
    """Feature numbers of the n-grams of some places, for each size; ``near[i]`` has the i-th byte of every n-gram."""
    grams = []
    for size in GRAMS:
        value = np.full(len(near[0]), size * 0x1F35, np.uint32)
        for part in near[:size]:
            value = (value ^ part) * np.uint32(0x01000193)
        grams.append(((value * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)).astype(np.int32))
    return grams


def lexicon_numbers(folded: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Feature numbers of whole words."""
    return (span_hashes(folded.astype(np.uint64), starts, ends) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def forward_backward(emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray,
                     heads: np.ndarray) -> np.ndarray:
    """Label probabilities of every item of many chains, one step of all chains at a time.

    Chain i has ``lengths[i]`` rows of ``emissions`` from ``heads[i]`` on.
    """
    scores = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + 1e-12
    step = np.exp(transitions - transitions.max())
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = heads[order], lengths[order]
    alpha, beta = np.empty_like(scores), np.ones_like(scores)
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    for t in range(longest):
        at = heads[:active[t]] + t
        now = scores[at] if t == 0 else (alpha[at - 1] @ step) * scores[at]
        alpha[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = heads[:active[t]] + t
        before = (beta[at] * scores[at]) @ step.T
        beta[at - 1] = before / before.sum(axis=1, keepdims=True)
    both = alpha * beta
    return both / both.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """Feature weights and transitions per language."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    transitions: np.ndarray

    def emissions(self, words: FoldedWords) -> np.ndarray:
        """Score of every word and language: mean over its bytes' n-grams plus the lexicon's."""
        n = len(words.folded) - 3
        # The n-gram of a place starts one byte before it.
        before = np.concatenate([words.folded[:1], words.folded[:-1]])
        places = np.zeros((n + 1, len(self.languages)), np.float32)
        for size, grams in enumerate(gram_numbers([before[i:i + n] for i in range(max(GRAMS))])):
            places[:-1] += self.weights[size][grams]
        edges = np.stack([words.starts, words.ends], axis=1).ravel()
        sums = np.add.reduceat(places, edges, axis=0)[::2] if len(edges) else places[:0]
        return (sums / np.maximum(1, words.ends - words.starts)[:, None]
                + self.lexicon[lexicon_numbers(words.folded, words.starts, words.ends)])

    def predict(self, column: pa.Array) -> tuple[list[str], list[float]]:
        """Language and mean word probability of each text."""
        labels, scores = [], []
        if not self.languages:
            return [UNDETERMINED] * len(column), [0.0] * len(column)
        for row, data, offsets in byte_chunks(column, 1 << 20):
            words = fold_words(data, offsets)
            lengths = np.diff(words.first)
            chance = forward_backward(self.emissions(words), self.transitions, lengths, words.first[:-1])
            sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(chance, axis=0, dtype=np.float64)])
            means = (sums[words.first[1:]] - sums[words.first[:-1]]) / np.maximum(1, lengths)[:, None]
            best = means.argmax(axis=1)
            for i, label in enumerate(best.tolist()):
                known = lengths[i] > 0 and (_has_ascii_letter(data, offsets, i) or
                                            any(c.isalpha() for c in column[row + i].as_py()))
                labels.append(self.languages[label] if known else UNDETERMINED)
                scores.append(float(min(1.0, max(0.0, means[i, label]))) if known else 0.0)
        return labels, scores


def _has_ascii_letter(data: np.ndarray, offsets: np.ndarray, row: int) -> bool:
    part = FOLDED[data[offsets[row]:offsets[row + 1]]]
    return bool(((part != 0x20) & (part < 0x80)).any())


def train(texts: list[str], labels: list[str], steps: int = 400, batch: int = 64, length: int = 48,
          rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit the field on word chains that are put together from stretches of labelled texts.

    A chain switches to another text, often of another language, after 8 to 48
    words, so that the transitions are learned for code-switched text too.
    Features are made for the words of a step only, since those of all texts
    would take many times the memory of the texts.
    """
    languages = sorted(set(labels))
    n = len(languages)
    model = LanguageModel(languages, np.zeros((len(GRAMS), 1 << TABLE_BITS, n), np.float32),
                          np.zeros((1 << TABLE_BITS, n), np.float32), np.zeros((n, n)))
    if not texts:
        return model
    _, data, offsets = next(byte_chunks(pa.array(texts, pa.large_string()), 1 << 40))
    words = fold_words(data, offsets)
    label_of = np.array([languages.index(label) for label in labels])
    filled = np.flatnonzero(np.diff(words.first) > 0)
    if n < 2 or not len(filled):
        return model
    by_language = [filled[label_of[filled] == k] for k in range(n) if (label_of[filled] == k).any()]
    rng = np.random.default_rng(seed)
    squares = [np.full_like(model.weights, 1e-3), np.full_like(model.lexicon, 1e-3), np.full((n, n), 1e-3)]
    heads, lengths = np.arange(batch) * length, np.full(batch, length)
    for _ in range(steps):
        chain, truth = [], []
        for _ in range(batch):
            size = 0
            while size < length:
                text = rng.choice(by_language[rng.integers(len(by_language))])
                a, b = words.first[text], words.first[text + 1]
                begin = rng.integers(a, b)
                part = np.arange(begin, min(b, begin + rng.integers(8, 49), begin + length - size))
                chain.append(part)
                truth.append(np.full(len(part), label_of[text]))
                size += len(part)
        at, goal = np.concatenate(chain), np.concatenate(truth)
        sizes = (words.ends - words.starts)[at]
        places = np.repeat(words.starts[at] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owner = np.repeat(np.arange(len(at)), sizes)
        edges = np.cumsum(sizes) - sizes
        every_gram = gram_numbers([words.folded[places - 1 + i] for i in range(max(GRAMS))])
        lexicon = lexicon_numbers(words.folded[places], edges, edges + sizes)
        scores = model.lexicon[lexicon].astype(np.float64)
        for size, grams in enumerate(every_gram):
            scores += np.add.reduceat(model.weights[size][grams], edges, axis=0) / sizes[:, None]
        chance = forward_backward(scores, model.transitions, lengths, heads)
        slope = chance.copy()
        slope[np.arange(len(at)), goal] -= 1
        slope /= batch
        share = (slope / sizes[:, None])[owner]
        for size, grams in enumerate(every_gram):
            _adagrad(model.weights[size], squares[0][size], grams, share, rate)
        _adagrad(model.lexicon, squares[1], lexicon, slope, rate)
        # Expected minus seen transitions, with the pair chance from the two neighbours' own.
        inner = np.flatnonzero(np.arange(len(at)) % length > 0)
        joint = chance[inner - 1][:, :, None] * chance[inner][:, None, :] * np.exp(model.transitions)
        joint /= joint.sum(axis=(1, 2), keepdims=True)
        change = joint.sum(axis=0)
        np.subtract.at(change, (goal[inner - 1], goal[inner]), 1)
        change = change / batch + 1e-3 * model.transitions
        squares[2] += change**2
        model.transitions -= 0.1 * change / np.sqrt(squares[2])
    return model


def _adagrad(table: np.ndarray, squares: np.ndarray, rows: np.ndarray, slopes: np.ndarray, rate: float) -> None:
    used, which = np.unique(rows, return_inverse=True)
    total = np.stack([np.bincount(which, slopes[:, k], len(used)) for k in range(slopes.shape[1])], axis=1)
    squares[used] += total**2
    table[used] -= rate * total / np.sqrt(squares[used])


def fit_languages(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id",
                  texts_per_language: int = 400) -> LanguageModel:
    """Fit on a bounded sample: per language the whole texts with the smallest id hashes.

    Rows without text or label are left out. Without any, nothing is learned
    and every text is undetermined.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    rows = (labelled.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                            F.col(text_col).alias("text"))
            .where("label is not null and text is not null")
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts_per_language)
            .orderBy("label", "n").collect())
    return train([r["text"] for r in rows], [r["label"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                       score_col: str = "score") -> DataFrame:
    """Add the language of every whole text and its score, from 0 to 1.

    Texts that are null or hold no letter are ``und`` with score 0. Ties go to
    the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        def predict(batch: pa.RecordBatch) -> list:
            labels, scores = shared.value.predict(batch.column(text_col))
            return [pa.array(labels, pa.string()), pa.array(scores, pa.float64())]
        return predict

    return with_batch_columns(docs, f"{lang_col} string, {score_col} double", setup)


def held_out(id_col: str = "doc_id"):
    """A fixed quarter of all documents, by the checksum of the id, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
