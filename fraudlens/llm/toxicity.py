"""Scores texts for toxicity with a support vector machine over a subsequence string kernel.

Two strings are similar when they share subsequences of four characters, also with
another character between them, which lowers what a match counts. So an insult keeps most of its score when characters are put into
it, and letters written apart are read as one string. The machine works on
Nystrom features, the kernel's values against a set of landmark strings. Its
decision is then a weighted sum over a string's subsequences, which is looked up
in one table. A sentence scores as its most insulting string, and a text as its
most insulting sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.batches import with_batch_columns
from fraudlens.llm.words import LOWER, byte_chunks, ranges, span_hashes
from fraudlens.sources.tables import read_table

# Letters A-Z are symbols 1 to 26, and bytes of other letters share 27 to 30. What may stand within a word but is no
# letter is 31 and left out of the word.
FILLER = 31
SYMBOLS = np.where(np.arange(256) >= 0x80, 27 + np.arange(256) % 4, 0).astype(np.uint8)
SYMBOLS[0x61:0x7B] = SYMBOLS[0x41:0x5B] = np.arange(1, 27)
SYMBOLS[[*b"0123456789*@$#_-'"]] = FILLER
TABLE = 1 << 20
DECAY = 0.7
# Changed forms, with a letter put in, from which each insult is learned as well.
VARIANTS = 4


@dataclass
class Strings:
    """The strings of some texts. String i has symbols [starts[i], ends[i]); text r has strings [first[r], first[r + 1])."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def take(self, at: np.ndarray) -> Strings:
        """Some of the strings, as one text."""
        sizes = self.ends[at] - self.starts[at]
        ends = np.cumsum(sizes + 1)
        symbols = np.zeros(int(ends[-1]) + 1 if len(at) else 1, np.uint8)
        symbols[ranges(ends - sizes, sizes)] = self.symbols[ranges(self.starts[at], sizes)]
        return Strings(symbols, ends - sizes, ends, np.array([0, len(at)]))

    def subsequences(self) -> Iterator[tuple[np.ndarray, float]]:
        """Per shape the number of the subsequence that starts at each place, and its weight.

        The edges of a string count as characters. Subsequences that leave
        their string have number 0 or hold an edge within, see :func:`_whole`.
        """
        wide = np.concatenate([self.symbols, np.zeros(4, np.uint8)]).astype(np.int32)
        a, b, c, d, e = (wide[i:i + len(self.symbols)] for i in range(5))
        first, last = (a << 15) | (b << 10), (d << 5) | e
        yield first | (c << 5) | d, 1.0
        for numbers, skipped in ((first | (c << 5) | e, d), (first | last, c), ((a << 15) | (c << 10) | last, b)):
            yield np.where(skipped > 0, numbers, 0), DECAY

    def norms(self) -> np.ndarray:
        """Length of each string's vector of subsequence weights."""
        sizes = self.ends - self.starts
        return np.sqrt(np.maximum(1, np.maximum(0, sizes - 1) + 3 * DECAY**2 * np.maximum(0, sizes - 2)))


def _whole(numbers: np.ndarray) -> np.ndarray:
    """Which subsequences have no edge within."""
    return ((numbers >> 10) & 31 > 0) & ((numbers >> 5) & 31 > 0)


def _without(symbols: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return symbols[~gone], offsets - np.searchsorted(np.flatnonzero(gone), offsets)


def _with_insertion(strings: Strings, rng: np.random.Generator) -> Strings:
    """Every string with a random letter put into it."""
    sizes = strings.ends - strings.starts
    places = strings.starts + 1 + (rng.random(len(sizes)) * np.maximum(1, sizes - 1)).astype(np.int64)
    more = np.arange(len(sizes))
    symbols = np.insert(strings.symbols, places, rng.integers(1, 27, len(sizes)).astype(np.uint8))
    return Strings(symbols, strings.starts + more, strings.ends + more + 1, strings.first)


def split_strings(data: np.ndarray, offsets: np.ndarray) -> Strings:
    """Words of several texts; three or more single letters with one separator between them are one string."""
    symbols = np.insert(SYMBOLS[data], offsets, 0)
    offsets = offsets + np.arange(len(offsets))
    symbols, offsets = _without(symbols, offsets, symbols == FILLER)
    n = len(symbols)
    letter = symbols > 0
    single = np.zeros(n + 4, bool)
    single[1:n - 1] = letter[1:-1] & (symbols[:-2] == 0) & (symbols[2:] == 0)
    # A separator goes when it stands between two single letters that have a third one next to them.
    between = np.zeros(n, bool)
    between[1:-1] = single[:n - 2] & single[2:n] & (symbols[1:-1] == 0)
    between[offsets] = False
    wide = np.concatenate([[False, False], between, [False, False]])
    gone = between & (wide[:n] | wide[4:])
    symbols, offsets = _without(symbols, offsets, gone)
    inside = symbols > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    return Strings(symbols, starts, ends, np.searchsorted(starts, offsets))


@dataclass
class ToxicityModel:
    """Weight of each subsequence, offset of the decision, and how decisions become chances."""

    weights: np.ndarray
    offset: float
    middle: float = 0.0
    slope: float = 5.0

    def decide(self, strings: Strings) -> np.ndarray:
        """Decision of the machine for each string, above 0 for an insult."""
        if not len(strings.starts):
            return np.zeros(0)
        at = sum(np.float32(weight) * self.weights[numbers] for numbers, weight in strings.subsequences())
        # A string's subsequences start at the edge before it or at one of its characters.
        edges = np.stack([strings.starts - 1, strings.ends], axis=1).ravel()
        return np.add.reduceat(at, edges)[::2] / strings.norms() + self.offset

    def decide_texts(self, column: pa.Array) -> np.ndarray:
        """Decision for the most insulting string of each whole text; minus infinity for one without letters."""
        out = [np.zeros(0)]
        for _, data, offsets in byte_chunks(column, 1 << 20):
            strings = split_strings(data, offsets)
            found, filled = np.full(len(offsets) - 1, -np.inf), np.diff(strings.first) > 0
            if filled.any():
                found[filled] = np.maximum.reduceat(self.decide(strings), strings.first[:-1][filled])
            out.append(found)
        return np.concatenate(out)

    def chances(self, column: pa.Array) -> np.ndarray:
        """Chance of each whole text to be toxic."""
        return 1 / (1 + np.exp(self.slope * (self.middle - self.decide_texts(column))))


class Landmarks:
    """Nystrom features: similarity to landmark strings, turned so that their products approximate the kernel."""

    def __init__(self, marks: Strings):
        numbers = np.concatenate([n for n, _ in marks.subsequences()])
        self.numbers = np.unique(numbers[_whole(numbers)])
        self.row = np.zeros(TABLE, np.int32)
        self.row[self.numbers] = np.arange(1, len(self.numbers) + 1)
        self.profiles = np.zeros((len(self.numbers) + 1, len(marks.starts)), np.float32)
        owner = np.searchsorted(marks.starts - 1, np.arange(len(marks.symbols)), "right") - 1
        for numbers, weight in marks.subsequences():
            np.add.at(self.profiles, (self.row[numbers], owner), (weight / marks.norms())[owner])
        self.profiles[0] = 0
        values, vectors = np.linalg.eigh((self.profiles.T @ self.profiles).astype(np.float64))
        large = values > 1e-4 * values.max()
        self.turn = (vectors[:, large] / np.sqrt(values[large])).astype(np.float32)

    def features(self, strings: Strings, part: int = 1000) -> np.ndarray:
        """Features of all strings and a constant; a part of the strings at a time bounds the memory."""
        cuts = range(0, len(strings.starts), part)
        return np.concatenate([self._features(strings.take(np.arange(i, min(i + part, len(strings.starts))))) for i in cuts])

    def _features(self, strings: Strings) -> np.ndarray:
        near = np.zeros((len(strings.starts), self.profiles.shape[1]), np.float32)
        owner = np.searchsorted(strings.starts - 1, np.arange(len(strings.symbols)), "right") - 1
        for numbers, weight in strings.subsequences():
            rows = self.row[numbers]
            known = np.flatnonzero(rows)
            cuts = np.flatnonzero(np.diff(owner[known], prepend=-1) != 0)
            if len(cuts):
                near[owner[known][cuts]] += np.float32(weight) * np.add.reduceat(self.profiles[rows[known]], cuts, axis=0)
        near /= strings.norms()[:, None]
        return np.column_stack([near @ self.turn, np.ones(len(near), np.float32)])

    def model(self, fitted: np.ndarray) -> ToxicityModel:
        """The machine with the given weights of features, as a table of subsequences."""
        weights = np.zeros(TABLE, np.float32)
        weights[self.numbers] = (self.profiles @ (self.turn @ fitted[:-1]))[1:]
        return ToxicityModel(weights, float(fitted[-1]))


def _separate(features: np.ndarray, sign: np.ndarray, cost: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    ridge = np.eye(features.shape[1])
    ridge[-1, -1] = 1e-3
    active = np.ones(len(sign), bool)
    for _ in range(steps):
        rows = features[active] * np.sqrt(cost[active, None])
        weights = np.linalg.solve(ridge + rows.T @ rows, rows.T @ (np.sqrt(cost[active]) * sign[active]))
        inside = sign * (features @ weights) < 1
        if (inside == active).all():
            break
        active = inside
    return weights


def _distinct_strings(sentences: list[str], text_of: np.ndarray) -> tuple[Strings, np.ndarray, np.ndarray]:
    """All different strings, and for each string of a sentence, once per sentence, its number and its text."""
    parts, hashes, places = [], [], []
    for row, data, offsets in byte_chunks(pa.array(sentences, pa.large_string()), 1 << 20):
        strings = split_strings(data, offsets)
        sentence = row + np.repeat(np.arange(len(offsets) - 1), np.diff(strings.first))
        found, example, every = np.unique(span_hashes(strings.symbols.astype(np.uint64), strings.starts, strings.ends),
                                          return_index=True, return_inverse=True)
        pairs = np.unique(every * len(sentences) + sentence)
        parts.append(strings.take(example)), hashes.append(found)
        places.append((pairs // len(sentences), text_of[pairs % len(sentences)]))
    _, example, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    shifts = np.cumsum([0, *(len(p.symbols) for p in parts)])
    starts, ends = (np.concatenate([getattr(p, side) + shift for p, shift in zip(parts, shifts)]) for side in ("starts", "ends"))
    joined = Strings(np.concatenate([p.symbols for p in parts]), starts, ends, np.array([0, len(starts)]))
    firsts = np.cumsum([0, *map(len, hashes)])
    which = np.concatenate([number[first + at] for first, (at, _) in zip(firsts, places)])
    return joined.take(example), which, np.concatenate([owner for _, owner in places])


def train(texts: list[str], toxic: list[bool], landmarks: int = 400, rounds: int = 4, seed: int = 5) -> ToxicityModel:
    """Fit the machine on the sentences of labelled texts.

    Sentences have the label of their text, but only a few of a toxic text hold
    an insult. So a toxic text takes part with the sentences whose most
    insulting string passes for an insult, or else with the likeliest one; at
    first that is the string that toxic texts have most in excess. A text in
    which nothing comes near an insult is left out of later rounds. Strings of
    clean sentences are clean; each round adds those that are hardest to tell
    from insults. Insults are learned with an inserted letter, too. A quarter of the texts is kept apart to set the decision that
    stands for an even chance. Without toxic or without clean texts nothing is
    learned, and no text is toxic.
    """
    toxic = np.array(toxic, bool)
    rng = np.random.default_rng(seed)
    apart = rng.permutation(len(toxic)) % 4 == 3
    if not (toxic & ~apart).any() or toxic[~apart].all():
        return ToxicityModel(np.zeros(TABLE, np.float32), offset=-10.0)
    sentences, text_of = [], []
    for i in np.flatnonzero(~apart).tolist():
        parts = re.split(r"[.!?\n]+", texts[i])
        sentences += parts
        text_of += [i] * len(parts)
    distinct, which, owner = _distinct_strings(sentences, np.array(text_of))
    if not len(which):
        return ToxicityModel(np.zeros(TABLE, np.float32), offset=-10.0)
    clean = np.bincount(which[~toxic[owner]], minlength=len(distinct.starts))

    holders = np.unique(which * len(toxic) + owner)
    usual = np.bincount(holders // len(toxic)) * toxic[~apart].mean()
    excess = (np.bincount(holders // len(toxic), toxic[holders % len(toxic)]) - usual) / np.sqrt(usual + 0.5)
    seen_clean = np.flatnonzero(clean)
    some = lambda n: rng.choice(seen_clean, min(n, len(seen_clean)), replace=False)
    marks = Landmarks(distinct.take(np.union1d(np.argsort(-excess, kind="stable")[:landmarks // 2], some(landmarks // 2))))

    model, found, negatives = None, excess, some(8000)
    for _ in range(rounds):
        best = np.full(len(toxic), -np.inf)
        np.maximum.at(best, owner, found[which])
        enough = 0.7 * best if model is None else np.where(best > -0.3, np.minimum(best, 0.5), np.inf)
        insults = np.bincount(which[toxic[owner] & (found[which] >= enough[owner])], minlength=len(distinct.starts))
        positives = np.flatnonzero(insults)
        if not len(positives):
            break
        plain = distinct.take(np.concatenate([positives, negatives]))
        changed = [_with_insertion(distinct.take(positives), rng) for _ in range(VARIANTS)]
        sign = np.repeat([1.0, -1.0, 1.0], [len(positives), len(negatives), VARIANTS * len(positives)])
        cost = np.concatenate([insults[positives], clean[negatives], np.tile(insults[positives] / VARIANTS, VARIANTS)]).astype(np.float32)
        model = marks.model(_separate(np.concatenate([marks.features(part) for part in (plain, *changed)]), sign, cost))
        found = model.decide(distinct)
        hard = seen_clean[found[seen_clean] > -0.8]
        negatives = np.union1d(negatives, hard[np.argsort(-found[hard], kind="stable")[:4000]])
    tuning = np.flatnonzero(apart)
    model.middle = _even_chance(model.decide_texts(pa.array([texts[i] for i in tuning], pa.large_string())), toxic[tuning])
    return model


def _even_chance(decisions: np.ndarray, toxic: np.ndarray) -> float:
    """The decision from -0.5 to 1 that separates clean from toxic texts with the fewest errors.

    Of several it is one near their lower end, since changed insults score lower than those of the sample.
    """
    limits = np.linspace(-0.5, 1, 61)
    wrong = np.array([((decisions >= limit) != toxic).sum() for limit in limits])
    best = np.flatnonzero(wrong == wrong.min())
    return float(limits[best[len(best) // 4]]) if toxic.any() else 0.0


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 id_col: str = "doc_id", texts_per_label: int = 2000) -> ToxicityModel:
    """Fit on a bounded sample: the whole texts of those ids that have the smallest hashes of each label (0 or 1).

    Ids without a text or a label are left out. Of rows that repeat an id, the
    text that sorts first counts.
    """
    keys = labels.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    clean, toxic = (keys.where(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(texts_per_label)
                    for label in (0, 1))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(clean.union(toxic)), "id")
            .groupBy("id").agg(F.min("text").alias("text"), F.max("label").alias("label")).orderBy("id").collect())
    return train([r["text"] for r in rows], [r["label"] == 1 for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add each whole text's chance to be toxic, from 0 to 1.

    A null or empty text and one without letters have 0. An input column of
    the same name is replaced; all other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def setup():
        return lambda batch: [pa.array(shared.value.chances(batch.column(text_col)), pa.float64())]

    return with_batch_columns(docs, f"{score_col} double", setup)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of all documents, by the checksum of the id, whose labels are never learned."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Chance of every document to be toxic; a fifth of them is held out from learning."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
