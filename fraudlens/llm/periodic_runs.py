"""Finds stretches of text that repeat with a period, by minimizers of several scales.

In a run of period q, windows that lie a period apart have the same content, so
the smallest phrase of one stands q words before the smallest phrase of the
other. Each scale covers the periods between two powers of two: pairs of equal
window minima at such a distance are seeds, which are extended to both sides as
far as words a period apart agree. Periods too short for a window are found by
comparing the words with themselves, moved by each lag.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.batches import with_batch_columns
from fraudlens.llm.words import SpanHasher, kept_texts, mix, ranges, word_chunks

MAX_LAG = 15
# Of a cluster of overlapping equal minima, only this many at each end are compared with earlier ones: a run that
# reaches into a cluster lines up with one of its ends, so those in between find nothing new.
CLUSTER_EDGE = 3


def _lag_runs(values: np.ndarray, lag: int, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches in which values ``lag`` apart are equal."""
    if len(values) <= lag:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = np.concatenate([[-1], np.flatnonzero(values[lag:] != values[:-lag]), [len(values) - lag]])
    long = np.flatnonzero(np.diff(breaks) - 1 >= max(min_length - lag, lag))
    return breaks[long] + 1, breaks[long + 1] + lag


def _minima(keys: np.ndarray, size: int) -> np.ndarray:
    """Places that hold the smallest key, the first of equal ones, of any ``size + 1`` neighbours; size is a power of two."""
    bits = np.uint64(len(keys).bit_length())
    # The place in the low bits makes the first of equal keys the smallest.
    low = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    width = 1
    while width < size:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:-1], low[1:])
    places = (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places[np.diff(places, prepend=-1) != 0]


def _seeds(values: np.ndarray, hasher: SpanHasher, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal window minima that lie ``period`` to twice as many words apart."""
    phrase = period // 2
    none = np.zeros(0, np.int64)
    if len(values) < 2 * period:
        return none, none
    first = np.arange(len(values) - phrase + 1)
    hashes = hasher(first, first + phrase)
    places = _minima(hashes, phrase)
    order = np.argsort(hashes[places], kind="stable")
    places, hashes = places[order], hashes[places[order]]
    fresh = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    head = fresh | (np.diff(places, prepend=0) > phrase // 2)
    at = np.arange(len(places))
    heads = np.flatnonzero(head)
    cluster = np.cumsum(head) - 1
    from_end = np.append(heads[1:], len(places))[cluster] - at
    later = np.flatnonzero(((at - heads[cluster] < CLUSTER_EDGE) | (from_end <= CLUSTER_EDGE)) & ~fresh)
    key = np.cumsum(fresh) * (len(values) + 2 * period) + places
    begin = np.searchsorted(key, key[later] - 2 * period, "right")
    sizes = np.maximum(0, np.searchsorted(key, key[later] - period, "right") - begin)
    left = places[ranges(begin, sizes)]
    return left, np.repeat(places[later], sizes) - left


def _common(hasher: SpanHasher, n: int, left: np.ndarray, right: np.ndarray, backwards: bool) -> np.ndarray:
    """How many values agree from two places on, or before them."""
    length = np.zeros(len(left), np.int64)
    for bit in reversed(range(n.bit_length())):
        more = length + (1 << bit)
        fits = np.flatnonzero((left >= more) if backwards else (right + more <= n))
        a, b, size = left[fits], right[fits], more[fits]
        same = hasher(a - size, a) == hasher(b - size, b) if backwards else hasher(a, a + size) == hasher(b, b + size)
        length[fits[same]] = size[same]
    return length


def find_runs(values: np.ndarray, first: np.ndarray, min_length: int = 12,
              max_lag: int = MAX_LAG) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs of several sequences, in order of start, then period.

    Sequence r is ``values[first[r]:first[r + 1]]``, of unsigned 64-bit
    integers. A run has at least ``min_length`` values and twice its smallest
    period, and cannot be extended. ``max_lag + 1`` is a power of two.
    """
    lengths = np.diff(first)
    # A value of its own after every sequence keeps runs inside.
    ends = mix(np.arange(1, len(first), dtype=np.uint64) ^ np.uint64(0xC3A5C85C97CB3127))
    values = np.insert(values, first[1:], ends)
    lengths, place = lengths + 1, np.arange(len(values))
    starts_found, ends_found, periods = [], [], []
    for lag in range(1, max_lag + 1):
        a, b = _lag_runs(values, lag, min_length)
        starts_found.append(a), ends_found.append(b), periods.append(np.full(len(a), lag))
    period = max_lag + 1
    while len(lengths) and lengths.max() > 2 * period:
        enough = lengths > 2 * period
        kept = np.repeat(enough, lengths)
        values, place, lengths = values[kept], place[kept], lengths[enough]
        hasher = SpanHasher(values)
        left, gap = _seeds(values, hasher, period)
        before = _common(hasher, len(values), left, left + gap, True)
        after = _common(hasher, len(values), left, left + gap, False)
        good = np.flatnonzero(before + after >= np.maximum(gap, min_length - gap))
        starts_found.append(place[(left - before)[good]])
        ends_found.append(place[(left + gap + after)[good] - 1] + 1)
        periods.append(gap[good])
        period *= 2
    starts, ends, periods = map(np.concatenate, (starts_found, ends_found, periods))
    # A multiple of a run's smallest period finds the same stretch once more.
    order = np.lexsort((periods, ends, starts))
    starts, ends, periods = starts[order], ends[order], periods[order]
    new = (np.diff(starts, prepend=-1) != 0) | (np.diff(ends, prepend=-1) != 0)
    starts, ends, periods = starts[new], ends[new], periods[new]
    order = np.lexsort((periods, starts))
    row = np.searchsorted(first[1:] + np.arange(1, len(first)), starts[order], "right")
    return starts[order] - row, ends[order] - row, periods[order]


def add_periodic_runs(docs: DataFrame, min_length: int = 12, text_col: str = "text") -> DataFrame:
    """Add every text's ``runs`` and its ``collapsed_text``, in which each run keeps only its first period.

    Words are the longest stretches without ASCII white space. A run is a
    stretch of at least ``min_length`` words and twice its smallest period, in
    which words that lie a period apart are equal, and which no neighbouring
    word extends. ``runs`` lists start (a word number from 0), length and
    period, by start, then period. The words kept are joined by one space. A
    null or empty text has no run and an empty collapsed text. Input columns
    with one of the two names are replaced; all others stay, as do repeated rows.
    """
    def setup():
        def search(batch: pa.RecordBatch) -> list:
            runs, texts = [], []
            for chunk in word_chunks(batch.column(text_col), max_bytes=1 << 20):
                starts, ends, periods = find_runs(chunk.hashes(), chunk.first, min_length)
                change = np.zeros(len(chunk.starts) + 1, np.int64)
                np.add.at(change, starts + periods, 1)
                np.add.at(change, ends, -1)
                texts += kept_texts(chunk, np.cumsum(change[:-1]) == 0)
                row = np.searchsorted(chunk.first, starts, "right") - 1
                fields = [pa.array(v.astype(np.int64)) for v in (starts - chunk.first[row], ends - starts, periods)]
                cuts = np.searchsorted(row, np.arange(len(chunk.first)))
                runs.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()),
                                                     pa.StructArray.from_arrays(fields, ["start", "length", "period"])))
            return [pa.concat_arrays(runs), pa.array(texts, pa.string())]
        return search

    return with_batch_columns(docs, "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed_text string", setup)


def summarize_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period.
    Without a run the four columns of the longest one are null.
    """
    found = add_periodic_runs(docs.select(id_col, text_col), text_col=text_col)
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("_best", F.array_max(ranked)).withColumns(
        {"length": F.col("_best.length"), "start": -F.col("_best.col2"), "period": -F.col("_best.col3")})
    return best.select(id_col, F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
                       F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
                       F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                       F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
