"""Removes long passages that an earlier document already has.

Every window of consecutive words holds one short phrase with the smallest hash,
and is filed under the half of its words that reaches from this phrase to the
farther end. Equal windows share that core, so only windows whose core occurs in
several documents can recur. The documents are dealt into shards. A first look at
each shard gathers these few windows, and the smallest document of every recurring
one is found across all shards. A second look compiles the phrases of the recurring
windows into an Aho-Corasick automaton, streams the shard's documents through it
and compares the windows around every occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.llm.words import WordChunk, kept_texts, mix, ranges, span_hashes, word_chunks
from fraudlens.sources.tables import read_table

PHRASE = 4


def _windows(chunk: WordChunk, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows that lie within one text, and the hash of each window."""
    sizes = np.maximum(0, np.diff(chunk.first) - window + 1)
    starts = ranges(chunk.first[:-1], sizes)
    return starts, span_hashes(hashes, starts, starts + window)


def _word_codes(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(48)


def cores(hashes: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each window the first word of its core, the hash of the core, and its phrase as four packed word codes."""
    if not len(starts):
        return starts, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    codes = _word_codes(hashes)
    phrases = np.zeros(len(codes) - PHRASE + 1, np.uint64)
    for k in range(PHRASE):
        phrases = (phrases << np.uint64(16)) | codes[k:k + len(phrases)]
    rank = mix(phrases)

    def smaller(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(rank[left] <= rank[right], left, right)

    # The first of the smallest phrases in 1, 2, 4 ... places, then in all places of a window.
    width, least, span = window - PHRASE + 1, np.arange(len(phrases)), 1
    while 2 * span <= width:
        least, span = smaller(least[:-span], least[span:]), 2 * span
    places = smaller(least[starts], least[starts + width - span])
    reach = width // 2
    begin = np.where(places - starts >= reach, places - reach, places)
    return begin, span_hashes(hashes, begin, begin + reach + PHRASE), phrases[places]


def _file_cores(docs: DataFrame, window: int) -> DataFrame:
    """The cores (core, id) of all windows of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column("text")):
                hashes = chunk.hashes()
                begin, found, _ = cores(hashes, _windows(chunk, hashes, window)[0], window)
                new = np.flatnonzero(np.diff(begin, prepend=-1))
                rows = np.searchsorted(chunk.first, begin[new], "right") - 1 + chunk.row
                yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), batch.column("id").take(pa.array(rows))],
                                                 ["core", "id"])

    return docs.mapInArrow(run, "core long, id long")


def _gather_windows(texts: pa.Table, likely: np.ndarray, window: int) -> pa.Table:
    """The different windows of some documents whose core is among ``likely``, with the range of ids that have each."""
    likely = np.sort(likely.view(np.uint64))
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for batch in texts.filter(pc.is_valid(texts.column("id"))).combine_chunks().to_batches() if len(likely) else []:
        ids = batch.column("id").to_numpy()
        for chunk in word_chunks(batch.column("text")):
            hashes = chunk.hashes()
            starts, found = _windows(chunk, hashes, window)
            _, core, phrases = cores(hashes, starts, window)
            at = np.flatnonzero(likely[np.minimum(np.searchsorted(likely, core), len(likely) - 1)] == core)
            parts.append((found[at], phrases[at], ids[chunk.row + np.searchsorted(chunk.first, starts[at], "right") - 1]))
    found, phrases, ids = map(np.concatenate, zip(*parts))
    order = np.lexsort((ids, found))
    found, phrases, ids = found[order], phrases[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]])) if len(found) else np.zeros(0, np.int64)
    last = np.append(first[1:], len(found))[:len(first)] - 1
    return pa.table({"code": found[first].view(np.int64), "phrase": phrases[first].view(np.int64),
                     "low": ids[first], "high": ids[last]})


class RepeatFinder:
    """The repeated windows of one shard, found through an automaton over the words of their phrases."""

    def __init__(self, phrases: np.ndarray, windows: np.ndarray, owners: np.ndarray, window: int):
        self.window = window
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        # A phrase is packed into one number, 16 bits per word.
        for phrase in np.unique(phrases).astype(">i8").view(">u2").reshape(-1, PHRASE).tolist():
            self.automaton.add_word(tuple(phrase), 0)
        if len(phrases):
            self.automaton.make_automaton()
        keys = windows.view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.owners = keys[order], owners[order]

    def covered(self, chunk: WordChunk, ids: np.ndarray) -> np.ndarray:
        """Marks the words of a chunk that lie in a window which a document with a smaller id has too."""
        hashes = chunk.hashes()
        marks = np.zeros(len(hashes) + 1, np.int64)
        starts, found = _windows(chunk, hashes, self.window)
        if not len(self.keys) or not len(starts):
            return marks[:-1] > 0
        last = np.array([end for end, _ in self.automaton.iter(tuple(_word_codes(hashes).tolist()))], np.int64)
        # All windows around an occurrence, from the one that ends with it to the one that starts with it.
        width = self.window - PHRASE + 1
        window_at, within = np.zeros(len(hashes) + 1, np.uint64), np.zeros(len(hashes) + 1, bool)
        window_at[starts], within[starts] = found, True
        begin = np.maximum(0, last - self.window + 1)
        sizes = last - PHRASE + 2 - begin
        for part in range(0, len(last), 100_000):
            cut = slice(part, part + 100_000)
            at = ranges(begin[cut], np.minimum(sizes[cut], width))
            keys = window_at[at]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            rows = np.searchsorted(chunk.first, at, "right") - 1
            hit = within[at] & (self.keys[place] == keys) & (self.owners[place] < ids[rows])
            at = np.unique(at[hit])
            marks[at] += 1
            marks[at + self.window] -= 1
        return np.cumsum(marks[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text",
                             shard_chars: int = 8_000_000) -> DataFrame:
    """Per document: id, n_words, n_removed and kept_text.

    Words are runs of characters other than ASCII white space. A word is
    removed when ``window`` consecutive words around it also stand, unchanged,
    in a document with a smaller id; kept words are joined by one space. Null
    and empty texts have no words. A row without an id keeps all its words and
    makes no other row lose any; rows that share an id do not count as
    repeating each other.
    """
    n_chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    n_shards = max(1, math.ceil(n_chars / shard_chars))
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Rows without an id have no windows to compare; they go to any shard.
    dealt = rows.withColumn("shard", F.when(F.col("id").isNull(), F.pmod(F.xxhash64("text"), F.lit(n_shards)))
                            .otherwise(shard)).groupBy("shard")
    filed = _file_cores(rows.where("id is not null"), window)
    several = (filed.groupBy("core").agg(F.min("id").alias("low"), F.max("id").alias("high"))
               .where("low < high").select("core"))
    likely = filed.join(several, "core", "left_semi").select(shard.alias("shard"), "core").distinct()

    def gather(key: tuple[pa.Scalar, ...], texts: pa.Table, found: pa.Table) -> pa.Table:
        windows = _gather_windows(texts, found.column("core").to_numpy(), window)
        return windows.append_column("shard", pa.array([key[0].as_py()] * len(windows), pa.int64()))

    gathered = dealt.cogroup(likely.groupBy("shard")).applyInArrow(
        gather, "code long, phrase long, low long, high long, shard long")
    # A window has one row per shard at most, however many documents repeat it.
    wanted = (gathered.withColumn("owner", F.min("low").over(Window.partitionBy("code"))).where("owner < high")
              .select("shard", "phrase", "code", "owner"))
    schema = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])

    def clean(texts: pa.Table, found: pa.Table) -> pa.Table:
        finder = RepeatFinder(*(found.column(c).to_numpy() for c in ("phrase", "code", "owner")), window)
        out = []
        for batch in texts.combine_chunks().to_batches():
            ids = batch.column("id").fill_null(-2**63).to_numpy()
            for chunk in word_chunks(batch.column("text")):
                part = ids[chunk.row:chunk.row + len(chunk.first) - 1]
                gone = finder.covered(chunk, part)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[chunk.first])
                out.append(pa.table([batch.column("id").slice(chunk.row, len(part)), pa.array(np.diff(chunk.first)),
                                     pa.array(removed), pa.array(kept_texts(chunk, ~gone), pa.string())], schema=schema))
        return pa.concat_tables(out) if out else schema.empty_table()

    return dealt.cogroup(wanted.groupBy("shard")).applyInArrow(
        clean, "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, those removed as repeats of 50 words or more, and a digest of what is kept."""
    cleaned = remove_repeated_passages(read_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
