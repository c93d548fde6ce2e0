"""Finds benchmark passages in documents with one FM-index per shard of the documents.

The benchmark is cut into windows of consecutive words. Each task indexes its
documents in shards of bounded size and searches all windows backwards at
once, so documents are neither shuffled nor collected. Words that no benchmark
item has cannot be part of a match and stand in the index as separators.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.batches import with_batch_columns
from fraudlens.llm.fm_index import FmIndex
from fraudlens.llm.words import NON_ALNUM_BYTES, WordChunk, word_chunks
from fraudlens.sources.tables import read_table

SHARD_BYTES = 2 << 20
FIELDS = "n_words long, n_hit long, items array<string>, spans array<struct<start: long, end: long>>"


@dataclass
class PhraseSet:
    """Windows of benchmark items as numbers into a sorted list of word hashes."""

    words: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    item_starts: np.ndarray
    items: np.ndarray
    names: list[str]

    @classmethod
    def build(cls, names: list[str], texts: list[str | None], window: int) -> PhraseSet:
        """Distinct windows of all items; an item of fewer words is one window, one without words none."""
        vocabulary, rows, row_lengths, row_items = [np.zeros(0, np.uint64)], [], [], []
        chunks = [(c, c.hashes(lower=True)) for c in word_chunks(pa.array(texts, pa.string()), NON_ALNUM_BYTES)]
        vocabulary = np.unique(np.concatenate([h for _, h in chunks] or vocabulary))
        for chunk, hashes in chunks:
            ids = np.searchsorted(vocabulary, hashes) + 1
            for row, (a, b) in enumerate(zip(chunk.first[:-1], chunk.first[1:])):
                size = min(window, b - a)
                if size:
                    part = np.zeros((b - a - size + 1, window), np.int64)
                    part[:, window - size:] = np.lib.stride_tricks.sliding_window_view(ids[a:b], size)
                    rows.append(part)
                    row_lengths.append(np.full(len(part), size))
                    row_items.append(np.full(len(part), chunk.row + row))
        if not rows:
            return cls(vocabulary, np.zeros((0, window), np.int64), *[np.zeros(0, np.int64)] * 3, names)
        windows, lengths, items = np.concatenate(rows), np.concatenate(row_lengths), np.concatenate(row_items)
        distinct, first, inverse = np.unique(windows, axis=0, return_index=True, return_inverse=True)
        pairs = np.unique(np.stack([inverse.ravel(), items]), axis=1)
        return cls(vocabulary, distinct, lengths[first], np.searchsorted(pairs[0], np.arange(len(distinct) + 1)),
                   pairs[1], names)

    def find(self, chunk: WordChunk, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window number, first word, number of words) of every occurrence in a shard of documents."""
        none = np.zeros(0, np.int64)
        if not len(self.words) or not len(hashes):
            return none, none, none
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == hashes)
        if not len(known):
            return none, none, none
        rows = chunk.rows_of_words()[known]
        new_run = np.ones(len(known), bool)
        new_run[1:] = (np.diff(known) != 1) | (np.diff(rows) != 0)
        # A separator before every run of known words and one at the end.
        places = np.arange(len(known)) + np.cumsum(new_run)
        symbols = np.zeros(places[-1] + 2, np.int64)
        symbols[places] = at[known] + 1
        word_at = np.zeros(len(symbols), np.int64)
        word_at[places] = known
        which, positions = FmIndex(symbols, len(self.words) + 1).search(self.windows, self.lengths)
        return which, word_at[positions], self.lengths[which]


def _marks(chunk: WordChunk, phrase_sets) -> tuple[list, list, list, list]:
    hashes = chunk.hashes(lower=True)
    n, n_rows = len(hashes), len(chunk.first) - 1
    change, items = np.zeros(n + 1, np.int64), [set() for _ in range(n_rows)]
    word_rows = chunk.rows_of_words()
    for phrases in phrase_sets:
        which, first, size = phrases.find(chunk, hashes)
        np.add.at(change, first, 1)
        np.add.at(change, first + size, -1)
        for row, window in np.unique(np.stack([word_rows[first], which]), axis=1).T.tolist():
            items[row].update(phrases.names[i] for i in
                              phrases.items[phrases.item_starts[window]:phrases.item_starts[window + 1]])
    hit = np.cumsum(change[:-1]) > 0
    n_hit = np.concatenate([[0], np.cumsum(hit)])[chunk.first]
    # Touching and overlapping windows merge into one span of the document's bytes.
    edge = np.ones(n, bool)
    edge[1:] = (hit[1:] != hit[:-1]) | (word_rows[1:] != word_rows[:-1])
    heads = np.flatnonzero(edge)
    tails = np.append(heads[1:], n) - 1
    inside = hit[heads]
    spans: list[list] = [[] for _ in range(n_rows)]
    for head, tail in zip(heads[inside], tails[inside]):
        row = word_rows[head]
        spans[row].append({"start": int(chunk.starts[head] - chunk.offsets[row]),
                           "end": int(chunk.ends[tail] - chunk.offsets[row])})
    return np.diff(chunk.first).tolist(), np.diff(n_hit).tolist(), [sorted(s) for s in items], spans


def mark_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                            item_col: str = "item_id", item_text_col: str = "text",
                            block_chars: int = 16_000_000) -> DataFrame:
    """Add n_words, n_hit, items and spans to every document.

    Words are runs of letters A-Z (lower-cased), digits and non-ASCII
    characters. A word is hit when an occurrence of a benchmark window covers
    it. ``items`` lists the ids of the items found, as sorted strings, and
    ``spans`` the hit passages as byte ranges of the text. Null and empty
    texts have no words, on either side; an item without an id is listed as
    an empty string. The benchmark goes to the tasks in blocks of about
    ``block_chars`` characters, of which a task holds one at a time.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"),
                             F.col(item_text_col).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total / block_chars))
    blocks = []
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n_blocks)) == block).collect()
        blocks.append(spark.sparkContext.broadcast(
            PhraseSet.build([r["name"] for r in rows], [r["text"] for r in rows], window)))

    def setup():
        def mark(batch: pa.RecordBatch) -> list:
            columns: list[list] = [[], [], [], []]
            for chunk in word_chunks(batch.column(text_col), NON_ALNUM_BYTES, SHARD_BYTES):
                for column, values in zip(columns, _marks(chunk, (b.value for b in blocks))):
                    column += values
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.string()), span))]
        return mark

    return with_batch_columns(docs, FIELDS, setup)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, the words that benchmark windows cover and a digest of the items found."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = mark_benchmark_passages(docs, read_table(spark, root, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))
