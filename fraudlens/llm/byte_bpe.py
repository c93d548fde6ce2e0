"""Byte-level BPE: texts to token ids and back, by replaying merges over a corpus part's distinct words.

Each task collects the distinct words that it has not met before and keeps an
index from token pair to the places where it occurs. Merges are taken in rank
order; one merge touches only its places and their neighbours. A word is thus
merged once per task, not once per occurrence, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm.batches import with_batch_columns
from fraudlens.llm.pieces import PieceEncoder
from fraudlens.llm.words import ranges
from fraudlens.sources.tables import read_table


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 token and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


class MergeReplay:
    """Encodes distinct words by applying every merge, in rank order, to all places that an index lists for it."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        # Every pair of tokens that joins to a token, as one sorted number each.
        pairs = sorted((ranks[t[:i]] * self.size + ranks[t[i:]], rank) for t, rank in ranks.items()
                       for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pair_keys, self.pair_ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair joins to; ``size`` where there is none."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.size)

    def _alone(self, ids: np.ndarray) -> np.ndarray:
        """Merge one word by itself: the lowest rank first, the leftmost of equals."""
        while len(ids) > 1:
            ranks = self._ranks_of(ids[:-1], ids[1:])
            i = int(ranks.argmin())
            if ranks[i] == self.size:
                break
            ids = np.concatenate([ids[:i], ranks[i:i + 1], ids[i + 2:]])
        return ids

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian unsigned 32-bit integers."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        n, none = int(lengths.sum()), self.size
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends[lengths > 0] - 1] = n
        before[(ends - lengths)[lengths > 0]] = n
        # One place more stands for the end of a word; no pair there has a rank.
        ids, after, before = np.append(ids, -1), np.append(after, n), np.append(before, n)
        rank_at = np.full(n + 1, none)
        inner = np.flatnonzero(after[:n] < n)
        rank_at[inner] = self._ranks_of(ids[inner], ids[inner + 1])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(places: np.ndarray) -> None:
            ranks = rank_at[places]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, a, b in zip(ranks[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(ranks)]):
                if rank < none:
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(queue, rank)
                    index[rank].append(places[a:b])

        enter(inner)
        alone: dict[int, np.ndarray] = {}
        while queue:
            rank = heapq.heappop(queue)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
            at = at[rank_at[at] == rank]
            if len(at) > 1 and (chained := after[at[:-1]] == at[1:]).any():
                # In a chain of overlapping places every other one merges, from the left.
                first = np.flatnonzero(np.concatenate([[True], ~chained]))
                at = at[(np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], after[at], rank_at[gone] = rank, after[gone], none
            ids[gone] = -1
            before[after[at]] = at
            before[n] = n
            touched = np.concatenate([at, before[at]])
            touched = touched[touched < n]
            ranks = np.where(after[touched] < n, self._ranks_of(ids[touched], ids[after[touched]]), none)
            rank_at[touched] = ranks
            if (early := ranks < rank).any():
                # A new pair that should have merged before the rest of this rank: settle such words one by one.
                for w in np.unique(np.searchsorted(ends, touched[early], "right")).tolist():
                    part = slice(int(ends[w] - lengths[w]), int(ends[w]))
                    alone[w] = self._alone(self.single[np.frombuffer(words[w], np.uint8)])
                    rank_at[part] = none
            enter(touched[rank_at[touched] < none])
        left = ids[:n] >= 0
        tokens = ids[:n][left].astype("<u4").tobytes()
        stops = (4 * np.concatenate([[0], np.cumsum(left)])[ends]).tolist()
        out = [tokens[a:b] for a, b in zip([0, *stops], stops)]
        for w, merged in alone.items():
            out[w] = merged.astype("<u4").tobytes()
        return out


class TokenBytes:
    """Turns ids back into bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        in_order = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.lengths = np.fromiter(map(len, in_order), np.int64, len(in_order))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(in_order), np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that little-endian unsigned 32-bit ids stand for."""
        tokens = np.frombuffer(ids, "<u4")
        return self.data[ranges(self.starts[tokens], self.lengths[tokens])].tobytes()


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as little-endian unsigned 32-bit integers in a binary column.

    A null text counts as empty and has no ids. Strings that look like special
    tokens are ordinary text. Each task reads the rank file, so its path must
    be reachable from every executor.
    """
    def setup():
        replay = MergeReplay(read_ranks(ranks_path))
        encoder = PieceEncoder(lambda pieces: replay.encode_words([piece.encode() for piece in pieces]))
        return lambda batch: [pa.array([ids[a:b].tobytes() for ids, offsets in encoder.encode(batch.column(text_col))
                                        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.binary())]

    return with_batch_columns(docs, f"{ids_col} binary", setup)


def decode_ids(tokens: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that a column of token ids stands for; null ids give no bytes."""
    def setup():
        tokens_of = TokenBytes(read_ranks(ranks_path))
        return lambda batch: [pa.array([tokens_of.decode(ids or b"")
                                        for ids in batch.column(ids_col).to_pylist()], pa.binary())]

    return with_batch_columns(tokens, f"{bytes_col} binary", setup)


def multilingual_ranks(tokenizer_dir: str | None = None) -> str:
    """Path of the rank file for many languages in the folder of tokenizer files."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document its number of tokens and the digests of its ids and of the decoded bytes."""
    ranks_path = multilingual_ranks(tokenizer_dir)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = encode_texts(docs, ranks_path).drop("text")
    return decode_ids(tokens, ranks_path).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
