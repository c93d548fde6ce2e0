"""Words and word hashes of whole Arrow string columns, computed with numpy on the UTF-8 bytes.

All word definitions used here split at ASCII characters only, so they can be
applied to bytes: every byte of a multi-byte character is part of a word.
Hashes are 64-bit polynomials, so the hash of any span comes from two prefix
sums; two different spans share one with a chance of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MAX_CHUNK = 4 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

SPACE_BYTES = np.zeros(256, bool)
SPACE_BYTES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NON_ALNUM_BYTES = np.ones(256, bool)
NON_ALNUM_BYTES[0x30:0x3A] = NON_ALNUM_BYTES[0x41:0x5B] = NON_ALNUM_BYTES[0x61:0x7B] = False
NON_ALNUM_BYTES[0x80:] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


class _Powers:
    """Powers of the odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            both = []
            for base in (_BASE, pow(_BASE, -1, 2**64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                both.append(np.cumprod(steps, dtype=np.uint64))
            self.up, self.down = both
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes of any spans of a sequence; equal sequences have equal hashes."""

    def __init__(self, values: np.ndarray):
        up, self.down = _POWERS.get(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span."""
    return SpanHasher(values)(starts, ends)


@dataclass
class WordChunk:
    """Words of consecutive rows. Word i covers bytes [starts[i], ends[i]); row r has words [first[r], first[r + 1])."""

    row: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        table = _BYTE_VALUES[LOWER] if lower else _BYTE_VALUES
        return span_hashes(table[self.data], self.starts, self.ends)

    def rows_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_chunks(column: pa.Array, max_bytes: int = _MAX_CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of whole rows with about ``max_bytes`` each; null counts as empty."""
    if pa.types.is_string(column.type) or pa.types.is_binary(column.type):
        kind = np.int32
    else:
        column, kind = column.cast(pa.large_string()), np.int64
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    buffers = column.buffers()
    offsets = np.frombuffer(buffers[1], kind)[column.offset:column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_chunks(column: pa.Array, separators: np.ndarray = SPACE_BYTES,
                max_bytes: int = _MAX_CHUNK) -> Iterator[WordChunk]:
    """Words of a string column: the longest runs of bytes that are no separators, within one row."""
    for row, data, offsets in byte_chunks(column, max_bytes):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~separators[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        yield WordChunk(row, data, offsets, starts, ends, np.searchsorted(starts, offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenated ``arange(start, start + length)`` of every pair."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def kept_texts(chunk: WordChunk, kept: np.ndarray) -> list[str]:
    """The kept words of every row, joined by one space."""
    sizes = (chunk.ends - chunk.starts + 1)[kept]
    data = np.append(chunk.data, np.uint8(0x20))[np.minimum(ranges(chunk.starts[kept], sizes), len(chunk.data))]
    ends = np.cumsum(sizes)
    data[ends - 1] = 0x20
    text = data.tobytes()
    cuts = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(kept)])[chunk.first]].tolist()
    return [text[a:max(a, b - 1)].decode() for a, b in zip(cuts[:-1], cuts[1:])]
