"""Splits texts for byte-level BPE and encodes each distinct piece once.

The split pattern of these tokenizers looks at letters, digits, white space and
everything else, plus a few English contractions. Here it is applied to whole
batches of code points with numpy; pieces are recognised by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from fraudlens.llm.words import byte_chunks, ranges, span_hashes

# Split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, DIGIT, SPACE = range(4)
MAX_KNOWN_PIECES = 500_000


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.findall(pattern, every):
            kinds[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return kinds


def piece_starts(chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of the split pattern begin, in code points of texts that follow each other."""
    n = len(chars)
    kinds = character_kinds()[chars]
    first = np.zeros(n + 1, bool)
    first[text_starts] = True
    change = np.ones(n + 1, bool)
    change[1:n] = kinds[1:] != kinds[:-1]
    change |= first
    space, blank = kinds == SPACE, chars == 0x20
    after_blank = np.zeros(n, bool)
    after_blank[1:] = blank[:-1]
    after_blank &= ~first[:n]
    # A plain space before a run of another kind belongs to that run's piece.
    starts = change[:n] & (space | ~after_blank)
    # The last of several white-space characters before another kind is split off.
    starts |= space & change[1:] & ~first[1:] & (np.arange(n) < n - 1)
    quotes = np.flatnonzero((chars == 0x27) & change[:n] & change[1:] & ~after_blank & ~first[1:])
    if len(quotes):
        padded = np.append(chars, [0, 0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= ~first[np.minimum(quotes + 2, n)]
        found = short | long
        rest = quotes[found] + np.where(short[found], 2, 3)
        starts[quotes[found] + 1] = False
        rest = rest[rest < n]
        # What follows the contraction starts anew, be it more letters or another run.
        starts[rest] = True
    return np.flatnonzero(starts)


class PieceEncoder:
    """Token ids of whole texts, by an encoder that is asked once for each distinct piece."""

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]]):
        self.encode_pieces = encode_pieces
        self.known: dict[int, bytes] = {}

    def encode(self, column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, text offsets) of runs of whole texts, in order; null counts as empty."""
        for _, data, offsets in byte_chunks(column, max_bytes):
            text = data.tobytes().decode()
            chars = np.frombuffer(text.encode("utf-32-le"), "<u4")
            heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
            starts = piece_starts(chars, heads)
            ends = np.append(starts[1:], len(chars))[:len(starts)]
            hashes, where, which = np.unique(span_hashes(chars.astype(np.uint64), starts, ends),
                                             return_index=True, return_inverse=True)
            if len(self.known) > MAX_KNOWN_PIECES:
                self.known.clear()
            keys = hashes.tolist()
            fresh = [i for i, key in enumerate(keys) if key not in self.known]
            pieces = [text[a:b] for a, b in zip(starts[where[fresh]].tolist(), ends[where[fresh]].tolist())] if fresh else []
            self.known.update(zip((keys[i] for i in fresh), self.encode_pieces(pieces)))
            encoded = [self.known[key] for key in keys]
            sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
            ids = np.frombuffer(b"".join(encoded), "<u4")
            lengths = sizes[which]
            totals = np.concatenate([[0], np.cumsum(lengths)])
            yield ids[ranges((np.cumsum(sizes) - sizes)[which], lengths)], totals[np.searchsorted(starts, heads)]
