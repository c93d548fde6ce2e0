"""Patched frame-of-reference files of unsigned 32-bit integers.

Values are stored in blocks. A block holds its minimum and, for every value,
the difference from it in a bit width that fits most of the block; the values
that need more bits stand whole in an exception list. A footer lists where
blocks start, so any range of values is read without the rest of the file.

Layout: blocks, block starts (u64 each, and the end of the last), number of values (u64), number of
blocks (u64), mark. A block: minimum (u32), width (u8), exceptions (u16), packed differences,
exception places (u16 each), exception values (u32 each).
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
MARK = b"PFOR0001"
_HEAD = 7


def _bits(x: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(x.astype(np.float64) + 1)).astype(np.int64)


def pack_blocks(values: np.ndarray, percentile: float = 97.0) -> list[bytes]:
    """The blocks of a sequence; the last one is filled up with its final value."""
    n = -(-len(values) // BLOCK)
    if not n:
        return []
    table = np.full(n * BLOCK, values[-1], np.uint32)
    table[:len(values)] = values
    table = table.reshape(n, BLOCK)
    low = table.min(axis=1)
    rest = table - low[:, None]
    at = int(BLOCK * percentile / 100) - 1
    widths = _bits(np.partition(rest, at, axis=1)[:, at])
    blocks: list[bytes] = [b""] * n
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        part = rest[rows]
        bits = np.empty((len(rows), BLOCK, width), np.uint8)
        for bit in range(width):
            bits[:, :, bit] = (part >> np.uint32(bit)) & 1
        packed = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
        large = part >= (1 << width)
        for i, row in enumerate(rows.tolist()):
            places = np.flatnonzero(large[i])
            blocks[row] = b"".join((low[row].astype("<u4").tobytes(), bytes([width]),
                                    len(places).to_bytes(2, "little"), packed[i].tobytes(),
                                    places.astype("<u2").tobytes(), table[row, places].astype("<u4").tobytes()))
    return blocks


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The values of blocks that begin at ``starts`` in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    out = np.empty((len(starts), BLOCK), np.uint32)
    heads = raw[starts[:, None] + np.arange(_HEAD)]
    low = np.ascontiguousarray(heads[:, :4]).view("<u4").ravel()
    widths = heads[:, 4].astype(np.int64)
    exceptions = np.ascontiguousarray(heads[:, 5:7]).view("<u2").ravel().astype(np.int64)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        size = BLOCK * width // 8
        bits = np.unpackbits(raw[(starts[rows] + _HEAD)[:, None] + np.arange(size)], axis=1, bitorder="little")
        bits = bits.reshape(len(rows), BLOCK, width)
        part = np.zeros((len(rows), BLOCK), np.uint32)
        for bit in range(width):
            part |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
        out[rows] = part + low[rows, None]
    for row in np.flatnonzero(exceptions).tolist():
        at, n = int(starts[row]) + _HEAD + BLOCK * int(widths[row]) // 8, int(exceptions[row])
        places = np.frombuffer(data, "<u2", n, at)
        out[row, places] = np.frombuffer(data, "<u4", n, at + 2 * n)
    return out.ravel()


class PackedWriter:
    """Appends values to an open binary stream and writes the block index at the end."""

    def __init__(self, stream):
        self.stream, self.rest, self.n, self.starts = stream, np.zeros(0, np.uint32), 0, [0]

    def _write(self, values: np.ndarray) -> None:
        for block in pack_blocks(values):
            self.stream.write(block)
            self.starts.append(self.starts[-1] + len(block))

    def append(self, values: np.ndarray) -> None:
        self.n += len(values)
        values = np.concatenate([self.rest, values])
        whole = len(values) // BLOCK * BLOCK
        self._write(values[:whole])
        self.rest = values[whole:]

    def finish(self) -> None:
        self._write(self.rest)
        footer = np.array([*self.starts, self.n, len(self.starts) - 1], "<u8")
        self.stream.write(footer.tobytes() + MARK)


class PackedReader:
    """Reads ranges of values from a random-access file."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        tail = file.read_at(24, size - 24)
        if tail[16:] != MARK:
            raise ValueError("not a packed integer file")
        self.n, n_blocks = np.frombuffer(tail, "<u8", 2).tolist()
        index = file.read_at(8 * (n_blocks + 1), size - 24 - 8 * (n_blocks + 1))
        self.starts = np.frombuffer(index, "<u8").astype(np.int64)

    def read(self, first: int, end: int) -> np.ndarray:
        """Values ``first`` to ``end``, from one read of the blocks that hold them."""
        if first >= end:
            return np.zeros(0, np.uint32)
        a, b = first // BLOCK, -(-end // BLOCK)
        begin = int(self.starts[a])
        data = self.file.read_at(int(self.starts[b]) - begin, begin)
        return unpack_blocks(data, self.starts[a:b] - begin)[first - a * BLOCK:end - a * BLOCK]
