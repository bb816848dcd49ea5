"""Elias-Fano coding of non-decreasing integers.

``n`` integers up to ``u`` take about ``2 + log2(u / n)`` bits each: the low
bits are packed side by side, the high parts are a bit vector in which the
``i``-th set bit stands at the high part plus ``i``. A directory of bit counts
finds that bit without reading the whole vector.
"""

from __future__ import annotations

import numpy as np

HEADER = np.dtype([("count", "<u8"), ("low_bits", "<u4"), ("low_bytes", "<u4")])
BLOCK = 64  # bytes of the bit vector for each entry of the directory


def encode(values: np.ndarray) -> bytes:
    """Pack non-negative, non-decreasing integers."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
    lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    low = np.packbits(lows.astype(np.uint8).ravel(), bitorder="little")
    bits = np.zeros(n + (top >> low_bits) + 1, np.uint8)
    bits[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)] = 1
    high = np.packbits(bits, bitorder="little")
    high = np.pad(high, (0, -len(high) % BLOCK))
    ones = np.bitwise_count(high).reshape(-1, BLOCK).sum(axis=1)
    before = (np.cumsum(ones) - ones).astype("<u4")
    header = np.array([(n, low_bits, len(low))], HEADER)
    blocks = np.array([len(before)], "<u4")
    return b"".join(x.tobytes() for x in (header, blocks, before, low, high))


class EliasFano:
    """Reads packed integers one at a time or all at once."""

    def __init__(self, packed: bytes):
        head = np.frombuffer(packed, HEADER, 1)[0]
        self.count, self.low_bits = int(head["count"]), int(head["low_bits"])
        at = HEADER.itemsize
        blocks = int(np.frombuffer(packed, "<u4", 1, at)[0])
        self.before = np.frombuffer(packed, "<u4", blocks, at + 4)
        at += 4 + 4 * blocks
        self.low = np.frombuffer(packed, np.uint8, int(head["low_bytes"]), at)
        self.high = np.frombuffer(packed, np.uint8, blocks * BLOCK, at + len(self.low))

    def __len__(self) -> int:
        return self.count

    def select(self, i: int) -> int:
        """The ``i``-th integer, from 0."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        block = int(np.searchsorted(self.before, i, "right")) - 1
        bits = np.unpackbits(self.high[block * BLOCK : (block + 1) * BLOCK], bitorder="little")
        place = block * BLOCK * 8 + int(np.flatnonzero(bits)[i - int(self.before[block])])
        first = i * self.low_bits
        part = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8].tobytes(), "little")
        return (place - i) << self.low_bits | part >> first % 8 & (1 << self.low_bits) - 1

    def all(self) -> np.ndarray:
        """All integers."""
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        lows = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits]
        low = lows.reshape(self.count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return ((places - np.arange(self.count)) << self.low_bits) + low
