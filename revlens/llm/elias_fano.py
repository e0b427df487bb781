"""Elias-Fano coding of non-decreasing integers, with a select structure.

Each of n values below u costs about 2 + log2(u / n) bits.  The low bits are
packed side by side; the high parts are a bit vector in which value i sets bit
``high(i) + i``.  Value i is read back by selecting the i-th set bit, for
which the position of every 256th set bit is stored.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<QBQ")  # values, low bits of each, bytes of the high bit vector
_STEP = 256


def encode(values: np.ndarray) -> bytes:
    """Code non-decreasing, non-negative 64-bit integers."""
    values = np.asarray(values, dtype=np.uint64)
    n = len(values)
    if not n:
        return _HEAD.pack(0, 0, 0)
    low = max(0, (int(values[-1]) // n).bit_length() - 1)
    bits = (values[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
    high[ones] = 1
    packed = np.packbits(high, bitorder="little")
    return (_HEAD.pack(n, low, len(packed)) + ones[::_STEP].astype("<u4").tobytes()
            + packed.tobytes() + np.packbits(bits.astype(np.uint8), bitorder="little").tobytes())


class EliasFano:
    """Read access to a coded sequence."""

    def __init__(self, data: bytes):
        self.n, self.low, size = _HEAD.unpack_from(data)
        marks = -(-self.n // _STEP)
        at = _HEAD.size
        self.marks = np.frombuffer(data, "<u4", marks, at)
        self.high = np.frombuffer(data, np.uint8, size, at + 4 * marks)
        self.lows = np.frombuffer(data, np.uint8, offset=at + 4 * marks + size)

    def __len__(self) -> int:
        return self.n

    def __getitem__(self, i: int) -> int:
        """Value i, from the nearest stored position of a set bit onwards."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        byte, skip = divmod(int(self.marks[i // _STEP]), 8)
        left = i % _STEP + 1
        # The bits before the stored one don't count.
        window = int(self.high[byte]) >> skip << skip
        while (have := window.bit_count()) < left:
            left -= have
            byte += 1
            window = int(self.high[byte])
        for _ in range(left - 1):
            window &= window - 1
        one = byte * 8 + (window & -window).bit_length() - 1
        first = i * self.low
        end = first + self.low
        chunk = int.from_bytes(self.lows[first // 8:-(-end // 8)].tobytes(), "little")
        return ((one - i) << self.low) | (chunk >> first % 8 & ((1 << self.low) - 1))

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[:self.n]
        out = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low)
        if self.low:
            bits = np.unpackbits(self.lows, count=self.n * self.low, bitorder="little")
            weights = np.uint64(1) << np.arange(self.low, dtype=np.uint64)
            out |= bits.reshape(self.n, self.low).astype(np.uint64) @ weights
        return out
