"""Hashes of any slice of a byte string in constant time, for numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

U64 = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can be used."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@cache
def _tables(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A value for each byte, and the powers of an odd base and of its inverse."""
    base = int(mixed(np.array([seed], U64))[0]) | 5
    bytes_ = mixed(np.arange(256, dtype=U64) + U64(seed * 1000 + 1))
    powers, inverse = np.full(size, base, U64), np.full(size, pow(base, -1, 2**64), U64)
    powers[0] = inverse[0] = 1
    return bytes_, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


class SliceHashes:
    """Polynomial hashes modulo 2**64 of slices [start, end) of `data`."""

    def __init__(self, data: np.ndarray, seed: int):
        size = 1 << max(12, int(len(data)).bit_length())
        values, powers, self._inverse = _tables(seed, size)
        self._sums = np.zeros(len(data) + 1, U64)
        np.cumsum(values[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start])

    def grams(self, length: int) -> np.ndarray:
        """Of every slice of `length` bytes."""
        count = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:count]) * self._inverse[:count])
