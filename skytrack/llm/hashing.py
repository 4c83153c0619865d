"""64-bit hashes of many slices of one array at once."""

from __future__ import annotations

import numpy as np

# The two largest primes below 2**32, with a base for each. Hashes modulo a power
# of two would not do: some patterns clash there under every base.
MODULI = ((4294967291, 2654435761), (4294967279, 3266489917))
BLOCK = 1 << 16


class PowerTable:
    """Powers of a base modulo a prime, and of its inverse, grown as needed."""

    def __init__(self, prime: int, base: int):
        self.prime, self.base = prime, base
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(BLOCK, 1 << (n - 1).bit_length())
            self.up = self._powers(self.base, size)
            self.down = self._powers(pow(self.base, -1, self.prime), size)
        return self.up, self.down

    def _powers(self, base: int, size: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        while len(out) < size:
            out = np.concatenate([out, remainder(out * np.uint64(pow(base, len(out), self.prime)), self.prime)])
        return out


POWERS = [PowerTable(*modulus) for modulus in MODULI]


def remainder(values: np.ndarray, prime: int) -> np.ndarray:
    """``values % prime``; numpy divides by one number much faster than it takes remainders."""
    return values - values // np.uint64(prime) * np.uint64(prime)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each slice; equal slices hash alike wherever they lie.

    ``values`` are non-negative integers below 2**31, at most 2**32 of them. A
    slice is read as the digits of a number, which is taken modulo two primes.
    """
    out = np.zeros(len(starts), np.uint64)
    digits = values.astype(np.uint64) + np.uint64(1)
    largest_sum = (int(values.max(initial=0)) + 1) * len(values) << 32
    for table in POWERS:
        up, down = table.upto(len(values) + 1)
        parts = digits * up[:len(values)]
        if largest_sum >> 64:
            parts = remainder(parts, table.prime)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(parts, out=total[1:])
        number = remainder(remainder(total[ends] - total[starts], table.prime) * down[starts], table.prime)
        out = out << np.uint64(32) | number
    return mix(out)
