"""Vectorised 64-bit hashes of consecutive spans of an array."""

from __future__ import annotations

from functools import cache

import numpy as np

PRIME = 0x9E3779B97F4A7C15
INVERSE = pow(PRIME, -1, 1 << 64)


@cache
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def powers(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    return _powers(base, 1 << max(0, size - 1).bit_length())[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Hash of each span; spans start at ``begin`` and end where the next starts.

    Equal spans hash alike wherever they stand.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(PRIME, len(values)))])
    return mix(np.diff(sums[np.append(begin, len(values))]) * powers(INVERSE, len(values))[begin])
