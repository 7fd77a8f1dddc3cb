"""Run-length Burrows-Wheeler index of many short strings.

In a repetitive collection equal contexts follow one another in suffix order,
so the transform has few runs.  The index keeps one entry per run: where it
starts, where its rows lead one letter to the left, and the text position of
its last row.
"""

from __future__ import annotations

import numpy as np

PACKED = 7  # symbols of 9 bits that fit one sort key


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the keys, and each key's rank among the distinct ones."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
    return order, ranks


class RunIndex:
    """Index of strings given as symbols from 1, each closed by a 0.

    ``match`` is the length from which equal substrings count as one class.
    """

    def __init__(self, symbols: np.ndarray, match: int):
        size = len(symbols)
        self.ends = np.flatnonzero(symbols == 0)
        left = np.repeat(self.ends, np.diff(self.ends, prepend=-1)) - np.arange(size)  # symbols before the 0
        keys, wide = np.zeros(size, np.int64), np.concatenate([symbols, np.zeros(PACKED, symbols.dtype)])
        for i in range(PACKED):
            keys = (keys << 9) | np.where(left >= i, wide[i:i + size], 0)
        _, ranks = _ranks(keys)
        half = length = PACKED
        by_half = ranks
        while length <= left.max(initial=0):
            if length <= match:
                half, by_half = length, ranks
            later = np.where(left >= length, np.append(ranks[length:], np.zeros(min(length, size), np.int64)) + 1, 0)
            _, ranks = _ranks(ranks * (size + 1) + later)
            length *= 2
        # Strings that are equal to their end stand in text order.
        order = np.argsort(ranks * size + np.arange(size))

        # Rows whose suffixes share their first ``match`` symbols form a class.
        tail = np.minimum(order + match - half, size - 1)
        a, b = by_half[order], by_half[tail]
        same = (left[order] >= match) & np.r_[False, (a[1:] == a[:-1]) & (b[1:] == b[:-1])]
        self.class_of = np.cumsum(~same) - 1

        before = symbols[order - 1]
        self.heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]])
        lengths = np.diff(np.append(self.heads, size))
        by_symbol = np.argsort(before[self.heads], kind="stable")
        self.leads_to = np.empty(len(self.heads), np.int64)
        self.leads_to[by_symbol] = np.cumsum(lengths[by_symbol]) - lengths[by_symbol]
        self.run_of = np.repeat(np.arange(len(self.heads), dtype=np.int32), lengths)
        self.sampled = order[np.append(self.heads[1:], size) - 1]
        self.match = match

    def matching_classes(self, width: int) -> np.ndarray:
        """Stream every string backwards; the class of each long match.

        Cell (s, o) holds the class of the ``match`` symbols that start o
        places into string s, when strings are aligned at the right in
        ``width`` columns; -1 where the string is too short.
        """
        lengths = np.diff(self.ends, prepend=-1) - 1
        found = np.full((len(self.ends), width - self.match + 1), -1, np.int64)
        active, rows = np.arange(len(self.ends)), np.arange(len(self.ends))
        moves = self.leads_to - self.heads
        for step in range(1, width + 1):
            going = lengths[active] >= step
            active, rows = active[going], rows[going]
            rows = rows + moves[self.run_of[rows]]
            if step >= self.match:
                found[active, width - step] = self.class_of[rows]
        return found
