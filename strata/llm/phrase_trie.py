"""A double-array trie of word pairs, followed for many places at once.

The first word's number leads to a row; the second one's number is read in
digits.  A step adds a digit to a row's base and checks whose slot that is.
"""

from __future__ import annotations

import numpy as np

DIGIT = 7
WIDTH = 1 << DIGIT
#: Bases tried in one go for a row with several digits.
TRIES = 256


class PairTrie:
    """Sorted pair keys (first word's number times 2**32, plus the second's)."""

    def __init__(self, keys: np.ndarray, n_words: int):
        self.keys, self.n_words = keys, n_words
        self.levels = max(1, -(-max(1, n_words - 1).bit_length() // DIGIT))
        self.owner = np.full(WIDTH, -1, np.int64)
        self.base = np.zeros(WIDTH, np.int64)
        self.first = np.full(n_words, -1, np.int64)
        # A row's owner is its first word's number, or a slot after all of these.
        prefixes = owners = np.unique(keys >> 32)
        for level in range(self.levels):
            shift = DIGIT * (self.levels - 1 - level)
            whole = (keys >> 32 << DIGIT * (level + 1)) | ((keys & 0xFFFFFFFF) >> shift)
            below = np.unique(whole)
            parent = np.searchsorted(prefixes, below >> DIGIT)
            bases = self._place(parent, below & (WIDTH - 1), len(prefixes))
            if level == 0:
                self.first[prefixes] = bases
            else:
                self.base[owners - n_words] = bases
            slots = bases[parent] + (below & (WIDTH - 1))
            self.owner[slots] = owners[parent]
            prefixes, owners = below, slots + n_words
        self.base[owners - n_words] = np.arange(len(keys))

    def _place(self, parent: np.ndarray, digit: np.ndarray, n_rows: int) -> np.ndarray:
        """Bases for the rows, so that no two rows use one slot."""
        starts = np.searchsorted(parent, np.arange(n_rows + 1))
        sizes, bases = np.diff(starts), np.zeros(n_rows, np.int64)
        taken, at = self.owner >= 0, 0
        for row in np.argsort(-sizes, kind="stable")[: int((sizes > 1).sum())]:
            own = digit[starts[row] : starts[row + 1]]
            while True:
                if at + TRIES + WIDTH > len(taken):
                    taken = np.r_[taken, np.zeros(len(taken) + TRIES, bool)]
                fits = ~taken[np.arange(at, at + TRIES)[:, None] + own].any(1)
                if fits.any():
                    break
                at += TRIES
            bases[row] = at + int(fits.argmax())
            taken[bases[row] + own] = True
        single = np.flatnonzero(sizes == 1)
        free = np.flatnonzero(~taken[WIDTH:]) + WIDTH
        more = max(0, len(single) - len(free))
        free = np.r_[free, np.arange(len(taken), len(taken) + more)][: len(single)]
        bases[single] = free - digit[starts[single]]
        size = int(max(len(taken), len(taken) + more)) + WIDTH
        self.owner = np.r_[self.owner, np.full(size - len(self.owner), -1, np.int64)]
        self.base = np.r_[self.base, np.zeros(size - len(self.base), np.int64)]
        return bases

    def find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The place in ``keys`` of each pair of numbers, or -1."""
        out = np.full(len(first), -1, np.int64)
        alive = np.flatnonzero((first >= 0) & (second >= 0))
        owner = first[alive]
        base = self.first[owner]
        for level in range(self.levels):
            digit = (second[alive] >> DIGIT * (self.levels - 1 - level)) & (WIDTH - 1)
            slot = base + digit
            some = self.owner[slot] == owner
            alive, slot = alive[some], slot[some]
            owner, base = slot + self.n_words, self.base[slot]
        out[alive] = base
        return out
