"""Words between white space, as hashes, for whole blocks of text."""

from __future__ import annotations

import numpy as np

from strata.llm.hashing import RunHashes, byte_codes

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_hashes(body: np.ndarray, starts: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word, and where documents begin among the
    words (one more entry: the end).  ``lower`` lower-cases A to Z."""
    text = ~SPACE[body]
    edge = np.zeros(len(body) + 1, bool)
    edge[starts] = True
    begin = np.flatnonzero(text & (edge[:-1] | np.r_[True, ~text[:-1]]))
    end = np.flatnonzero(text & (edge[1:] | np.r_[~text[1:], True])) + 1
    codes = byte_codes(9)
    if lower:
        codes[65:91] = codes[97:123]
    return RunHashes(codes[body]).of(begin, end), begin, end, np.searchsorted(begin, starts)
