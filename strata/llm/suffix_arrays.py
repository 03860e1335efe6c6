"""Suffix arrays by induced sorting, for one shard of text in memory."""

from __future__ import annotations

import numpy as np


def rising(t: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one."""
    change = np.flatnonzero(t[1:] != t[:-1])
    up = t[change] < t[change + 1]
    return np.r_[np.repeat(up, np.diff(change, prepend=-1)), True]


def induced(t: np.ndarray, up: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes from that of the leftmost rising ones.

    Buckets of a first symbol are filled from smaller ones for falling
    suffixes and then from larger ones for rising ones.  A whole bucket is
    dealt out at once; runs of one symbol take a turn for each repetition.
    """
    sizes = np.bincount(t)
    ends = np.cumsum(sizes)
    heads, tails = ends - sizes, ends.copy()
    order = np.full(len(t), -1, np.int64)
    parts = np.split(leftmost, np.cumsum(np.bincount(t[leftmost], minlength=len(sizes)))[:-1])

    def deal(found: np.ndarray, rise: bool) -> None:
        before = found[found > 0] - 1
        before = before[up[before] == rise]
        if not len(before):
            return
        symbols = t[before]
        by = np.argsort(symbols, kind="stable")
        symbols, before = symbols[by], before[by]
        n = np.bincount(symbols, minlength=len(sizes))
        offset = np.arange(len(before)) - (np.cumsum(n) - n)[symbols]
        if rise:
            order[tails[symbols] - 1 - offset] = before
            np.subtract(tails, n, out=tails)
        else:
            order[heads[symbols] + offset] = before
            np.add(heads, n, out=heads)

    for c in np.flatnonzero(sizes):
        at = ends[c] - sizes[c]
        while at < heads[c]:
            done, at = at, heads[c]
            deal(order[done:at], False)
        deal(parts[c], False)
    for c in np.flatnonzero(sizes)[::-1]:
        at = ends[c]
        while at > tails[c]:
            done, at = at, tails[c]
            deal(order[at:done][::-1], True)
        deal(order[ends[c] - sizes[c] : heads[c]][::-1], True)
    order[0] = len(t) - 1
    return order


def suffix_array(t: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``t``, whose last symbol is 0 and unique."""
    up = rising(t)
    is_left = np.zeros(len(t), bool)
    is_left[1:] = up[1:] & ~up[:-1]
    places = np.flatnonzero(is_left)
    if len(places) < 2:
        return induced(t, up, places)
    # Substrings between leftmost rising places, sorted by inducing once.
    rough = induced(t, up, places[np.argsort(t[places], kind="stable")])
    rough = rough[is_left[rough]]
    number = np.zeros(len(t), np.int64)
    number[places] = np.arange(len(places))
    lengths = np.r_[np.diff(places) + 1, 1]
    names = np.zeros(len(places), np.int64)
    names[number[rough]] = np.r_[0, np.cumsum(~_equal_parts(t, rough[:-1], rough[1:], lengths[number[rough[:-1]]], lengths[number[rough[1:]]]))]
    # Names are sorted again in pairs, pairs of pairs and so on until all differ.
    step = 1
    while names.max() + 1 < len(names):
        following = np.zeros(len(names), np.int64)
        following[:-step] = names[step:] + 1
        pairs = names * (len(names) + 1) + following
        by = np.argsort(pairs)
        names[by] = np.r_[0, np.cumsum(pairs[by][1:] != pairs[by][:-1])]
        step *= 2
    return induced(t, up, places[np.argsort(names)])


def _equal_parts(t: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    same = n == m
    left, k = np.flatnonzero(same), 0
    while len(left):
        same[left] = t[a[left] + k] == t[b[left] + k]
        k += 1
        left = left[same[left] & (n[left] > k)]
    return same


def common_prefixes(t: np.ndarray, order: np.ndarray, fresh: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place in the text, the suffix before it in the order, and how
    many symbols (up to ``most``) both have in common.

    Only places whose preceding symbols differ are compared; after another
    place the value is one less.  ``fresh`` marks places to compare anyway.
    """
    before = np.full(len(t), -1, np.int64)
    before[order[1:]] = order[:-1]
    new = fresh | (before <= 0)
    new[0] = True
    new[1:] |= (before[1:] > 0) & (t[:-1] != t[np.maximum(before[1:], 1) - 1])
    places = np.flatnonzero(new & (before >= 0))
    padded = np.r_[t, np.zeros(most + 8, t.dtype)].astype(np.uint16)
    words = np.ndarray(len(padded) - 3, np.uint64, padded.tobytes(), strides=(2,))
    common, left = np.zeros(len(t), np.int64), places
    for k in range(0, most, 4):
        other = words[left + k] ^ words[before[left] + k]
        low = (other & np.uint64(0xFFFF)) == 0
        two = low & ((other & np.uint64(0xFFFFFFFF)) == 0)
        common[left] += low.astype(np.int64) + two + (two & ((other & np.uint64(0xFFFFFFFFFFFF)) == 0)) + (other == 0)
        left = left[other == 0]
        if not len(left):
            break
    last = np.maximum.accumulate(np.where(new, np.arange(len(t)), 0))
    return before, np.maximum(common[last] - (np.arange(len(t)) - last), 0)


def repeated_starts(bodies: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each body, at which places a string of ``length`` bytes starts that
    also starts elsewhere in the same or another body."""
    sizes = np.array([len(b) + 1 for b in bodies])
    text = np.ones(sizes.sum() + 1, np.uint16)
    text[-1] = 0
    starts = np.r_[0, np.cumsum(sizes)]
    inside = np.ones(len(text), bool)
    inside[starts[1:] - 1] = inside[-1] = False
    text[inside] = np.concatenate(bodies).astype(np.uint16) + 2
    fresh = np.zeros(len(text), bool)
    fresh[starts] = True
    before, common = common_prefixes(text, suffix_array(text), fresh, int(sizes.max()))
    ends = np.r_[np.repeat(starts[1:] - 1, sizes), 0]
    whole = np.arange(len(text)) + length <= ends
    same = whole & (common >= length)
    found = same.copy()
    found[before[same]] = True
    return [found[a : b - 1] for a, b in zip(starts[:-1], starts[1:], strict=True)]
