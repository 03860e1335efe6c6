"""Places where long strings may repeat, found without looking at all pairs.

Every window of ``length`` symbols picks one seed of ``seed`` symbols inside
it, by the smallest hash.  Equal windows pick equal seeds at the same place,
so only windows whose seed occurs more than once can repeat.  Neighbouring
windows mostly share their seed and are kept together as one stretch.
"""

from __future__ import annotations

import numpy as np

from strata.llm.hashing import BASES, RunHashes


def stretches(symbols: np.ndarray, starts: np.ndarray, length: int, seed: int) -> dict[str, np.ndarray]:
    """Stretches of windows with the same seed, for a block of documents that
    begin at ``starts`` (one more entry: the end).

    ``doc`` is the document's number, ``first`` and ``last`` the starts of the
    first and last window in the block, ``at`` that of the seed, ``seed`` and ``span`` hashes of the
    seed and of all symbols from the first window's start to the last one's
    end, with the seed's place.
    """
    hashes = RunHashes(symbols)
    seeds = hashes.all(seed)
    width, n = length - seed + 1, len(symbols) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return {"doc": none, "first": none, "last": none, "at": none, "seed": none, "span": none}
    bits = np.uint64(max(24, len(symbols).bit_length()))
    least = (seeds >> bits << bits) | np.arange(len(seeds), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[:n], least[width - size : width - size + n])
    chosen = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ends = np.repeat(starts[1:], np.diff(starts))[:n]
    valid = np.arange(n) + length <= ends
    change = np.ones(n, bool)
    change[1:] = (chosen[1:] != chosen[:-1]) | (valid[1:] != valid[:-1]) | (ends[1:] != ends[:-1])
    first = np.flatnonzero(change)
    last = np.r_[first[1:], n] - 1
    used = valid[first]
    first, last = first[used], last[used]
    return described(symbols, np.searchsorted(starts, first, "right") - 1, first, last, chosen[first], length, seed)


def described(symbols: np.ndarray, doc: np.ndarray, first: np.ndarray, last: np.ndarray, at: np.ndarray, length: int, seed: int) -> dict[str, np.ndarray]:
    seeds = RunHashes(symbols).of(at, at + seed)
    span = RunHashes(symbols, BASES[1]).of(first, last + length) + (at - first).astype(np.uint64) * np.uint64(BASES[0])
    return {"doc": doc, "first": first, "last": last, "at": at, "seed": seeds.view(np.int64), "span": span.view(np.int64)}


def longer(length: int, seed: int) -> int:
    """The next size of a seed: half of a window's other symbols are added."""
    return seed + (length - seed + 1) // 2


def with_longer_seeds(symbols: np.ndarray, x: dict[str, np.ndarray], length: int, seed: int) -> dict[str, np.ndarray]:
    """The same windows with seeds of the next size.  Windows that reach far
    enough to the left get the symbols before their seed, the others those
    after it, so equal windows still have equal seeds at the same place."""
    left = x["at"] - (longer(length, seed) - seed)
    doc, at = np.r_[x["doc"], x["doc"]], np.r_[left, x["at"]]
    first, last = np.r_[x["first"], np.maximum(x["first"], left + 1)], np.r_[np.minimum(x["last"], left), x["last"]]
    some = first <= last
    return described(symbols, doc[some], first[some], last[some], at[some], length, longer(length, seed))
