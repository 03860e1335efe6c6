"""Remove passages that an earlier document has, by relative Lempel-Ziv.

Candidate text is dealt to shards.  In each, the text of earlier documents is
the indexed reference, and every document is parsed into factors: the longest
pieces that continue in one place of the reference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.common import blocks, texts, utf8
from strata.llm.hashing import RunHashes
from strata.llm.repeats import chosen_bytes, covered, with_repeats
from strata.llm.words import word_hashes

LENGTH = 13
SEED = 5


def factors(words: np.ndarray, bounds: np.ndarray, ranks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Greedy factors of at least ``length`` words: start, end and the place
    in the reference.  ``bounds`` are the texts' starts among the words and
    ``ranks`` the order of their documents; only smaller ranks are reference.

    The index holds the earliest place of every run of ``length`` words.  A
    factor grows while the reference goes on in the same place; at its end
    the next run is looked up anew, so none across a boundary is missed.
    """
    keys = RunHashes(words).all(length)
    owner = np.repeat(np.arange(len(ranks)), np.diff(bounds))[: len(keys)]
    places = np.flatnonzero(np.arange(len(keys)) + length <= bounds[1:][owner])
    order = places[np.lexsort((places, ranks[owner[places]], keys[places]))]
    new = np.r_[True, keys[order][1:] != keys[order][:-1]] if len(order) else np.zeros(0, bool)
    source = np.full(len(keys) + 1, -1)
    source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.zeros(len(keys) + 1, bool)
    known[places] = ranks[owner[source[places]]] < ranks[owner[places]]
    begins = known.copy()
    begins[1:] &= ~(known[:-1] & (source[1:] == source[:-1] + 1)) | np.isin(np.arange(1, len(known)), bounds)
    start = np.flatnonzero(begins)
    stops = np.flatnonzero(~known | begins)
    end = stops[np.searchsorted(stops, start, "right")] if len(start) else start
    return start, end + length - 1, source[start]


def passages(bodies: list[np.ndarray], ranks: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """Which windows of each body lie in a factor."""
    starts = np.r_[0, np.cumsum([len(b) for b in bodies])]
    words, _, _, bounds = word_hashes(np.concatenate(bodies), starts)
    found = np.zeros(len(words) + 1, bool)
    for a, b, _ in zip(*factors(words, bounds, ranks, length), strict=True):
        found[a : b - length + 1] = True
    return [found[a : max(a, b - length + 1)] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove each word covered by a run of ``length`` words that also starts
    in a document with a smaller id.

    One row per input row: ``doc_id, n_words, n_removed, text`` (kept words,
    joined by one space).  Judged on the input.  Null texts have no words.
    Null ids come first; rows with equal ids don't remove from each other.
    """
    source = texts(docs, id_col, text_col)
    joined = with_repeats(source, word_hashes, length, SEED, lambda bodies, ranks: passages(bodies, ranks, length))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            body, starts = utf8(block.column("text"))
            _, begin, end, bounds = word_hashes(body, starts)
            gone = covered(block.column("spans"), bounds)
            n_removed = np.diff(np.r_[0, np.cumsum(gone)][bounds])
            begin, end, doc = begin[~gone], end[~gone], np.repeat(np.arange(len(starts) - 1), np.diff(bounds))[~gone]
            edges = np.zeros(len(body) + 1, np.int8)
            edges[begin] += 1
            edges[end] -= 1
            keep = np.cumsum(edges, dtype=np.int8)[:-1] > 0
            # The white space after a kept word becomes the space before the next one.
            between = end[:-1][doc[1:] == doc[:-1]]
            keep[between] = True
            text = body.copy()
            text[between] = 32
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(np.diff(bounds)), pa.array(n_removed), chosen_bytes(pa.string(), text, keep, starts)], ["doc_id", "n_words", "n_removed", "text"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(kept, f"doc_id {kind}, n_words long, n_removed long, text string")
