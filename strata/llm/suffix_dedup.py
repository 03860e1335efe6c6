"""Remove long strings of bytes that occur more than once, by suffix arrays.

Shards of candidate text are sorted by induced sorting; neighbours in the
order with a long common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.common import blocks, texts, utf8
from strata.llm.hashing import byte_codes
from strata.llm.repeats import chosen_bytes, covered, with_repeats
from strata.llm.suffix_arrays import repeated_starts

LENGTH = 200


def as_bytes(body: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    at = np.arange(len(body))
    return byte_codes(7)[body], at, at + 1, starts


def without_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also
    starts elsewhere, in the same document or another.

    One row per input row: ``doc_id, n_bytes, spans`` (start and end of each
    removed run) and ``kept``, the remaining bytes.  All copies go, judged on
    the input.  Null and short texts lose nothing.  Repeated rows are copies
    of each other.
    """
    source = texts(docs, id_col, text_col)
    joined = with_repeats(source, as_bytes, length, length // 4, lambda bodies, _: repeated_starts(bodies, length))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            body, starts = utf8(block.column("text"))
            gone = covered(block.column("spans"), starts)
            # A removed run ends with its text, even if the next one begins with another.
            edge = np.zeros(len(body) + 1, bool)
            edge[starts] = True
            first = np.flatnonzero(gone & (edge[:-1] | ~np.r_[False, gone][:-1]))
            last = np.flatnonzero(gone & (edge[1:] | ~np.r_[gone, False][1:])) + 1
            offsets = np.searchsorted(first, starts)
            base = np.repeat(starts[:-1], np.diff(offsets))
            spans = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([first - base, last - base], ["start", "end"]))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(np.diff(starts)), spans, chosen_bytes(pa.binary(), body, ~gone, starts)], ["doc_id", "n_bytes", "spans", "kept"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(kept, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
