"""Helpers shared by the corpus operators: input columns, work tables and
bounded blocks of text for functions that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_location

#: Text handled at once inside a task; one longer document is handled alone.
BLOCK_BYTES = 2 << 20
#: A side of a join is sent to every executor up to this size.
SMALL_BYTES = 50_000_000


def work_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: cuts the lineage,
    and a lost executor costs no earlier stage."""
    path = fresh_location(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(table: DataFrame, row_bytes: int | Column) -> DataFrame:
    """Mark a written table for broadcasting if its rows, counted now, are
    few; otherwise the join deals out both sides.  Rows of different sizes
    give theirs as a column."""
    size = table.count() * row_bytes if isinstance(row_bytes, int) else table.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(table) if size <= SMALL_BYTES else table


def texts(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two input columns as ``doc_id`` and ``text`` (null text: empty)
    and ``row_key``, which tells rows apart unless they are equal in both.
    All other columns are left behind, so their names can't clash."""
    one, text = F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    return df.select(one.alias("doc_id"), text.alias("text"), row_key(one, text).alias("row_key"))


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def row_key(doc_id: Column, text: Column) -> Column:
    """16 bytes from both values."""
    return F.unhex(F.concat(*(F.lpad(F.hex(h), 16, "0") for h in (F.xxhash64(doc_id), F.xxhash64(text)))))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all values of a string column in a row, and where each one
    starts (one more entry: the end)."""
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data else np.zeros(0, np.uint8)
    return body, starts - starts[0]


def blocks(batches: Iterator[pa.RecordBatch], text_col: str = "text", most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a block holds at most ``most`` bytes of text, or
    one row."""
    for batch in batches:
        _, starts = utf8(batch.column(text_col))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(starts, starts[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def without_rows(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in ``dropped``."""
    gone = work_table(dropped.select(F.col("row_key").alias("_row_key")), "dropped-rows")
    keyed = docs.withColumn("_row_key", row_key(F.col(f"`{id_col}`"), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))))
    return keyed.join(if_small(gone, 64), "_row_key", "left_anti").drop("_row_key")
