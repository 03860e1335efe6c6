"""Exact duplicates by composable polynomial fingerprints.

Each text is hashed in chunks; the fingerprint of two joined pieces follows
from those of the pieces and a shift by the second one's length, so a huge
document needs one chunk in memory at a time.  Texts with equal fingerprints
are then compared chunk by chunk: within a group, the smallest and largest
content of every chunk must be the same bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import texts, utf8, work_table
from strata.llm.hashing import BASES, byte_codes, powers

CHUNK = 1 << 16
MASK = (1 << 64) - 1


def joined(left: int, right: int, right_length: int, base: int) -> int:
    """Fingerprint of a text from those of its two parts."""
    return (left * pow(base, right_length, 1 << 64) + right) & MASK


def fingerprints(body: np.ndarray, codes: list[np.ndarray], tables: list[np.ndarray]) -> list[int]:
    """One 64-bit fingerprint per base of the bytes ``body``."""
    out = [0] * len(BASES)
    for at in range(0, len(body), CHUNK):
        part = body[at : at + CHUNK]
        for i, base in enumerate(BASES):
            own = int(np.dot(codes[i][part], tables[i][CHUNK + 1 - len(part) :]))
            out[i] = joined(out[i], own, len(part), base) if at else own
    return out


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = [byte_codes(i) for i in range(len(BASES))]
    tables = [powers(base, CHUNK)[::-1].copy() for base in BASES]
    for batch in batches:
        body, starts = utf8(batch.column("text"))
        rows = [body[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        prints = np.array([fingerprints(x, codes, tables) for x in rows], np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("row_key"),
                pa.array(prints[:, 0]),
                pa.array(prints[:, 1]),
                pa.array(np.diff(starts)),
                pa.array([hashlib.sha256(x).hexdigest() for x in rows]),
            ],
            ["doc_id", "row_key", "print_a", "print_b", "n_bytes", "text_sha256"],
        )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group equal texts and keep the row with the largest id of each group.

    One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.
    A null text counts as empty; empty texts equal each other.  Rows with the
    same id and text are counted singly and share their verdict.  A null id
    is kept only where its whole group has null ids.
    """
    source = texts(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    prints = work_table(
        source.mapInArrow(_fingerprinted, f"doc_id {kind}, row_key binary, print_a long, print_b long, n_bytes long, text_sha256 string"),
        "fingerprints",
    )
    key = ["print_a", "print_b", "n_bytes"]
    shared = prints.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    suspects = prints.join(shared, key, "left_semi").select("row_key", *key).distinct()
    chunks = source.join(suspects, "row_key").select(
        *key,
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.floor((F.greatest("n_bytes", F.lit(1)) - 1) / CHUNK).cast("int")),
                lambda i: F.substring(F.col("text").cast("binary"), i * CHUNK + 1, F.lit(CHUNK)),
            )
        ).alias("chunk_no", "chunk"),
    )
    differing = (
        chunks.groupBy(*key, "chunk_no")
        .agg((F.min("chunk") != F.max("chunk")).alias("differs"))
        .where("differs")
        .select(*key, F.lit(True).alias("collided"))
        .distinct()
    )
    # Texts that only share a fingerprint are told apart by their digest.
    exact = prints.join(differing, key, "left").withColumn("apart", F.when(F.col("collided"), F.col("text_sha256")).otherwise(""))
    exact = exact.select("doc_id", "text_sha256", *key, "apart")
    groups = exact.groupBy(*key, "apart").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return exact.join(groups, [*key, "apart"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
