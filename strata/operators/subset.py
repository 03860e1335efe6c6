"""Referential subsetting: allow-list filters, key sets and semi joins.

A child row is kept when its foreign key denotes the same integer as a key
of the parent's kept rows.  Keys are compared as the integers they denote,
so ``'00123'``, ``' 123'`` and a bigint 123 all match, while NULL and
non-integer text never match.  Every join is a left semi join: the child
keeps its own columns and its repeated rows, and a key repeated in the
parent does not multiply child rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.casts import int_key
from strata.operators.joins import sized

# Organisations whose records are published to Gold: CNPJ text, matched exactly.
DEFAULT_ALLOW_LIST = ("07708706000152", "02799687000101", "07437177000108", "87349260000156")

KEY = "__key"


def allowlist_filter(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` equals one of ``values``.  On a text column the
    match is exact (leading zeros, punctuation and padding count); literals
    are cast to the column's type, never the column, so the filter reaches
    the Parquet scan.  NULL never matches."""
    values = list(values)
    dtype = df.schema[column].dataType
    if not isinstance(dtype, StringType):
        lits = [F.lit(v).try_cast(dtype) for v in values]
        return df.where(F.col(column).isin(*lits))
    return df.where(F.col(column).isin(*[str(v) for v in values]))


def key_of(df: DataFrame, column: str):
    """The integer a key column of ``df`` denotes."""
    return int_key(F.col(column), df.schema[column].dataType)


def key_set(df: DataFrame, column: str) -> DataFrame:
    """Distinct integers denoted by ``column``, as a one-column ``__key`` table."""
    k = key_of(df, column)
    return df.select(k.alias(KEY)).where(F.col(KEY).isNotNull()).distinct()


def restrict(
    child: DataFrame, column: str, keys: DataFrame, limit: int | None = None, at_most: int | None = None
) -> DataFrame:
    """Child rows whose ``column`` denotes a key in ``keys`` (``__key``).

    The key set is broadcast only when its size is proven small (by
    ``at_most``, a known bound, or else by a count); otherwise the semi join
    shuffles, and adaptive execution splits the partitions of hot child keys
    (a left semi join tolerates skew on its left side)."""
    k = sized(keys, limit, at_most)
    return child.join(k, key_of(child, column) == k[KEY], "left_semi")


def restrict_by(
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    limit: int | None = None,
    parent_rows: int | None = None,
) -> DataFrame:
    """Child rows whose ``child_column`` matches a ``parent_column`` integer of
    ``parent`` (the key may be named differently on each side).
    ``parent_rows``, when known, bounds the number of distinct keys."""
    return restrict(child, child_column, key_set(parent, parent_column), limit, parent_rows)
