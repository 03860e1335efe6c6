"""Join helpers that broadcast only a side whose size has been measured.

A key set is broadcast when a count shows it holds at most
``strata.broadcast.maxKeys`` rows (default two million, a few tens of MB as a
hash relation).  Beyond that the join is left to a shuffle, where adaptive
execution splits skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import shared_checkpoint_dir

DEFAULT_MAX_BROADCAST_KEYS = 2_000_000


def max_broadcast_keys(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("strata.broadcast.maxKeys", None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_KEYS


def sized(keys: DataFrame, limit: int | None = None, at_most: int | None = None) -> DataFrame:
    """``keys`` with a broadcast hint when its size allows it.  ``at_most``
    is a known upper bound on its rows (such as the row count of the table
    the keys come from); when that bound is under the limit nothing is run.
    Otherwise the keys are computed once, into a checkpoint, and counted
    there."""
    limit = max_broadcast_keys(keys) if limit is None else limit
    if at_most is not None and at_most <= limit:
        return F.broadcast(keys)
    shared_checkpoint_dir(keys.sparkSession)
    held = keys.checkpoint()
    return F.broadcast(held) if held.count() <= limit else held


def keyed_join(
    left: DataFrame,
    right: DataFrame,
    on: Column | list[str] | str,
    how: str,
    limit: int | None = None,
) -> DataFrame:
    """``left.join(right, on, how)``, broadcasting ``right`` only when a count
    proves it small."""
    return left.join(sized(right, limit), on, how)
