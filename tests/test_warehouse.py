"""Whole tables are replaced in one step, and can be read by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.sources.warehouse import Warehouse


@pytest.mark.parametrize("database", [None, "strata_test"])
def test_a_failed_overwrite_leaves_the_last_version(spark, scratch, database):
    wh = Warehouse(spark, scratch, database=database)
    wh.overwrite(spark.range(5).withColumnRenamed("id", "first"), "gold", "t")
    # Made to fail after some of its rows.
    broken = spark.range(0, 1000, 1, 4).select(F.when(F.col("id") < 990, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        wh.overwrite(broken, "gold", "t")
    assert (wh.read("gold", "t").columns, wh.read("gold", "t").count()) == (["first"], 5)
    # A reader keeps its version while the next is written from it.
    before = wh.read("gold", "t")
    wh.overwrite(before.select((F.col("first") + 1).alias("second")).limit(2), "gold", "t")
    assert (wh.read("gold", "t").columns, wh.read("gold", "t").count(), before.count()) == (["second"], 2, 5)
    assert [wh.read("gold", "t", v).count() for v in wh.versions("gold", "t")] == [5, 2]
    assert wh.tables("gold") == ["t"] and wh.has("gold", "t") and not wh.has("gold", "u")
