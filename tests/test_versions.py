"""Publishing a table load by load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans.versions import by_load, publish_versions
from strata.sources.warehouse import Warehouse

DAYS = [dt.datetime(2025, 1, day) for day in (1, 2, 3)]


def test_readers_keep_the_last_whole_load(spark, scratch):
    table = spark.createDataFrame([(i, DAYS[i % 3]) for i in range(7)], "id long, data_atualizacao timestamp")
    loads = by_load(table)
    # Made to fail: the first load of one table, the last of the other.
    fault = F.when(F.col("id") >= 0, F.raise_error(F.lit("stopped"))).cast("long").alias("id")
    first, last = ({**loads, day: loads[day].select(fault, "data_atualizacao")} for day in (DAYS[0], DAYS[2]))
    got = sorted((tuple(r) for r in publish_versions(spark, {"first": first, "last": last}, Warehouse(spark, scratch)).collect()), key=repr)
    assert got == [
        ("first", DAYS[0], "failed", None, None, None),
        ("first", DAYS[1], "written", 2, DAYS[1], 2),
        ("first", DAYS[2], "written", 2, DAYS[2], 2),
        ("last", DAYS[0], "written", 3, DAYS[0], 3),
        ("last", DAYS[1], "written", 2, DAYS[1], 2),
        ("last", DAYS[2], "failed", None, DAYS[1], 2),
    ]
