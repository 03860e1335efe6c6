"""Tables that are replaced load by load, with every whole version kept."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_TIME = "data_atualizacao"
VERSIONS = f"table_name string, {LOAD_TIME} timestamp, status string, rows bigint, served timestamp, served_rows bigint"


def publish_versions(
    spark: SparkSession, loads: Mapping[str, Mapping[dt.datetime, DataFrame]], warehouse: Warehouse, layer: str = "served", parallelism: int = 8
) -> DataFrame:
    """Publish each table's loads in time order, every one replacing the last.

    A load whose write fails is reported as ``failed``, and readers keep the
    version before it.  One row per table and load: ``rows`` a reader of that
    version gets after all writes, and what a reader who names no version
    gets right after this write: the load ``served`` and its ``served_rows``."""

    def read(table: str, version: str | None = None) -> tuple[dt.datetime | None, int | None]:
        if not warehouse.has(layer, table):
            return None, None
        found = warehouse.read(layer, table, version).agg(F.max(LOAD_TIME), F.count("*")).first()
        return found[0], found[1]

    def one(table: str) -> list[tuple]:
        written: dict[dt.datetime, str] = {}
        served = {}
        for time in sorted(loads[table]):
            try:
                written[time] = warehouse.overwrite_observed(loads[table][time], layer, table, [])["__version"]
            except Exception as exc:  # the table's later loads and the other tables go on
                log.warning("%s of %s was not published: %s", time, table, exc)
            served[time] = read(table)
        return [
            (table, time, "written" if time in written else "failed", read(table, written[time])[1] if time in written else None, *served[time])
            for time in sorted(served)
        ]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return spark.createDataFrame([row for rows in pool.map(one, loads) for row in rows], VERSIONS)


def by_load(table: DataFrame) -> dict[dt.datetime, DataFrame]:
    """The loads of a landed table, each with all its columns."""
    times = [r[0] for r in table.select(LOAD_TIME).distinct().collect()]
    return {t: table.where(F.col(LOAD_TIME) == F.lit(t)) for t in times if t is not None}
