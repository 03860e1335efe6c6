"""Gold kept up to date load by load, without rewriting what it holds.

A row enters Gold with its own load or, if its parent's key comes later, with
that one; it never leaves.  So the load a row enters with follows from its
parent's Gold rows, and a refresh writes only the rows that enter with the
loads it adds.  Each refresh of a table is a folder of its own that names the
last load it covers and counts once it is whole, so a refresh that stopped
part way is simply run again, and one that ended is not repeated.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from strata.operators.joins import sized
from strata.operators.subset import DEFAULT_ALLOW_LIST, KEY, allowlist_filter, key_of
from strata.plans.gold import ALLOW_LIST_SQL, int_key_sql
from strata.plans.graph import GOLD_GRAPH, Edge, in_publish_order
from strata.session import fresh_location
from strata.sources.tables import LANDED_TABLES, list_children, path_exists, read_tables

LOAD_TIME = "data_atualizacao"
ENTERED = "gold_entered"


def load_times(tables: dict[str, DataFrame]) -> list[int]:
    """Every load of the tables, oldest first, in microseconds since 1970."""
    if not tables:
        return []
    times = reduce(DataFrame.union, [df.select(F.unix_micros(LOAD_TIME).alias("load")).distinct() for df in tables.values()])
    return sorted(r.load for r in times.distinct().collect() if r.load is not None)


def _refreshes(spark: SparkSession, folder: str, table: str) -> dict[int, str]:
    """The whole refreshes of a table: last load covered and path."""
    found: dict[int, str] = {}
    for name in sorted(list_children(spark, f"{folder}/{table}")):
        path = f"{folder}/{table}/{name}"
        if name.startswith("until=") and path_exists(spark, f"{path}/_SUCCESS"):
            found.setdefault(int(name.removeprefix("until=").split("-")[0]), path)
    return found


def refreshed(spark: SparkSession, folder: str, table: str, source: DataFrame) -> DataFrame:
    """The Gold rows of a table with ``gold_entered``, the load that each one
    entered with; ``source`` gives the columns."""
    schema = source.limit(0).withColumn(ENTERED, F.lit(None).cast("bigint")).schema
    parts = [spark.read.schema(schema).parquet(p) for p in _refreshes(spark, folder, table).values()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def _entering(source: DataFrame, edge: Edge, parent: DataFrame | None, allow_list) -> DataFrame:
    own = F.unix_micros(LOAD_TIME)
    if parent is None:
        return allowlist_filter(source, edge.key, allow_list).withColumn(ENTERED, own)
    keys = parent.select(key_of(parent, edge.parent_key).alias(KEY), ENTERED).where(F.col(KEY).isNotNull())
    since = sized(keys.groupBy(KEY).agg(F.min(ENTERED).alias("__since")))
    joined = source.join(since, key_of(source, edge.key) == since[KEY])
    return joined.select(*[source[c] for c in source.columns], F.greatest(own, "__since").alias(ENTERED))


def refresh(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    folder: str,
    until: int,
    allow_list=DEFAULT_ALLOW_LIST,
    graph: tuple[Edge, ...] = GOLD_GRAPH,
) -> None:
    """Bring the Gold tables in ``folder`` up to the load ``until``.

    All loads since the last refresh are added at once.  Loads are added in
    time order: rows that land later under an older load time are not seen.
    Rows without a load time belong to no load and stay out, and so do the
    children of tables that are absent."""
    reachable: set[str] = set()

    def one(edge: Edge) -> None:
        source = tables[edge.table]
        after = max(_refreshes(spark, folder, edge.table), default=None)
        if after is not None and after >= until:
            return
        landed = source.where(F.col(LOAD_TIME) <= F.timestamp_micros(F.lit(until)))
        parent = None if edge.parent is None else refreshed(spark, folder, edge.parent, tables[edge.parent])
        rows = _entering(landed, edge, parent, allow_list).where(F.col(ENTERED) <= until)
        if after is not None:
            rows = rows.where(F.col(ENTERED) > after)
        rows.write.partitionBy(ENTERED).parquet(f"{folder}/{edge.table}/until={until}-{uuid.uuid4().hex}")

    edges = in_publish_order(graph)
    for hop in sorted({e.hop for e in edges}):
        level = [e for e in edges if e.hop == hop and e.table in tables and (e.parent is None or e.parent in reachable)]
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(one, level))
        reachable |= {e.table for e in level}


def entered_rows(spark: SparkSession, tables: dict[str, DataFrame], folder: str, loads: list[int]) -> DataFrame:
    """Per load and table: rows of the load that entered with it, older rows
    that entered only then, and the table's rows after it."""
    grid = spark.createDataFrame([(load, t) for load in loads for t in tables], "load bigint, table_name string")
    counts = [
        refreshed(spark, folder, t, df)
        .groupBy(F.col(ENTERED).alias("load"), F.lit(t).alias("table_name"))
        .agg(F.count("*").alias("entered"), F.count_if(F.unix_micros(LOAD_TIME) == F.col(ENTERED)).alias("new_rows"))
        for t, df in tables.items()
    ]
    if counts:
        grid = grid.join(reduce(DataFrame.union, counts), ["load", "table_name"], "left").na.fill(0)
    else:
        grid = grid.withColumns({"entered": F.lit(0).cast(LongType()), "new_rows": F.lit(0).cast(LongType())})
    so_far = Window.partitionBy("table_name").orderBy("load").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        F.timestamp_micros("load").alias(LOAD_TIME),
        F.col("table_name").cast(StringType()),
        "new_rows",
        (F.col("entered") - F.col("new_rows")).alias("late_rows"),
        F.sum("entered").over(so_far).alias("rows"),
    )


def gold_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add every load of the landed tables to Gold and report what entered."""
    tables = read_tables(spark, base_dir)
    folder = fresh_location(spark, "gold-loads")
    loads = load_times(tables)
    if loads:
        refresh(spark, tables, folder, loads[-1])
    return entered_rows(spark, tables, folder, loads)


# Expected-result SQL (DuckDB, tables registered as views under their names) ------


def _entered_sql(e: Edge) -> str:
    if e.parent is None:
        return f"gold_{e.table} AS (SELECT *, {LOAD_TIME} AS entered FROM {e.table} WHERE {e.key} IN ({ALLOW_LIST_SQL}))"
    return f"""gold_{e.table} AS (
  SELECT t.*, greatest(t.{LOAD_TIME}, p.since) AS entered FROM {e.table} t
  JOIN (SELECT {int_key_sql(e.parent_key)} AS k, min(entered) AS since FROM gold_{e.parent} GROUP BY k) p
    ON {int_key_sql('t.' + e.key)} = p.k)"""


GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH {", ".join(_entered_sql(e) for e in in_publish_order() if e.table in LANDED_TABLES)},
loads AS ({" UNION ".join(f"SELECT {LOAD_TIME} AS load FROM {t}" for t in LANDED_TABLES)}),
gold AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, {LOAD_TIME} AS own, entered FROM gold_{t}" for t in LANDED_TABLES)}),
names AS (SELECT unnest([{", ".join(f"'{t}'" for t in LANDED_TABLES)}]) AS table_name)
SELECT l.load AS {LOAD_TIME}, n.table_name,
  count(*) FILTER (WHERE g.entered = l.load AND g.own = l.load) AS new_rows,
  count(*) FILTER (WHERE g.entered = l.load AND g.own < l.load) AS late_rows,
  count(g.entered) AS rows
FROM loads l CROSS JOIN names n LEFT JOIN gold g ON g.table_name = n.table_name AND g.entered <= l.load
GROUP BY ALL
"""
