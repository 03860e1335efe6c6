"""The three layers end to end: raw pages to Bronze to Silver to Gold.

Each layer reads only what the previous layer wrote: the raw archive is
written before any parsing, Bronze lands from the archive, Silver types the
landed tables, and Gold publishes from the typed tables.  In a warehouse with
a database, each layer reads the one before by table name, and the catalog
lists the tables of the latest run only.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata.operators.subset import DEFAULT_ALLOW_LIST
from strata.plans.bronze import land, landed_tables
from strata.plans.gold import publish_typed
from strata.plans.pages import PAGE_COLUMNS, with_run_date
from strata.plans.silver import refine_all
from strata.session import fresh_location
from strata.sources.tables import read_pages
from strata.sources.warehouse import Warehouse, archive_pages

REPORT_SCHEMA = StructType(
    [
        StructField("layer", StringType()),
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
    ]
)


def run_layers(
    spark: SparkSession,
    pages: DataFrame,
    warehouse: Warehouse,
    allow_list: Iterable[str] = DEFAULT_ALLOW_LIST,
) -> DataFrame:
    """Archive ``pages``, land, type and publish; one report row per table
    written in each layer."""
    archive = f"{warehouse.root}/raw/api_pages"
    archive_pages(spark, with_run_date(pages), archive)
    raw = spark.read.parquet(archive).select(*PAGE_COLUMNS)

    land(spark, raw, warehouse)
    log = warehouse.written_loads("bronze").groupBy("table_name").agg(F.sum("rows").alias("rows")).collect()
    report = [("bronze", r.table_name, "written", int(r.rows)) for r in sorted(log, key=lambda r: r.table_name)]

    if warehouse.database:
        warehouse.enter_landed("bronze")
        bronze = {t: warehouse.read("bronze", t) for t in warehouse.tables("bronze")}
    else:
        bronze = landed_tables(warehouse)
    _, silver_status = refine_all(spark, bronze, warehouse)
    for r in sorted(silver_status.collect(), key=lambda r: r.table_name):
        report.append(("silver", r.table_name, "written" if r.written else r.status, r.rows))

    for table, _parent, _hop, status, rows in publish_typed(spark, silver_status, warehouse, allow_list, bronze):
        report.append(("gold", table, status, rows if status == "written" else None))
    if warehouse.database:
        for layer in ("silver", "gold"):
            warehouse.keep_listed(layer, [t for own, t, status, _ in report if own == layer and status == "written"])
    return spark.createDataFrame(report, REPORT_SCHEMA)


def listed_tables(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every table the catalog lists: its layer, columns and rows, read by name."""
    names = [(layer, t) for layer in ("bronze", "silver", "gold") for t in warehouse.listed(layer)]
    tables = {n: spark.table(warehouse.name(*n)) for n in names}
    found = spark.createDataFrame([(*n, len(df.columns)) for n, df in tables.items()], "layer string, table_name string, columns int")
    counts = [df.select(F.lit(layer).alias("layer"), F.lit(t).alias("table_name")) for (layer, t), df in tables.items()]
    if not counts:
        return found.withColumn("rows", F.lit(0).cast("long"))
    rows = reduce(DataFrame.union, counts).groupBy("layer", "table_name").agg(F.count("*").alias("rows"))
    return found.join(rows, ["layer", "table_name"], "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))


def catalog_publish(spark: SparkSession, base_dir: str, database: str = "transfers") -> DataFrame:
    """All three layers, with every table registered by name in the databases
    ``transfers_bronze``, ``transfers_silver`` and ``transfers_gold``."""
    wh = Warehouse(spark, fresh_location(spark, "warehouse"), database=database)
    run_layers(spark, read_pages(spark, base_dir), wh)
    return listed_tables(spark, wh)


def medallion_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """All three layers from the page table of ``base_dir`` into a fresh
    warehouse."""
    wh = Warehouse(spark, fresh_location(spark, "warehouse"))
    return run_layers(spark, read_pages(spark, base_dir), wh)


# Expected-result SQL (DuckDB): the three layers computed straight from the page
# table.  Landed rows are the records of complete loads; Silver keeps them;
# Gold follows the declared graph on the records' own key values.


def _medallion_sql() -> tuple[str, str]:
    from strata.plans.bronze import BRONZE_STATUS_SQL
    from strata.plans.gold import ALLOW_LIST_SQL, int_key_sql
    from strata.plans.graph import GOLD_GRAPH, in_publish_order

    status = BRONZE_STATUS_SQL.rsplit("SELECT run_id, endpoint, status, pages_kept, rows", 1)[0]
    parts = [
        status,
        """, written AS (SELECT run_id, endpoint FROM st WHERE status = 'complete')
, recs AS (
  SELECT k.endpoint, unnest(json_extract(p.body, '$[*]')) AS rec
  FROM kept k JOIN written w USING (run_id, endpoint) JOIN api_pages p ON p.page_id = k.page_id
)
, landed AS (SELECT endpoint, count(*) AS n FROM recs GROUP BY endpoint)
""",
    ]
    for e in in_publish_order(GOLD_GRAPH):
        t = e.table
        parts.append(f", src_{t} AS (SELECT rec FROM recs WHERE endpoint = '{t}')\n")
        has_key = f"EXISTS (SELECT 1 FROM src_{t} WHERE list_contains(json_keys(rec), '{e.key}'))"
        present = f"EXISTS (SELECT 1 FROM landed WHERE endpoint = '{t}')"
        if e.parent is None:
            parts.append(
                f", g_{t} AS (SELECT rec FROM src_{t} WHERE rec->>'{e.key}' IN ({ALLOW_LIST_SQL}))\n"
                f", ok_{t} AS (SELECT CASE WHEN NOT {present} THEN 'missing_input'"
                f" WHEN NOT {has_key} THEN 'no_key' ELSE 'written' END AS s)\n"
            )
        else:
            pk = int_key_sql(f"(rec->>'{e.parent_key}')")
            ck = int_key_sql(f"(rec->>'{e.key}')")
            parent_has = f"EXISTS (SELECT 1 FROM src_{e.parent} WHERE list_contains(json_keys(rec), '{e.parent_key}'))"
            parts.append(
                f", g_{t} AS (SELECT rec FROM src_{t} WHERE {ck} IN (SELECT {pk} FROM g_{e.parent} WHERE {pk} IS NOT NULL))\n"
                f", ok_{t} AS (SELECT CASE WHEN (SELECT s FROM ok_{e.parent}) <> 'written' THEN 'missing_input'"
                f" WHEN NOT {present} THEN 'missing_input' WHEN NOT {parent_has} THEN 'missing_input'"
                f" WHEN NOT {has_key} THEN 'no_key' ELSE 'written' END AS s)\n"
            )
    selects = [
        "SELECT 'bronze' AS layer, endpoint AS table_name, 'written' AS status, n AS rows FROM landed",
        "SELECT 'silver', endpoint, 'written', n FROM landed",
    ]
    for e in GOLD_GRAPH:
        t = e.table
        selects.append(
            f"SELECT 'gold', '{t}', (SELECT s FROM ok_{t}),"
            f" CASE WHEN (SELECT s FROM ok_{t}) = 'written' THEN (SELECT count(*) FROM g_{t}) END"
        )
    return "".join(parts) + "\n", "\nUNION ALL\n".join(selects) + "\n"


_LAYERS, _REPORT = _medallion_sql()
MEDALLION_END_TO_END_SQL = _LAYERS + _REPORT

# The written tables as the catalog lists them, with a column for each key.
CATALOG_PUBLISH_SQL = _LAYERS + f""", report AS ({_REPORT}), columns AS (
  SELECT endpoint, count(DISTINCT k) AS keys FROM (SELECT endpoint, unnest(json_keys(rec)) AS k FROM recs) GROUP BY endpoint
)
SELECT layer, table_name, (keys + 1)::INTEGER AS columns, rows
FROM report JOIN columns ON endpoint = table_name WHERE status = 'written'
"""
