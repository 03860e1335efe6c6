"""Structured Streaming jobs over the page table and the landed tables.

Every job reads its table as a file stream, keeps its progress (offsets and
aggregation state) in a checkpoint under the shared folder, and maintains its
result in a :class:`~strata.streaming.sinks.KeyedTable`.  No watermark is
set: rows may arrive arbitrarily late and still count, and the state kept is
one row per result key (endpoint-hour, plan), never per input row.

Each ``(spark, base_dir)`` function runs its stream over the whole table
until no input is left, then returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.casts import utc_hour
from strata.functions.json_body import whole_json
from strata.operators import history as H
from strata.operators.joins import keyed_join, sized
from strata.plans.bronze import land, landing_status
from strata.plans.pages import PAGE_COLUMNS, with_run_date
from strata.session import fresh_location
from strata.sources.warehouse import Warehouse, archive_pages
from strata.streaming.sinks import KeyedTable, run_to_end, table_stream

LOAD_TIME = "data_atualizacao"


# Page counts per endpoint and hour ---------------------------------------


def page_counts(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: requests, failures and records per endpoint and
    UTC hour.  Records are the elements of bodies that are JSON arrays."""
    elems = F.try_variant_get(whole_json(F.col("body")), "$", "array<variant>")
    return stream.groupBy("endpoint", utc_hour("requested_at").alias("hour")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("http_status") != 200).alias("failures"),
        F.sum(F.when(elems.isNotNull(), F.size(elems)).otherwise(0)).alias("records"),
    )


def start_page_counts(spark: SparkSession, stream: DataFrame, root: str):
    table = KeyedTable(spark, f"{root}/result", ["endpoint", "hour"])
    query = (
        page_counts(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, bid: table.merge(df, bid))
        .start()
    )
    return query, table


def stream_page_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests, failures and records per endpoint and hour, kept current as
    page requests stream in."""
    root = fresh_location(spark, "stream-page-counts")
    query, table = start_page_counts(spark, table_stream(spark, base_dir, "api_pages"), root)
    run_to_end(query)
    return _final(spark, table, "endpoint string, hour timestamp, requests bigint, failures bigint, records bigint").select(
        "endpoint",
        "hour",
        F.col("requests").cast("bigint"),
        F.col("failures").cast("bigint"),
        F.col("records").cast("bigint"),
    )


def _final(spark: SparkSession, table: KeyedTable, schema: str) -> DataFrame:
    df = table.read()
    return df if df is not None else spark.createDataFrame([], schema)


# Latest status per plan -----------------------------------------------------


def latest_status_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregate per plan: the latest status change by instant,
    then load, then history id, then situation, and the number of rows."""
    ev = H.status_events(stream)
    return ev.groupBy("plan").agg(
        F.max(F.struct("at", "load", "hid", "situacao")).alias("l"), F.count("*").alias("events")
    ).select(
        F.col("plan").alias("id_plano_acao"),
        F.col("l.situacao").alias("situacao"),
        F.col("l.at").alias("changed_at"),
        F.col("events").cast("bigint"),
    )


def start_latest_status(spark: SparkSession, stream: DataFrame, root: str):
    table = KeyedTable(spark, f"{root}/result", ["id_plano_acao"])
    query = (
        latest_status_state(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, bid: table.merge(df, bid))
        .start()
    )
    return query, table


def stream_latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each plan's current situation, upserted per plan as status-history rows
    stream in; older or repeated rows count but never replace a later one."""
    root = fresh_location(spark, "stream-latest-status")
    query, table = start_latest_status(spark, table_stream(spark, base_dir, "plano_acao_historico"), root)
    run_to_end(query)
    return _final(spark, table, "id_plano_acao bigint, situacao string, changed_at timestamp, events bigint")


# Current action plans -----------------------------------------------------------


def merge_current(previous: DataFrame | None, batch: DataFrame, key: str = "id_plano_acao") -> DataFrame:
    """Merge a batch of landed rows into the current table: per key, the
    distinct rows of the latest load seen so far.  Rows of one load arriving
    in several batches accumulate; a row of an older load never replaces a
    newer one."""
    if previous is None:
        return H.current_rows(batch, key)
    touched = sized(batch.select(key).distinct())
    untouched = previous.join(touched, previous[key].eqNullSafe(touched[key]), "left_anti")
    affected = previous.join(touched, previous[key].eqNullSafe(touched[key]), "left_semi")
    return untouched.unionByName(H.current_rows(affected.unionByName(batch), key))


def start_current_plans(spark: SparkSession, stream: DataFrame, root: str):
    table = KeyedTable(spark, f"{root}/result", ["id_plano_acao"])
    query = (
        stream.writeStream.option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(lambda df, bid: table.merge(df, bid, merge_current))
        .start()
    )
    return query, table


def stream_landed_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current action-plan table, maintained as landed loads stream in."""
    root = fresh_location(spark, "stream-current-plans")
    query, table = start_current_plans(spark, table_stream(spark, base_dir, "plano_acao"), root)
    run_to_end(query)
    out = table.read()
    if out is None:
        return spark.read.parquet(f"{base_dir}/plano_acao.parquet").where(F.lit(False))
    return out


# Landing from a page stream -------------------------------------------------------


def land_page_batch(spark: SparkSession, batch: DataFrame, warehouse: Warehouse) -> None:
    """Archive a micro-batch of page requests (skipping those already
    archived), then decide again only the loads the batch touched, from all
    their archived pages, and land those that are now complete.  The archive
    is read by endpoint and range of runs, so the work per batch follows the
    batch.  Loads already in their table with the same pages stay as they are."""
    archive = f"{warehouse.root}/raw/api_pages"
    batch = batch.persist()
    try:
        seen = batch.agg(
            F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"), F.collect_set("endpoint").alias("endpoints")
        ).first()
        if seen.first_run is None:
            return
        archive_pages(spark, with_run_date(batch), archive)
        pages = keyed_join(
            spark.read.parquet(archive)
            .where(F.col("endpoint").isin(seen.endpoints) & F.col("run_id").between(seen.first_run, seen.last_run))
            .select(*PAGE_COLUMNS),
            batch.select("run_id", "endpoint").distinct(),
            ["run_id", "endpoint"],
            "left_semi",
        )
        land(spark, pages, warehouse)
    finally:
        batch.unpersist()


def start_landing(spark: SparkSession, stream: DataFrame, warehouse: Warehouse):
    return (
        stream.writeStream.option("checkpointLocation", f"{warehouse.root}/_checkpoint")
        .foreachBatch(lambda df, bid: land_page_batch(spark, df, warehouse))
        .start()
    )


def bronze_stream_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land loads as page requests stream in; returns the status the
    stream recorded for each load, equal to the batch landing's."""
    wh = Warehouse(spark, fresh_location(spark, "stream-bronze"))
    run_to_end(start_landing(spark, table_stream(spark, base_dir, "api_pages"), wh))
    return landing_status(wh)


# Expected-result SQL (DuckDB): the final counts, as a batch query over the table.
PAGE_COUNTS_SQL = """
WITH v AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM api_pages)
SELECT endpoint, date_trunc('hour', requested_at AT TIME ZONE 'UTC') AS hour, count(*) AS requests,
       count(*) FILTER (WHERE http_status <> 200) AS failures,
       coalesce(sum(CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j) END), 0) AS records
FROM v GROUP BY endpoint, date_trunc('hour', requested_at AT TIME ZONE 'UTC')
"""
