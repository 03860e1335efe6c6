"""Status-history and load-history operators.

One plan may hold a large share of the history rows, so nothing here puts a
whole plan into one task: the latest status is a partial aggregate, spells
are ordered inside ``(plan, hour)`` buckets and stitched across buckets on a
small per-bucket table, and late rows are found against a per-``(plan,
load)`` summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.casts import to_bigint, to_iso_instant
from strata.operators.joins import keyed_join

LOAD_TIME = "data_atualizacao"


def status_events(hist: DataFrame) -> DataFrame:
    """History rows with an integer plan and a readable instant:
    ``plan, at, load, hid, situacao``."""
    return hist.select(
        to_bigint("id_plano_acao").alias("plan"),
        to_iso_instant("data_hora_historico").alias("at"),
        F.col(LOAD_TIME).alias("load"),
        to_bigint("id_historico_plano_acao").alias("hid"),
        F.col("situacao_historico").alias("situacao"),
    ).where(F.col("plan").isNotNull() & F.col("at").isNotNull())


def latest_status(hist: DataFrame) -> DataFrame:
    """Per plan: the situation of its latest status change (greatest instant,
    then later load, then larger history id, then greater situation text,
    NULLs lowest), when it happened, and how many rows the plan has."""
    ev = status_events(hist)
    latest = F.max(F.struct("at", "load", "hid", "situacao"))
    return ev.groupBy("plan").agg(latest.alias("l"), F.count("*").alias("events")).select(
        F.col("plan").alias("id_plano_acao"),
        F.col("l.situacao").alias("situacao"),
        F.col("l.at").alias("changed_at"),
        F.col("events").cast("bigint"),
    )


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def status_spells(hist: DataFrame, bucket: str = "hour") -> DataFrame:
    """Per plan and situation: ended spells and their summed length.

    Events are the distinct ``(plan, instant, situation)``; per plan they are
    ordered by instant, then situation (NULL first), and each event lasts
    until the next one.  The successor is found inside ``(plan, bucket)``
    windows; the last event of a bucket takes the first event of the plan's
    next non-empty bucket, found on a one-row-per-bucket table.  A plan with
    a large share of the events is thus spread over its buckets."""
    ev = status_events(hist).select("plan", "at", "situacao").distinct()
    ev = ev.withColumn("b", F.date_trunc(bucket, "at"))
    order = [F.col("at"), F.col("situacao").asc_nulls_first()]
    w = Window.partitionBy("plan", "b").orderBy(*order)
    local = ev.withColumn("next_at", F.lead("at").over(w))
    firsts = ev.groupBy("plan", "b").agg(F.min("at").alias("first_at"))
    wb = Window.partitionBy("plan").orderBy("b")
    nxt = firsts.withColumn("after_at", F.lead("first_at").over(wb)).select("plan", "b", "after_at")
    stitched = keyed_join(local, nxt, ["plan", "b"], "left").withColumn(
        "end_at", F.coalesce("next_at", "after_at")
    )
    ended = stitched.where(F.col("end_at").isNotNull())
    return ended.groupBy("plan", "situacao").agg(
        F.count("*").alias("spells"),
        F.sum(_micros(F.col("end_at")) - _micros(F.col("at"))).alias("micros"),
    ).select(
        F.col("plan").alias("id_plano_acao"),
        "situacao",
        F.col("spells").cast("bigint"),
        F.floor(F.col("micros") / F.lit(1_000_000)).cast("bigint").alias("seconds"),
    )


def late_rows(hist: DataFrame) -> DataFrame:
    """Rows that arrived in a later load although an earlier load already
    held a later moment for the same plan, per ``(load, plan)``."""
    ev = status_events(hist)
    per_load = ev.groupBy("plan", "load").agg(F.max("at").alias("m"))
    w = Window.partitionBy("plan").orderBy("load").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_load.withColumn("prior_max", F.max("m").over(w)).where(F.col("prior_max").isNotNull())
    flagged = keyed_join(ev, prior.select("plan", "load", "prior_max"), ["plan", "load"], "inner").where(
        F.col("at") < F.col("prior_max")
    )
    return flagged.groupBy("load", "plan").agg(
        F.count("*").alias("late_rows"), F.min("at").alias("earliest")
    ).select(
        F.col("load").alias(LOAD_TIME),
        F.col("plan").alias("id_plano_acao"),
        F.col("late_rows").cast("bigint"),
        "earliest",
    )


def current_rows(df: DataFrame, key: str, load_time: str = LOAD_TIME) -> DataFrame:
    """Loads applied in load-time order as upserts by ``key``: per key, the
    distinct rows of its latest load.  The latest load per key is a partial
    aggregate joined back on ``(key, load)``; hot keys are split by adaptive
    skew handling when the join shuffles."""
    latest = df.groupBy(key).agg(F.max(load_time).alias("__latest"))
    joined = df.join(
        latest.withColumnRenamed(key, "__key"),
        (F.col(key).eqNullSafe(F.col("__key"))) & (F.col(load_time) == F.col("__latest")),
        "left_semi",
    )
    return joined.distinct()
