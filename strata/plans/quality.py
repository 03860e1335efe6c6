"""Data-quality reports over the landed tables of a folder.

Each function takes ``(spark, base_dir)`` and returns a DataFrame; per-table
results are combined with ``unionByName`` so one Spark plan covers every
table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import quote
from strata.operators import profile as PR
from strata.plans.gold import int_key_sql
from strata.plans.graph import LANDED_FOREIGN_KEYS
from strata.sources.tables import LANDED_TABLES, read_tables


def _union(spark: SparkSession, frames: list[DataFrame], schema: str) -> DataFrame:
    """One DataFrame of the per-table results; empty, with ``schema``, when
    the folder holds none of the tables."""
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every landed table per load time."""
    frames = [PR.row_counts(df, name) for name, df in read_tables(spark, base_dir).items()]
    return _union(spark, frames, "table_name string, data_atualizacao timestamp, rows bigint")


def column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs, distinct values and text lengths of every landed column."""
    frames = [PR.column_profile(df, name) for name, df in read_tables(spark, base_dir).items()]
    schema = "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint, "
    return _union(spark, frames, schema + "min_length int, max_length int")


def approx_distinct_per_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct values of every landed column."""
    frames = [PR.approx_distinct(df, name) for name, df in read_tables(spark, base_dir).items()]
    return _union(spark, frames, "table_name string, column_name string, rows bigint, approx_distinct bigint")


def landed_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows held more than once, identical in every column, per table."""
    frames = [PR.exact_duplicates(df, name) for name, df in read_tables(spark, base_dir).items()]
    schema = "table_name string, rows bigint, distinct_rows bigint, repeated_groups bigint, extra_rows bigint"
    return _union(spark, frames, schema)


def load_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserted, changed, unchanged and vanished keys between consecutive loads."""
    frames = [PR.load_changes(df, name) for name, df in read_tables(spark, base_dir).items()]
    schema = "table_name string, data_atualizacao timestamp, previous timestamp, "
    return _union(spark, frames, schema + "inserted bigint, changed bigint, unchanged bigint, vanished bigint")


def orphan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL and orphan foreign keys along each declared edge whose tables
    are both present."""
    tables = read_tables(spark, base_dir)
    frames = []
    for child, ccol, parent, pcol in LANDED_FOREIGN_KEYS:
        if child in tables and parent in tables:
            counts = PR.orphan_counts(tables[child], ccol, tables[parent], pcol)
            frames.append(
                counts.select(
                    F.lit(child).alias("child_table"),
                    F.lit(ccol).alias("child_column"),
                    F.lit(parent).alias("parent_table"),
                    *[F.col(c).cast("bigint") for c in ("rows", "null_keys", "orphan_rows", "orphan_keys")],
                )
            )
    schema = "child_table string, child_column string, parent_table string, "
    return _union(spark, frames, schema + "rows bigint, null_keys bigint, orphan_rows bigint, orphan_keys bigint")


def type_drift(df: DataFrame, table_name: str) -> list[tuple]:
    """Per text column and load: the inference rule its non-null values of
    that load meet, from one aggregate grouped by load (one row per load
    reaches the driver).  Returns ``(table, column, load, rule)`` tuples."""
    from strata.operators.typing import RULES, STRING_RULE, text_columns

    texts = [c for c in text_columns(df)]
    exprs = []
    for i, c in enumerate(texts):
        col = F.col(quote(c))
        exprs.append(F.count(col).alias(f"n{i}"))
        for rule, shape, _ in RULES:
            exprs.append(F.count_if(col.isNotNull() & ~col.rlike(shape)).alias(f"m{i}_{rule}"))
    out = []
    for r in df.groupBy(PR.LOAD_TIME).agg(*exprs).collect():
        for i, c in enumerate(texts):
            rule = STRING_RULE
            if r[f"n{i}"] > 0:
                rule = next((k for k, _, _ in RULES if r[f"m{i}_{k}"] == 0), STRING_RULE)
            out.append((table_name, c, r[PR.LOAD_TIME], rule))
    return out


def landed_type_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns whose type verdict changes from one load to the next: the
    load, the previous load and both rules.  A typed table built from all
    loads would take the widest verdict, so a change here is a schema change
    waiting to happen."""
    from pyspark.sql import Window

    rows = []
    for name, df in read_tables(spark, base_dir).items():
        rows.extend(type_drift(df, name))
    verdicts = spark.createDataFrame(rows, "table_name string, column_name string, data_atualizacao timestamp, rule int")
    w = Window.partitionBy("table_name", "column_name").orderBy("data_atualizacao")
    return (
        verdicts.withColumn("previous", F.lag("data_atualizacao").over(w))
        .withColumn("previous_rule", F.lag("rule").over(w))
        .where(F.col("previous").isNotNull() & (F.col("rule") != F.col("previous_rule")))
        .select("table_name", "column_name", "data_atualizacao", "previous", "rule", "previous_rule")
    )


# Organisation-id columns whose text must survive exactly: (table, column).
CNPJ_COLUMNS = (
    ("plano_acao", "cnpj_ente_recebedor_plano_acao"),
    ("programa_beneficiario", "cnpj_beneficiario_programa"),
)
PLAIN_CNPJ = r"^[0-9]{14}\z"
PUNCTUATED_CNPJ = r"^[0-9]{2}\.[0-9]{3}\.[0-9]{3}/[0-9]{4}-[0-9]{2}\z"


def cnpj_format_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How organisation ids are written: plain 14 digits (and how many start
    with 0), punctuated, other, or NULL."""
    tables = read_tables(spark, base_dir)
    frames = []
    for table, col in CNPJ_COLUMNS:
        if table not in tables:
            continue
        c = F.col(col)
        plain = c.rlike(PLAIN_CNPJ)
        punct = c.rlike(PUNCTUATED_CNPJ)
        frames.append(
            tables[table].agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(c.isNull()).alias("nulls"),
                F.count_if(plain).alias("plain"),
                F.count_if(plain & c.startswith("0")).alias("leading_zero"),
                F.count_if(punct).alias("punctuated"),
                F.count_if(c.isNotNull() & ~plain & ~punct).alias("other"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                *[F.col(x).cast("bigint") for x in ("rows", "nulls", "plain", "leading_zero", "punctuated", "other")],
            )
        )
    schema = "table_name string, column_name string, rows bigint, nulls bigint, plain bigint, "
    return _union(spark, frames, schema + "leading_zero bigint, punctuated bigint, other bigint")


# Expected-result SQL (DuckDB, tables registered as views under their names) ------

ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, data_atualizacao, count(*) AS rows FROM {t} GROUP BY data_atualizacao"
    for t in LANDED_TABLES
)

ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table,
  count(*) AS rows,
  count(*) FILTER (WHERE x.{cc} IS NULL) AS null_keys,
  count(*) FILTER (WHERE x.{cc} IS NOT NULL AND NOT coalesce({int_key_sql('x.' + cc)} IN (
      SELECT {int_key_sql(pc)} FROM {p} WHERE {int_key_sql(pc)} IS NOT NULL), false)) AS orphan_rows,
  count(DISTINCT x.{cc}) FILTER (WHERE x.{cc} IS NOT NULL AND NOT coalesce({int_key_sql('x.' + cc)} IN (
      SELECT {int_key_sql(pc)} FROM {p} WHERE {int_key_sql(pc)} IS NOT NULL), false)) AS orphan_keys
FROM {c} x"""
    for c, cc, p, pc in LANDED_FOREIGN_KEYS
)

CNPJ_FORMAT_CHECK_SQL = "\nUNION ALL\n".join(
    rf"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS nulls,
  count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{14}}')) AS plain,
  count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{14}}') AND starts_with({c}, '0')) AS leading_zero,
  count(*) FILTER (WHERE regexp_full_match({c}, '[0-9]{{2}}\.[0-9]{{3}}\.[0-9]{{3}}/[0-9]{{4}}-[0-9]{{2}}')) AS punctuated,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]{{14}}')
                   AND NOT regexp_full_match({c}, '[0-9]{{2}}\.[0-9]{{3}}\.[0-9]{{3}}/[0-9]{{4}}-[0-9]{{2}}')) AS other
FROM {t}"""
    for t, c in CNPJ_COLUMNS
)

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, column_name, count(*) AS rows, count(*) - count(v) AS nulls,
  count(DISTINCT v) AS distinct_values,
  CASE WHEN column_name <> 'data_atualizacao' THEN min(length(v)) END::INTEGER AS min_length,
  CASE WHEN column_name <> 'data_atualizacao' THEN max(length(v)) END::INTEGER AS max_length
FROM (FROM (SELECT COLUMNS(*)::VARCHAR FROM {t}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
GROUP BY column_name"""
    for t in LANDED_TABLES
)

LANDED_EXACT_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS repeated_groups, (sum(n) - count(*))::BIGINT AS extra_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""
    for t in LANDED_TABLES
)

LOAD_CHANGE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""(WITH r AS (
  SELECT data_atualizacao AS load, list_value(*COLUMNS(* EXCLUDE (data_atualizacao))) AS row FROM {t}
), s AS (
  SELECT load, row[1] AS k, list_sort(list(DISTINCT row)) AS state FROM r GROUP BY load, row[1]
), pairs AS (
  SELECT * FROM (SELECT load, lag(load) OVER (ORDER BY load) AS previous FROM (SELECT DISTINCT load FROM r))
  WHERE previous IS NOT NULL
), cur AS (
  SELECT p.load, p.previous, s.k, s.state FROM pairs p JOIN s ON s.load = p.load
), old AS (
  SELECT p.load, p.previous, s.k, s.state FROM pairs p JOIN s ON s.load = p.previous
), cmp AS (
  SELECT coalesce(c.load, o.load) AS load, coalesce(c.previous, o.previous) AS previous, c.state AS cur, o.state AS old
  FROM cur c FULL OUTER JOIN old o ON c.load = o.load AND c.k IS NOT DISTINCT FROM o.k
)
SELECT '{t}' AS table_name, p.load AS data_atualizacao, p.previous,
  count(*) FILTER (WHERE x.cur IS NOT NULL AND x.old IS NULL) AS inserted,
  count(*) FILTER (WHERE x.cur IS NOT NULL AND x.old IS NOT NULL AND x.cur <> x.old) AS changed,
  count(*) FILTER (WHERE x.cur IS NOT NULL AND x.old IS NOT NULL AND x.cur = x.old) AS unchanged,
  count(*) FILTER (WHERE x.cur IS NULL AND x.old IS NOT NULL) AS vanished
FROM pairs p LEFT JOIN cmp x ON x.load = p.load AND x.previous = p.previous
GROUP BY p.load, p.previous)"""
    for t in LANDED_TABLES
)
