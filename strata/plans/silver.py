"""Silver: rename and type the landed tables.

Each landed table is profiled by one aggregate (see
:mod:`strata.operators.typing`), then written once as a typed table that
replaces the old one.  Tables are independent, so they are refined by
concurrent Spark jobs; a failure in one table does not stop the others.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from strata.functions import casts as C
from strata.functions.names import name_collisions, normalize_name, quote
from strata.operators.typing import ColumnFacts, column_facts, rule_type, text_columns, typed_select
from strata.session import fresh_location
from strata.sources.tables import LANDED_TABLES, read_table, read_tables
from strata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("position", IntegerType()),
        StructField("source_name", StringType()),
        StructField("column_name", StringType()),
        StructField("data_type", StringType()),
        StructField("rows", LongType()),
        StructField("nonnull_before", LongType()),
        StructField("nonnull_after", LongType()),
    ]
)

TABLE_STATUS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("status", StringType()),
        StructField("rows", LongType()),
        StructField("written", BooleanType()),
    ]
)


def refine_table(
    df: DataFrame,
    table_name: str,
    warehouse: Warehouse,
    layer: str = "silver",
    types: Mapping[str, str] | None = None,
):
    """Type one landed table and overwrite its Silver table.  ``types`` sets
    the types of columns that must not follow their values.

    Returns ``(status, rows, facts)``: ``skipped_empty`` for a table with no
    rows, ``name_collision`` when renamed columns collide, else ``written``."""
    if name_collisions(df.columns):
        return "name_collision", None, []
    facts = column_facts(df, table_name, with_casts=False, types=types)
    rows = facts[0].rows if facts else 0
    if rows == 0:
        return "skipped_empty", 0, []
    # Values surviving each cast are counted while the typed table is written,
    # so the table is read twice in all: once for the rules, once to write.
    metrics = [F.count(F.col(quote(f.column_name))).alias(f"c{i}") for i, f in enumerate(facts)]
    seen = warehouse.overwrite_observed(typed_select(df, facts), layer, table_name, metrics)
    facts = [replace(f, nonnull_after=int(seen[f"c{i}"])) for i, f in enumerate(facts)]
    return "written", int(seen["__rows"]), facts


def refine_all(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: Warehouse,
    layer: str = "silver",
    parallelism: int = 8,
    types: Mapping[str, Mapping[str, str]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Refine every table; returns ``(column report, table status)``.  The
    columns of a table that could not be typed are reported without a type.
    ``types`` sets column types by table and column name."""

    def one(item):
        name, df = item
        try:
            return name, *refine_table(df, name, warehouse, layer, (types or {}).get(name))
        except Exception as exc:  # one table's failure must not stop the others
            log.warning("%s was not typed: %s", name, exc)
            return name, f"failed: {type(exc).__name__}", None, []

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, tables.items()))
    report = []
    status = []
    for name, st, rows, facts in results:
        status.append((name, st, rows, st == "written"))
        if st not in ("written", "skipped_empty"):
            names = enumerate(tables[name].columns, 1)
            report.extend((name, i, c, normalize_name(c), None, None, None, None) for i, c in names)
        for f in facts:
            report.append(
                (f.table_name, f.position, f.source_name, f.column_name, f.data_type, f.rows, f.nonnull, f.nonnull_after)
            )
    return (
        spark.createDataFrame(report, REPORT_SCHEMA),
        spark.createDataFrame(status, TABLE_STATUS_SCHEMA),
    )


def silver_refine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type every landed table of ``base_dir`` into a fresh Silver layer and
    report each column's name, type, row count and losses."""
    wh = Warehouse(spark, fresh_location(spark, "warehouse"))
    report, _ = refine_all(spark, read_tables(spark, base_dir), wh)
    return report


#: Columns whose type must not change because of a few odd values.
DECLARED_TYPES = {
    "plano_acao": {"valor_total_plano_acao": C.MONEY_TYPE, "data_inicio_vigencia_plano_acao": "date"},
    "plano_acao_meta": {"valor_meta": C.MONEY_TYPE, "qtd_meta": "bigint"},
    "plano_acao_historico": {"data_hora_historico": "timestamp"},
    "relatorio_gestao": {"valor_executado_relatorio": C.MONEY_TYPE},
    "relatorio_gestao_analise": {"data_analise": "date"},
    "programa": {"valor_disponivel_programa": C.MONEY_TYPE},
    "programa_beneficiario": {"valor_beneficiario_programa": C.MONEY_TYPE},
}


def silver_declared_types(
    spark: SparkSession, base_dir: str, types: Mapping[str, Mapping[str, str]] = DECLARED_TYPES
) -> DataFrame:
    """Type every landed table of ``base_dir``, with declared types for some
    columns, and report each column like :func:`silver_refine`, with
    ``declared``.  Text that a declared type can't hold becomes NULL."""
    wh = Warehouse(spark, fresh_location(spark, "warehouse"))
    report, _ = refine_all(spark, read_tables(spark, base_dir), wh, types=types)
    names = [f"{t}.{c}" for t, own in types.items() for c in own]
    declared = F.concat_ws(".", "table_name", "source_name").isin(names)
    return report.select(*report.columns[:5], declared.alias("declared"), *report.columns[5:])


def silver_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refine after a run that stopped part way: a first run types only the
    first tables, the rerun types all of them, overwriting whole tables.
    Returns the final report."""
    wh = Warehouse(spark, fresh_location(spark, "warehouse"))
    tables = read_tables(spark, base_dir)
    first = dict(list(tables.items())[: max(1, len(tables) // 2)])
    refine_all(spark, first, wh)
    report, _ = refine_all(spark, tables, wh)
    return report


# Column metadata reports ---------------------------------------------------


def normalize_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed column with its normalised name, position from 1."""
    rows = []
    for name, df in read_tables(spark, base_dir).items():
        for i, c in enumerate(df.columns):
            rows.append((name, i + 1, c, normalize_name(c)))
    return spark.createDataFrame(
        rows, "table_name string, position int, source_name string, column_name string"
    )


def column_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised names shared by two or more columns of one table."""
    rows = []
    for name, df in read_tables(spark, base_dir).items():
        for col, n in sorted(name_collisions(df.columns).items()):
            rows.append((name, col, n))
    return spark.createDataFrame(rows, "table_name string, column_name string, sources int")


def _facts_by_table(spark: SparkSession, base_dir: str, with_casts: bool = True, parallelism: int = 8) -> list[ColumnFacts]:
    tables = read_tables(spark, base_dir)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        per_table = list(pool.map(lambda kv: column_facts(kv[1], kv[0], with_casts=with_casts), tables.items()))
    return [f for facts in per_table for f in facts]


def type_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each text column, the first rule all its non-null values meet."""
    rows = [
        (f.table_name, f.source_name, f.rule, rule_type(f.rule), f.nonnull)
        for f in _facts_by_table(spark, base_dir, with_casts=False)
        if f.is_text
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, rule int, data_type string, nonnull bigint"
    )


def cast_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed columns that lose values in the cast: how many, and the
    smallest lost text."""
    rows = [
        (f.table_name, f.source_name, f.data_type, f.nonnull - f.nonnull_after, f.lost_example)
        for f in _facts_by_table(spark, base_dir)
        if f.is_text and f.data_type != "string" and f.nonnull > f.nonnull_after
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, lost bigint, example string"
    )


# Value casts ---------------------------------------------------------------


def _distinct_cast(spark: SparkSession, base_dir: str, table: str, column: str, fn) -> DataFrame:
    df = read_table(spark, base_dir, table)
    if df is None:
        raise FileNotFoundError(f"{table} is not among the tables of {base_dir}")
    raw = df.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", fn(F.col("raw")).alias("value"))


def cast_bigint_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct report-to-plan id text with the integer it denotes."""
    return _distinct_cast(spark, base_dir, "relatorio_gestao", "id_plano_acao", C.to_bigint)


def cast_decimal_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct planned-value text with its two-decimal amount."""
    return _distinct_cast(spark, base_dir, "plano_acao", "valor_total_plano_acao", C.to_money)


def cast_date_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct plan start-date text with its date."""
    return _distinct_cast(spark, base_dir, "plano_acao", "data_inicio_vigencia_plano_acao", C.to_date)


def cast_timestamp_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct plan last-change text with its UTC timestamp."""
    return _distinct_cast(spark, base_dir, "plano_acao", "dt_ultima_alteracao", C.to_local_timestamp)


def cast_timestamp_iso_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct status-change time text with its instant."""
    return _distinct_cast(spark, base_dir, "plano_acao_historico", "data_hora_historico", C.to_iso_instant)


__all__ = [
    "LANDED_TABLES",
    "text_columns",
    "refine_table",
    "refine_all",
    "silver_refine",
    "silver_declared_types",
    "silver_restart",
    "normalize_columns",
    "column_name_collisions",
    "type_verdicts",
    "cast_loss_report",
    "cast_bigint_values",
    "cast_decimal_values",
    "cast_date_values",
    "cast_timestamp_values",
    "cast_timestamp_iso_values",
]


# Expected-result SQL (DuckDB, tables registered as views under their names) ------


def _text_cells_sql(tables: tuple[str, ...] = LANDED_TABLES) -> str:
    """Every text cell of the landed tables, NULLs included."""
    parts = [
        f"SELECT '{t}' AS table_name, column_name, v FROM "
        f"(FROM {t} UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE (data_atualizacao)))))"
        for t in tables
    ]
    return "\nUNION ALL\n".join(parts)


VERDICTS_SQL = (
    "WITH cells AS (\n"
    + _text_cells_sql()
    + r"""
), verdicts AS (
  SELECT table_name, column_name, count(v) AS nonnull, count(*) AS rows,
    CASE WHEN count(v) = 0 THEN 6
         WHEN bool_and(v IS NULL OR regexp_full_match(v, '[0-9]+')) THEN 1
         WHEN bool_and(v IS NULL OR regexp_full_match(v, '[0-9]+([.,][0-9]+)?')) THEN 2
         WHEN bool_and(v IS NULL OR regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) THEN 3
         WHEN bool_and(v IS NULL OR regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')) THEN 4
         WHEN bool_and(v IS NULL OR regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]+[+-][0-9]{2}:[0-9]{2}')) THEN 5
         ELSE 6 END AS rule
  FROM cells GROUP BY table_name, column_name
), typed AS (
  SELECT *, CASE WHEN column_name ILIKE '%cnpj%' THEN 'string'
                 ELSE ['bigint', 'decimal(30,2)', 'date', 'timestamp', 'timestamp', 'string'][rule] END AS data_type
  FROM verdicts
), casts AS (
  SELECT c.table_name, c.column_name, c.v, t.data_type,
    CASE t.data_type
      WHEN 'bigint' THEN CAST(TRY_CAST(c.v AS BIGINT) AS VARCHAR)
      WHEN 'decimal(30,2)' THEN CASE WHEN regexp_full_match(replace(c.v, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                                     THEN CAST(TRY_CAST(replace(c.v, ',', '.') AS DECIMAL(30,2)) AS VARCHAR) END
      WHEN 'date' THEN CAST(TRY_CAST(c.v AS DATE) AS VARCHAR)
      WHEN 'timestamp' THEN CAST(TRY_CAST(CASE WHEN regexp_matches(c.v, '([+-][0-9]{2}:[0-9]{2}|Z)$') THEN c.v
                                               ELSE c.v || '+00:00' END AS TIMESTAMPTZ) AS VARCHAR)
      ELSE c.v END AS cast_v
  FROM cells c JOIN typed t USING (table_name, column_name)
), losses AS (
  SELECT table_name, column_name, count(cast_v) AS nonnull_after,
         min(v) FILTER (WHERE v IS NOT NULL AND cast_v IS NULL) AS example
  FROM casts GROUP BY table_name, column_name
)
"""
)

TYPE_VERDICTS_SQL = VERDICTS_SQL + """
SELECT table_name, column_name, rule::INTEGER AS rule,
       ['bigint', 'decimal(30,2)', 'date', 'timestamp', 'timestamp', 'string'][rule] AS data_type, nonnull
FROM verdicts
"""

CAST_LOSS_REPORT_SQL = VERDICTS_SQL + """
SELECT t.table_name, t.column_name, t.data_type, t.nonnull - l.nonnull_after AS lost, l.example
FROM typed t JOIN losses l USING (table_name, column_name)
WHERE t.data_type <> 'string' AND t.nonnull > l.nonnull_after
"""

_NORMALIZED_NAME_SQL = (
    "trim(replace(replace(replace(replace(replace(lower(column_name), ' ', '_'), '-', '_'), '/', '_'), ':', '_'), '.', '_'))"
)
_LANDED_LIST_SQL = ", ".join(f"'{t}'" for t in LANDED_TABLES)

NORMALIZE_COLUMNS_SQL = f"""
SELECT table_name, ordinal_position::INTEGER AS position, column_name AS source_name,
       {_NORMALIZED_NAME_SQL} AS column_name
FROM information_schema.columns WHERE table_name IN ({_LANDED_LIST_SQL})
"""

COLUMN_NAME_COLLISIONS_SQL = f"""
SELECT table_name, {_NORMALIZED_NAME_SQL} AS column_name, count(*)::INTEGER AS sources
FROM information_schema.columns WHERE table_name IN ({_LANDED_LIST_SQL})
GROUP BY 1, 2 HAVING count(*) > 1
"""

SILVER_REFINE_SQL = VERDICTS_SQL + f"""
, counts AS (
  SELECT table_name, rows FROM verdicts GROUP BY table_name, rows
)
SELECT i.table_name, i.ordinal_position::INTEGER AS position, i.column_name AS source_name,
       {_NORMALIZED_NAME_SQL.replace('column_name', 'i.column_name')} AS column_name,
       coalesce(t.data_type, 'timestamp') AS data_type,
       n.rows,
       coalesce(t.nonnull, n.rows) AS nonnull_before,
       coalesce(l.nonnull_after, n.rows) AS nonnull_after
FROM information_schema.columns i
JOIN counts n ON n.table_name = i.table_name
LEFT JOIN typed t ON t.table_name = i.table_name AND t.column_name = i.column_name
LEFT JOIN losses l ON l.table_name = i.table_name AND l.column_name = i.column_name
WHERE i.table_name IN ({_LANDED_LIST_SQL})
"""

_INT_TEXT = r"'\s*[+-]?[0-9]+\s*'"

CAST_BIGINT_VALUES_SQL = rf"""
SELECT DISTINCT id_plano_acao AS raw,
  CASE WHEN regexp_full_match(id_plano_acao, {_INT_TEXT}) THEN TRY_CAST(trim(id_plano_acao) AS BIGINT) END AS value
FROM relatorio_gestao WHERE id_plano_acao IS NOT NULL
"""

CAST_DECIMAL_VALUES_SQL = r"""
SELECT DISTINCT valor_total_plano_acao AS raw,
  CASE WHEN regexp_full_match(replace(valor_total_plano_acao, ',', '.'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(replace(valor_total_plano_acao, ',', '.') AS DECIMAL(30,2)) END AS value
FROM plano_acao WHERE valor_total_plano_acao IS NOT NULL
"""

CAST_DATE_VALUES_SQL = r"""
SELECT DISTINCT data_inicio_vigencia_plano_acao AS raw,
  CASE WHEN regexp_full_match(data_inicio_vigencia_plano_acao, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN TRY_CAST(data_inicio_vigencia_plano_acao AS DATE) END AS value
FROM plano_acao WHERE data_inicio_vigencia_plano_acao IS NOT NULL
"""

CAST_TIMESTAMP_VALUES_SQL = r"""
SELECT DISTINCT dt_ultima_alteracao AS raw,
  CASE WHEN regexp_full_match(dt_ultima_alteracao, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
       THEN TRY_CAST(dt_ultima_alteracao || '+00:00' AS TIMESTAMPTZ) END AS value
FROM plano_acao WHERE dt_ultima_alteracao IS NOT NULL
"""

ISO_INSTANT_SQL = r"""CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?([+-][0-9]{{2}}:[0-9]{{2}}|Z)?')
       THEN TRY_CAST(CASE WHEN regexp_matches({c}, '([+-][0-9]{{2}}:[0-9]{{2}}|Z)$') THEN {c} ELSE {c} || '+00:00' END AS TIMESTAMPTZ) END"""

CAST_TIMESTAMP_ISO_VALUES_SQL = f"""
SELECT DISTINCT data_hora_historico AS raw, {ISO_INSTANT_SQL.format(c='data_hora_historico')} AS value
FROM plano_acao_historico WHERE data_hora_historico IS NOT NULL
"""

_DECLARED_SQL = ", ".join(f"('{t}', '{c}', '{kind}')" for t, own in DECLARED_TYPES.items() for c, kind in own.items())

# What the inferred types give, but for the declared columns.
SILVER_DECLARED_TYPES_SQL = f"""
WITH inferred AS ({SILVER_REFINE_SQL}), declared(table_name, source_name, data_type) AS (VALUES {_DECLARED_SQL}),
cells AS ({_text_cells_sql()}), kept AS (
  SELECT c.table_name, c.column_name AS source_name, count(CASE d.data_type
    WHEN 'bigint' THEN CASE WHEN regexp_full_match(v, {_INT_TEXT}) THEN TRY_CAST(trim(v) AS BIGINT)::VARCHAR END
    WHEN 'date' THEN CASE WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(v AS DATE)::VARCHAR END
    WHEN 'timestamp' THEN ({ISO_INSTANT_SQL.format(c='v')})::VARCHAR
    ELSE CASE WHEN regexp_full_match(replace(v, ',', '.'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
              THEN TRY_CAST(replace(v, ',', '.') AS DECIMAL(30,2))::VARCHAR END END) AS n
  FROM cells c JOIN declared d ON d.table_name = c.table_name AND d.source_name = c.column_name GROUP BY ALL
)
SELECT i.table_name, i.position, i.source_name, i.column_name, coalesce(d.data_type, i.data_type) AS data_type,
       d.data_type IS NOT NULL AS declared, i.rows, i.nonnull_before, coalesce(k.n, i.nonnull_after) AS nonnull_after
FROM inferred i LEFT JOIN declared d USING (table_name, source_name) LEFT JOIN kept k USING (table_name, source_name)
"""
