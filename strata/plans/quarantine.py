"""Rows with broken keys or unreadable values, set aside with every reason.

Later layers turn unreadable text into NULL and drop rows without a parent.
Here each landed table is split first: rows that pass every check go on as
they are, all others are kept beside them and say what is wrong.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.casts import to_declared
from strata.functions.names import quote
from strata.operators.joins import sized
from strata.operators.subset import key_of, key_set
from strata.plans.gold import int_key_sql
from strata.plans.graph import LANDED_FOREIGN_KEYS
from strata.plans.silver import DECLARED_TYPES, ISO_INSTANT_SQL
from strata.session import fresh_location
from strata.sources.tables import LANDED_TABLES, read_tables
from strata.sources.warehouse import Warehouse

REASONS = "quarantine_reasons"
ACCEPTED, SET_ASIDE = "accepted", "set_aside"


def _reason(failed: Column, column: str, reason: Column | str) -> Column:
    text = F.col(quote(column)).cast("string")
    why = F.lit(reason) if isinstance(reason, str) else reason
    return F.when(failed, F.struct(F.lit(column).alias("column_name"), text.alias("value"), why.alias("reason")))


def with_reasons(df: DataFrame, parents: list[tuple[str, DataFrame, str]], types: Mapping[str, str]) -> DataFrame:
    """``df`` with ``quarantine_reasons``, one entry per failed check.

    ``parents`` lists ``(column, parent table, parent column)``: the column is
    a ``null_key`` if NULL and an ``orphan`` if it denotes no integer of the
    parent column.  ``types`` lists columns whose text is ``unreadable`` if
    the type can't hold it."""
    checks = []
    out = df
    for i, (column, parent, parent_column) in enumerate(parents):
        found = f"__parent_{i}"
        keys = sized(key_set(parent, parent_column)).toDF(found)
        out = out.join(keys, key_of(df, column) == F.col(found), "left")
        why = F.when(F.col(quote(column)).isNull(), "null_key").otherwise("orphan")
        checks.append(_reason(F.col(found).isNull(), column, why))
    for column, kind in types.items():
        value = F.col(quote(column))
        checks.append(_reason(value.isNotNull() & to_declared(value, kind).isNull(), column, "unreadable"))
    none = F.array().cast("array<struct<column_name:string,value:string,reason:string>>")
    reasons = F.filter(F.array(*checks), lambda r: r.isNotNull()) if checks else none
    return out.select(*[F.col(quote(c)) for c in df.columns], reasons.alias(REASONS))


def split_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    warehouse: Warehouse,
    foreign_keys=LANDED_FOREIGN_KEYS,
    types: Mapping[str, Mapping[str, str]] = DECLARED_TYPES,
) -> None:
    """Write each table's good rows to the layer ``accepted`` and the others,
    with their reasons, to ``set_aside``.  A parent's row counts as one even
    if it is set aside itself.  A key whose parent table is absent, and a
    column that the table lacks, are not checked."""

    def one(name: str) -> None:
        df = tables[name]
        parents = [(c, tables[p], pc) for t, c, p, pc in foreign_keys if t == name and p in tables and c in df.columns]
        own = {c: kind for c, kind in types.get(name, {}).items() if c in df.columns}
        marked = with_reasons(df, parents, own)
        warehouse.overwrite(marked.where(F.size(REASONS) == 0).drop(REASONS), ACCEPTED, name)
        warehouse.overwrite(marked.where(F.size(REASONS) > 0), SET_ASIDE, name)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(one, tables))


def failures(df: DataFrame, table_name: str) -> DataFrame:
    """Rows set aside, counted by first column, load, failing column and value."""
    row = df.select(F.col(quote(df.columns[0])).cast("string").alias("row_key"), "data_atualizacao", F.explode(REASONS).alias("r"))
    by = ["row_key", "data_atualizacao", "r.column_name", "r.value", "r.reason"]
    return row.select(F.lit(table_name).alias("table_name"), *by).groupBy("table_name", *[c.removeprefix("r.") for c in by]).agg(F.count("*").alias("rows"))


def row_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split every landed table of ``base_dir`` and report each failure."""
    warehouse = Warehouse(spark, fresh_location(spark, "warehouse"))
    tables = read_tables(spark, base_dir)
    split_tables(spark, tables, warehouse)
    schema = "table_name string, row_key string, data_atualizacao timestamp, column_name string, value string, reason string, rows bigint"
    found = [failures(warehouse.read(SET_ASIDE, t), t) for t in tables]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


# Expected-result SQL (DuckDB, tables registered as views under their names) ------


def _readable_sql(c: str, kind: str) -> str:
    if kind == "bigint":
        return int_key_sql(c)
    if kind == "date":
        return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END)"
    if kind == "timestamp":
        return f"({ISO_INSTANT_SQL.format(c=c)})"
    number = f"replace({c}, ',', '.')"
    return rf"(CASE WHEN regexp_full_match({number}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST({number} AS DECIMAL(30,2)) END)"


def _failures_sql(table: str, column: str, reason: str, failed: str) -> str:
    return f"""SELECT '{table}' AS table_name, row[1] AS row_key, data_atualizacao, '{column}' AS column_name, value, {reason} AS reason, count(*) AS rows
FROM (SELECT list_value(*COLUMNS(* EXCLUDE (data_atualizacao))) AS row, data_atualizacao, {column} AS value FROM {table})
WHERE {failed} GROUP BY ALL"""


ROW_QUARANTINE_SQL = "\nUNION ALL\n".join(
    [
        _failures_sql(
            t,
            c,
            "CASE WHEN value IS NULL THEN 'null_key' ELSE 'orphan' END",
            f"NOT coalesce({int_key_sql('value')} IN (SELECT {int_key_sql(pc)} FROM {p} WHERE {int_key_sql(pc)} IS NOT NULL), false)",
        )
        for t, c, p, pc in LANDED_FOREIGN_KEYS
    ]
    + [
        _failures_sql(t, c, "'unreadable'", f"value IS NOT NULL AND {_readable_sql('value', kind)} IS NULL")
        for t in LANDED_TABLES
        for c, kind in DECLARED_TYPES.get(t, {}).items()
    ]
)
