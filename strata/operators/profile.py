"""Data-quality operators over landed tables.

Each profile is a small number of passes over a table with partial
aggregation, whatever its width: per-column figures come from one wide
aggregate, and exact distinct counts from one unpivoted ``(column, value)``
aggregate instead of one distinct per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.casts import int_key
from strata.functions.names import quote
from strata.operators.joins import sized

LOAD_TIME = "data_atualizacao"


def _q(c: str) -> Column:
    return F.col(quote(c))


def row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows per load time, exact repeats included."""
    return df.groupBy(LOAD_TIME).agg(F.count("*").alias("rows")).select(
        F.lit(table_name).alias("table_name"), LOAD_TIME, "rows"
    )


def as_cells(df: DataFrame, table_name: str) -> DataFrame:
    """The table unpivoted to ``(table_name, column_name, value)`` with the
    value as text (NULLs kept), one row per cell."""
    cols = df.columns
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("string").alias("value")) for c in cols])
    )
    return df.select(cells.alias("cell")).select(
        F.lit(table_name).alias("table_name"), "cell.column_name", "cell.value"
    )


def distinct_per_column(df: DataFrame, table_name: str) -> DataFrame:
    """Exact distinct non-null values per column, from one aggregate over the
    unpivoted cells (partial aggregation collapses repeats map-side)."""
    return (
        as_cells(df, table_name)
        .where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(F.lit(1).alias("one"))
        .groupBy("table_name", "column_name")
        .agg(F.count("*").alias("distinct_values"))
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, distinct non-null values and the shortest and
    longest text in code points (NULL for non-text or all-NULL columns)."""
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        exprs.append(F.count_if(c.isNull()).alias(f"z{i}"))
        if isinstance(f.dataType, StringType):
            exprs.append(F.min(F.char_length(c)).alias(f"lo{i}"))
            exprs.append(F.max(F.char_length(c)).alias(f"hi{i}"))
        else:
            exprs.append(F.lit(None).cast("int").alias(f"lo{i}"))
            exprs.append(F.lit(None).cast("int").alias(f"hi{i}"))
    wide = df.agg(*exprs)
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.col(f"z{i}").alias("nulls"),
                    F.col(f"lo{i}").alias("min_length"),
                    F.col(f"hi{i}").alias("max_length"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    stats = wide.select("rows", per_col.alias("s")).select(
        F.lit(table_name).alias("table_name"), "s.column_name", "rows", "s.nulls", "s.min_length", "s.max_length"
    )
    distinct = distinct_per_column(df, table_name)
    return stats.join(distinct, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


EXACT_BELOW = 150


def approx_distinct(df: DataFrame, table_name: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct non-null values per column, from one aggregate of
    mergeable HyperLogLog sketches (``hll_sketch_agg``; with ``lg_k`` 16 the
    relative standard error is about 0.4%, so 5% is over ten errors away).
    Each sketch is one compact binary buffer, so the aggregate stays cheap
    however many columns the table has.  Columns estimated below
    ``EXACT_BELOW`` are recounted exactly, which is cheap precisely because
    they have few values."""
    exprs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        sketch = F.hll_sketch_agg(_q(c).cast("string"), lg_k)
        exprs.append(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(f"a{i}"))
    row = df.agg(*exprs).collect()[0]
    small = [c for i, c in enumerate(df.columns) if row[f"a{i}"] < EXACT_BELOW]
    exact = {}
    if small:
        exact = {
            r.column_name: r.distinct_values
            for r in distinct_per_column(df.select(*[_q(c) for c in small]), table_name).collect()
        }
    out = []
    for i, c in enumerate(df.columns):
        est = int(exact.get(c, 0)) if c in small else int(row[f"a{i}"])
        out.append((table_name, c, int(row["rows"]), est))
    return df.sparkSession.createDataFrame(
        out, "table_name string, column_name string, rows bigint, approx_distinct bigint"
    )


def exact_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, groups of identical rows and extra copies.
    Identity is every column (NULL equal to NULL), via a grouping on all
    columns; partial aggregation collapses copies before the shuffle."""
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count("*").alias("n"))
    return groups.agg(
        F.sum("n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint"),
        F.col("repeated_groups").cast("bigint"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("extra_rows"),
    )


def load_changes(df: DataFrame, table_name: str) -> DataFrame:
    """Compare each load with the previous one by the first column's text.

    A key's state in a load is its set of distinct rows (load time left
    out); two states are equal when every row of the key appears in both
    loads or in neither.  So each distinct row is grouped once with the set
    of loads holding it, and for each pair of consecutive loads a key is
    inserted, vanished, changed or unchanged according to where its rows
    appear.  Both steps are partial aggregates keyed by row or by key, so a
    key with very many rows (NULL is one key) is never gathered into one
    task.  The load list is one row per load."""
    key = df.columns[0]
    payload = [c for c in df.columns if c != LOAD_TIME]
    loads = sorted(r[0] for r in df.select(LOAD_TIME).distinct().collect())
    schema = (
        "table_name string, data_atualizacao timestamp, previous timestamp, "
        "inserted bigint, changed bigint, unchanged bigint, vanished bigint"
    )
    pairs = list(zip(loads[1:], loads[:-1]))
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    held = df.groupBy(*[_q(c) for c in payload]).agg(F.collect_set(LOAD_TIME).alias("__loads"))
    pair_col = F.explode(
        F.array(*[F.struct(F.lit(cur).alias("cur"), F.lit(prev).alias("prev")) for cur, prev in pairs])
    )
    per_row = (
        held.select(_q(key).alias("__k"), "__loads", pair_col.alias("p"))
        .select(
            "__k",
            F.col("p.cur").alias(LOAD_TIME),
            F.col("p.prev").alias("previous"),
            F.array_contains("__loads", F.col("p.cur")).alias("in_cur"),
            F.array_contains("__loads", F.col("p.prev")).alias("in_old"),
        )
        .where(F.col("in_cur") | F.col("in_old"))
    )
    per_key = per_row.groupBy(LOAD_TIME, "previous", "__k").agg(
        F.max("in_cur").alias("in_cur"),
        F.max("in_old").alias("in_old"),
        F.max(F.col("in_cur") != F.col("in_old")).alias("differs"),
    )
    summary = per_key.groupBy(LOAD_TIME, "previous").agg(
        F.count_if(F.col("in_cur") & ~F.col("in_old")).alias("inserted"),
        F.count_if(F.col("in_cur") & F.col("in_old") & F.col("differs")).alias("changed"),
        F.count_if(F.col("in_cur") & F.col("in_old") & ~F.col("differs")).alias("unchanged"),
        F.count_if(~F.col("in_cur") & F.col("in_old")).alias("vanished"),
    )
    all_pairs = df.sparkSession.createDataFrame(pairs, f"{LOAD_TIME} timestamp, previous timestamp")
    return all_pairs.join(summary, [LOAD_TIME, "previous"], "left").select(
        F.lit(table_name).alias("table_name"),
        LOAD_TIME,
        "previous",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "changed", "unchanged", "vanished")],
    )


def orphan_counts(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Rows, NULL keys, orphan rows and distinct orphan key texts of one
    foreign key, keys compared as the integers they denote."""
    pk = parent.select(int_key(_q(parent_col), parent.schema[parent_col].dataType).alias("__pk")).where(
        F.col("__pk").isNotNull()
    ).distinct()
    ck = child.select(
        _q(child_col).cast("string").alias("__raw"),
        int_key(_q(child_col), child.schema[child_col].dataType).alias("__ck"),
    )
    pk = sized(pk)
    flagged = ck.join(pk, ck["__ck"] == pk["__pk"], "left").select(
        "__raw", (F.col("__raw").isNotNull() & F.col("__pk").isNull()).alias("orphan")
    )
    return flagged.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("__raw").isNull()).alias("null_keys"),
        F.count_if("orphan").alias("orphan_rows"),
        F.count_distinct(F.when(F.col("orphan"), F.col("__raw"))).alias("orphan_keys"),
    )
