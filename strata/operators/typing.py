"""Type inference and casting of landed text tables.

The facts a table needs (non-null counts and how many values break each
shape rule) come from one aggregate over the table, however many columns it
has; only that single result row reaches the driver.  The values each chosen
cast keeps, and the smallest value it loses, come from a second aggregate
over only those casts, or are counted while the typed table (one ``select``
of casts) is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions import casts as C
from strata.functions.names import name_collisions, normalize_name, quote

# Inference rules in priority order: (rule number, whole-value shape, type).
RULES: tuple[tuple[int, str, str], ...] = (
    (1, C.DIGITS, "bigint"),
    (2, C.PLAIN_DECIMAL, C.MONEY_TYPE),
    (3, C.ISO_DATE, "date"),
    (4, C.LOCAL_TIMESTAMP, "timestamp"),
    (5, C.OFFSET_TIMESTAMP, "timestamp"),
)
STRING_RULE = 6


@dataclass(frozen=True)
class ColumnFacts:
    table_name: str
    position: int
    source_name: str
    column_name: str
    is_text: bool
    rows: int
    nonnull: int
    rule: int
    data_type: str
    nonnull_after: int
    lost_example: str | None
    declared: bool = False


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _pinned(name: str, pinned_substrings: tuple[str, ...]) -> bool:
    low = name.lower()
    return any(p in low for p in pinned_substrings)


# With ``signed=True`` the two numeric rules also accept a leading minus.
SIGNED_RULES = {1: r"^-?[0-9]+\z", 2: r"^-?[0-9]+([.,][0-9]+)?\z"}


def _rule_exprs(c: str, i: int, signed: bool) -> list[Column]:
    col = F.col(quote(c))
    out = [F.count(col).alias(f"n{i}")]
    for rule, shape, _ in RULES:
        shape = SIGNED_RULES.get(rule, shape) if signed else shape
        out.append(F.count_if(col.isNotNull() & ~col.rlike(shape)).alias(f"m{i}_{rule}"))
    return out


def _cast(c: Column, data_type: str, declared: bool) -> Column:
    return C.to_declared(c, data_type) if declared else C.to_inferred(c, data_type)


def column_facts(
    df: DataFrame,
    table_name: str,
    pinned_substrings: tuple[str, ...] = ("cnpj",),
    signed: bool = False,
    money_type: str = C.MONEY_TYPE,
    with_casts: bool = True,
    types: Mapping[str, str] | None = None,
) -> list[ColumnFacts]:
    """Infer every column's type from its non-null values and count what its
    cast keeps.

    The whole column decides, unless ``types`` names a type for it.  ``signed``
    lets the numeric rules accept a leading minus; ``money_type`` sets the
    decimal type.
    With ``with_casts=False`` the second aggregate is skipped and
    ``nonnull_after`` is left at -1 for typed columns, for callers that count
    cast survivors while writing the typed table.

    Two aggregates, whatever the width of the table: the first counts, per
    text column, the non-null values and those breaking each rule; the second
    evaluates only the chosen cast of each typed column (values kept and the
    smallest value lost).  A rule wins when every value matches it; rules 4
    and 5 both give timestamp.  All-NULL columns, non-text columns and
    columns whose name contains a pinned substring keep their type."""
    texts = set(text_columns(df))
    names = df.columns
    exprs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(names):
        if c in texts:
            exprs.extend(_rule_exprs(c, i, signed))
        else:
            exprs.append(F.count(F.col(quote(c))).alias(f"n{i}"))
    row = df.agg(*exprs).collect()[0].asDict()
    rows = int(row["rows"])

    chosen: dict[int, tuple[int, str]] = {}
    for i, c in enumerate(names):
        if c not in texts:
            continue
        rule = STRING_RULE
        if int(row[f"n{i}"]) > 0:
            for r, _, _ in RULES:
                if row[f"m{i}_{r}"] == 0:
                    rule = r
                    break
        data_type = "string" if _pinned(c, pinned_substrings) else rule_type(rule)
        if data_type == C.MONEY_TYPE:
            data_type = money_type
        chosen[i] = (rule, (types or {}).get(c, data_type))

    cast_exprs: list[Column] = []
    for i, (_, data_type) in chosen.items():
        if data_type != "string" and with_casts:
            col = F.col(quote(names[i]))
            cast = _cast(col, data_type, names[i] in (types or {}))
            cast_exprs.append(F.count(cast).alias(f"k{i}"))
            cast_exprs.append(F.min(F.when(col.isNotNull() & cast.isNull(), col)).alias(f"e{i}"))
    casts = df.agg(*cast_exprs).collect()[0].asDict() if cast_exprs else {}

    facts = []
    for i, c in enumerate(names):
        nonnull = int(row[f"n{i}"])
        if c not in texts:
            dtype = df.schema[c].dataType
            facts.append(
                ColumnFacts(
                    table_name, i + 1, c, normalize_name(c), False, rows, nonnull, 0, dtype.simpleString(), nonnull, None
                )
            )
            continue
        rule, data_type = chosen[i]
        if data_type == "string":
            after, example = nonnull, None
        elif not with_casts:
            after, example = -1, None
        else:
            after, example = int(casts[f"k{i}"]), casts[f"e{i}"]
        facts.append(
            ColumnFacts(
                table_name, i + 1, c, normalize_name(c), True, rows, nonnull, rule, data_type, after, example, c in (types or {})
            )
        )
    return facts


def rule_type(rule: int) -> str:
    """The type a rule number stands for (rule 6 is text)."""
    return "string" if rule == STRING_RULE else RULES[rule - 1][2]


def typed_select(df: DataFrame, facts: list[ColumnFacts]) -> DataFrame:
    """Rename every column to its normalised name and cast text columns to
    their inferred type, keeping rows and column order.  Raises when two
    names collide after normalisation."""
    clashes = name_collisions(df.columns)
    if clashes:
        raise ValueError(f"column names collide after normalisation: {sorted(clashes)}")
    cols = []
    for f in facts:
        src = F.col(quote(f.source_name))
        expr = _cast(src, f.data_type, f.declared) if f.is_text and f.data_type != "string" else src
        cols.append(expr.alias(f.column_name))
    return df.select(*cols)
