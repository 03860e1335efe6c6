"""Mix documents so that sources, languages and topics reach target weights.

Iterative proportional fitting: the tokens of every (source, language, topic)
cell are scaled to one set of target shares after another until all hold.
A document is then drawn as often as its cell's weight asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import row_key, work_table

TOLERANCE = 0.001
GROUPS = ("source", "lang", "topic")


def n_tokens(text: Column) -> Column:
    """Words between white space; at least 1, so that no document is lost."""
    return F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1)).cast("double")


def topic(text: Column) -> Column:
    """A coarse topic from the form of the text."""
    return F.when(F.contains(text, F.lit(" | ")), "tables").when(text.rlike(r"(?i)licen[sc]e"), "licences").when(F.length(text) < 500, "notes").otherwise("prose")


def tempered(cells: DataFrame, group: str, power: float) -> DataFrame:
    """Target weights (``group, share``) that lie between the present ones
    (power 1) and equal ones (power 0)."""
    sums = cells.groupBy(group).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    return sums.withColumnRenamed("raised", "share")


def raked(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """Cells (the groups and ``tokens``) with ``weight``: shares of the mix
    that meet every target up to ``tolerance``.

    A group value without a target has weight 0.  Targets of values that no
    cell has are spread over the others.  Where the targets contradict each
    other, the fit ends once a round no longer brings them closer.
    """
    shares_of = {}
    for group, shares in targets.items():
        present = cells.select(group).distinct().join(shares, group)
        total = present.agg(F.sum("share")).first()[0] or 1.0
        shares_of[group] = work_table(present.withColumn("share", F.col("share") / total), "mix-targets")
    fitted = cells.withColumn("weight", F.col("tokens") / (cells.agg(F.sum("tokens")).first()[0] or 1.0))
    before = float("inf")
    while True:
        gaps = [f"gap_{group}" for group in shares_of]
        for group, shares in shares_of.items():
            now = fitted.groupBy(group).agg(F.sum("weight").alias("now")).join(shares, group)
            factor = now.select(group, F.when(F.col("now") > 0, F.col("share") / F.col("now")).otherwise(0.0).alias("factor"), F.abs(F.col("now") - F.col("share")).alias(f"gap_{group}"))
            fitted = work_table(fitted.join(factor, group).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor"), "raked")
        worst = fitted.agg(F.max(F.greatest(*gaps, F.lit(0.0)))).first()[0] or 0.0
        fitted = fitted.drop(*gaps)
        if worst <= tolerance or worst >= before * 0.99:
            return fitted
        before = worst


def mixed(docs: DataFrame, powers: dict[str, float], size: float = 1.0, seed: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document its number of ``copies`` in a mix of ``size`` times
    the present tokens, with target shares by ``tempered``.

    All input columns stay; added are ``topic``, ``rate`` (copies expected)
    and ``copies``: the whole part of the rate, and one more with the
    probability of the rest, drawn from a hash of id and text, so that a
    rerun gives the same.  Null and empty group values are one group; a null
    text counts as one token.  Existing columns named like an added one are
    replaced.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    keys = {"source": F.coalesce(F.col("source"), F.lit("")), "lang": F.coalesce(F.col("lang"), F.lit("")), "topic": topic(text)}
    cells = docs.select(*(c.alias(k) for k, c in keys.items()), n_tokens(text).alias("tokens")).groupBy(*keys).agg(F.sum("tokens").alias("tokens"))
    cells = work_table(cells, "mix-cells")
    fitted = raked(cells, {k: tempered(cells, k, p) for k, p in powers.items()})
    total = fitted.agg(F.sum("tokens")).first()[0] or 0.0
    rates = fitted.select(F.struct(*keys).alias("mix_cell"), (F.lit(size * total) * F.col("weight") / F.col("tokens")).alias("rate"))
    drawn = F.pmod(F.xxhash64(row_key(F.col(f"`{id_col}`"), text), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        docs.drop("topic", "rate", "copies")
        .withColumns({"topic": keys["topic"], "mix_cell": F.struct(*(c.alias(k) for k, c in keys.items()))})
        .join(rates, "mix_cell")
        .drop("mix_cell")
        .withColumn("copies", (F.floor("rate") + (drawn < F.col("rate") - F.floor("rate")).cast("int")).cast("int"))
    )
