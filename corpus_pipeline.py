"""From raw documents to a training mix, in stages that are each written.

Run it on a folder that holds the tables ``documents``, ``labels`` and
``benchmark``:  ``run(spark, folder)`` returns the documents of the mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import without_rows, work_table
from strata.llm.decontaminate import benchmark_hits
from strata.llm.line_dedup import without_repeated_lines
from strata.llm.mixing import mixed
from strata.llm.near_dedup import near_duplicates
from strata.llm.quality import quality_scores
from strata.llm.queries import MIX_POWERS, table


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    return without_rows(docs, quality_scores(docs, table(spark, folder, "labels")).where("score < 0.5"))


def new_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repeated lines, and documents of which nothing else is left."""
    left = without_repeated_lines(docs).where("n_removed = 0 OR text RLIKE '[^ \\\\t\\\\r\\\\n]'")
    return left.withColumn("n_chars", F.length("text").cast("long")).drop("n_lines", "n_removed")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_rows(docs, near_duplicates(docs).where("NOT kept"))


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return without_rows(docs, benchmark_hits(docs, table(spark, folder, "benchmark")).where("n_hit > 0"))


def in_proportion(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix: every document drawn, with its number of ``copies``."""
    return mixed(docs, MIX_POWERS).where("copies > 0")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", good_quality),
    ("lines", new_lines),
    ("near_duplicates", one_of_each),
    ("benchmark", clean_of_benchmark),
    ("mix", in_proportion),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work_table(stage(spark, docs, folder), f"stage-{name}")
    return docs
