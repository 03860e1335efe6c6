"""Corpus queries: each applies one operator to a whole table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_pairs, collocations, decontaminate, exact_dedup, html_text, line_dedup, mixing, near_dedup, quality, substring_dedup, suffix_dedup, url_filter
from strata.session import table_path

#: Path rules of the crawl: Spanish and French sections are left to others.
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)
#: Names whose domains are listed under every ending that the crawl has seen.
LISTED_NAMES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")

#: Rank file of the tokenizer, in the folder TOKENIZER_DIR.
RANKS = "byte_bpe_multi_50k.tiktoken"

#: How far each group keeps its present share of tokens: 1 fully, 0 not.
MIX_POWERS = {"source": 0.7, "lang": 0.7, "topic": 0.9}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled URL."""
    pages = table(spark, folder, "pages")
    hosts = url_filter.with_host_and_path(pages.select("url")).select(F.explode(url_filter.domains(F.col("host"))).alias("domain")).distinct()
    listed = hosts.where(F.substring_index("domain", ".", 1).isin(*LISTED_NAMES))
    return url_filter.filter_urls(pages, URL_RULES, listed)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items."""
    found = decontaminate.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed from each document, and a digest of what is left."""
    left = line_dedup.without_repeated_lines(table(spark, folder, "documents"))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that a document is of good quality."""
    found = quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return found.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix with evened-out sources."""
    return mixing.mixed(table(spark, folder, "documents"), MIX_POWERS).select("doc_id", "source", "lang", "topic", "rate", "copies")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every crawled page."""
    return html_text.main_texts(table(spark, folder, "pages"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that stand in strings found more than once."""
    left = suffix_dedup.without_repeated_strings(table(spark, folder, "documents"))
    removed = F.reduce("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in passages of earlier ones."""
    left = substring_dedup.without_repeated_passages(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share most of their three-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85).drop("row_key")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they stand for."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    both = byte_pairs.decoded(byte_pairs.encoded(table(spark, folder, "documents"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))
