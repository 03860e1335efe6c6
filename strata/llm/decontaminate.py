"""Find benchmark passages in documents by a prefix-filtered join.

Every benchmark item is cut into windows of words.  A document that holds a
window holds all its shingles, so it is enough to look for the rarest one:
only there is the whole window compared.  Rarity is counted over all
documents.  Only DataFrame functions run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import if_small, let, texts, work_table
from strata.llm.url_filter import ascii_lower

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
SHINGLE = 3


def words(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def shingles(tokens: Column, length: int) -> Column:
    """A hash for each run of ``length`` words, in order."""
    last = F.size(tokens) - (length - 1)
    at = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(at, lambda i: F.xxhash64(*(F.get(tokens, i + j) for j in range(length))))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows: ``window_id, body`` (words) and the ``items`` that
    hold them.  An item of fewer words is one window."""
    tokens = items.select("doc_id", words(F.col("text")).alias("tokens")).where(F.size("tokens") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("tokens") - (window - 1), F.lit(1)))
    each = tokens.select("doc_id", F.explode(F.transform(starts, lambda i: F.slice("tokens", i, window))).alias("body"))
    return each.groupBy("body").agg(F.collect_set(F.col("doc_id").cast("string")).alias("items")).withColumn("window_id", F.xxhash64("body"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = WINDOW) -> DataFrame:
    """Mark the words of each document that lie in an occurrence of a window.

    One row per input row: ``doc_id, row_key, n_words, n_hit, items`` (sorted ids of
    the items found, as text).  Null and empty texts have no words and no
    hits; neither have items without words.  Items with a null id count in
    ``n_hit`` only.  Rows equal in id and text get equal results.
    """
    source = texts(docs, id_col, text_col)
    windows = work_table(item_windows(texts(benchmark, item_col, "text"), window), "benchmark-windows")
    sizes = [r[0] for r in windows.select(F.least(F.size("body"), F.lit(SHINGLE))).distinct().collect()]
    none = F.array().cast("array<string>")
    if not sizes:
        return source.select("doc_id", "row_key", F.size(words(F.col("text"))).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), none.alias("items"))
    counts = found = None
    for length in sizes:  # one pass, unless items are shorter than a shingle
        counts, part = _candidates(source, windows.where(F.least(F.size("body"), F.lit(SHINGLE)) == length), length)
        found = part if found is None else found.union(part)
    spans = work_table(found.groupBy("row_key").agg(F.collect_set(F.struct("start", "body", "items")).alias("spans")), "benchmark-places")
    # Only texts with such a place are read again.
    held = source.join(if_small(spans.select("row_key"), 64), "row_key", "left_semi").join(spans, "row_key")
    exact = let(words(F.col("text")), lambda tokens: F.filter("spans", lambda s: F.slice(tokens, s["start"] + 1, F.size(s["body"])) == s["body"]))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + F.size(s["body"]) - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("spans", lambda s: s["items"]))))
    hits = held.select("row_key", exact.alias("spans")).select("row_key", F.size(covered).cast("long").alias("n_hit"), items.alias("items")).dropDuplicates(["row_key"])
    return counts.join(hits, "row_key", "left").select("doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))


def _candidates(source: DataFrame, windows: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The number of words of each document, and the places (``row_key,
    start``) where a window's rarest shingle occurs and the rest fits before
    the document's end."""
    parts = windows.select("window_id", "body", "items", F.posexplode(shingles(F.col("body"), length)).alias("offset", "shingle"))
    # Every document has this value before its shingles, so all keep a row.
    before = F.lit(0).cast("long")
    known = work_table(parts.select("shingle").union(source.sparkSession.range(1).select(before)).distinct(), "benchmark-shingles")
    run = let(words(F.col("text")), lambda tokens: F.struct(F.size(tokens).cast("long").alias("n_words"), F.concat(F.array(before), shingles(tokens, length)).alias("shingles")))
    placed = source.select("doc_id", "row_key", run.alias("run")).select("doc_id", "row_key", "run.n_words", F.posexplode("run.shingles").alias("place", "shingle"))
    rows = work_table(placed.join(if_small(known, 16), "shingle").withColumn("at", F.col("place") - 1).drop("place"), "shingle-places")
    counts, seen = rows.where("at < 0").select("doc_id", "row_key", "n_words"), rows.where("at >= 0")
    rarity = seen.groupBy("shingle").agg(F.count("*").alias("n"))
    counted = parts.join(rarity, "shingle", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    needed = counted.groupBy("window_id").agg(F.min_by(F.struct("shingle", "offset"), F.struct("n", "offset")).alias("first"))
    needed = work_table(needed.select("window_id", "first.*").join(windows, "window_id"), "needed-shingles")
    places = seen.join(if_small(needed, 400), "shingle").where("at >= offset").select("row_key", (F.col("at") - F.col("offset")).alias("start"), "body", "items")
    return counts, places
