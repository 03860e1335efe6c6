"""Remove lines that repeat an earlier line, but for at most one word.

Two lines are one word apart if leaving out the same word of both, or one word
of the longer one, gives equal words.  Every line therefore emits a hashed key
of itself and of each variant without one word.  Lines that share a variant
and its gap are all one word apart, so comparing each with the earliest is
enough and no pairs within a group arise.  Only DataFrame functions run on the
executors.

Lines of fewer than ``WORDS`` words, such as headings, repeat only equal ones,
or are the variant of a longer one.  An edit leaves half of the other words
alone on one of its sides, so long lines whose first and last words no
different line shares emit no keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import if_small, let, row_key, texts, work_table

#: Of two lines one word apart, the longer has so many words at least: a line
#: shares four fifths of its words with what it repeats.
WORDS = 5
#: Lines of fewer words are all compared.
LONG = 20


def lines(text: Column) -> Column:
    return F.split(text, "\n")


def kept_text(text: Column, removed: Column) -> Column:
    return F.array_join(F.filter(lines(text), lambda x, i: ~F.array_contains(removed, i)), "\n")


def n_words(body: Column) -> Column:
    return F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit(""))) + 1


def edges(body: Column) -> Column:
    """Hashes of the first and the last words of a long line.  Their number is
    the largest power of two that one edit surely leaves alone on one side; it
    follows from the longer of two lines, which may have one word more."""

    def size(longer: Column) -> Column:
        return F.pow(F.lit(2), F.floor(F.log2(F.floor(longer / 2)))).cast("int")

    def part(n: Column) -> Column:
        return F.call_function("substring_index", body, F.lit(" "), n)

    def of(n: Column) -> Column:
        both = F.array_distinct(F.array(size(n), size(n + 1)))
        return F.flatten(F.transform(both, lambda k: F.array(F.xxhash64(part(k)), F.xxhash64(part(-k), F.lit(1)))))

    return let(n_words(body), of)


def variants(lines_of: DataFrame) -> DataFrame:
    """``line_id, gap, variant`` of each line itself and of it without one word:
    which word is left out, and the sum of the hashes of those that stay."""

    def weight(word: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(word), 2)

    def wrapped(total: Column) -> Column:
        # 62 bits, so that no sum of two overflows, however long the line.
        return total.bitwiseAND(F.lit((1 << 62) - 1))

    words = F.split("body", " ")
    all_gaps = F.when(F.size(words) >= WORDS, words).otherwise(F.array().cast("array<string>"))
    total = F.aggregate(words, F.lit(0).cast("long"), lambda sofar, word: wrapped(sofar + weight(word)))
    # In a row of its own, as a value beside the explode is computed for each word.
    whole = lines_of.select("line_id", total.alias("total"), F.concat(F.array(F.lit("")), all_gaps).alias("words"))
    each = whole.select("line_id", "total", F.posexplode("words").alias("gap", "word"))
    return each.select("line_id", "gap", F.when(F.col("gap") == 0, F.col("total")).otherwise(wrapped(F.col("total") - weight(F.col("word")))).alias("variant"))


def ordered_rests(lines_of: DataFrame) -> DataFrame:
    """``line_id, gap, rest`` as in ``variants``, but ``rest`` also depends on
    the order of the words.

    Each word is hashed with its distance from the end, which is one less for
    the words before the gap.  Running totals give all gaps of a line in one
    pass."""
    words = lines_of.select("line_id", F.split("body", " ").alias("words"))
    each = words.select("line_id", F.size("words").alias("n"), F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("gap", "word"))

    def placed(distance: Column) -> Column:
        return F.when(F.col("gap") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("word", distance))

    hashed = each.select("line_id", "gap", placed(F.col("n") - F.col("gap") - 1).alias("before"), placed(F.col("n") - F.col("gap")).alias("after"))
    line = Window.partitionBy("line_id")
    total = F.bit_xor("after").over(line)
    moved = F.bit_xor(F.col("before").bitwiseXOR(F.col("after"))).over(line.orderBy("gap").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hashed.select("line_id", "gap", total.bitwiseXOR(moved).bitwiseXOR(F.col("before")).alias("rest"))


def one_word_apart(distinct: DataFrame, keys: DataFrame) -> DataFrame:
    """``line_id`` of lines one word apart from an earlier one.

    Variants that share a key are checked by their words, in order.  Lines
    without the same gap are all one word apart, so each meets the earliest of
    them; a line that is itself the variant meets each."""
    shared = keys.groupBy("variant").agg(F.min("line_id").alias("one"), F.max("line_id").alias("another")).where("one < another")
    shared = work_table(shared.select("variant"), "shared-variants")
    near = work_table(keys.join(if_small(shared, 16), "variant", "left_semi").select("line_id", "gap", "variant"), "lines-of-variants")
    rests = ordered_rests(distinct.join(if_small(near, 24), "line_id", "left_semi"))
    near = work_table(rests.join(if_small(near, 24), ["line_id", "gap"]), "checked-variants")
    same = ["variant", "rest"]
    replaced = near.join(near.groupBy(*same, "gap").agg(F.min("line_id").alias("other")), [*same, "gap"]).where("other < line_id")
    added = near.where("gap > 0").join(near.where("gap = 0").select(*same, F.col("line_id").alias("other")), same).where("other != line_id")
    return replaced.select("line_id").union(added.select(F.greatest("line_id", "other"))).distinct()


def repeated_lines(source: DataFrame) -> DataFrame:
    """``row_key, removed`` (numbers of the lines to remove, from 0) for each
    row of ``texts()`` with such lines."""
    each = source.select("doc_id", "row_key", F.posexplode(lines(F.col("text"))).alias("line_no", "body"))
    each = each.withColumn("body", F.btrim("body", F.lit(" \t\r\n"))).where("body != ''")
    line = F.xxhash64("body").alias("line")
    parts = work_table(each.where(n_words(F.col("body")) >= LONG - 1).select(F.explode(edges(F.col("body"))).alias("edge"), line), "line-edges")
    shared = parts.groupBy("edge").agg(F.count("*").alias("n"), (F.min("line") < F.max("line")).alias("varied")).where("n > 1")
    shared = work_table(shared.select("edge", "varied"), "shared-edges")
    wanted = work_table(parts.join(if_small(shared, 16), "edge").groupBy("line").agg(F.max("varied").alias("varied")), "lines-to-compare")
    # Short lines are all compared; of the long ones, those that share an edge.
    varied = F.when(n_words(F.col("body")) < LONG, F.lit(True)).otherwise(F.col("varied")).alias("varied")
    placed = each.select("*", line).join(if_small(wanted, 16), "line", "left").select(F.struct("doc_id", "row_key", "line_no").alias("place"), "body", varied)
    placed = work_table(placed.where("varied IS NOT NULL"), "line-places")
    distinct = placed.groupBy("body", "varied").agg(F.min("place").alias("first")).orderBy("first")
    ranked = work_table(distinct.withColumn("line_id", F.monotonically_increasing_id()), "distinct-lines")
    changed = ranked.where("varied")
    keys = work_table(variants(changed), "line-variants")
    near = work_table(one_word_apart(ranked, keys), "near-lines").withColumn("near", F.lit(True))
    digest = [F.xxhash64("body").alias("digest"), F.xxhash64(F.lit(1), "body").alias("digest_1")]
    verdicts = ranked.join(if_small(near, 16), "line_id", "left").select(*digest, "first", F.coalesce("near", F.lit(False)).alias("near"))
    removed = placed.select("place", *digest).join(verdicts, ["digest", "digest_1"]).where(F.col("near") | (F.col("place") != F.col("first")))
    return removed.groupBy("place.row_key").agg(F.collect_set("place.line_no").alias("removed"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every line that equals an earlier line or is within one word of
    it, if the longer of both has five words or more.
    Earlier is a smaller id, or the same id and a smaller line number.

    All rows and columns stay; the text becomes what is left, and ``n_lines``
    and ``n_removed`` are added.  Lines are judged on the input, without
    white space at their ends; blank lines stay.  Null and empty texts come
    back empty.  Rows equal in id and text keep the same lines.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    found = repeated_lines(texts(docs, id_col, text_col)).withColumnsRenamed({"row_key": "_row_key", "removed": "_removed"})
    found = if_small(work_table(found, "removed-lines"), 64 + 8 * F.size("_removed"))
    joined = docs.withColumn("_row_key", row_key(F.col(f"`{id_col}`"), text)).join(found, "_row_key", "left")
    counts = {"n_lines": F.size(lines(text)).cast("long"), "n_removed": F.coalesce(F.size("_removed"), F.lit(0)).cast("long")}
    return joined.withColumns({**counts, text_col: F.when(F.col("_removed").isNull(), text).otherwise(kept_text(text, F.col("_removed")))}).drop("_row_key", "_removed")
