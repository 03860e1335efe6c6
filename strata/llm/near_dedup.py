"""Near duplicates by MinHash: the least shingle hash under many orders.

Two documents have the same least hash as often as their shingle sets are
similar.  Each band combines a few of these; inverted lists of equal bands
find candidates, and hold few documents that are not similar.

In a list, every document is compared with one hub only, which connects most
lists.  Only the others are looked at further.  Let X be too far
from the hub H to be linked with it.  If X is linked with M all the same, at
least half of what tells M from H also tells X from H.  So differences from
the hub, rarest first, find the remaining links without pairing up the list.
They make lists again, and where those are long, each gets a hub of its own.
Whole shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.common import blocks, if_small, texts, utf8, work_table
from strata.llm.hashing import RunHashes, mixed
from strata.llm.words import word_hashes

SHINGLE = 5
PERCENT = 80
#: Each order of the hashes comes from multiplying them by an odd number.
ORDERS = np.random.default_rng(7).integers(0, 1 << 31, 180, np.uint32) * np.uint32(2) + np.uint32(1)
#: How often two sets exactly at the limit may have no band in common.
MISSED = 1e-6
#: Lists with at most this many pairs for each of their rows are paired up.
PAIRS_A_ROW = 4
#: After this many rounds of hubs the remaining lists are paired up anyway.
ROUNDS = 6


def shingle_sets(block: pa.RecordBatch, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document; with fewer words
    than ``length``, all words are one shingle."""
    words, _, _, bounds = word_hashes(*utf8(block.column("text")), lower=True)
    hashes = RunHashes(words)
    runs = hashes.all(length)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= length:
            yield np.unique(runs[a : b - length + 1])
        else:
            yield hashes.of(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)


def band_length(percent: int) -> int:
    """The most values a band can have without missing more than ``MISSED``."""
    return max([n for n in range(1, 13) if (1 - (percent / 100) ** n) ** (len(ORDERS) // n) <= MISSED], default=1)


def bands(shingles: np.ndarray, length: int) -> np.ndarray:
    """A hash of each band of ``length`` least values; none for an empty set."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(ORDERS), (1 << 32) - 1, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(least, (short[at : at + 512, None] * ORDERS).min(0), out=least)
    places = np.arange(1, len(ORDERS) + 1, dtype=np.uint64) << np.uint64(32)
    whole = len(ORDERS) // length
    return mixed(mixed(least + places)[: whole * length].reshape(whole, length).sum(1))


def _sketched(length: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = list(shingle_sets(block, length))
            sums = np.array([(s.sum(), mixed(s + np.uint64(1)).sum()) for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            sketches = pa.array([bands(s, band_length(percent)).view(np.int64) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("row_key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), sketches],
                ["doc_id", "row_key", "n_shingles", "sum_a", "sum_b", "sketch"],
            )

    return sketched


def _whole(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = [s.view(np.int64) for s in shingle_sets(block, length)]
            yield pa.RecordBatch.from_arrays([block.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return whole


def linked(common: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * common >= percent * (n + m - common)


def _with_sets(pairs: DataFrame, sets: DataFrame, a: str, b: str) -> DataFrame:
    for side in (a, b):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    return pairs.withColumn("common", F.size(F.array_intersect(f"{a}_set", f"{b}_set")))


def _stars(lists: DataFrame) -> DataFrame:
    """``key, node, hub``: every set of a list (``key, node``) with the list's hub."""
    counts = lists.groupBy("key").agg(F.count("*").alias("members"))
    # The set that shares most values with others is nearest to all of them.
    central = lists.join(counts, "key").groupBy("node").agg(F.struct(F.sum("members").alias("shared"), (-F.col("node")).alias("order")).alias("rank"))
    hubs = lists.join(central, "node").groupBy("key").agg((-F.max("rank")["order"]).alias("hub"))
    return work_table(lists.join(hubs, "key").select("key", "node", "hub"), "hubs")


def _compared(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Whether each set is linked with its hub, and what only one of them has."""
    only = F.array_except
    compared = _with_sets(stars, sets, "node", "hub").select(
        "node",
        "hub",
        linked(F.col("common"), F.size("node_set"), F.size("hub_set"), percent).alias("near"),
        F.concat(only("node_set", "hub_set"), only("hub_set", "node_set")).alias("differences"),
        F.size("node_set").alias("n"),
        F.size("hub_set").alias("n_hub"),
    )
    return work_table(compared, "hub-differences")


def _unsettled(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """The lists whose sets are not all connected yet; ``labels`` names the
    component of each set that has a link."""
    labelled = lists.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    open_lists = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    return labelled.join(open_lists, "key", "left_semi")


def _able(unsettled: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The unsettled lists without the sets that can't be linked with another
    component, as too few of their values are in any."""
    each = unsettled.select("node", "label").distinct().join(sets, "node").select("node", "label", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    shared = each.groupBy("value").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("value")
    able = each.join(shared, "value").groupBy("node", "n").agg(F.count("*").alias("common")).where(100 * F.col("common") >= percent * F.col("n"))
    left = work_table(unsettled.join(able.select("node"), "node", "left_semi").select("key", "node", "hub"), "open-lists")
    return _unsettled(left, labels)


def _shared_differences(compared: DataFrame, unsettled: DataFrame, percent: int) -> DataFrame:
    """Lists ``hub, value`` of the sets that differ from their hub in the same
    value, with the number of those ``far`` from it.  Two linked sets meet in one
    of them, unless both are linked with the hub.  Of each set, only the rarest
    differences are needed for that."""
    own = compared.join(unsettled.select("node", "hub", "label").distinct(), ["node", "hub"])
    each = own.select("hub", "node", "label", "near", "n", "n_hub", F.size("differences").alias("d"), F.explode("differences").alias("value"))
    counts = each.groupBy("hub", "value").agg(F.count("*").alias("times"), F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    order = Window.partitionBy("hub", "node").orderBy("times", "value")
    # Values that only one component has find nothing, so they take no places.
    placed = each.join(counts.drop("low", "high"), ["hub", "value"]).withColumn(
        "left_over", F.count("*").over(Window.partitionBy("hub", "node")) - F.row_number().over(order) + 1
    )
    # The least number of differences shared with any set linked with this one.
    part = (100 - percent) / (100 + percent)
    least = F.when(F.col("near"), (F.col("d") + part * (F.col("n_hub") - F.col("n"))) / 2).otherwise(F.col("d") - part * (1 + 100 / percent) * F.col("n"))
    far = F.count_if(~F.col("near")).over(Window.partitionBy("hub", "value"))
    return work_table(placed.where(F.col("left_over") >= least - 1e-6).withColumn("far", far), "shared-differences")


def _pairs(common: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` in the same list that share enough differences and are
    not connected yet."""
    sides = [common.select("hub", "value", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "label", "near", "n", "d", "left_over"))) for s in "ab"]
    most = (100 - percent) / (100 + percent) * (F.col("n_a") + F.col("n_b"))
    needed = (F.col("d_a") + F.col("d_b") - most) / 2
    alike = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    met = sides[0].where("NOT near_a").join(sides[1], ["hub", "value"]).where((F.col("label_a") != F.col("label_b")) & alike & (F.least("left_over_a", "left_over_b") >= needed - 1e-6))
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def links(nodes: DataFrame, sets_of: Callable[[DataFrame], DataFrame], percent: int, pairs_a_row: int = PAIRS_A_ROW) -> DataFrame:
    """Pairs ``a, b`` that connect all similar sets: every link, or a path.

    Lists that would give more than ``pairs_a_row`` pairs for each of their
    rows get hubs of their own first, as long as that leaves fewer pairs, so
    a large group of copies never becomes all its pairs.  The others are
    paired up at once, and so are all if the long ones give few pairs for the
    rows of all lists."""
    keys = nodes.select("node", F.explode("sketch").alias("key"))
    counts = work_table(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "sketch-lists")
    lists = work_table(keys.join(if_small(counts, 32), "key").select("key", "node"), "listed-sets")
    sets = work_table(sets_of(lists.select("node").distinct()), "shingle-sets")
    edges = crowded = None
    pairs = []
    fewest = float("inf")
    for rounds_left in reversed(range(ROUNDS)):
        stars = _stars(lists)
        compared = _compared(stars.where("node != hub").select("node", "hub").distinct(), sets, percent)
        near = compared.where("near").select(F.col("hub").alias("a"), F.col("node").alias("b"))
        edges = near if edges is None else edges.union(near)
        labels = components(edges)
        found = _shared_differences(compared, _able(_unsettled(stars, labels), labels, sets, percent), percent)
        # Each row of a list meets those far from the hub.
        long = F.col("far") > pairs_a_row
        size = found.agg(F.count("*").alias("rows"), F.sum("far").alias("pairs"), F.sum(F.when(long, F.col("far"))).alias("crowded")).first()
        if (size.pairs or 0) >= fewest:
            pairs.append(_pairs(crowded, percent))
            break
        if (size.crowded or 0) <= pairs_a_row * size.rows or not rounds_left:
            pairs.append(_pairs(found, percent))
            break
        pairs.append(_pairs(found.where(~long), percent))
        crowded, fewest = found.where(long), size.crowded
        lists = work_table(_unsettled(crowded.select(F.xxhash64("hub", "value").alias("key"), "node").distinct(), labels).select("key", "node"), "unsettled-lists")
    met = work_table(reduce(DataFrame.union, pairs).distinct(), "pairs")
    rest = _with_sets(met, sets, "a", "b").where(linked(F.col("common"), F.size("a_set"), F.size("b_set"), percent))
    return edges.union(rest.select("a", "b"))


def components(edges: DataFrame) -> DataFrame:
    """``node, label``: the smallest node that each node of ``a, b`` reaches.

    Each round takes the smallest label among the neighbours and then the
    label of that label, until nothing changes.
    """
    both = work_table(edges.union(edges.select("b", "a")).distinct(), "links")
    labels = work_table(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("other"))
        lower = labels.join(near, labels.node == near.a).select("node", F.col("label").alias("before"), F.least("label", "other").alias("label"))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        after = work_table(lower.join(jump, "label").select("node", "before", F.least("label", "next").alias("label")), "labels")
        labels = after.select("node", "label")
        if after.where("before != label").isEmpty():
            return labels


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Components of documents linked by similar sets of word shingles.

    One row per input row: ``doc_id, row_key, n_shingles, component_id`` (the
    smallest id reachable) and ``kept`` (whether that is the row's own).
    Null texts, texts without words and rows with a null id are linked with
    nothing.  Of rows that repeat an id, each is judged by its own text.
    """
    source = texts(docs, id_col, text_col)
    kind = source.schema["doc_id"].dataType.simpleString()
    sketches = work_table(source.mapInArrow(_sketched(shingle, percent), f"doc_id {kind}, row_key binary, n_shingles long, sum_a long, sum_b long, sketch array<long>"), "sketches")
    same = ["sum_a", "sum_b", "n_shingles"]
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    nodes = usable.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.first("sketch").alias("sketch"))
    nodes = work_table(nodes.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    def sets_of(wanted: DataFrame) -> DataFrame:
        rows = work_table(nodes.join(wanted, "node").select("node", "row_key"), "candidates")
        return source.join(if_small(rows, 64), "row_key").select("node", "text").mapInArrow(_whole(shingle), "node long, shingles array<long>").dropDuplicates(["node"])

    labels = components(links(nodes, sets_of, percent))
    labelled = nodes.join(labels, "node", "left").select(*same, "first_id", F.coalesce("label", "node").alias("label"))
    ids = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    found = labelled.join(ids, "label").select(*same, "component_id")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.join(found, same, "left").select("doc_id", "row_key", "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("doc_id")).alias("kept"))
