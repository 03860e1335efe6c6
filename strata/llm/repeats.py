"""Long repeats across documents: seeds find candidates, shards decide them.

The steps are the same for strings of bytes and of words:

1. every document is cut into stretches of windows that share a seed;
2. seeds that occur once are dropped, and those with too much different text
   around them for one shard are made longer, which deals it to several;
3. of stretches that are equal throughout, the earliest and the latest stand
   for all, and their text goes to the shard of its seed;
4. a function decides within each shard which windows repeat;
5. the verdicts go back to every document that holds such a stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import blocks, if_small, utf8, work_table
from strata.llm.seeds import longer, stretches, with_longer_seeds

#: Text decided at once; a shard holds all stretches of its seeds.
SHARD_BYTES = 1 << 20
#: Symbols of a block, where each starts and ends in it, and where documents start among them.
Split = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
#: From stretches and the ranks of their documents to a mask of repeated windows for each.
Judge = Callable[[list[np.ndarray], np.ndarray], list[np.ndarray]]
PLACE = "row_key binary, seed long, span long, first int, at int, size int"


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False]))
    return edges[::2], edges[1::2]


def _placed(split: Split, length: int, seed: int, crowded: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of all windows or, if there are ``crowded`` seeds of one size
    after another, those of their windows with seeds of the next size."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            body, starts = utf8(block.column("text"))
            symbols, begin, end, bounds = split(body, starts)
            x, size = stretches(symbols, bounds, length, seed), seed
            for seeds in crowded:
                chosen = np.isin(x["seed"], seeds)
                x, size = with_longer_seeds(symbols, {k: v[chosen] for k, v in x.items()}, length, size), longer(length, size)
            doc, first, last = x["doc"], x["first"], x["last"]
            at = begin[first]
            columns = [x["seed"], x["span"], first - bounds[doc], at - starts[doc], end[last + length - 1] - at]
            kinds = [pa.int64()] * 2 + [pa.int32()] * 3
            out = [pa.array(c.astype(k.to_pandas_dtype()), k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(doc)), block.column("row_key").take(pa.array(doc)), *out], ["doc_id", "row_key", "seed", "span", "first", "at", "size"])

    return place


def _judged(judge: Judge) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows come sorted by seed; those of a seed are decided together."""

    def decide(rows: pa.Table) -> pa.RecordBatch:
        body, starts = utf8(rows.column("body").combine_chunks())
        ranks = pc.rank(rows.column("doc_id"), "ascending", null_placement="at_start", tiebreaker="dense").to_numpy()
        found = judge([body[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)], ranks)
        spans = [runs(mask) for mask in found]
        lists = [pa.array([s[i] for s in spans], pa.list_(pa.int32())) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([rows.column(c).combine_chunks() for c in ("seed", "span", "later", "doc_id")] + lists, ["seed", "span", "later", "doc_id", "starts", "ends"])

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            seeds = batch.column("seed").to_numpy()
            _, begins = utf8(batch.column("body"))
            edges = np.r_[0, np.flatnonzero(seeds[1:] != seeds[:-1]) + 1]
            if held and held[-1].column("seed")[-1].as_py() == seeds[0]:
                edges = edges[1:]
            cut = 0
            for edge in edges:
                if size + begins[edge] - begins[cut] >= SHARD_BYTES:
                    yield decide(pa.Table.from_batches([*held, batch.slice(cut, edge - cut)]))
                    held, size, cut = [], 0, int(edge)
            held.append(batch.slice(cut))
            size += begins[-1] - begins[cut]
        if held:
            yield decide(pa.Table.from_batches(held))

    return judged


def shared_stretches(source: DataFrame, split: Split, length: int, seed: int) -> DataFrame:
    """Stretches whose seed occurs more than once.  While the different text
    around a seed is too much for a shard, its stretches get longer seeds; a
    seed as long as a window has no different text around it."""
    kind = source.schema["doc_id"].dataType.simpleString()
    rows, size, crowded, done = source, seed, [], []
    while True:
        places = rows.mapInArrow(_placed(split, length, seed, crowded), f"doc_id {kind}, {PLACE}")
        shared = work_table(places.groupBy("seed").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).where("n > 1").select("seed", "bytes"), "shared-seeds")
        found = work_table(places.join(if_small(shared.select("seed"), 16), "seed"), "stretches")
        large = shared.where(F.col("bytes") > SHARD_BYTES).select("seed")
        if size == length or large.isEmpty():
            break
        kinds = found.join(if_small(large, 16), "seed").groupBy("seed", "span").agg((F.max("size") * F.least(F.count("*"), F.lit(2))).alias("bytes"))
        large = work_table(kinds.groupBy("seed").agg(F.sum("bytes").alias("bytes")).where(F.col("bytes") > SHARD_BYTES).select("seed"), "crowded-seeds")
        seeds = large.toArrow().column("seed").to_numpy()
        if not len(seeds):
            break
        crowded, size = [*crowded, seeds], longer(length, size)
        done.append(found.join(F.broadcast(large), "seed", "left_anti"))
        again = work_table(found.join(F.broadcast(large), "seed", "left_semi").select("row_key").distinct(), "crowded-rows")
        rows = source.join(if_small(again, 32), "row_key", "left_semi").select(*source.columns)
    for part in done:
        found = found.unionByName(part)
    return found


def with_repeats(source: DataFrame, split: Split, length: int, seed: int, judge: Judge) -> DataFrame:
    """``doc_id, text, spans`` for each row of ``texts()``: starts and ends, in
    symbols, of the parts covered by repeats (they may overlap; null: none).

    Both joins with the texts deal out the same rows by the same key in one
    plan, so Spark shuffles the texts once.  The first would also drop null
    keys, of which there are none; the second has to say so to be the same."""
    kind = source.schema["doc_id"].dataType.simpleString()
    source = source.where("row_key IS NOT NULL")
    found = shared_stretches(source, split, length, seed)

    place = F.struct("doc_id", "row_key", "at", "size")
    kinds = found.groupBy("seed", "span").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count("*").alias("copies"))
    both = F.array(F.struct(F.lit(False).alias("later"), F.col("a").alias("place")), F.struct(F.lit(True).alias("later"), F.col("b").alias("place")))
    picked = kinds.select("seed", "span", F.explode(F.when(F.col("copies") > 1, both).otherwise(F.slice(both, 1, 1))).alias("x"))
    picks = picked.select(F.col("x.place.row_key").alias("row_key"), F.struct("seed", "span", "x.later", "x.place.at", "x.place.size").alias("pick"))
    cut = F.transform("picks", lambda p: F.struct(p["seed"].alias("seed"), p["span"].alias("span"), p["later"].alias("later"), F.substring("body", p["at"] + 1, p["size"]).alias("body")))
    bodies = (
        source.join(picks.groupBy("row_key").agg(F.collect_list("pick").alias("picks")), "row_key")
        .select("doc_id", "picks", F.col("text").cast("binary").alias("body"))
        .select("doc_id", F.explode(cut).alias("part"))
        .select("doc_id", "part.*")
    )
    shards = bodies.repartition("seed").sortWithinPartitions("seed")
    judged = shards.mapInArrow(_judged(judge), f"seed long, span long, later boolean, doc_id {kind}, starts array<int>, ends array<int>")

    verdict = F.arrays_zip("starts", "ends")
    verdicts = judged.groupBy("seed", "span").agg(
        F.min(F.struct("doc_id")).alias("earliest"), F.max(F.when(~F.col("later"), verdict)).alias("own"), F.max(F.when(F.col("later"), verdict)).alias("others")
    )
    verdicts = verdicts.where("size(own) > 0 OR size(others) > 0")
    mine = F.when(F.struct("doc_id") == F.col("earliest"), F.col("own")).otherwise(F.col("others"))
    spans = F.transform(mine, lambda r: F.struct((F.col("first") + r["starts"]).alias("start"), (F.col("first") + r["ends"] + (length - 1)).alias("end")))
    marked = found.join(verdicts, ["seed", "span"]).select("row_key", spans.alias("spans")).where("size(spans) > 0")
    spans = marked.groupBy("row_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return source.join(spans, "row_key", "left").select("doc_id", "text", "spans")


def covered(spans: pa.Array, starts: np.ndarray) -> np.ndarray:
    """Mask of the symbols of a block that lie in any of the ``spans`` of their
    text; texts begin at ``starts`` (one more entry: the end)."""
    counts = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    base, places = np.repeat(starts[:-1], counts), spans.flatten()
    first, last = (np.bincount(base + places.field(x).to_numpy(zero_copy_only=False), minlength=starts[-1] + 1) for x in ("start", "end"))
    return np.cumsum(first - last)[:-1] > 0


def chosen_bytes(kind: pa.DataType, body: np.ndarray, keep: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The bytes of each text of a block that ``keep`` marks, as one value."""
    offsets = np.r_[0, np.cumsum(keep)][starts].astype(np.int32)
    return pa.Array.from_buffers(kind, len(starts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(body[keep])])
