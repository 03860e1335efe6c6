"""The trie of conversations that begin with the same turns.

A conversation is the path of its turns' digests.  The paths are put in order
and dealt out by ranges, so that nearly every node of the trie has all its
members in one shard, which finishes it by one walk over its sorted paths.
Only nodes on a path that runs on from one shard into the next are shared.
They form a small skeleton, which every shard is given: there, shards count
their own parts, and a reduction from the deepest shared nodes up adds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strata.llm.common import work_table

#: Bytes of a turn's digest and of a node's key.
KEY = 16
ROOT = bytes(KEY)
#: Ids in one row of the lists of conversations that end at a node.
PART = 10_000
NODE = "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
WALKED = f"{NODE}, n_bytes long, part long, ids array<long>"


def child_key(parent: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(parent + turn, digest_size=KEY).digest()


def same_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    n, most = 0, min(len(a), len(b)) // KEY
    while n < most and a[n * KEY : (n + 1) * KEY] == b[n * KEY : (n + 1) * KEY]:
        n += 1
    return n


@dataclass
class Node:
    """A node while paths through it are still being read."""

    key: bytes
    parent: bytes | None
    depth: int
    n_bytes: int
    conv_id: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    children: list[Node] = field(default_factory=list)

    def close(self) -> None:
        """All members are known: what the node adds to its subtree."""
        self.n_leaves = self.n_leaves if self.n_children else 1
        self.saved += (self.n_convs - 1) * self.n_bytes

    def add(self, other: Node) -> None:
        """Take in a finished child."""
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += 1
        self.n_leaves += other.n_leaves
        self.saved += other.saved

    def row(self) -> tuple:
        return (self.key, self.parent, self.conv_id, self.depth, self.parent_conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved, self.n_bytes, None, None)


def _walk(shared: set[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Finish the nodes of sorted shards.  Rows with ``ids`` list the members
    that end at a node, other rows are nodes, in part if they are shared."""
    types = pa.schema([(c.split()[0], {"binary": pa.binary(), "long": pa.int64(), "array<long>": pa.list_(pa.int64())}[c.split()[1]]) for c in WALKED.split(", ")])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        stack: list[Node] = []
        path, shard, ending, part = b"", None, [], 0

        def end_list() -> None:
            nonlocal ending, part
            if ending:
                rows.append((stack[-1].key, *[None] * 9, shard << 32 | part, ending))
                ending, part = [], part + 1

        def leave(depth: int) -> None:
            while len(stack) > depth:
                node = stack.pop()
                if node.key in shared:
                    rows.append(node.row())
                    continue
                node.close()
                for child in node.children:
                    child.parent_conv_id = node.conv_id
                    rows.append(child.row())
                node.children = []
                stack[-1].add(node)
                if stack[-1].key in shared:
                    rows.append(node.row())
                else:
                    stack[-1].children.append(node)

        for batch in batches:
            for conv_id, own_shard, own, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "shard", "path", "sizes")), strict=True):
                if own_shard != shard or own != path:
                    end_list()
                    leave(0 if own_shard != shard else same_turns(own, path) + 1)
                    shard, path = own_shard, own
                    if not stack:
                        stack.append(Node(ROOT, None, 0, 0))
                        part = 0
                    for depth in range(len(stack) - 1, len(own) // KEY):
                        above = stack[-1].key
                        stack.append(Node(child_key(above, own[depth * KEY : (depth + 1) * KEY]), above, depth + 1, sizes[depth]))
                top = stack[-1]
                top.conv_id = conv_id if top.conv_id is None else min(top.conv_id, conv_id)
                top.n_convs += 1
                ending.append(conv_id)
                if len(ending) == PART:
                    end_list()
                if len(rows) >= PART:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.types, strict=True)], schema=types)
                    rows.clear()
        end_list()
        leave(0)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.types, strict=True)], schema=types)

    return walk


def skeleton(edges: list[Row]) -> dict[bytes, tuple[bytes | None, int]]:
    """Parent and depth of every node on a path that two neighbouring shards
    share, from the first and last path of each shard, in order."""
    found: dict[bytes, tuple[bytes | None, int]] = {ROOT: (None, 0)}
    for left, right in zip(edges[:-1], edges[1:], strict=True):
        above, path = ROOT, bytes(right.first)
        for depth in range(same_turns(bytes(left.last), path)):
            key = child_key(above, path[depth * KEY : (depth + 1) * KEY])
            found[key] = (above, depth + 1)
            above = key
    return found


def reduced(parts: list[Row], shared: dict[bytes, tuple[bytes | None, int]]) -> list[Node]:
    """The shared nodes, from the sums of their parts, deepest first."""
    nodes = {}
    for r in parts:
        key = bytes(r.node)
        nodes[key] = Node(key, *shared[key], r.n_bytes, r.conv_id, None, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes)
    for node in sorted(nodes.values(), key=lambda x: -x.depth):
        node.close()
        if node.parent is not None:
            nodes[node.parent].add(node)
    for node in nodes.values():
        node.parent_conv_id = nodes[node.parent].conv_id if node.parent is not None else None
    return list(nodes.values())


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations: its nodes, and who ends where.

    A node stands for a distinct sequence of first turns (role and text); the
    root for none.  Nodes have ``node, parent, conv_id`` (smallest member),
    ``depth, parent_conv_id, n_convs`` (members), ``n_children, n_leaves``
    and ``saved_bytes``: text that need not be read again in the node's
    subtree if shared turns are read once.  The second table has ``node, part,
    ids``: the members that end at a node, ascending over its parts.

    Turns are ordered by number, null first; equal numbers by a digest of
    role and text.  Null roles and texts are empty.  Repeated rows are turns
    of their own.  Turns without a conversation id are left out.
    ``conversations`` may list ids; those without turns end at the root.
    With no conversations there are no nodes.  One conversation's digests,
    not its texts, are held in a task.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY)
    step = F.struct(F.col(f"`{turn_col}`").alias("turn"), digest.alias("digest"), F.octet_length(text).alias("n_bytes"))
    steps = turns.select(F.col(f"`{id_col}`").cast("long").alias("conv_id"), step.alias("step")).where("conv_id IS NOT NULL")
    paths = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    paths = paths.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.n_bytes").alias("sizes"))
    if conversations is not None:
        ids = conversations.select(F.col(f"`{id_col}`").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        paths = paths.join(ids, "conv_id", "full").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))
    paths = work_table(paths, "conversation-paths")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = work_table(paths.repartitionByRange(n, "path", "conv_id").withColumn("shard", F.spark_partition_id().cast("long")), "path-shards")

    # Two paths for each shard.
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    shared = skeleton(edges)
    keys = set(shared)
    ordered = shards.repartition(n, "shard").sortWithinPartitions("shard", "path", "conv_id")
    walked = work_table(ordered.mapInArrow(_walk(keys), WALKED), "trie-parts")

    ends = walked.where("ids IS NOT NULL").select("node", "part", "ids")
    nodes = walked.where("ids IS NULL").drop("part", "ids")
    skeleton_keys = F.broadcast(spark.createDataFrame([(k,) for k in keys], "node binary"))
    parts = nodes.join(skeleton_keys, "node", "left_semi")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    top = reduced(parts.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("n_bytes").alias("n_bytes"), *sums).collect(), shared)
    top_rows = spark.createDataFrame([x.row()[:9] for x in top], NODE)
    above = F.broadcast(top_rows.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    local = nodes.join(skeleton_keys, "node", "left_anti").join(above, "parent", "left")
    names = top_rows.columns
    local = local.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*names)
    return local.union(top_rows), ends


def end_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of the ids that end at each node, joined
    by commas.  The ids stream through, however many a node has."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if key != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([k for k, _ in done], pa.binary()), "ends_sha256": pa.array([h for _, h in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [state.hexdigest()]})

    return ends.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digests, "node binary, ends_sha256 string")
