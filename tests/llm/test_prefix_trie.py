"""The trie of conversations against one built from whole prefixes."""

import hashlib
import random
from collections import defaultdict

import pytest

from strata.llm.prefix_trie import end_digests, prefix_trie


def expected(conversations):
    """Nodes as tuples, from ``{conv_id: ((role, text), ...)}``."""
    members = defaultdict(list)
    for c, path in conversations.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0)
    return sorted(
        (min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], hashlib.sha256(",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)).encode()).hexdigest())
        for p, m in members.items()
    )


def built(spark, conversations, shards):
    rows = [(c, i, *turn, "x") for c, path in conversations.items() for i, turn in enumerate(path)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        nodes, ends = prefix_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
        got = nodes.join(end_digests(ends), "node", "left").drop("node", "parent").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    none = hashlib.sha256(b"").hexdigest()
    return sorted(tuple(-1 if x is None else x for x in tuple(r)[:-1]) + (r[-1] or none,) for r in got)


@pytest.mark.parametrize(("seed", "shards"), [(1, 1), (2, 7), (3, 40)])
def test_shared_beginnings(spark, seed, shards):
    # Made-up chat turns.
    rnd = random.Random(seed)
    conversations = {c: tuple((rnd.choice(["user", ""]), rnd.choice(["yes", "nö", ""])) for _ in range(rnd.randrange(7))) for c in range(150)}
    conversations |= dict.fromkeys(range(200, 320), (("user", "hello"), ("assistant", "hello"), ("user", "bye")))
    conversations |= {400: (("user", "long"),) * 300, 401: (("user", "long"),) * 299, 10_000: (), -5: (("a", "bc"),), -6: (("ab", "c"),)}
    assert built(spark, conversations, shards) == expected(conversations)


def test_odd_and_no_rows(spark):
    kind = "conv_id long, turn long, role string, text string"
    # Made-up chat turns: no id, no number, no role, no text, a repeated row.
    rows = [(None, 0, "user", "lost"), (1, 3, None, None), (1, None, "user", "first"), (1, 3, None, None), (2, 0, "user", "first")]
    nodes, ends = prefix_trie(spark.createDataFrame(rows, kind))
    assert sorted((r.depth, r.conv_id, r.n_convs, r.saved_bytes) for r in nodes.collect()) == [(0, 1, 2, 5), (1, 1, 2, 5), (2, 1, 1, 0), (3, 1, 1, 0)]
    assert sorted(r.ids for r in ends.collect()) == [[1], [2]]
    nodes, ends = prefix_trie(spark.createDataFrame([], kind))
    assert nodes.count() == ends.count() == end_digests(ends).count() == 0
