"""Long repeats against brute force over all windows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import repeats, substring_dedup, suffix_dedup
from strata.llm.substring_dedup import without_repeated_passages
from strata.llm.suffix_arrays import repeated_starts, suffix_array
from strata.llm.suffix_dedup import without_repeated_strings


def test_suffix_array():
    random = np.random.default_rng(0)
    for _ in range(150):
        text = np.r_[random.integers(1, random.integers(2, 6), random.integers(1, 150)), 0].astype(np.uint16)
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_repeated_starts():
    random = np.random.default_rng(1)
    for _ in range(150):
        length = int(random.integers(1, 8))
        bodies = [random.integers(0, 3, random.integers(0, 30)).astype(np.uint8) for _ in range(random.integers(1, 6))]
        seen = Counter(bytes(b[i : i + length]) for b in bodies for i in range(len(b) - length + 1))
        for body, found in zip(bodies, repeated_starts(bodies, length), strict=True):
            assert found.tolist() == [i + length <= len(body) and seen[bytes(body[i : i + length])] > 1 for i in range(len(body))]


def without_bytes(rows, length):
    seen = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
    out = []
    for k, t in rows:
        gone = set()
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append((k, len(t), len(gone), bytes(c for i, c in enumerate(t) if i not in gone)))
    return out


def without_words(rows, length):
    first, out = {}, []
    words = [(k, re.findall(r"[^\x20\x09-\x0D]+", t)) for k, t in rows]
    for k, w in words:
        for i in range(len(w) - length + 1):
            first[tuple(w[i : i + length])] = min(k, first.get(tuple(w[i : i + length]), k))
    for k, w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < k:
                gone.update(range(i, i + length))
        out.append((k, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def removed(row):
    return sum(s.end - s.start for s in row.spans)


def test_strings_and_passages(docs, corpus):
    got = [(r.doc_id, r.n_bytes, removed(r), bytes(r.kept)) for r in without_repeated_strings(docs).collect()]
    want = without_bytes([(i, (t or "").encode()) for i, t in corpus], 200)
    assert sorted(got) == want
    assert sum(x[2] > 0 for x in want) > 10
    got = [tuple(r) for r in without_repeated_passages(docs).collect()]
    want = without_words([(i, t or "") for i, t in corpus], 13)
    assert sorted(got) == want
    assert sum(x[2] > 0 for x in want) > 10


@pytest.mark.parametrize("seed", [1, 2])
def test_few_letters(spark, seed):
    """Periodic texts, in which seeds repeat within a window."""
    rnd = random.Random(seed)
    rows = [(i, " ".join(rnd.choice("ab") * rnd.choice((1, 1, 30)) for _ in range(rnd.randrange(120)))) for i in range(25)]
    rows += [(25, "ab " * 300), (26, "ab " * 90), (27, "a" * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.n_bytes, removed(r), bytes(r.kept)) for r in without_repeated_strings(docs).collect()]
    assert sorted(got) == without_bytes([(i, t.encode()) for i, t in rows], 200)
    assert sorted(tuple(r) for r in without_repeated_passages(docs).collect()) == without_words(rows, 13)


def test_odd_and_no_rows(odd_docs, no_docs):
    assert sorted(removed(r) for r in without_repeated_strings(odd_docs).collect()) == [0, 0, 229, 229, 229]
    assert sorted(r.n_removed for r in without_repeated_passages(odd_docs).collect()) == [0, 0, 0, 60, 60]
    assert without_repeated_strings(no_docs).count() == without_repeated_passages(no_docs).count() == 0


def test_a_passage_in_many_surroundings_is_dealt_to_several_shards(spark, monkeypatch):
    rnd, most = random.Random(3), 1 << 14
    some = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(12)) for _ in range(40)]
    rows = []
    for i in range(500):
        before, after = (rnd.choice(some) if rnd.random() < 0.2 else " ".join(f"w{rnd.randrange(10**6)}" for _ in range(40)) for _ in range(2))
        rows.append((i, f"{before} one very common passage of nine words in all {after}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def small(judge):
        def judged(bodies, *more):
            assert sum(map(len, bodies)) < 3 * most
            return judge(bodies, *more)

        return judged

    monkeypatch.setattr(repeats, "SHARD_BYTES", most)
    monkeypatch.setattr(suffix_dedup, "repeated_starts", small(repeated_starts))
    monkeypatch.setattr(substring_dedup, "passages", small(substring_dedup.passages))
    got = [(r.doc_id, r.n_bytes, removed(r), bytes(r.kept)) for r in without_repeated_strings(docs, length=100).collect()]
    want = without_bytes([(i, t.encode()) for i, t in rows], 100)
    assert sorted(got) == want and sum(x[2] > 0 for x in want) > 10
    got, want = sorted(tuple(r) for r in without_repeated_passages(docs).collect()), without_words(rows, 13)
    assert got == want and sum(x[2] > 0 for x in want) > 10


@pytest.mark.parametrize("remove", [without_repeated_strings, without_repeated_passages])
def test_texts_are_shuffled_once(spark, tmp_path, capsys, remove):
    spark.createDataFrame([(i, "some words " * 40) for i in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    large = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in large}
    try:
        for k, v in large.items():
            spark.conf.set(k, v)
        remove(spark.read.parquet(f"{tmp_path}/docs")).explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    plan = capsys.readouterr().out
    assert re.search(r"ReusedExchange \[doc_id#\d+L?, text#\d+, row_key#\d+\]", plan), plan


def test_removed_runs_end_with_their_text(spark):
    """Neighbouring rows that are removed whole, with empty ones between them."""
    rnd = random.Random(6)
    same = " ".join(f"é{rnd.randrange(10**6)}" for _ in range(50))
    rows = [(i, t) for i, t in enumerate([same, same, "", "  ", same, f" {same}  last ", f"first\n{same}\tlast", ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, r.n_bytes, removed(r), bytes(r.kept), len(r.spans)) for r in without_repeated_strings(docs).collect())
    assert [x[:4] for x in got] == without_bytes([(i, t.encode()) for i, t in rows], 200)
    assert [x[4] for x in got] == [1, 1, 0, 0, 1, 1, 1, 0]
    assert sorted(tuple(r) for r in without_repeated_passages(docs).collect()) == without_words(rows, 13)
