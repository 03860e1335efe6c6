"""Near duplicates against all pairs of shingle sets."""

import random
import re

import pytest

from strata.llm import near_dedup
from strata.llm.near_dedup import components, near_duplicates


def expected(rows, length, percent):
    sets = {}
    for k, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[k] = {tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()
    label = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {k: (len(sets[k]), label[k]) for k in sets}


def family(rnd, n, words=120):
    """Copies of one made-up text with few to many edits, and copies of copies."""
    texts = [[f"w{rnd.randrange(2000)}" for _ in range(words)]]
    for _ in range(n - 1):
        own = list(rnd.choice(texts) if rnd.random() < 0.4 else texts[0])
        for _ in range(rnd.randrange(9)):
            own[rnd.randrange(len(own))] = f"e{rnd.randrange(9000)}"
        if rnd.random() < 0.3 and len(own) > 20:
            own = own[: len(own) - rnd.randrange(10)]
        texts.append(own)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize(("seed", "length", "percent"), [(1, 3, 85), (2, 5, 80)])
def test_families(spark, corpus, seed, length, percent):
    rnd = random.Random(seed)
    texts = [t for _, t in corpus] + family(rnd, 60) + family(rnd, 60, 40) + family(rnd, 30, 12) + ["a b c d e", "a b c d e f", "x y", "X  y", "z"]
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=length, percent=percent).collect()
    want = expected(rows, length, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_large_groups_far_from_their_hub(spark, monkeypatch):
    """Groups of near copies that share a passage, but are not linked; every
    round gives their lists new hubs."""
    monkeypatch.setattr(near_dedup.links, "__defaults__", (0,))
    rnd = random.Random(5)
    shared = [f"s{i}" for i in range(60)]
    texts = []
    for group in range(4):
        own = [f"g{group}x{i}" for i in range(35 + 5 * group)]
        for _ in range(25):
            words = shared + own
            for _ in range(rnd.randrange(4)):
                words[rnd.randrange(len(words))] = f"e{rnd.randrange(9000)}"
            texts.append(" ".join(words))
    rnd.shuffle(texts)
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, 3, 85)


def test_work_grows_with_the_rows_of_a_group(spark, monkeypatch):
    """Made-up texts with a common passage, and copies too far from each other
    to be linked: what is written for them stays in proportion to them."""
    written, plain = [], near_dedup.work_table

    def counted(df, purpose):
        table = plain(df, purpose)
        written.append(table.count())
        return table

    monkeypatch.setattr(near_dedup, "work_table", counted)
    rnd = random.Random(8)
    passage, base = [f"p{i}" for i in range(60)], [f"b{i}" for i in range(150)]
    texts = [" ".join(passage + [f"w{rnd.randrange(10**6)}" for _ in range(60)]) for _ in range(150)]
    for _ in range(150):
        own = list(base)
        for at in rnd.sample(range(150), 6):
            own[at] = f"e{rnd.randrange(10**6)}"
        texts.append(" ".join(own))
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, 3, 85)
    assert sum(written) < 300 * len(rows), written


def test_sets_with_much_of_their_own_are_settled_early(spark, monkeypatch):
    """Made-up texts with a common base, each with too many own words to be
    linked with any other: their differences are never listed."""
    listed, plain = [], near_dedup._shared_differences

    def counted(compared, unsettled, percent):
        listed.append(unsettled.count())
        return plain(compared, unsettled, percent)

    monkeypatch.setattr(near_dedup, "_shared_differences", counted)
    rnd = random.Random(3)
    texts = []
    for text in range(60):
        own = [f"b{i}" for i in range(150)]
        for n, at in enumerate(range(rnd.randrange(15), 150, 15)):
            own[at] = f"e{text}x{n}"
        texts.append(" ".join(own))
    rows = list(enumerate(texts))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows, 3, 85)
    assert listed == [0]


def test_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in random.Random(1).sample(range(40), 40)] + [(50, 51)], "a long, b long")
    assert {r.node: r.label for r in components(edges).collect()} == {**dict.fromkeys(range(41), 0), 50: 50, 51: 50}


def test_odd_and_no_rows(odd_docs, no_docs):
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(odd_docs).collect()) == [(0, 0, True)] * 2 + [(3, 3, True)] * 3
    assert near_duplicates(no_docs).count() == 0
