"""Exact copies and repeated lines against plain Python readings."""

import hashlib

from pyspark.sql import functions as F

from strata.llm.exact_dedup import BASES, exact_duplicates, fingerprints, joined
from strata.llm.hashing import byte_codes, powers
from strata.llm.line_dedup import LONG, edges, without_repeated_lines


def test_joined_fingerprint_is_that_of_the_whole():
    import numpy as np

    codes, tables = [byte_codes(i) for i in range(2)], [powers(b, 1 << 16)[::-1].copy() for b in BASES]
    body = np.random.default_rng(1).integers(0, 256, 200_000).astype(np.uint8)
    whole, left, right = (fingerprints(x, codes, tables) for x in (body, body[:123], body[123:]))
    assert whole == [joined(a, b, len(body) - 123, base) for a, b, base in zip(left, right, BASES, strict=True)]


def test_exact_duplicates(docs, corpus):
    got = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    same = {}
    for i, t in corpus:
        same.setdefault(t or "", []).append(i)
    assert len(got) == len(corpus)
    for i, t in corpus:
        group = same[t or ""]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(group), len(group), i == max(group))
        assert got[i].text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_exact_duplicates_of_odd_and_no_rows(odd_docs, no_docs):
    rows = exact_duplicates(odd_docs).collect()
    assert sorted(r.group_size for r in rows) == [1, 1, 3, 3, 3]
    assert exact_duplicates(no_docs).count() == 0


def near(a, b):
    """At most one word added, removed or replaced, in lines of
    which the longer has five words or more."""
    a, b = a.split(" "), b.split(" ")
    if len(a) > len(b):
        a, b = b, a
    return a == b or len(b) >= 5 and any(a[:i] == b[:i] and (a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :] and len(a) == len(b)) for i in range(len(b)))


def test_repeated_lines(docs, corpus):
    seen, want = [], {}
    for i, t in corpus:
        keep = []
        for x in (t or "").split("\n"):
            body = x.strip()
            if not body or not any(near(body, y) for y in seen):
                keep.append(x)
            seen += [body] if body else []
        want[i] = keep
    got = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert len(got) == len(corpus)
    assert {i: r.text.rstrip("\n") for i, r in got.items()} == {i: "\n".join(k).rstrip("\n") for i, k in want.items()}
    assert sum(r.n_removed for r in got.values()) > 20


def test_short_lines_repeat_only_equal_ones(spark):
    text = "Yes.\nNo.\nsee the next page\nsee the last page\nYes.\nsee the very next page\nsee the very last page"
    left = without_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert left.text.split("\n") == ["Yes.", "No.", "see the next page", "see the last page"]


def test_repeated_lines_of_odd_and_no_rows(odd_docs, no_docs):
    assert without_repeated_lines(odd_docs).count() == 5
    assert without_repeated_lines(no_docs).count() == 0


def test_long_line_is_kept_whole(spark):
    text = " ".join(f"w{i}" for i in range(5000))
    assert [r.text for r in without_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()] == [text]


def test_long_lines_are_compared_whole(spark):
    words = [f"w{i}" for i in range(1200)]
    start = " ".join(words)
    edited = " ".join([*words[:9], "longer", *words[10:]])
    swapped = " ".join([*words[:500], words[501], words[500], *words[502:]])
    same_start = start + " " + " ".join(f"v{i}" for i in range(900))
    periodic = "a b " * 4000 + "c"
    rows = [start, edited, swapped, same_start, periodic, periodic.replace("a", "x", 1), "b a " * 4000 + "c", "word " * 20_000 + "end"]
    left = without_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_removed for r in left] == [0, 1, 0, 0, 0, 1, 0, 0]
    assert [r.text for r in left if not r.n_removed] == [rows[i] for i in (0, 2, 3, 4, 6, 7)]


def test_the_differing_word_may_have_any_length(spark):
    links = ["https://example.org/" + c * n for c, n in (("a", 60), ("b", 300))]
    rest = " ".join(f"w{i}" for i in range(39))
    rows = [f"Read more about it at {links[0]}", f"Read more about it at {links[1]}", f"{rest} {links[0]}", f"{links[1]} {rest}", f"{rest} {links[1]}", rest]
    left = without_repeated_lines(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.n_removed for r in left] == [0, 1, 0, 0, 1, 1]


def test_edges_of_lines_one_word_apart(spark):
    rows = []
    for n in range(LONG, 140):
        words = [f"w{i}" for i in range(n)]
        for at in range(n):
            rows += [(" ".join(words), " ".join([*words[:at], *new, *words[at + 1 :]])) for new in ([], ["new"])]
    pairs = spark.createDataFrame(rows, "a string, b string")
    assert pairs.where(~F.arrays_overlap(edges(F.col("a")), edges(F.col("b")))).count() == 0
