"""Benchmark passages and URL verdicts against plain Python readings."""

import re

from strata.llm.decontaminate import benchmark_hits
from strata.llm.url_filter import Rule, bloom_cascade, filter_urls, is_listed


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_hits(spark, docs, corpus):
    items = [(1, corpus[7][1]), (2, "One!"), (3, " ".join((corpus[20][1] or "").split(" ")[3:16])), (4, None), (5, "..."), (6, corpus[7][1][:90]), (7, "a a"), (None, "gamma1 mu2")]
    want = {}
    for i, t in corpus:
        own, hit, found = words(t), set(), set()
        for k, item in items:
            w = words(item)
            for at in range(max(1, len(w) - 9)) if w else ():
                part = w[at : at + 10]
                for p in range(len(own) - len(part) + 1):
                    if own[p : p + len(part)] == part:
                        hit.update(range(p, p + len(part)))
                        found |= {str(k)} if k is not None else set()
        want[i] = (len(own), len(hit), sorted(found))
    got = benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    assert sum(bool(x[1]) for x in want.values()) > 10


def test_only_texts_with_places_are_read_again(spark, docs):
    """Texts without a place of a benchmark window are cut into words once."""
    found = benchmark_hits(docs, spark.createDataFrame([(1, "gamma1 mu2")], "item_id long, text string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    assert "LeftSemi" in plan


def test_repeated_rows_keep_their_hits(spark, odd_docs):
    found = benchmark_hits(odd_docs, spark.createDataFrame([(1, "w3 w4 w5"), (2, "words")], "item_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in found.collect()) == [(0, 0, 0, []), (0, 60, 3, ["1"]), (3, 3, 1, ["2"]), (3, 60, 3, ["1"]), (3, 60, 3, ["1"])]


def test_no_documents_and_no_items(spark, docs, no_docs, odd_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(docs, none).where("n_hit > 0 OR size(items) > 0").count() == 0
    assert benchmark_hits(no_docs, none).count() == 0
    assert benchmark_hits(odd_docs, none).count() == 5


def test_cascade_is_exact(spark):
    keys = spark.range(20_000).selectExpr("concat('host', id) AS key", "id % 7 = 0 AS listed")
    levels = bloom_cascade(keys)
    assert len(levels) > 2
    assert keys.where(is_listed(keys.key, levels) != keys.listed).count() == 0


def test_filter_urls(spark):
    rules = [Rule("allow", "com", "/"), Rule("block", "a.com", "/en/"), Rule("allow", "www.a.com", "/en/")]
    urls = {
        "http://A.com/en/x?y#z": ("a.com", "/en/x", "a.com/en/", "block"),
        "http://www.a.com/en/": ("www.a.com", "/en/", "www.a.com/en/", "allow"),
        "http://xa.com/en/": ("xa.com", "/en/", "com/", "allow"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://m.spam.org/?q=://b.com/": ("m.spam.org", "/", None, "block"),
        "http://nospam.org?q": ("nospam.org", "", None, "allow"),
        "a.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = filter_urls(pages, rules, spark.createDataFrame([("Spam.org",), (None,)], "domain string"))
    assert [tuple(r)[1:] for r in got.orderBy("page_id").collect()] == list(urls.values())
