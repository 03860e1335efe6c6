"""Phrases and their scores against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from datatables import table_dir
from strata.llm import collocations as module
from strata.llm import queries
from strata.llm.collocations import collocations
from strata.llm.phrase_trie import PairTrie


def expected(rows, min_count, percent, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        longest = Counter()
        for p, a in f.items():
            if len(p) == 3 and a >= min_count:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], a)
        rows = []
        for p, a in f.items():
            if len(p) > 1 and a >= min_count and not (longest[p] and 100 * longest[p] >= percent * a):
                value, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-value, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -v) for i, (v, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def made_up(n=400, seed=4):
    rnd = random.Random(seed)
    words = ["the", "The", "of", "é", "Ä", "new", "york", "city", "a", "b", "x\x00y", "漢字"]
    signs = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\x0b", "! "]
    texts = ["".join(rnd.choice(words) + rnd.choice(signs) for _ in range(rnd.randrange(40))) for _ in range(n)]
    return [(t, rnd.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", None), (" . ", "xx"), ("new york city " * 30, "fr")]


@pytest.mark.parametrize("pairs", [8_000_000, 20])
def test_all_phrases(spark, monkeypatch, pairs):
    monkeypatch.setattr(module, "PAIRS", pairs)
    rows = made_up()
    docs = spark.createDataFrame([(t, x, 1) for t, x in rows], "text string, lang string, n int").repartition(3)
    for min_count, percent, most in ((3, 50, 2000), (2, 20, 7)):
        assert sorted(map(tuple, collocations(docs, min_count, percent, most).collect())) == expected(rows, min_count, percent, most)


def test_given_documents(spark):
    folder = table_dir("sf0.001")
    rows = [(r.text, r.lang) for r in queries.table(spark, folder, "documents").collect()]
    assert sorted(map(tuple, queries.phrases(spark, folder).collect())) == expected(rows, 10, 50, 2000)


def test_no_phrases(spark, no_docs):
    assert collocations(no_docs, lang_col="n").count() == 0
    assert collocations(spark.createDataFrame([("once only", "en")], "text string, lang string")).count() == 0


def test_large_counts_are_exact(spark):
    row = spark.sql("SELECT 3000000000001L AS a, 3000000000002L AS l, 3000000000003L AS r").select(module.score(*(module.F.col(c) for c in "alr"))).first()
    assert row[0] == 10**6 * 3000000000001**2 // (3000000000002 * 3000000000003)


def test_trie_finds_its_pairs():
    rnd = np.random.default_rng(1)
    for n_words, n in ((1, 1), (5, 9), (300, 4000), (40000, 60000)):
        keys = np.unique(rnd.integers(0, n_words, n) ** 2 % n_words << 32 | rnd.integers(0, n_words, n))
        trie, a, b = PairTrie(keys, n_words), rnd.integers(-1, n_words, 5000), rnd.integers(-1, n_words, 5000)
        known = {int(k): i for i, k in enumerate(keys)}
        assert trie.find(keys >> 32, keys & 0xFFFFFFFF).tolist() == list(range(len(keys)))
        assert trie.find(a, b).tolist() == [known.get(int(x) << 32 | int(y), -1) if min(x, y) >= 0 else -1 for x, y in zip(a, b)]
