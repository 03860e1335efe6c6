"""Main text of made-up pages."""

import random

import numpy as np

from strata.llm.html_text import Tree, boosted, decoded, elements, features, main_texts, page_model
from strata.llm.page_layouts import page


def test_boosted_trees_learn_a_rule():
    x = np.random.default_rng(0).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    assert ((boosted(x, y).log_odds(x) > 0) == y).mean() > 0.98


def test_sections_of_unseen_layouts():
    model, rnd, right = page_model(), random.Random(99), []
    for _ in range(100):
        nodes = elements(Tree(page(rnd), labelled=True).root)
        kept = decoded(nodes, model.log_odds(features(nodes)))
        right += [(id(n) in kept) == bool(n.label) for n in nodes if n.label is not None]
    assert np.mean(right) > 0.97


def test_main_texts(spark):
    html = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>
    <article><h1>A  title &amp; more</h1><p><b>One
    line.<br><p>Two &lt;tags&gt;, caf&eacute;.</p><script>x("</p>")</script></article>
    <div class="comments"><p>Nice words, thank you.</p></div><footer>&copy; me</footer></body></html>"""
    rows = [(1, "u", html, 0), (1, "u", html, 0), (2, None, None, 0), (None, "u", "", 0), (3, "u", "<article><p>Open ended, with <i>words", 0)]
    got = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text long")).collect()
    text = "A title & more\n\nOne line.\n\nTwo <tags>, café."
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got) == [(0, "", 0), (1, text, len(text)), (1, text, len(text)), (2, "", 0), (3, "Open ended, with words", 22)]


def test_pages_with_data_labels_of_their_own(spark):
    html = "<article><p>The prices of this winter, as they were seen.</p><table><tr><td{}>Ten coins, or more.</td><td{}>None.</td><td{}>Two.</td></tr></table></article>"
    pages = [(1, "u", html.format(' data-label="Price"', ' data-label=""', " data-label")), (2, "u", html.format("", "", ""))]
    got = main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert len(got) == 2 and got[0].text == got[1].text and "Ten coins" in got[0].text
