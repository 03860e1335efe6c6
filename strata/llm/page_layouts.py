"""Made-up page layouts with known main text, to fit the HTML classifier.

Each section has a tag, words for its class or id, a kind of content and
whether it belongs to the article.
"""

from __future__ import annotations

import random

MAIN = (("article", ""), ("main", ""), ("div", "content"), ("div", "post-body"), ("div", "entry-content"), ("section", "article-text"), ("div", "story"), ("div", ""), ("article", "post hentry"))
OTHER = (
    ("nav", "", "links"), ("ul", "menu", "links"), ("div", "navbar", "links"), ("div", "breadcrumb", "links"), ("header", "", "short"), ("div", "header", "links"),
    ("footer", "", "short"), ("div", "footer", "short"), ("div", "site-footer", "links"), ("aside", "", "text"), ("div", "sidebar", "links"), ("aside", "related", "links"),
    ("div", "ad", "text"), ("div", "ads banner", "short"), ("div", "advert", "text"), ("div", "sponsored promo", "text"), ("div", "cookie-notice", "text"), ("div", "notice", "short"), ("div", "consent popup", "text"),
    ("form", "", "form"), ("div", "newsletter subscribe", "form"), ("div", "share social", "links"), ("section", "comments", "comments"), ("div", "comment-list", "comments"), ("ol", "commentlist", "comments"), ("div", "reader-comments", "comments"),
)
WORDS = ("river", "stone", "a", "of", "the", "winter", "into", "letter", "green", "and", "to", "carried", "morning", "it", "was", "house")


def sentence(rnd: random.Random, most: int) -> str:
    return (" ".join(rnd.choice(WORDS) for _ in range(rnd.randint(1, most)))).capitalize() + "."


def filled(rnd: random.Random, kind: str) -> str:
    if kind == "links":
        return "".join(f'<li><a href="/{i}">{rnd.choice(WORDS)}</a></li>' for i in range(rnd.randint(2, 9)))
    if kind == "form":
        return f"<label>{sentence(rnd, 3)}</label><input name=q><button>{rnd.choice(WORDS)}</button>"
    if kind == "short":
        return rnd.choice(("<p>{}</p>", "{}", "<span>{}</span>", '<a href="/">{}</a>')).format(sentence(rnd, 9))
    if kind == "comments":
        return "".join(f'<div class="comment"><b>{rnd.choice(WORDS)}</b><p>{sentence(rnd, 60)}</p></div>' for _ in range(rnd.randint(1, 5)))
    return rnd.choice(("<p>{}</p>", "{}")).format(" ".join(sentence(rnd, 25) for _ in range(rnd.randint(1, 5))))


def paragraph(rnd: random.Random) -> str:
    body = " ".join(sentence(rnd, 30) for _ in range(rnd.choice((1, 1, 2, 4, 9))))
    if rnd.random() < 0.2:
        body = body.replace(" the ", ' <a href="/x">the</a> ')
    return rnd.choice(("<p>{}</p>",) * 6 + ("<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<p><b>{}<br>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>")).format(body)


def section(tag: str, words: str, body: str, label: int) -> str:
    name = f' class="{words}"' if words else ""
    return f'<{tag}{name} data-label="{label}">{body}</{tag}>'


def page(rnd: random.Random) -> str:
    """One page; ``data-label`` says what belongs to the article."""
    others = [section(t, w, filled(rnd, k), 0) for t, w, k in rnd.sample(OTHER, rnd.randint(2, 9))]
    parts = [paragraph(rnd) for _ in range(rnd.choice((1, 2, 5, 12, 25)))]
    if rnd.random() < 0.4:
        parts.insert(rnd.randint(0, len(parts)), others.pop())
    if rnd.random() < 0.8:
        parts.insert(0, f"<h1>{sentence(rnd, 9)}</h1>")
    main, at = section(*rnd.choice(MAIN), "".join(parts), 1), rnd.randint(0, len(others))
    body = "".join(others[:at]) + main + "".join(others[at:])
    return f"<html><body>{section('div', rnd.choice(('', 'wrapper', 'page container')), body, 1) if rnd.random() < 0.5 else body}</body></html>"
