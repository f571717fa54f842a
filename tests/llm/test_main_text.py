"""Main-text extraction: known pages, tables of the model, and marginals against a sum over all states."""

from __future__ import annotations

import itertools
import math

import pytest

from starmart.llm import main_text as MT

#: Made-up pages: an article between a menu, an advert and comments, with and without telling names.
WORDS = "the quick brown fox jumps over the lazy dog and runs into the dark wood before anybody sees it."


def _page(i, article="article", other=('nav', 'div class="ad"', 'div class="comments"')):
    menu, advert, comments = ((f"<{tag}>", f"</{tag.split()[0]}>") for tag in other)
    blocks = [f"Title {i} &amp; more", f"{WORDS} {i}", "Short.", f"<b>{i}</b>\n {WORDS} <a href='x'>link</a> {WORDS}"]
    links = "".join(f"<li><a href='{j}'>Part {j}</a>" for j in range(5))
    html = (f"<html><head><title>t</title><style>p {{}}</style></head><body>{menu[0]}<ul>{links}</ul>{menu[1]}"
            f"{advert[0]}Buy {i} now{advert[1]}<{article}><h1>{blocks[0]}</h1>" + "".join(f"<p>{b}" for b in blocks[1:])
            + f"</{article.split()[0]}>{comments[0]}<p>I say {WORDS}</p><p>So do I {i}</p>{comments[1]}<script>x('<p>')</script></body>")
    return html, f"Title {i} & more\n\n{WORDS} {i}\n\nShort.\n\n{i} {WORDS} link {WORDS}"


@pytest.fixture(scope="module")
def model(spark):
    pages = [_page(i) for i in range(40)] + [_page(i, "div", ("header", "aside", "section class='replies'")) for i in range(40)]
    return MT.train(spark.createDataFrame([*pages, (None, "x"), ("<p>x", None)], "html string, text string"))


@pytest.mark.parametrize("layout", [(), ("div",), ("main", ("div id='menu'", "aside", "ol class='comment-list'"))])
def test_new_pages(model, layout):
    html, text = _page(99, *layout)
    assert model.main_text(html) == text


def test_odd_pages(spark, model):
    long_text = " ".join([WORDS] * 20_000)
    rows = [(1, None, "a"), (2, "", "a"), (3, "<", "a"), (4, "<article><p>" + WORDS, "a"), (5, "<script>" + WORDS, "a"),
            (6, f"<article><p>{WORDS}&nbsp;&eacute;<br>x</p></div></p></article>", "a"), (7, f"<article><p>{long_text}</p>", "a"),
            (None, "<div>" * 3000 + f"<article><p>{WORDS}", "a"), (7, "<!-- " + WORDS, "a")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = MT.extract_main_text(pages, model)
    assert sorted(found.columns) == ["html", "page_id", "text"]
    texts = [(r.page_id, r.text) for r in found.collect()]
    assert sorted(texts, key=repr) == sorted([
        (1, ""), (2, ""), (3, "<"), (4, WORDS), (5, ""), (6, WORDS + " é x"), (7, long_text), (None, WORDS), (7, "")], key=repr)
    assert MT.extract_main_text(pages.limit(0), model).collect() == []


def test_marginals_are_exact(model):
    page = MT._Page("<body><div class='ad'>Buy now</div><div><p>One sentence.<p>Two <a href='x'>links</a></div>")
    chars, features = MT._features(page)
    own = [[math.prod(model.seen[f][s] for f in node if f in model.seen) for s in MT.STATES] for node in features]
    own = [[a, 0.0, c] if text else [a, b, c] for text, (a, b, c) in zip(page.texts, own)]
    totals = [[0.0] * 3 for _ in own]
    for states in itertools.product(MT.STATES, repeat=len(own)):
        weight = math.prod(o[s] for o, s in zip(own, states)) * math.prod(
            model.children[page.roles[p]][states[p]][s] for p, s in zip(page.parents[1:], states[1:]))
        for node, state in enumerate(states):
            totals[node][state] += weight
    expected = [[w / sum(t) for w in t] for t in totals]
    found = model._marginals(page, chars, [list(o) for o in own])
    assert all(a == pytest.approx(b, abs=1e-9) for a, b in zip(found, expected))
