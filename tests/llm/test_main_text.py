"""Main text of pages made up for the tests."""

from __future__ import annotations

import itertools
import random

import pytest

from hydrorank.llm import main_text

ARTICLE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header><a href="/">Home</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work for you.</div>
<article><h1>Rain &amp; rivers</h1><p>It   rained<br>all &#233;t&eacute;.<p>So.</p><div class="ad">Buy this boat, today only.</div>
<ul><li>First<li>Second</ul><!-- <p>not this</p> --><p title="a > b">The <b>river</b> <a href="/r">rose</a>.</p>
<form><label>Mail</label><button>Send</button></form>
<section id="comments"><h2>Comments</h2><p>What a long and thoughtful piece this was, thank you for writing it.</p></section></article>
<aside><p>Another long text that stands beside the article and belongs to something else.</p></aside><footer>&copy; nobody</footer></body></html>"""
WANTED = "Rain & rivers\n\nIt rained all été.\n\nSo.\n\nFirst\n\nSecond\n\nThe river rose."


@pytest.mark.parametrize("html, text", [
    (ARTICLE, WANTED), (ARTICLE.replace("article>", "main>").upper().replace("&AMP;", "&amp;").replace("&EACUTE;", "&Eacute;").replace("&#233;", "&#201;"), WANTED.upper()),
    (None, ""), ("", ""), (" \n", ""), ("<nav><a>Only a menu</a></nav>", ""), ("<article><p>" + "word " * 50000, "word " * 49999 + "word"),
    ("<p>A plain page of one long paragraph, without any markup around it, is its own article.", "A plain page of one long paragraph, without any markup around it, is its own article.")])
def test_main_text(html, text):
    assert main_text.main_text(html, main_text.fit_layouts()) == text


@pytest.mark.parametrize("html", ["<" * 50000, "<div>" * 50000 + "x", "<!--" * 50000, "<a href='" * 50000, "<p>a" * 20000, "<li>a" * 20000, "&#xD800;&#0;&bogus;"])
def test_broken_pages_are_read(html):
    main_text.main_text(html, main_text.fit_layouts())


def test_cuts_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(200):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-1, 1) for _ in range(n)]
        ties = [(a, b, rng.random()) for a, b in ((rng.randrange(n), rng.randrange(n)) for _ in range(12)) if a != b]
        cost = lambda kept: sum(abs(s) for s, k in zip(scores, kept) if (s > 0) != k) + sum(w for a, b, w in ties if kept[a] != kept[b])
        assert cost(main_text.cheapest_cut(scores, ties)) == pytest.approx(min(map(cost, itertools.product((True, False), repeat=n))))


def test_every_row_gets_a_result(spark):
    rows = [(1, "u", ARTICLE, "x"), (1, "u", ARTICLE, "x"), (2, None, None, None), (None, "v", "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = main_text.extract_main_text(pages)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [(1, "u", WANTED, len(WANTED))] * 2 + [(2, None, "", 0), (None, "v", "", 0)]))
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
