"""Operators over web pages. All pages and addresses are made up for these tests."""

from __future__ import annotations

import time
from random import Random

import numpy as np
import pytest

from parley.llm import html_extract, url_filter
from parley.llm.page_layouts import MARK, layout
from parley.llm.page_tree import PageTree
from parley.llm.url_filter import Rule

RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "bad.org", "/"))


@pytest.fixture(scope="module")
def trees(spark):
    return html_extract.train(spark)


def test_main_text_of_unseen_layouts(trees):
    random, right = Random(99), 0
    for _ in range(200):
        page = layout(random)
        wanted = " ".join(text for _, text in PageTree(page).blocks if MARK in text)
        right += html_extract.main_text(page, trees) == wanted
    assert right >= 180


def test_broken_markup_and_character_references(trees):
    page = (
        "<nav><ul><li><a href=/>Home<li><a href=/x>More</ul></nav><script>var t='<p>no</p>'</script><article><h1>A &amp; B"
        "</h1><p>First <b>bo</b>ld,\n  text&nbsp;here.<p>Second caf&eacute; &#8364; part, with enough words to read.</article>"
        "<footer>&copy; somebody</footer>"
    )
    assert html_extract.main_text(page, trees) == "A & B First bold, text here. Second café € part, with enough words to read."
    for empty in (None, "", "   ", "<html></html>", "<script>x"):
        assert html_extract.main_text(empty, trees) == ""


def test_formulas_and_open_elements_lose_no_text(trees):
    first, last = "First part, with enough words to read.", "Last part, with as many words to read."
    formula = "<math><mi>x</mi><mo>=</mo><mn>1</mn></math>"
    page = f"<nav><a href=/>Home</a></nav><article><p>{first} If {formula}, then stop.</p><p>{last}</p></article><footer>End</footer>"
    assert html_extract.main_text(page, trees) == f"{first} If x=1, then stop. {last}"
    for tag in ("button", "svg", "object", "noscript", "select", "textarea", "iframe"):
        for page in (f"<article><p>{first} <{tag}></p><p>{last}</p></article>", f"<article><p>{first}</p><{tag}><p>{last}</p></article>"):
            assert html_extract.main_text(f"<nav><a href=/>Home</a></nav>{page}<footer>End</footer>", trees) == f"{first} {last}"


def test_odd_declarations_are_no_text(trees):
    article = "A paragraph with enough words to be read as the main text of this page, and a few more."
    for markup in ("<![ if !IE ]>", "<![foo]>", "<![]>", "<![endif]-->", "<!-- a > b -->", "<!-->", "<?php echo 1 ?>", "</ x>"):
        page = f"{markup}<nav><a href=/>Home</a></nav>{markup}<article><p>{article}{markup}</p></article>{markup}<footer>End</footer>{markup}"
        assert html_extract.main_text(page, trees) == article
        assert html_extract.main_text(markup, trees) == ""


def test_text_outside_all_parts_is_judged_like_any_other(trees):
    article = "A paragraph with enough words to be read as the main text of this page, and a few more. " * 3
    assert html_extract.main_text(f"<body>Log in<article><p>{article}</p></article>All rights reserved</body>", trees) == article.strip()
    assert html_extract.main_text(article, trees) == article.strip()


@pytest.mark.parametrize("part", ["<a ", '<a href="', "<![if ", "<!--", "<div>", "</p", "= ", "<li>", "<textarea>", "<b c=   "])
def test_a_megabyte_of_open_markup_is_read_once(part):
    before = time.process_time()
    PageTree(part * (1_000_000 // len(part)))
    assert time.process_time() - before < 20


def test_a_paragraph_and_a_link_go_on_after_a_drawing():
    tree = PageTree("<p>One <a href=/><svg><path d=M0 /><text>two</text></svg> three</a> four<svg/> five</p>")
    assert tree.tags == ["page", "p", "svg", "svg"]
    assert tree.blocks == [(1, "One"), (2, "two"), (1, "three four"), (1, "five")]
    assert tree.link_chars == [0, len(" three"), len("two"), 0]


def test_nothing_is_kept_below_a_dropped_element():
    #          page, side, text in it, main, text in it
    parents = [-1, 0, 1, 0, 3]
    assert html_extract.kept_elements(parents, np.array([0.0, -5.0, 2.0, 1.0, 3.0])) == [True, False, False, True, True]


def test_longest_rule_wins_and_aliases_follow(spark):
    canonical = '<link href="{}" rel="canonical">'
    pages = [
        (1, "http://Shop.NET/a", None),
        (2, "http://www.example.net/en/x?y#z", ""),
        (3, "http://notexample.net", ""),
        (4, "http://mirror.org/p", canonical.format("https://bad.org/p")),
        (5, "http://other.org/q", '<meta http-equiv="refresh" content="0; url=http://mirror.org/p">'),
        (6, "http://good.org/r", canonical.format("/r")),
        (7, "http://both.org/s", canonical.format("http://example.net/en/s") + canonical.format("http://bad.org/s")),
        (8, None, None),
        (9, "no address", "<link rel=canonical href=http://bad.org/>"),
        (4, "http://mirror.org/p", None),
    ]
    judged = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    assert len(judged) == len(pages)
    verdicts = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged}
    assert verdicts == {
        1: ("shop.net", "/a", "net/", "block"),
        2: ("www.example.net", "/en/x", "example.net/en/", "allow"),
        3: ("notexample.net", "", None, "allow"),
        4: ("mirror.org", "/p", None, "block"),
        5: ("other.org", "/q", None, "block"),
        6: ("good.org", "/r", None, "allow"),
        7: ("both.org", "/s", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
    }
