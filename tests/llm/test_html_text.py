"""Main text of small pages. The pages, some of them deliberately faulty, are made up for the tests."""

from __future__ import annotations

import itertools
import math
import time

import pytest

from hotgrid.llm import html_text
from hotgrid.llm.html_text import ContentModel, extract_main_text, parse
from hotgrid.llm.labelled_pages import LABELLED_PAGES

STORY = "The ferry to the island was late again today, and the few people on the pier had long stopped looking at the clock above the gate."


def elements(source):
    page = parse(source)
    return [n.tag for n in page.nodes[1:]], "".join(raw for _, _, raw in page.texts)


@pytest.mark.parametrize("source, tags, text", [
    ("""<a href="x"">one</a><p class="c">text</p><a href="y"">two</a>""", ["p"], "onetexttwo"),
    ("<p title=it's>text don't</p>", ["p"], "text don't"),
    ("""<p "class=a>one</p><p class='b'>two</p>""", ["p", "p"], "onetwo"),
    ("""<p class="a>one</p><p>two</p>""", ["p", "p"], "onetwo"),  # a value that never ends
    ("""<p title="a > b" lang = 'c > d' data-x=/e/ hidden>text</p><br/>end""", ["p"], "text end"),
    ("""<p title= >text</p><p =">more</p>""", ["p", "p"], "textmore"),
    ("text<p class=", ["p"], "text"),
])
def test_tags_end_where_browsers_end_them(source, tags, text):
    assert elements(source) == (tags, text)


def test_article_is_kept_and_menu_dropped(spark):
    page = f"""<html><body><nav class="menu"><a href="/a"">Home</a> <a href="/b"">News</a></nav>
        <article class="story"><p title=it's>{STORY}</p><p>{STORY}</p></article></body></html>"""
    pages = spark.createDataFrame([(0, page), (1, None), (2, ""), (3, "<p></p>")], "page_id long, html string")
    texts = {r.page_id: r.main_text for r in extract_main_text(pages, ContentModel(LABELLED_PAGES)).collect()}
    assert texts == {0: f"{STORY}\n\n{STORY}", 1: "", 2: "", 3: ""}


def test_end_tags_without_a_start_take_no_time():
    started = time.monotonic()
    assert elements("<i>" * 100_000 + "text" + "</q>" * 100_000) == ([], "text")
    assert time.monotonic() - started < 20


MENU = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>Contact</a></li></ul>"


@pytest.mark.parametrize("body, blocks", [
    (f"<div>{MENU}</div><div><p>{STORY}</p><p>{STORY}</p></div><div><a href='/i'>Imprint</a></div>", [STORY, STORY]),
    (f"<div>{MENU}</div><div>{STORY}</div><div>{STORY}</div>", [STORY, STORY]),
    (f"<h1>The ferry</h1><p>{STORY}</p>", ["The ferry", STORY]),
    (f"<nav>{MENU}</nav><h1>The ferry</h1><p>{STORY}</p><p>Nobody minded.</p><footer>All rights</footer>", ["The ferry", STORY, "Nobody minded."]),
    (f"<div class='post has-comments'><p>{STORY}</p></div><div class='comments'><div class='comment'><p>{STORY}</p></div></div>", [STORY]),
    (f"<div class='sidebar content'><p>{STORY}</p>{MENU}</div><div class='entry-content'><p>{STORY}</p></div>", [STORY]),
    (f"<div>{MENU}</div><div class='footer'>All rights</div>", []),
])
def test_short_articles_stay_and_menus_go(body, blocks):
    assert ContentModel(LABELLED_PAGES).main_text(f"<html><body>{body}</body></html>") == "\n\n".join(blocks)


def test_marginals_equal_enumerating_all_states():
    model = ContentModel(LABELLED_PAGES)
    page = parse(f"<div class='post'><h1>The ferry</h1><p>{STORY}</p><div class='ad'>Buy</div></div><ul class='menu'><li><a href='/'>Home</a></li></ul><p>{STORY}</p>")
    weight, content = 0.0, [0.0] * len(page.nodes)
    for states in itertools.product((0, 1), repeat=len(page.nodes) - 1):
        states = (0, *states)  # the page itself is no content
        log = 0.0
        for node, state in list(zip(page.nodes, states))[1:]:
            log += sum(model.looks.get(look, (0.0, 0.0))[state] for look in html_text._looks(node))
            log += model.step[page.nodes[node.parent].hint, node.hint][states[node.parent]][state]
        weight += math.exp(log)
        content = [total + state * math.exp(log) for total, state in zip(content, states)]
    assert model.marginals(page)[1:] == pytest.approx([total / weight for total in content[1:]], abs=1e-6)
