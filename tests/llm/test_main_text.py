"""Main text of made-up pages whose markup misleads or leaves out end tags."""

import pytest
from pyspark.sql import Row

from ridgeline.llm.main_text import extract_main_text, main_text

LONG = "This paragraph tells a good part of the story in one plain sentence of many words."
PAGES = {
    "generated heading id": (f'<article><h2 id="related-work">Related work</h2><p>{LONG}</article>', f"Related work\n{LONG}"),
    "heading id of one word": (f'<article><h2 id="share">Share</h2><p>{LONG}</article>', f"Share\n{LONG}"),
    "section named like furniture": (f'<article><section id="social-effects"><p>{LONG}</section></article>', LONG),
    "section about a comment": (f'<article><section id="comment-on-the-law"><p>{LONG}</section></article>', LONG),
    "reader comments": (f'<article><p>{LONG}<section id="comments"><p>{LONG} So true!</section></article>', LONG),
    "item without end tag": (f"<article><ul><li class=share>Share<li>{LONG}</ul></article>", LONG),
    "nested list": (f"<article><ul><li>One<ul><li>{LONG}</ul><li>Two</ul></article>", f"One\n{LONG}\nTwo"),
    "formula": ("<article><p>The sum <math><mi>a</mi><mo>+</mo><mi>b</mi></math> is known.</article>", "The sum a+b is known."),
    "script within a sentence": ("<article><p>One <script>var x;</script>sentence.</article>", "One sentence."),
    "short page without marks": ("<h1>Closed</h1><p>The shop is closed today.", "Closed\nThe shop is closed today."),
    "wrapper of the page": (f'<form><div class="sidebar-right"><h1>Title</h1><p>{LONG}</div></form>', f"Title\n{LONG}"),
    "long advert": (f'<article><p>{LONG}</p><div class="ad-slot"><p>{LONG * 9}</p></div></article>', LONG),
    "menu and notice": (f'<div id="main-menu">Home</div><div class="cookie-banner">{LONG}</div><main><p>{LONG}</main>', LONG),
    "table cells": (f"<article><table><tr><td>One<td>{LONG}<tr><td>Two</table></article>", f"One\n{LONG}\nTwo"),
}


@pytest.mark.parametrize("name", PAGES)
def test_text_of_a_page(name):
    html, expected = PAGES[name]
    assert main_text(html) == expected


def test_every_page_of_a_table_has_its_text(spark):
    rows = [(i, html, "old", "x") for i, (html, _) in enumerate(PAGES.values())] + [(98, None, None, "x"), (99, "", "y", None)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string, words string"))
    expected = [Row(page_id=i, words="x", text=text) for i, (_, text) in enumerate(PAGES.values())]
    assert sorted(found.collect()) == [*expected, Row(page_id=98, words="x", text=""), Row(page_id=99, words=None, text="")]
