"""Main texts of small pages written for these tests, whole and broken ones."""

from __future__ import annotations

import pytest

from cinemetric.llm.page_text import main_text, with_main_text

LINE = "Rain fell on the old harbour all night, and the boats stayed in."
ARTICLE = f"<h1>The  harbour</h1><p>{LINE}<p><b>{LINE}<br>&lt;end&gt;</p><p>Short.</p>"
TEXT = f"The harbour\n{LINE}\n{LINE} <end>\nShort."
AROUND = (
    "<header><h1>Daily paper</h1></header><nav><ul><li><a href='/a'>Home</a></ul></nav>"
    f'<div class="cookie-notice"><p>{LINE}</div>',
    f'<aside><p>{LINE}</aside><section id="comments"><p>{LINE * 9}</section><form>{LINE}</form>'
    f"<div class='ad'>{LINE}</div><script>var t = '<p>{LINE}</p>';</script><footer>&copy; {LINE}</footer>",
)


@pytest.mark.parametrize("core", ["<article>{}</article>", "<main><div>{}</div></main>", '<div class="text with-sidebar">{}</div>'])
@pytest.mark.parametrize("end", ["</body></html>", ""])
def test_article_without_what_surrounds_it(core, end):
    before, after = AROUND
    page = f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body>{before}{core.format(ARTICLE)}{after}{end}"
    assert main_text(page) == TEXT


def test_heading_outside_the_densest_block_stays():
    assert main_text(f"<div><h2>Title</h2><div><p>{LINE}</p><p>{LINE}</p></div></div>") == f"Title\n{LINE}\n{LINE}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        (" \n", ""),
        ("plain text", "plain text"),
        ("a < b <3 <p>c", "a < b <3\nc"),
        ("<p>x<!-- never closed <p>y", "x"),
        ("<p>x<script>never closed <p>y", "x"),
        ("<p>whole<p class='broken", "whole"),
        ("<p>a<b>b</p><p>c</b>d</p>e", "ab\ncd\ne"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a\nb\nc"),
        ("<p title='a > b'>c&nbsp;d&#x65;</p>", "c de"),
        ("</div></p>x</b>", "x"),
    ],
)
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_deep_and_repeated_marks_end():
    for part in ("<div>", "<b><i>", "<li><ul>", "<a b='", "<!--"):
        main_text(part * 30_000 + "x" + "</b>" * 30_000)


def test_table_of_pages(spark):
    rows = [(1, f"<article>{ARTICLE}</article>", "old", "k"), (2, None, None, "k"), (2, None, None, "k"), (3, "<p>" + "word " * 900_000, "", None)]
    pages = spark.createDataFrame(rows, "page_id bigint, html string, text string, n_chars string")
    found = with_main_text(pages)
    assert found.columns == ["page_id", "n_chars", "text"]
    got = sorted((r["page_id"], r["text"]) for r in found.collect())
    assert got == [(1, TEXT), (2, ""), (2, ""), (3, ("word " * 900_000).strip())]
    assert with_main_text(pages.limit(0)).count() == 0
