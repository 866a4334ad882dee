"""Tests for HTML-to-text rendering, using synthetic and often deliberately malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsebook.llm.html_text import MAX_ALIGNED_WIDTH, extract_text, render
from lapsebook.llm.queries import page_texts
from tests.llm.corpus import make_pages_df, read_table_rows, add_clashing_columns
from tests.support import collect_multiset

RENDER_CASES = {
    "inline": ("a<b>b</b> <i> c </i>\n\td&amp;&nbsp;&#233;", "ab c d&\xa0é"),
    "blocks": (
        "<h1>T</h1><div>a</div><div><div>b</div></div><p>c</p><p>d</p>",
        "T\n\na\nb\n\nc\n\nd",
    ),
    "breaks": ("<br>a<br>b<br/><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "implied paragraph ends": ("<p>a<p><b>b<div>c</div>d</p>e", "a\n\nb\n\nc\nd\n\ne"),
    "implied head end": ("<html><head><title>T</title><meta charset=x>a", "a"),
    "misnested formatting": ("<b>a<p>b</b>c</p>d", "a\n\nbc\n\nd"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>",
        "* a\n  9. b\n     c\n  10. d\n* e",
    ),
    "item numbers": (
        "<ol><li hidden>x<li>a<li value=5>b<li>c</ol>",
        "1. a\n5. b\n6. c",
    ),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>",
        "a\n  b\nc\n\n  d",
    ),
    "preformatted": ("a<pre>\n b  <i>c</i>\r\n\r\n\td</pre>", "a\n\n b  c\n\n\td"),
    "scripts": (
        '<script>x="</p><p>"</script><style>p{}</style><!-- <p>x -->a<template><p>x</template>b',
        "ab",
    ),
    "hidden": (
        '<p hidden>x<p style="color:red; DISPLAY : none">x<p>a<dialog>x</dialog>',
        "a",
    ),
    "visibility": (
        '<div style="visibility:hidden">x<b style="visibility:visible">a</b></div>',
        "a",
    ),
    "style rules": (
        "<style>.ad,#x{display:none}@media print{.n{display:none}}</style>"
        '<i class="big ad">x</i><i id=x>x</i><i class=n>a</i>'
        '<i class=ad style="display:block">b</i>',
        "a\nb",
    ),
    "implied table tags": (
        "<table><caption>T</caption><th>name<th>n"
        "<tr><td>ab<td align=right>100<tr><td>c<td align=right>2",
        "T\nname  n\nab    100\nc       2",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>b<br>bb<td>c<tr><td>d<td>e"
        "<tr><td colspan=2>wide one<td>f</table>",
        "a  b      c\n   bb\n   d      e\nwide one  f",
    ),
    "nested table": (
        "<table><td><table><td>a<td>b<tr><td>c</table><td>d</table>e",
        "a  b  d\nc\n\ne",
    ),
    "wide characters": (
        "<table><td>日本<td>a<tr><td>b<td>c</table>",
        "日本  a\nb     c",
    ),
    "text astray in a table": ("<table>a<tr><td>b</td></tr></table><td>c", "a\nb\n\nc"),
    "impossible reference": (f"a&#{'9' * 5000};b", "a\ufffdb"),
    "cut off in a tag": ("a < b <a href='x", "a < b"),
    "cut off in a comment": ("a<![if x]>b<![?]>c<!-- x", "abc"),
    "cut off in a reference": ("a &amp b &co", "a & b &co"),
}

FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "a b p li ol dd h1 pre span".split()
    ),
    *(
        f"<{slash}{tag}>"
        for slash in ("", "/")
        for tag in "table caption thead tr td br".split()
    ),
    "<td colspan=3 rowspan=2>",
    "<td colspan=x rowspan=-1>",
    "<!-- x -->",
    *[" word "] * 8,
]


@pytest.mark.parametrize("case", RENDER_CASES)
def test_rendering(case):
    markup, expected = RENDER_CASES[case]
    assert render(markup)[1] == expected


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=60))
def test_arbitrary_tag_order_preserves_text(fragments):
    assert render("".join(fragments))[1].count("word") == fragments.count(" word ")


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><td>"])
def test_deep_nesting_preserves_text(opening):
    assert render(f"{opening}word " * 2000)[1].count("word") == 2000


def test_oversized_cell_does_not_pad_every_row():
    text = render(f"<table><td>{'x' * 100_000}<td>y" + "<tr><td>a<td>b" * 100)[1]
    first_line, *other_lines = text.split("\n")
    assert first_line == "x" * 100_000 + "  y"
    assert {len(line) for line in other_lines} == {MAX_ALIGNED_WIDTH + 1}


def test_extract_text_handles_null_empty_and_duplicate_rows(spark):
    page = "<title> A\n&lt;B </title>c"
    rows = [(1, None, None), (None, "u", ""), (2, "u", page), (2, "u", page)]
    actual_df = extract_text(
        add_clashing_columns(make_pages_df(spark, rows), "text", "title")
    )
    assert collect_multiset(actual_df) == {
        (1, None, None, ""): 1,
        (None, "u", None, ""): 1,
        (2, "u", "A <B", "c"): 2,
    }


def test_query_preserves_all_visible_letters(spark, small):
    def extract_letters(text: str) -> str:
        return "".join(filter(str.isalpha, text))

    markup_pattern = re.compile(
        r"<(script|style|title)>.*?</\1>|<!--.*?-->|<[^>]*>", re.DOTALL
    )
    pages = read_table_rows(small, "pages", "page_id", "html")
    expected = Counter(
        (i, extract_letters(html.unescape(markup_pattern.sub("", page))))
        for i, page in pages
    )
    actual = page_texts(spark, small).collect()
    assert Counter((r.page_id, extract_letters(r.text)) for r in actual) == expected
