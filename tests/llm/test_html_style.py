"""Tests for how CSS affects text visibility, using synthetic pages."""

from __future__ import annotations

import pytest

from lapsebook.llm.html_text import render

BODY = (
    '<html class="plain"><body id="home"><div class="tabs">'
    '<div class="active tab" id="first">one</div>'
    '<div class="tab" aria-hidden="true">two</div>'
    '<section><div class="tab">three</div></section>'
    '</div><div class="tab" style="display: block">four</div>'
)


def render_visible_text(head: str) -> str:
    return " ".join(render(head + BODY)[1].split())


@pytest.mark.parametrize(
    ("css", "expected"),
    [
        (".tab {display: none} .tab.active {display: block}", "one four"),
        (".tab.active {display: block} .tab {display: none}", "one four"),
        (".tab {display: none} .active {display: block}", "one four"),
        (".active {display: block} .tab {display: none}", "four"),
        ("#first {display: block} div.tabs div.tab {display: none}", "one four"),
        (".tab {display: none !important} #first {display: block}", ""),
        (".tabs .tab {visibility: hidden}", "four"),
        (".tabs > .tab {display: none}", "three four"),
        (".tabs>*>DIV {display: none}", "one two four"),
        (".plain #home section, .other .tab {display: none}", "one two four"),
        ('[aria-hidden="true"] {display: none}', "one three four"),
        ("[aria-hidden=false], div[id] {display: none}", "two three four"),
        (
            ".tab:hover, .tab::after, :is(a, .tab, b) p {display: none}",
            "one two three four",
        ),
        (
            "@media print {.tab {display: none}} > , {display: none}",
            "one two three four",
        ),
    ],
)
def test_css_cascade_determines_visibility(css, expected):
    assert render_visible_text(f"<style>{css}</style>") == expected


@pytest.mark.parametrize(
    ("wrapping", "applies"),
    [
        ('<style media="print">{}</style>', False),
        ('<style media="print, Screen">{}</style>', True),
        ("<noscript><style>{}</style></noscript>", False),
        ("<template><style>{}</style></template>", False),
    ],
)
def test_only_active_screen_stylesheets_apply(wrapping, applies):
    expected = "four" if applies else "one two three four"
    assert render_visible_text(wrapping.format(".tabs {display: none}")) == expected


def test_long_selector_on_deep_tree_does_not_backtrack():
    css = "p " + "div " * 40 + "{display: none}"
    assert render(f"<style>{css}</style>{'<div>' * 100}deep")[1] == "deep"


def test_svg_title_is_not_used_as_page_title():
    assert render("<svg><title>icon</title></svg><p>text") == (None, "text")
