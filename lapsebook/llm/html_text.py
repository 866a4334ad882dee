"""Extract visible text from web pages, with block spacing, list markers and aligned tables."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from lapsebook.llm.batches import map_texts
from lapsebook.llm.html_style import StyleSheet, SimpleSelectors, get_simple_selectors
from lapsebook.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    Page,
)

# Default browser rendering behaviour by tag.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
PREFORMATTED_TAGS = frozenset({"listing", "pre", "textarea", "xmp"})
INDENTED_TAGS = frozenset({"blockquote", "dd"})
_LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}

BULLET = "* "
INDENT = "  "
COLUMN_GAP = 2

# Cells are aligned up to this line width and left unpadded beyond it, so that one oversized cell
# cannot inflate every row of its table.
MAX_ALIGNED_WIDTH = 400
MAX_COLUMN_SPAN = 100

_SPACES = re.compile(r"[\t\n\f\r ](?:[\t\n\f\r ]+|(?<! ))")
_INTEGER = re.compile(r"\s*([+-]?[0-9]{1,9})")


class _InheritedState(NamedTuple):
    path: tuple[SimpleSelectors, ...]
    visible: bool = True
    preformatted: bool = False
    in_list: bool = False


class _Cell(NamedTuple):
    column: int
    span: int
    align: str | None
    lines: list[str]


class _TextBuffer:
    """Buffer of rendered lines. Spacing between adjacent blocks collapses to one blank line."""

    def __init__(self, next_number: int | None = None) -> None:
        self.next_number = next_number
        self._lines: list[str] = []
        self._parts: list[str] = []
        self._space = self._gap = False

    def write(self, text: str) -> None:
        """Append inline text, collapsing each run of whitespace to one space."""
        if "\n" in text or "  " in text or not text.isprintable():
            text = _SPACES.sub(" ", text)
        if stripped := text.strip(" "):
            self._space |= text[0] == " "
            self._append(stripped)
        self._space |= text.endswith(" ")

    def write_verbatim(self, text: str) -> None:
        for line_index, line in enumerate(text.split("\n")):
            if line_index:
                self.break_line()
            if line:
                self._append(line)

    def break_line(self) -> None:
        if self._gap and self._lines and self._lines[-1]:
            self._lines.append("")
        if self._parts or self._lines:
            self._lines.append("".join(self._parts))
        self._parts, self._gap = [], False

    def end_block(self, spaced: bool = False) -> None:
        if self._parts:
            self.break_line()
        self._gap |= spaced

    def place(self, lines: Iterable[str], marker: str = "") -> None:
        """Append rendered lines, prefixing the first with ``marker`` and aligning the rest."""
        self.end_block()
        for line in lines:
            self._parts = [marker, line] if line else []
            self.break_line()
            marker = " " * len(marker)

    def finish(self) -> list[str]:
        self.end_block()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def _append(self, text: str) -> None:
        self._parts += [" ", text] if self._space and self._parts else [text]
        self._space = False


def _get_direct_text(elements: Iterable[Element]) -> str:
    return " ".join(
        child for e in elements for child in e.children if isinstance(child, str)
    )


def _is_screen_media(style: Element) -> bool:
    media = (style.attributes.get("media") or "all").lower().split(",")
    return any(medium.strip() in ("all", "screen") for medium in media)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute) or "")
    return int(match[1]) if match else default


def display_width(line: str) -> int:
    """Return the monospace width, counting wide characters as 2 and combining characters as 0."""
    if line.isascii():
        return len(line)
    wide_count = sum(unicodedata.east_asian_width(c) in "WF" for c in line)
    return len(line) + wide_count - sum(unicodedata.combining(c) > 0 for c in line)


def _format_table(rows: list[list[_Cell]]) -> list[str]:
    """Format a table as lines of text, sizing each column to its widest cell."""
    offsets = [0]
    for cell in sorted(
        (cell for row in rows for cell in row), key=lambda c: c.column + c.span
    ):
        offsets += offsets[-1:] * (cell.column + cell.span + 1 - len(offsets))
        if cell.lines:
            cell_end = (
                offsets[cell.column] + max(map(display_width, cell.lines)) + COLUMN_GAP
            )
            offsets[-1] = min(max(offsets[-1], cell_end), MAX_ALIGNED_WIDTH)

    lines = []
    for row in rows:
        parts: list[list[str]] = [
            [] for _ in range(max((len(c.lines) for c in row), default=0))
        ]
        line_widths = [0] * len(parts)
        for cell in row:
            for line_index, text in enumerate(cell.lines):
                width = display_width(text)
                slack = (
                    offsets[cell.column + cell.span]
                    - offsets[cell.column]
                    - COLUMN_GAP
                    - width
                )
                align_offset = {"right": slack, "center": slack // 2}.get(cell.align, 0)
                padding = (
                    offsets[cell.column]
                    + max(align_offset, 0)
                    - line_widths[line_index]
                )
                padding = max(padding, COLUMN_GAP if parts[line_index] else 0)
                parts[line_index] += [" " * padding, text]
                line_widths[line_index] += padding + width
        lines += ["".join(line).rstrip(" ") for line in parts]
    return lines


class _Renderer:
    def __init__(self, page: Page) -> None:
        self._sheet = StyleSheet(
            _get_direct_text(filter(_is_screen_media, page.styles))
        )

    def lines(
        self,
        nodes: list[Element | str],
        state: _InheritedState,
        list_start: int | None = None,
    ) -> list[str]:
        buffer = _TextBuffer(list_start)
        self._flow(nodes, state, buffer)
        return buffer.finish()

    def _enter(
        self, element: Element, state: _InheritedState
    ) -> tuple[dict[str, str], _InheritedState]:
        """Return an element's resolved style and the state inherited by its children."""
        tag, attributes = element.tag, element.attributes
        if tag in HIDDEN_TAGS:
            return {"display": "none"}, state
        style = {"display": "block" if tag in _LINE_BREAK_TAGS else "inline"}
        if "hidden" in attributes or (tag == "dialog" and "open" not in attributes):
            style["display"] = "none"
        if tag in PREFORMATTED_TAGS:
            style["white-space"] = "pre"
        if self._sheet or "style" in attributes:
            state = state._replace(path=(*state.path, get_simple_selectors(element)))
            style |= self._sheet.style(state.path, attributes.get("style"))

        if style.get("visibility") in ("visible", "hidden", "collapse"):
            state = state._replace(visible=style["visibility"] == "visible")
        if "white-space" in style:
            state = state._replace(preformatted=style["white-space"].startswith("pre"))
        return style, state

    def _flow(
        self, nodes: list[Element | str], state: _InheritedState, buffer: _TextBuffer
    ) -> None:
        for node in nodes:
            if isinstance(node, str):
                if state.visible:
                    (buffer.write_verbatim if state.preformatted else buffer.write)(
                        node
                    )
                continue
            style, child_state = self._enter(node, state)
            if style["display"] == "none":
                continue
            if node.tag == "br":
                buffer.break_line()
            elif (
                style["display"].startswith(("inline", "contents"))
                and node.tag != "table"
            ):
                self._flow(node.children, child_state, buffer)
            else:
                spaced = node.tag in SPACED_TAGS and not (
                    state.in_list and node.tag in LIST_TAGS
                )
                buffer.end_block(spaced)
                self._block(node, child_state, buffer)
                buffer.end_block(spaced)

    def _block(
        self, element: Element, state: _InheritedState, buffer: _TextBuffer
    ) -> None:
        tag, children = element.tag, element.children
        if tag == "table":
            self._table(element, state, buffer)
        elif tag in LIST_TAGS:
            start = _get_int_attribute(element, "start", 1) if tag == "ol" else None
            buffer.place(self.lines(children, state._replace(in_list=True), start))
        elif tag == "li" and buffer.next_number is not None:
            buffer.next_number = (
                _get_int_attribute(element, "value", buffer.next_number) + 1
            )
            buffer.place(self.lines(children, state), f"{buffer.next_number - 1}. ")
        elif tag == "li" or tag in INDENTED_TAGS:
            buffer.place(self.lines(children, state), BULLET if tag == "li" else INDENT)
        elif tag in PREFORMATTED_TAGS:
            buffer.place(self.lines(children, state))
        else:
            self._flow(children, state, buffer)

    def _parts(
        self,
        parent: Element,
        tags: Iterable[str],
        state: _InheritedState,
        buffer: _TextBuffer,
    ) -> list[tuple[Element, dict[str, str], _InheritedState]]:
        """Return displayed children matching ``tags``; render non-matching ones above the table."""
        parts = []
        for child in parent.children:
            if isinstance(child, str) or child.tag not in tags:
                self._flow([child], state._replace(preformatted=False), buffer)
                continue
            style, child_state = self._enter(child, state)
            if style["display"] != "none":
                parts.append((child, style, child_state))
        return parts

    def _table(
        self, table: Element, state: _InheritedState, buffer: _TextBuffer
    ) -> None:
        rows: list[list[_Cell]] = []
        row_groups = self._parts(table, ROW_GROUP_TAGS, state, buffer)
        row_groups.sort(
            key=lambda group: ("thead", "tbody", "tfoot").index(group[0].tag)
        )
        for group, _, group_state in row_groups:
            rowspan_ends: dict[int, int] = {}
            for row, _, row_state in self._parts(group, ("tr",), group_state, buffer):
                cells, column = [], 0
                for cell, style, cell_state in self._parts(
                    row, CELL_TAGS, row_state, buffer
                ):
                    while rowspan_ends.get(column, 0) > len(rows):
                        column += 1
                    span = min(
                        max(_get_int_attribute(cell, "colspan", 1), 1), MAX_COLUMN_SPAN
                    )
                    end_row = len(rows) + _get_int_attribute(cell, "rowspan", 1)
                    rowspan_ends |= dict.fromkeys(range(column, column + span), end_row)
                    align = (
                        style.get("text-align")
                        or (cell.attributes.get("align") or "").lower()
                    )
                    cells.append(
                        _Cell(
                            column, span, align, self.lines(cell.children, cell_state)
                        )
                    )
                    column += span
                rows.append(cells)
        buffer.place(_format_table(rows))


def render(html: str) -> tuple[str | None, str]:
    """Return a page's title (None if missing or empty) and its visible text."""
    page = Page(html.replace("\0", ""))
    title = _SPACES.sub(" ", _get_direct_text(page.titles[:1])).strip(" ")
    state = _InheritedState(
        path=(get_simple_selectors(page.html), get_simple_selectors(page.root))
    )
    return title or None, "\n".join(_Renderer(page).lines(page.root.children, state))


def _render_all(pages: pa.Array) -> list[tuple]:
    return list(zip(*map(render, pages.to_pylist())))


def extract_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, ``title`` and the visible ``text`` for each page.

    Paragraphs and headings are separated by a blank line, list items get markers and indentation,
    and table cells are aligned. Scripts, styles, comments and content hidden by attributes, inline
    styles or the page's style sheets are omitted. Visible boilerplate (menus, footers) is kept.

    Malformed markup is accepted. Null or empty html yields a null title and empty text. Rows are
    processed independently, so null and duplicate ids and urls pass through. No shuffle is needed.
    """
    return map_texts(
        pages, _render_all, "title string, text string", ["page_id", "url"], "html"
    )
