"""Lenient HTML tree builder that infers omitted tags the way a browser does."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass, field
from html.parser import HTMLParser


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
CELL_TAGS = _tag_set("td th")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | _tag_set("caption colgroup tr")
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | _tag_set(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
        " footer form header hgroup hr legend li listing main nav p pre search section summary table"
        " xmp"
    )
)
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_STRUCTURAL_TAGS = BLOCK_TAGS | TABLE_PART_TAGS
_SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")
_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - _tag_set("address div p")

# Maps a start tag to (open tags it implicitly closes, scope tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _ITEM_SCOPE_TAGS),
    "dd": ({"dd", "dt"}, _ITEM_SCOPE_TAGS),
    "dt": ({"dd", "dt"}, _ITEM_SCOPE_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup"}, {"select"}),
    "a": ({"a"}, _STRUCTURAL_TAGS),
}

# Elements nested deeper than this become siblings, which keeps parsing linear without losing text.
MAX_DEPTH = 120

# References this large are not valid code points, and int() rejects thousands of digits.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)


class Page(HTMLParser):
    """A parsed page with its ``root`` and applicable ``titles`` and ``styles`` in document order.

    ``root`` is the body element. ``html`` holds only the html element's attributes, no children.
    """

    CDATA_CONTENT_ELEMENTS = ("iframe", "noembed", "noframes", "script", "style", "xmp")

    def __init__(self, html: str) -> None:
        super().__init__()
        self.html = Element("html")
        self.root = Element("body")
        self.titles: list[Element] = []
        self.styles: list[Element] = []
        self._open = [self.root]
        html = _OVERSIZED_CHAR_REF.sub("\ufffd", html.removeprefix("\ufeff"))
        self.feed(html.replace("\r\n", "\n").replace("\r", "\n"))
        # Flush any buffered text, but discard a truncated tag or comment, which is not rendered.
        if not self.rawdata.startswith("<") or self.rawdata == "<":
            self.close()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment ending at the next ``>``, as browsers do."""
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in _STRUCTURAL_TAGS:
            self.handle_endtag(tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Head elements are hidden wherever they appear, so these three tags need no node.
        if tag in ("html", "head", "body"):
            if tag != "head":
                element = self.html if tag == "html" else self.root
                element.attributes = dict(reversed(attrs)) | element.attributes
            return
        if tag in TABLE_PART_TAGS and not self._prepare_table_for(tag):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS:
            self._end(("p", "title"), _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        self._add(Element(tag, dict(reversed(attrs))))

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._add(Element(tag))
        elif tag == "head":
            self._end(("title",), ())
        elif tag == "table" or tag in TABLE_PART_TAGS:
            self._end((tag,), ("table", "template"))
        elif tag in BLOCK_TAGS:
            was_closed = self._end(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS,
            )
            if tag == "p" and not was_closed:
                self._open[-1].children.append(Element(tag))
        elif depth := self._depth_of((tag,), () if tag == "template" else _SCOPE_TAGS):
            self._end_inline(depth)

    def _add(self, element: Element) -> None:
        if len(self._open) > MAX_DEPTH:
            self._open.pop()
        self._open[-1].children.append(element)
        if element.tag not in VOID_TAGS:
            self._open.append(element)
        if element.tag == "title" and not self._depth_of(("svg", "template"), ()):
            self.titles.append(element)
        if element.tag == "style" and not self._depth_of(("noscript", "template"), ()):
            self.styles.append(element)

    def _depth_of(self, tags: Collection[str], scope_tags: Collection[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return 0

    def _end(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        if depth := self._depth_of(tags, scope_tags):
            del self._open[depth:]
        return depth > 0

    def _end_inline(self, depth: int) -> None:
        """Close an inline element. An open block in a formatting tag is reparented, still open."""
        popped, self._open = self._open[depth:], self._open[:depth]
        block_index = next(
            (i for i, element in enumerate(popped) if element.tag in BLOCK_TAGS), 0
        )
        if block_index and popped[0].tag in (
            "a",
            "b",
            "code",
            "em",
            "font",
            "i",
            "small",
            "strong",
            "u",
        ):
            self._open[-1].children.append(popped[block_index - 1].children.pop())
            self._open += popped[block_index:]

    def _prepare_table_for(self, tag: str) -> bool:
        """Close open cells and rows and insert missing parents. Return False outside a table."""
        parent_tags = ["tbody", "tr"][: 2 if tag in CELL_TAGS else int(tag == "tr")]
        depth = self._depth_of(("table",), ("template",))
        if not depth:
            return False
        while parent_tags and depth + 1 < len(self._open):
            if self._open[depth + 1].tag not in (
                ROW_GROUP_TAGS if parent_tags[0] == "tbody" else ("tr",)
            ):
                break
            depth, parent_tags = depth + 1, parent_tags[1:]
        del self._open[depth + 1 :]
        for parent_tag in parent_tags:
            self._add(Element(parent_tag))
        return True
