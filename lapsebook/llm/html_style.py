"""Parse and resolve the subset of CSS that controls text visibility and layout.

Supports tag, class, id and attribute selectors with child and descendant combinators. Rules that
depend on anything else, such as pseudo-classes or media queries, are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from lapsebook.llm.html_tree import Element

# Simple selectors that an element matches or a rule requires, e.g. p, .note, #top, [lang=en].
SimpleSelectors = frozenset[str]

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|text-align)\s*:\s*([\w-]+)(\s*!\s*important)?"
)
_SIMPLE_SELECTOR = re.compile(r"\*|[.#]?[\w-]+|\[[\w-]+(?:=[\w-]*)?\]")
_COMPOUND_SELECTOR = re.compile(r"([^\s>]+)\s*(>?)")


class _Rule(NamedTuple):
    """Declarations for one selector. Rules sort in ascending order of cascade precedence."""

    important: bool
    specificity: tuple[int, ...]
    position: int
    steps: list[tuple[SimpleSelectors, bool]]
    declared: dict[str, str]

    def applies_to(self, path: Sequence[SimpleSelectors]) -> bool:
        """Match the selector right to left against ``path``, tracking every matching depth."""
        *ancestor_steps, (subject, _) = self.steps
        depths = [len(path) - 1] if subject <= path[-1] else []
        for required, is_parent in reversed(ancestor_steps):
            candidates = (
                [d - 1 for d in depths if d]
                if is_parent
                else range(max(depths, default=0))
            )
            depths = [depth for depth in candidates if required <= path[depth]]
        return bool(depths)


def get_simple_selectors(element: Element) -> SimpleSelectors:
    selectors = {"*", element.tag}
    for name, value in element.attributes.items():
        selectors |= {f"[{name}]", f"[{name}={value or ''}]"}
        if value and name in ("class", "id"):
            selectors |= (
                {f"#{value}"}
                if name == "id"
                else {f".{word}" for word in value.split()}
            )
    return frozenset(selectors)


def _parse_declarations(css: str, important: bool) -> dict[str, str]:
    matches = _DECLARATION.findall(css.lower())
    return {
        name: value for name, value, priority in matches if bool(priority) == important
    }


def _parse_selector(selector: str) -> list[tuple[SimpleSelectors, bool]]:
    """Return (simple selectors, is parent of next) for each compound, or [] if unsupported."""
    steps = []
    for compound, combinator in _COMPOUND_SELECTOR.findall(
        re.sub("[\"']", "", selector)
    ):
        simple_selectors = _SIMPLE_SELECTOR.findall(compound)
        if "".join(simple_selectors) != compound:
            return []
        required = frozenset(
            sel if sel[0] in ".#[" else sel.lower() for sel in simple_selectors
        )
        steps.append((required, bool(combinator)))
    return steps


def _specificity(steps: list[tuple[SimpleSelectors, bool]]) -> tuple[int, int, int]:
    prefixes = [sel[0] for simple_selectors, _ in steps for sel in simple_selectors]
    return (
        prefixes.count("#"),
        prefixes.count(".") + prefixes.count("["),
        sum(map(str.isalpha, prefixes)),
    )


def _iter_top_level_rules(css: str) -> Iterator[tuple[str, str]]:
    """Yield (selectors, body) for each rule that is not nested in a block such as @media."""
    depth, selectors = 0, ""
    parts = re.split("([{}])", _COMMENT.sub("", css))
    for text, brace in zip(parts[::2], parts[1::2]):
        if brace == "{" and depth == 0:
            # The commas in :is(a, b) do not separate selectors.
            selectors = re.sub(r"\([^()]*\)", "()", text.rpartition(";")[2])
        elif brace == "}" and depth == 1:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)


class StyleSheet:
    """CSS rules indexed by one of their subject's simple selectors to limit checks per element."""

    def __init__(self, css: str) -> None:
        self._filed: dict[str, list[_Rule]] = defaultdict(list)
        for position, (selectors, body) in enumerate(_iter_top_level_rules(css)):
            for important in (False, True):
                if declarations := _parse_declarations(body, important):
                    for steps in filter(
                        None, map(_parse_selector, selectors.split(","))
                    ):
                        self._file(
                            _Rule(
                                important,
                                _specificity(steps),
                                position,
                                steps,
                                declarations,
                            )
                        )

    def __bool__(self) -> bool:
        return bool(self._filed)

    def _file(self, rule: _Rule) -> None:
        subject, _ = rule.steps[-1]
        self._filed[max(subject, key=lambda sel: sel[0] in "#.")].append(rule)

    def style(
        self, path: Sequence[SimpleSelectors], inline_style: str | None
    ) -> dict[str, str]:
        """Resolve the cascade for the last element in ``path``, including its inline style."""
        candidates = (rule for sel in path[-1] for rule in self._filed.get(sel, ()))
        normal: dict[str, str] = {}
        important: dict[str, str] = {}
        for rule in sorted(rule for rule in candidates if rule.applies_to(path)):
            (important if rule.important else normal).update(rule.declared)
        if inline_style:
            normal |= _parse_declarations(inline_style, important=False)
            important |= _parse_declarations(inline_style, important=True)
        return normal | important
