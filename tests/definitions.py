"""Reference SQL definitions of the queries, used to validate the Spark implementations.

Each lives in the ``sql`` folder of its query's package and is written for DuckDB, favouring
simplicity over scalability. A definition references others by name. To reference one with
parameter overrides, it starts with a line such as::

    -- with earlier: current_breakage as_of=2026-03-31
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template

import lapsebook
from lapsebook.settings import DEFAULTS
from lapsebook.sources.schemas import SOURCES

DEFAULT_PARAMETERS = {
    "as_of": str(DEFAULTS.as_of),
    "cycle_days": str(DEFAULTS.cycle_days),
    "curves_from": "0001-01-01",
    **{source.name: source.name for source in SOURCES},
}

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_VARIANT_PATTERN = re.compile(r"^-- with (\w+): (\w+)(.*)$", re.MULTILINE)
_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(lapsebook.__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text() for path in files}


def definition_names() -> list[str]:
    return sorted(_load_sql_files())


def render_definition(name: str, **parameters: str) -> str:
    """Render a definition as one self-contained statement over the raw tables."""
    return expand_dependencies(f"SELECT * FROM {name}", **parameters)


def expand_dependencies(statement: str, **parameters: str) -> str:
    """Return the statement with all definitions it depends on prepended as CTEs."""
    parameters = {**DEFAULT_PARAMETERS, **parameters}
    ctes: dict[str, str] = {}

    def resolve(template: str) -> str:
        sql = Template(template).safe_substitute(parameters)
        for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
            if dependency in _load_sql_files() and dependency not in ctes:
                ctes[dependency] = resolve(_load_sql_files()[dependency])
        for alias, base_name, override_spec in _VARIANT_PATTERN.findall(sql):
            overrides = dict(pair.split("=") for pair in override_spec.split())
            ctes[alias] = render_definition(base_name, **{**parameters, **overrides})
        return _COMMENT_PATTERN.sub("", sql).strip()

    main_query = resolve(statement)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\n{main_query}"
