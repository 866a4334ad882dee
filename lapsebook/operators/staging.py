"""Staging: cast and rename raw columns without dropping any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapsebook.functions.parsing import parse_as_type
from lapsebook.sources.schemas import Field, Source


def staging_expressions(raw: DataFrame, source: Source) -> dict[Field, str]:
    """Map each field to the SQL expression that parses it from the raw DataFrame."""
    dtypes = dict(raw.dtypes)
    return {
        field: parse_as_type(field.raw, dtypes[field.raw], field.sql_type)
        for field in source.fields
    }


def staging_select_list(raw: DataFrame, source: Source) -> list[str]:
    """Return the select list for a source's staging model."""
    return [
        f"{expr} AS {field.staged}"
        for field, expr in staging_expressions(raw, source).items()
    ]


def stage_source(raw: DataFrame, source: Source) -> DataFrame:
    """Stage a raw batch or streaming DataFrame. Unparseable values become null; rows are kept."""
    return raw.selectExpr(*staging_select_list(raw, source))
