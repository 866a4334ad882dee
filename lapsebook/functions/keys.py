"""Composite key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(*columns: str) -> Column:
    """Concatenate columns into a string key such as ``8|true|3``.

    The key is null if any column is null, so data quality checks can detect it.
    """
    parts = ", '|', ".join(f"CAST({column} AS string)" for column in columns)
    return F.expr(f"concat({parts})")
