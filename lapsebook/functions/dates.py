"""Date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of date strings precomputed once per query. They add 20 KB to the query plan.
RECENT_DAYS = 2_000


def to_calendar_date(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.expr(f"CAST({column} AS date)")


def format_date_sql(column: str) -> str:
    """Return SQL equivalent to a date-to-string cast, avoiding the slow generic formatter."""
    months = ", ".join(f"'-{month:02}-'" for month in range(1, 13))
    days = ", ".join(f"'{day:02}'" for day in range(1, 32))
    parts = (
        f"string(year({column})), get(array('', {months}), month({column})),"
        f" get(array('', {days}), day({column}))"
    )
    has_four_digit_year = (
        f"{column} >= DATE '1000-01-01' AND {column} <= DATE '9999-12-31'"
    )
    return f"IF({has_four_digit_year}, concat({parts}), string({column}))"


def format_recent_date_sql(column: str, latest: date) -> str:
    """Return SQL that formats a date using a lookup array of recent dates ending at ``latest``.

    Other dates fall back to ``format_date_sql``.
    """
    latest_sql = f"DATE '{latest}'"
    lookup_sql = f"CAST(sequence({latest_sql}, {latest_sql} - {RECENT_DAYS - 1}) AS array<string>)"
    return f"coalesce(get({lookup_sql}, datediff({latest_sql}, {column})), {format_date_sql(column)})"


def truncate_to_day(column: str) -> Column:
    """Truncate a timestamp to the start of its day."""
    return F.expr(f"CAST(CAST({column} AS date) AS timestamp_ntz)")


def truncate_to_month(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(to_calendar_date(column), "month")


def period_index(column: str, days: int) -> Column:
    """Return a date or timestamp's period index, using fixed periods of ``days`` calendar days."""
    return F.expr(f"CAST(floor(unix_date(CAST({column} AS date)) / {days}) AS int)")


def add_days(column: str, days: int | str) -> Column:
    """Add ``days``, given as a number or column name, preserving the time of day."""
    return F.expr(f"{column} + make_dt_interval({days})")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact, signed number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(20,6)") * 1_000_000).cast("bigint")
