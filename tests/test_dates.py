"""Tests for formatting dates as strings."""

from __future__ import annotations

from datetime import date

import pytest

from lapsebook.functions.dates import format_date_sql, format_recent_date_sql
from tests.support import session_conf


def test_format_date_matches_string_cast_for_any_year(spark):
    dates_df = spark.range(-800_000, 3_000_000, 11).selectExpr(
        "date_from_unix_date(nullif(id, -800000)) AS day"
    )
    assert (
        dates_df.filter(
            f"NOT ({format_date_sql('day')} <=> CAST(day AS string))"
        ).count()
        == 0
    )


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Pacific/Apia"])
def test_format_recent_date_matches_string_cast_across_time_zone_gaps(spark, zone):
    format_sql = format_recent_date_sql("day", date(2013, 4, 17))
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        dates_df = spark.range(20_000).selectExpr(
            "date_from_unix_date(nullif(id, 0)) AS day"
        )
        assert (
            dates_df.filter(f"NOT ({format_sql} <=> CAST(day AS string))").count() == 0
        )
