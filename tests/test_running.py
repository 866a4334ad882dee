"""Test that cycle totals and overbooking derived from running totals match per-cycle counts."""

from __future__ import annotations
from datetime import datetime, timedelta

import numpy as np
from lapsebook.quality.queries import quality_report
from tests.support import collect_multiset, write_tables

MINUTES_PER_CYCLE = 28 * 24 * 60


def test_quality_report_counts_a_billion_assignments_without_materializing_them(
    spark, tmp_path
):
    start = datetime(2026, 1, 1)
    payments = [
        (i, 7, str(start + timedelta(seconds=i)), "4", "1") for i in range(20_000)
    ]
    timestamps = [str(start + timedelta(days=1, seconds=i)) for i in range(50_000)]
    lessons = [(None, 7, ts, "1") for ts in timestamps] + [
        (1, 7, timestamps[0], "1"),
        (2, 8, timestamps[0], "1"),
    ]
    data_dir = write_tables(
        tmp_path, {"raw_payments": payments, "raw_lessons": lessons}
    )
    report_df = quality_report(spark, data_dir).filter("model = 'int_lesson_cycles'")
    assert set(
        collect_multiset(report_df.select("check_name", "column_name", "failures"))
    ) == {
        ("unique", "lesson_id", 1),
        ("not_null", "lesson_id", 10**9),
        ("not_null", "payment_id", 1),
        ("no_overbooking", None, 20_000),
    }
