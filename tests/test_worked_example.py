"""Tests against hand-calculated values to catch errors shared by the queries and their SQL."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from lapsebook import Models, Settings
from lapsebook.operators.mart import MART_COLUMNS
from lapsebook.quality.queries import quality_report
from lapsebook.quality.rules import find_invalid_snapshot_counts, repeated_daily_keys
from tests.samples import EXAMPLE_TABLES
from tests.support import collect_multiset, write_tables


def test_cycle_includes_start_and_excludes_end(spark, worked):
    lesson_cycles_df = Models.load(spark, worked).lesson_cycles.select(
        "lesson_id", "payment_id"
    )
    expected_payment_ids = [None, 101, 101, 102, 102, 103, 201, 201, 201, 301, 103]
    assert dict(lesson_cycles_df.collect()) == dict(
        enumerate(expected_payment_ids, start=1)
    )


def test_mart_current_snapshots_match_expected_values(spark, worked):
    mart_df = Models.load(spark, worked).mart
    rows = mart_df.collect()
    assert mart_df.dtypes == list(MART_COLUMNS.items())
    assert len(rows) == 3 * 29 + 20 + 7
    assert {
        row.payment_id: (
            row.day_in_cycle,
            row.hours_booked_to_date,
            row.commission_revenue_usd,
            round(row.estimated_breakage_linear_usd, 4),
            round(row.estimated_breakage_segment_usd, 4),
            row.actual_breakage_usd,
            round(row.breakage_usd, 4),
            row.country_code,
        )
        for row in rows
        if row.is_current_snapshot
    } == {
        101: (28, 3, 12, 102.069, 100, 100, 100, "ES"),
        102: (28, 4, 16, 82.7586, 80, 80, 80, "ES"),
        103: (19, 2, 8, 104, 80, None, 104, "ES"),
        201: (28, 5, 10, 0, 0, -10, -10, "US"),
        301: (6, 1, 3, 30, 75, None, 30, None),
    }


@pytest.mark.parametrize(
    ("copies", "expected"), [(18, ("linear", 104)), (19, ("segment", 80))]
)
def test_segment_method_requires_twenty_closed_cycles(
    spark, tmp_path, copies, expected
):
    tables = {name: list(rows) for name, rows in EXAMPLE_TABLES.items()}
    for name, row_slice in (
        ("raw_payments", slice(0, 2)),
        ("raw_lessons", slice(1, 5)),
    ):
        tables[name] += [
            (key + 1000 * n, student_id + 1000 * n, *rest)
            for key, student_id, *rest in EXAMPLE_TABLES[name][row_slice]
            for n in range(1, copies + 1)
        ]
    current_df = Models.load(spark, write_tables(tmp_path, tables)).current
    row = current_df.filter("payment_id = 103").first()
    assert (row.method_used, round(row.breakage_usd, 6)) == expected


def test_commission_rate_and_min_closed_cycles_are_configurable(spark, worked):
    settings = Settings(commission_rate=Decimal("0.125"), min_closed_cycles=1)
    row = (
        Models.load(spark, worked, settings).current.filter("payment_id = 103").first()
    )
    assert (row.commission_revenue_usd, row.method_used) == (5, "segment")


def test_quality_report_has_six_warnings_and_no_failed_checks(spark, worked):
    report = quality_report(spark, worked).collect()
    assert len(report) == 47
    assert sum(row.severity == "error" for row in report) == 22
    assert {
        (r.model, r.check_name, r.failures, r.status) for r in report if r.failures
    } == {
        ("stg_payments", "relationships", 1, "warn"),
        ("stg_lessons", "relationships", 1, "warn"),
        ("int_payment_cycles", "relationships", 1, "warn"),
        ("int_lesson_cycles", "not_null", 1, "warn"),
        ("int_lesson_cycles", "no_overbooking", 1, "warn"),
        ("mart_breakage_daily", "breakage_not_negative", 29, "warn"),
    }


def test_checks_detect_missing_and_duplicate_snapshots(spark, worked):
    models = Models.load(spark, worked)
    mart_df = spark.createDataFrame(models.mart.toArrow())
    duplicate_rows_df = mart_df.filter("payment_id = 301 AND day_in_cycle >= 5")
    corrupted_df = mart_df.filter("payment_id <> 101").union(duplicate_rows_df)
    violations_df = find_invalid_snapshot_counts(
        corrupted_df, models.intervals, date(2026, 4, 17)
    )
    assert set(collect_multiset(violations_df)) == {(101, 0), (301, 2)}
    duplicate_keys_df = repeated_daily_keys(corrupted_df, "payment_snapshot_key")
    assert set(collect_multiset(duplicate_keys_df)) == {
        ("301|2026-04-16", 2),
        ("301|2026-04-17", 2),
    }


def test_settings_round_trip_and_reject_invalid_values():
    for settings in (
        Settings(),
        Settings(date(2025, 1, 31), 30, Decimal("0.15"), 5, 6),
    ):
        assert Settings.from_text(settings.as_text()) == settings
    assert Settings(date(2026, 3, 1)).month_ends(2) == [
        date(2026, 1, 31),
        date(2026, 2, 28),
    ]
    with pytest.raises(ValueError, match="cycle_days"):
        Settings(cycle_days=0)
