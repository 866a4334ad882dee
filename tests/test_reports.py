"""Test finance reports, data quality warnings and accounting jobs against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from lapsebook import Models, Settings
from lapsebook.accounting import journal, refunds
from lapsebook.backtests.cycle_lengths import grace_period_sweep
from lapsebook.quality.warning_signs import duplicate_payments, source_freshness
from lapsebook.reports.finance import (
    breakage_bridge,
    deferred_revenue_rollforward,
    monthly_revenue,
)
from lapsebook.sources.stored import StoredTable
from tests.samples import EXAMPLE_TABLES
from tests.support import write_tables


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_breakage_bridge_covers_every_month_and_reconciles_to_monthly_revenue(
    spark, tmp_path
):
    payments = [
        (1, 1, "2025-11-10", "8", "10"),
        (2, 2, "2025-11-10", "4", "10"),
        (3, 3, "2025-12-10", "8", "30"),
        (4, 4, "2026-02-10", "8", "50"),
        (5, 5, "2026-03-10", "8", "10"),
        (6, 6, "2026-03-10", "0", "10"),
    ]
    lessons = [
        (1, 2, "2025-11-11", "3"),
        (2, 3, "2025-12-11", "1"),
        (3, 6, "2026-03-11", "2"),
    ]
    data_dir = write_tables(
        tmp_path, {"raw_payments": payments, "raw_lessons": lessons}
    )
    # January breakage on 240 paid: 180 at December's overall rate (3/4), 240 at the
    # segment rate (1/1), and 210 actual.
    assert collect_sorted_rows(breakage_bridge(spark, data_dir)) == [
        (date(2025, 12, 1), 0, 90, 0, 0, 90, False),
        (date(2026, 1, 1), 90, 90, 60, -30, 210, False),
        (date(2026, 2, 1), 210, -210, 0, 0, 0, False),
        (date(2026, 3, 1), 0, 400, 0, 0, 400, False),
        (date(2026, 4, 1), 400, -320, 0, -20, 60, True),
    ]
    assert [
        row[3] for row in collect_sorted_rows(monthly_revenue(spark, data_dir))
    ] == [0, 90, 210, 0, 400, 60]


def test_grace_period_sweep_only_includes_cycles_past_longest_grace_period(
    spark, tmp_path
):
    payments = [(1, 1, "2026-02-01", "4", "10"), (2, 2, "2026-03-18", "4", "10")]
    eligible_lessons = [
        (1, 1, "2026-02-02", "1"),
        (2, 1, "2026-03-02", "1"),
        (3, 1, "2026-03-06", "5"),
    ]
    recent_lessons = [(4, 2, "2026-04-16", "1"), (5, 2, "2026-04-22", "1")]
    data_dir = write_tables(
        tmp_path,
        {"raw_payments": payments, "raw_lessons": eligible_lessons + recent_lessons},
    )
    assert collect_sorted_rows(grace_period_sweep(spark, data_dir)) == [
        (1, 1, 1, 10, 2),
        (3, 1, 1, 10, 2),
        (7, 1, 3, 30, 6),
        (14, 1, 3, 30, 6),
    ]


def test_deferred_revenue_balance_rolls_forward(spark, worked):
    assert collect_sorted_rows(deferred_revenue_rollforward(spark, worked)) == [
        (date(2026, 2, 1), 0, 160, 40, 0, 0, 120),
        (date(2026, 3, 1), 120, 360, 140, 180, 0, 160),
        (date(2026, 4, 1), 160, 90, 65, -10, 0, 195),
    ]


def test_source_freshness_flags_low_volume_and_stale_sources(spark, tmp_path):
    booking_dates = ["2026-04-16"] * 84 + ["2026-04-17", "2026-04-18"]
    tables = {
        "raw_students": [(1, "2026-04-17")],
        "raw_payments": [(1, 1, "2026-03-19", "4", "10")],
        "raw_lessons": [(None, 1, day, "1") for day in booking_dates],
    }
    assert collect_sorted_rows(
        source_freshness(spark, write_tables(tmp_path, tables))
    ) == [
        ("raw_lessons", date(2026, 4, 17), 1, 3, 1, "thin"),
        ("raw_payments", date(2026, 3, 19), 0, 0, 0, "stale"),
        ("raw_students", date(2026, 4, 17), 1, 0, 0, "fresh"),
    ]


def test_only_identical_charges_within_24_hours_are_duplicates(spark, tmp_path):
    payments = [
        (1, 1, "2026-01-05 10:00:00", "4", "10"),
        (2, 1, "2026-01-06 10:00:00", "4", "10"),
        (3, 1, "2026-01-07 10:00:01", "4", "10"),
        (4, 1, "2026-01-07 10:00:02", "8", "10"),
        (5, 2, "2026-01-07 10:00:02", "4", "10"),
    ]
    duplicates_df = duplicate_payments(
        spark, write_tables(tmp_path, {"raw_payments": payments})
    )
    assert collect_sorted_rows(duplicates_df) == [
        (2, 1, datetime(2026, 1, 6, 10), 1, 86_400_000_000, 40)
    ]


def test_every_refund_is_applied_or_quarantined(spark, tmp_path, monkeypatch):
    # Synthetic refunds, some deliberately malformed.
    raw_refunds = [
        (1, 101, "2026-03-05", "refund", "130"),
        (1, 101, "2026-03-05", "refund", "130"),
        (2, 102, "2026-04-01", " ChargeBack", "50"),
        (3, 102, "2026-04-17 23:00:00", "chargeback", "-20"),
        (4, 201, "2026-01-01", None, "5"),
        (5, 101, "n/a", "refund", "1"),
        (6, 101, "2026-03-05", "refund", "$1"),
        (7, 101, "2026-04-18", "refund", "1"),
        (8, 401, "2026-04-01", "refund", "1"),
        (9, None, "2026-04-01", "refund", "1"),
    ]
    data_dir = write_tables(tmp_path, EXAMPLE_TABLES | {"raw_refunds": raw_refunds})
    job = refunds.RefundAdjustment(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(
        job.publish(data_dir, Settings()).filter("n_refunds > 0")
    ) == [
        (101, 1, True, 160, 100, 1, 130, 0, 100, 0, 30),
        (102, 1, True, 160, 80, 2, 0, 30, 30, 50, 0),
        (201, 2, True, 40, -10, 1, 5, 0, 0, -10, 5),
    ]
    reasons = [
        "no_time",
        "no_amount",
        "after_reporting_date",
        *["payment_not_reported"] * 2,
    ]
    assert collect_sorted_rows(job.set_aside.read()) == [
        (*row, reason) for row, reason in zip(raw_refunds[5:], reasons)
    ]

    original_judge_refunds = refunds.judge_refunds
    monkeypatch.setattr(
        refunds,
        "judge_refunds",
        lambda *args: original_judge_refunds(*args).filter("refund_id > 1"),
    )
    with pytest.raises(RuntimeError, match="1 of 9 refunds"):
        job.publish(data_dir, Settings())
    assert job.adjusted.version == 1


def test_journal_posts_late_changes_as_adjustments_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    def build_models(name: str, as_of: date, booked_on: str, hours: str) -> Models:
        tables = {
            "raw_payments": [(1, 1, "2026-01-01", "4", "10")],
            "raw_lessons": [(1, 1, booked_on, hours)],
        }
        return Models.load(
            spark, write_tables(tmp_path / name, tables), Settings(as_of)
        )

    first_date = date(2026, 1, 20)
    second_date = date(2026, 2, 1)
    revenue_journal = journal.RevenueJournal(spark, f"{tmp_path}/books")
    revenue_journal.post(build_models("first", first_date, "2026-01-05", "1"))
    corrected_models = build_models("second", second_date, "2026-01-06", "3")
    original_write = StoredTable.write
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="would not balance"
    ):
        patch.setattr(
            StoredTable, "write", lambda table, df: original_write(table, df.limit(1))
        )
        revenue_journal.post(corrected_models)
    for _ in range(2):
        revenue_journal.post(corrected_models)
    assert collect_sorted_rows(revenue_journal.read()) == [
        (first_date, 1, "commission", date(2026, 1, 5), 2, False),
        (first_date, 1, "payment", date(2026, 1, 1), 40, False),
        (second_date, 1, "breakage", date(2026, 1, 29), 10, False),
        (second_date, 1, "commission", date(2026, 1, 5), -2, True),
        (second_date, 1, "commission", date(2026, 1, 6), 6, True),
    ]
    with pytest.raises(ValueError, match="posted up to"):
        revenue_journal.post(build_models("first", first_date, "2026-01-05", "1"))
