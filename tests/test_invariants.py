"""Tests for invariants that must hold between results for any input data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from lapsebook import Models, Settings
from lapsebook.backtests.history import as_reported_history
from lapsebook.quality.reconciliation import hours_reconciliation
from lapsebook.reports.subscriptions import reanchored_cycles
from tests.samples import generate_edge_case_tables
from tests.support import collect_multiset, to_pandas, session_conf, write_tables


@pytest.fixture(scope="module")
def mart(spark, awkward):
    return collect_multiset(Models.load(spark, awkward).mart)


def test_mart_is_identical_across_session_configs(spark, awkward, mart):
    conf_overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    with session_conf(spark, conf_overrides):
        assert collect_multiset(Models.load(spark, awkward).mart) == mart


def test_rows_dated_after_the_reporting_date_do_not_change_the_mart(
    spark, tmp_path, mart
):
    tables = generate_edge_case_tables()
    for student_id in range(1, 50):
        tables["raw_payments"].append((student_id, student_id, "2026-04-18", "8", "20"))
        tables["raw_lessons"].append((student_id, student_id, "2026-04-18", "1"))
    actual_df = Models.load(spark, write_tables(tmp_path, tables)).mart
    expected = {row: count for row, count in mart.items() if row[2] is not None}
    assert collect_multiset(actual_df.where("snapshot_date IS NOT NULL")) == expected


def test_history_matches_point_in_time_run(spark, awkward):
    as_of = date(2026, 3, 10)
    snapshot_filter = f"snapshot_date = '{as_of}'"
    history = to_pandas(
        as_reported_history(spark, awkward).where(snapshot_filter).orderBy("payment_id")
    )
    snapshot_df = Models.load(spark, awkward, Settings(as_of)).current.where(
        snapshot_filter
    )
    reported = to_pandas(snapshot_df.select(*history.columns).orderBy("payment_id"))
    assert set(history.method_used) == {"linear", "segment"}
    assert list(history.method_used) == list(reported.method_used)
    np.testing.assert_allclose(
        history.select_dtypes("number"), reported.select_dtypes("number")
    )


def test_staged_hours_reconcile_with_reported_hours(spark, awkward):
    for row in hours_reconciliation(spark, awkward).collect():
        reconciled_hours = (
            row.staged_hours - row.orphan_hours + row.extra_hours - row.future_hours
        )
        assert reconciled_hours == row.reported_hours


def test_reanchored_cycles_never_overlap_or_start_early(spark, awkward):
    cycles = to_pandas(reanchored_cycles(spark, awkward)).sort_values("effective_start")
    previous_end = cycles.groupby("student_id").effective_end.shift()
    assert not (cycles.effective_start < previous_end).any()
    assert cycles.shift_us.min() == 0 < cycles.shift_us.max()
