"""Tests comparing the approximate reports with exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsebook import Models
from lapsebook.operators.curves import SEGMENT_KEYS
from lapsebook.reports import approximate
from tests.support import collect_multiset, run_definition, to_pandas

SEGMENT_COLUMNS = list(SEGMENT_KEYS)


@pytest.fixture(params=["awkward", "medium"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def load_dated_bookings(data_dir: str) -> pd.DataFrame:
    return run_definition(data_dir, "stg_lessons").dropna(
        subset=["student_id", "booked_at"]
    )


def test_approx_active_students_is_within_tolerance(spark, data):
    bookings = load_dated_bookings(data)
    dates = bookings.booked_at.dt.normalize()
    actual = approximate.approx_active_students(spark, data).collect()
    assert {row.booked_date for row in actual} == set(dates.dt.date)
    for row in actual:
        day = pd.Timestamp(row.booked_date)
        window_bookings = bookings[dates.between(day - pd.Timedelta(days=27), day)]
        assert row.n_lessons == len(window_bookings)
        assert row.active_students == pytest.approx(
            window_bookings.student_id.nunique(), rel=0.03, abs=1
        )


def test_reports_all_heavy_hitters_and_no_low_volume_accounts(spark, data):
    bookings = load_dated_bookings(data)
    months = bookings.booked_at.map(lambda booked_at: booked_at.date().replace(day=1))
    monthly_totals = months.value_counts()
    counts = bookings.groupby([months, "student_id"]).size()
    shares = {key: count / monthly_totals[key[0]] for key, count in counts.items()}

    actual = approximate.heavy_booking_accounts(spark, data).collect()
    reported_keys = {(row.booking_month, row.student_id) for row in actual}
    assert reported_keys >= {key for key, share in shares.items() if share >= 0.01}
    assert min(shares[key] for key in reported_keys) >= 0.009
    for month, student_id, month_lessons, estimate in actual:
        assert month_lessons == monthly_totals[month]
        assert abs(estimate - counts[month, student_id]) <= 0.0005 * month_lessons


def test_quantiles_are_observed_values_within_rank_error(spark, data):
    settled_payments = run_definition(data, "current_breakage").dropna(
        subset="actual_breakage_usd"
    )
    amounts_by_segment = dict(
        list(settled_payments.groupby(SEGMENT_COLUMNS).actual_breakage_usd)
    )
    actual = approximate.approx_breakage_quantiles(spark, data).collect()
    assert len(actual) == len(amounts_by_segment)
    for row in actual:
        amounts = amounts_by_segment[row.plan_hours, row.is_renewal]
        assert row.n_payments == len(amounts)
        for name, probability in approximate.QUANTILES.items():
            assert (amounts == float(row[name])).any()
            assert (amounts <= float(row[name])).mean() >= probability - 0.001
            assert (amounts < float(row[name])).mean() <= probability + 0.001


def test_stratified_sample_selects_lowest_hashes_per_segment(spark, data):
    cycles_df = Models.load(spark, data).cycles.where("plan_hours > 0")
    hash_rank = F.row_number().over(
        Window.partitionBy(*SEGMENT_COLUMNS).orderBy(F.xxhash64("payment_id"))
    )
    expected_df = cycles_df.withColumn("place", hash_rank).where("place <= 25")
    sample_df = approximate.sample_per_segment(cycles_df.repartition(5), 25)
    assert collect_multiset(sample_df.select("payment_id")) == collect_multiset(
        expected_df.select("payment_id")
    )


def test_sampled_curves_are_within_sampling_error(spark, data):
    keys = [*SEGMENT_COLUMNS, "day_in_cycle"]
    shares = (
        run_definition(data, "closed_pct_booked")
        .query("plan_hours > 0")
        .groupby(keys)
        .pct_booked
    )
    actual = to_pandas(approximate.sampled_burn_curves(spark, data, size=200))
    actual = actual.set_index(keys).sort_index()
    assert list(actual.n_closed_cycles) == list(shares.size())
    assert list(actual.n_sampled) == list(shares.size().clip(upper=200))

    errors = (actual.avg_pct_booked - shares.mean().to_numpy()).abs()
    tolerance = 4 * shares.std(ddof=0).to_numpy() / np.sqrt(actual.n_sampled) + 1e-9
    is_fully_sampled = actual.n_sampled == actual.n_closed_cycles
    assert errors[is_fully_sampled].max() < 1e-9
    assert (errors <= tolerance).mean() >= 0.99
