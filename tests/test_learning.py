"""Validate the statistical models against held-out outcomes or NumPy reference results."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from lapsebook import Settings
from lapsebook.learning import (
    estimators,
    forecast,
    leftover,
    patterns,
    renewals,
    scorecard,
)
from lapsebook.learning.features import PROFILE_FACTORS
from lapsebook.sources.stored import StoredTable
from tests.samples import SKEWED_ACCOUNT_ID, generate_edge_case_tables
from tests.support import run_definition, to_pandas, write_tables

DAY_KEY = ["payment_id", "day_in_cycle"]


def load_closed_payments(data_dir: str) -> pd.DataFrame:
    snapshots = run_definition(data_dir, "daily_positions")
    return snapshots[
        snapshots.is_current_snapshot
        & snapshots.is_closed.fillna(False)
        & (snapshots.plan_hours > 0)
    ]


def test_learned_estimate_outperforms_segment_curve_on_holdout(spark, medium):
    actual = to_pandas(estimators.learned_breakage_estimate(spark, medium))
    snapshots = run_definition(medium, "daily_positions").query(
        "plan_hours > 0 and price_per_hour_usd > 0 and cycle_start_date > '2026-01-31'"
    )
    merged = snapshots.merge(
        actual, on=DAY_KEY, suffixes=("", "_found"), validate="1:1"
    )
    assert len(merged) == len(snapshots) == len(actual)
    for column in ("estimated_breakage_segment_usd", "actual_breakage_usd"):
        np.testing.assert_allclose(merged[f"{column}_found"], merged[column], atol=1e-6)

    unbooked_usd = (merged.plan_hours - merged.hours_booked_to_date).clip(
        lower=0
    ) * merged.price_per_hour_usd
    assert merged.predicted_breakage_usd.between(0, unbooked_usd + 1e-9).all()
    learned_mae = (
        (merged.predicted_breakage_usd - merged.actual_breakage_usd).abs().mean()
    )
    segment_mae = (
        (merged.estimated_breakage_segment_usd - merged.actual_breakage_usd)
        .abs()
        .mean()
    )
    assert learned_mae < 0.9 * segment_mae


def test_prediction_intervals_cover_about_80_percent_of_holdout(spark, medium):
    intervals = to_pandas(estimators.breakage_intervals(spark, medium))
    assert (intervals.low_usd >= 0).all()
    assert intervals.high_usd.between(intervals.low_usd, intervals.unbooked_usd).all()
    assert intervals.day_in_cycle.max() == 27

    labeled = intervals.dropna()
    is_covered = labeled.actual_breakage_usd.clip(lower=0).between(
        labeled.low_usd, labeled.high_usd
    )
    assert 0.77 <= is_covered.mean() <= 0.88
    assert (
        labeled.high_usd - labeled.low_usd
    ).sum() <= 0.6 * labeled.unbooked_usd.sum()


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (estimators.learned_breakage_estimate, ["predicted_breakage_usd"]),
        (estimators.breakage_intervals, ["low_usd", "high_usd"]),
    ],
)
def test_predictions_do_not_leak_future_data(spark, awkward, tmp_path, query, columns):
    tables = generate_edge_case_tables()
    for name in ("raw_payments", "raw_lessons"):
        tables[name] = [
            row for row in tables[name] if (row[2] or "").strip() < "2026-03-11"
        ]
    without_future = to_pandas(query(spark, write_tables(tmp_path, tables)))
    with_future = to_pandas(query(spark, awkward))
    assert with_future[columns].notna().all(axis=None)

    before_cutoff = run_definition(awkward, "int_cycle_daily_progress").query(
        "snapshot_date < '2026-03-11'"
    )
    expected, actual = (
        before_cutoff[DAY_KEY].merge(df)[columns]
        for df in (without_future, with_future)
    )
    assert len(actual) > 100
    np.testing.assert_allclose(actual, expected)


def test_renewal_model_outperforms_base_rate_and_is_saved(spark, medium, tmp_path):
    actual = to_pandas(
        renewals.renewal_propensity(spark, medium, model_folder=str(tmp_path))
    )
    outcomes = run_definition(medium, "renewal_outcomes")
    holdout = outcomes.query("close_date >= '2026-02-01'")
    assert set(zip(actual.payment_id, actual.is_renewed)) == set(
        zip(holdout.payment_id, holdout.is_renewed)
    )

    def log_loss(probability) -> float:
        return -np.log(np.where(actual.is_renewed, probability, 1 - probability)).mean()

    base_rate = outcomes.query("close_date <= '2026-01-24'").is_renewed.mean()
    assert log_loss(actual.renewal_probability) < 0.96 * log_loss(base_rate)
    assert actual.renewal_probability.mean() == pytest.approx(
        actual.is_renewed.mean(), abs=0.04
    )
    assert StoredTable(spark, str(tmp_path)).notes == {"trained_until": "2026-01-31"}


def test_renewal_model_predicts_50_percent_without_training_data(spark, worked):
    actual = to_pandas(renewals.renewal_propensity(spark, worked))
    assert list(actual.renewal_probability) == pytest.approx([0.5, 0.5])


def test_renewal_predictions_do_not_leak_future_payments(spark, awkward, tmp_path):
    with_future = to_pandas(renewals.renewal_propensity(spark, awkward)).query(
        "is_renewed"
    )
    selected = with_future[with_future.close_date > date(2026, 2, 10)].query(
        f"student_id != {SKEWED_ACCOUNT_ID}"
    )
    selected = selected.sort_values("close_date").drop_duplicates("student_id")
    close_dates = dict(zip(selected.student_id, selected.close_date.astype(str)))
    tables = generate_edge_case_tables()
    tables["raw_payments"] = [
        row
        for row in tables["raw_payments"]
        if (row[2] or "").strip() < close_dates.get(row[1], "~")
    ]
    without_future = to_pandas(
        renewals.renewal_propensity(spark, write_tables(tmp_path, tables))
    )
    merged = selected.merge(without_future, on="payment_id")
    assert len(merged) == len(selected) and (~merged.is_renewed_y).sum() > 3
    np.testing.assert_allclose(
        merged.renewal_probability_y, merged.renewal_probability_x, atol=1e-6
    )


def test_gmres_restarts_and_raises_if_not_converged(monkeypatch):
    rng = np.random.default_rng(0)
    monkeypatch.setattr(renewals, "PRODUCTS_PER_RESTART", 10)
    matrix = np.eye(30) - 0.9 * np.roll(np.eye(30), 1, axis=1)
    rhs = rng.normal(size=30)
    solution = renewals.solve_gmres(matrix.dot, rhs)
    np.testing.assert_allclose(solution, np.linalg.solve(matrix, rhs), atol=1e-8)
    monkeypatch.setattr(renewals, "MAX_RESTARTS", 1)
    with pytest.raises(ArithmeticError):
        renewals.solve_gmres(matrix.dot, rhs)


def test_lifetime_breakage_satisfies_bellman_equation(spark, awkward):
    discount = 0.99
    actual = to_pandas(renewals.expected_lifetime_breakage(spark, awkward))
    actual = actual.set_index(["plan_hours", "is_renewal"]).sort_index()

    payments = run_definition(awkward, "renewal_outcomes").dropna(
        subset="actual_breakage_usd"
    )
    renewal_values = actual.lifetime_breakage_usd.xs(True, level="is_renewal")
    payments["ahead"] = (
        payments.next_plan_hours.map(renewal_values).fillna(0) * payments.is_renewed
    )
    segments = payments.groupby(["plan_hours", "is_renewal"])
    mean_breakage = segments.actual_breakage_usd.mean()
    assert list(actual.n_payments) == list(segments.size())
    np.testing.assert_allclose(actual.mean_breakage_usd, mean_breakage)
    np.testing.assert_allclose(actual.renewal_rate, segments.is_renewed.mean())
    np.testing.assert_allclose(
        actual.lifetime_breakage_usd,
        mean_breakage + discount * segments.ahead.mean(),
        rtol=1e-10,
    )


def test_high_cardinality_ridge_fit_converges_or_raises(spark, monkeypatch):
    df = spark.range(130_000).selectExpr(
        "id % 4500 AS label",
        "id % 7 < 2 AS flag",
        "sin(id % 4500) + (id % 7) / 10 AS target",
    )
    factors = {"label": "label", "flag": "flag"}
    effects = to_pandas(scorecard.fit_ridge(df, factors, "target", 0.001))
    assert len(effects) == 4503
    train_pdf = to_pandas(df.selectExpr("string(label)", "string(flag)", "target"))
    coefs = {
        name: group.set_index("factor_value").effect
        for name, group in effects.groupby("factor")
    }
    fitted = (
        sum(train_pdf[name].map(coefs[name]) for name in factors)
        + coefs["intercept"].sum()
    )
    errors = fitted - train_pdf.target
    for name in factors:
        gradients = (
            errors.groupby(train_pdf[name]).sum() / len(train_pdf) + 0.001 * coefs[name]
        )
        assert gradients.abs().max() < 1e-7

    monkeypatch.setattr(scorecard, "MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        scorecard.fit_ridge(df.where("label < 50"), factors, "target", 0.001)


def test_calibration_fallback_warns_and_unconverged_clustering_raises(
    spark, monkeypatch, caplog
):
    low, high = leftover.calibrate_intervals(np.zeros((2, 1, 1, 1, 51)), 0.8)
    assert (low.item(), high.item()) == (0, 50) and "no learned range" in caplog.text
    monkeypatch.setattr(patterns, "MAX_CLUSTER_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="still move"):
        patterns.fit_cluster_labels(spark.range(200).selectExpr("sqrt(id) AS x"), 3)


@pytest.mark.parametrize("dataset", ["awkward", "medium"])
def test_effects_match_numpy_ridge_regression(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    actual = to_pandas(patterns.breakage_drivers(spark, data_dir))

    payments = load_closed_payments(data_dir)
    columns = {("intercept", None): np.ones(len(payments))}
    for factor in PROFILE_FACTORS:
        for value, count in payments[factor].value_counts().items():
            level = str(value).lower() if factor == "is_renewal" else str(value)
            if count >= 20:
                columns[factor, level] = (payments[factor] == value).to_numpy(float)
    design = np.column_stack(list(columns.values()))
    unused_share = (
        (1 - payments.hours_booked_to_date / payments.plan_hours)
        .clip(0, 1)
        .to_numpy(float)
    )
    penalty = np.diag([0] + [0.001 * len(payments)] * (len(columns) - 1))
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ unused_share)

    levels = list(zip(actual.factor, actual.factor_value))
    assert dict(zip(levels, actual.n_payments)) == dict(
        zip(columns, design.sum(axis=0))
    )
    assert dict(zip(levels, actual.effect)) == pytest.approx(
        dict(zip(columns, effects)), abs=1e-6
    )


def test_clusters_are_compact_ordered_and_independent_of_row_order(
    spark, medium, tmp_path
):
    actual = to_pandas(patterns.burn_shape_clusters(spark, medium)).set_index(
        "payment_id"
    )
    payments = load_closed_payments(medium).set_index("payment_id").loc[actual.index]
    shares = (payments.hours_booked_to_date / payments.plan_hours).clip(0, 1)
    np.testing.assert_allclose(actual.share_28, shares.to_numpy(float))

    points = actual.drop(columns="cluster_id")
    centroids = points.groupby(actual.cluster_id).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.sum(axis=1).sort_values().index) == [1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) + 1 == actual.cluster_id).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    )

    for name in ("raw_students", "raw_payments", "raw_lessons"):
        df = spark.read.parquet(f"{medium}/{name}.parquet")
        df.repartition(5).write.parquet(f"{tmp_path}/{name}.parquet")
    after_repartition = to_pandas(
        patterns.burn_shape_clusters(spark, str(tmp_path))
    ).set_index("payment_id")
    assert after_repartition.cluster_id.to_dict() == actual.cluster_id.to_dict()


def test_standard_errors_match_reference_bootstrap(spark, medium):
    actual = to_pandas(patterns.breakage_rate_uncertainty(spark, medium))
    payments = run_definition(medium, "current_breakage").query("paid_usd > 0")
    payments = payments.dropna(subset=["student_id", "actual_breakage_usd"])
    payments_by_country = dict(list(payments.groupby(payments.country_code.map(repr))))
    assert len(actual) == len(payments_by_country)

    rng = np.random.default_rng(0)
    for row in actual.itertuples():
        students = payments_by_country[repr(row.country_code)].groupby("student_id")
        breakage, paid = (
            students[["actual_breakage_usd", "paid_usd"]].sum().to_numpy().T
        )
        assert row.n_students == len(paid)
        assert row.breakage_rate == pytest.approx(breakage.sum() / paid.sum())
        if len(paid) < 100:
            assert np.isnan(row.standard_error)
        else:
            sample_indices = rng.integers(len(paid), size=(3000, len(paid)))
            rates = breakage[sample_indices].sum(axis=1) / paid[sample_indices].sum(
                axis=1
            )
            assert row.standard_error == pytest.approx(rates.std(), rel=0.18)


@pytest.mark.parametrize("made_on", [date(2025, 10, 17), date(2026, 1, 16)])
def test_backtested_forecast_is_close_to_actuals(spark, medium, made_on):
    predicted = to_pandas(
        forecast.future_revenue_forecast(spark, medium, Settings(as_of=made_on))
    )
    assert set(predicted.origin) == {"running", "renewal", "signup"}
    assert predicted.revenue_month.min() == made_on.replace(day=1)

    def get_totals_by_country(as_of: date) -> pd.DataFrame:
        snapshots = run_definition(medium, "current_breakage", as_of=str(as_of))
        amount_columns = ["paid_usd", "commission_revenue_usd", "actual_breakage_usd"]
        return snapshots.groupby("country_code", dropna=False)[amount_columns].sum()

    actuals = get_totals_by_country(made_on + timedelta(days=91)).sub(
        get_totals_by_country(made_on), fill_value=0
    )
    paid, commission, breakage = actuals.sum()
    assert predicted.paid_usd.sum() == pytest.approx(paid, rel=0.1)
    assert predicted.commission_revenue_usd.sum() == pytest.approx(commission, rel=0.1)
    assert predicted.breakage_usd.sum() == pytest.approx(breakage, rel=0.15)
    top_countries = actuals.paid_usd.nlargest(3)
    predicted_by_country = predicted.groupby("country_code").paid_usd.sum()
    np.testing.assert_allclose(
        predicted_by_country[top_countries.index], top_countries, rtol=0.25
    )


@pytest.mark.parametrize(("days_ago", "expected"), [([25], 400), ([25, 0], 300)])
def test_forecast_does_not_double_count_early_renewals(
    spark, tmp_path, days_ago, expected
):
    payment_dates = [
        Settings().as_of - timedelta(days=n) for n in (109, 81, 53, *days_ago)
    ]
    payments = [
        (student_id, str(day), "8", "10")
        for student_id in range(100)
        for day in payment_dates
    ]
    data_dir = write_tables(
        tmp_path, {"raw_payments": [(i, *row) for i, row in enumerate(payments)]}
    )
    actual = to_pandas(forecast.future_revenue_forecast(spark, data_dir))
    assert actual.query("origin == 'renewal'").expected_payments.sum() == pytest.approx(
        expected
    )
