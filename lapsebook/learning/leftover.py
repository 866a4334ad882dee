"""Estimate the conditional distribution of the share of unbooked hours that expire unused.

Observations are binned by cycle day, share booked to date and predicted final share, with both
shares in bins of width 0.1. Spark aggregates all training days into a histogram whose size depends
only on these bins. Medians and prediction intervals are computed from that histogram.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.functions.amounts import BREAKAGE_TYPE
from lapsebook.learning.features import share_booked_sql

LOG = logging.getLogger(__name__)

SHARE_BINS = 10
UNUSED_SHARE_STEPS = 50

# Prior weight, in observed days, used to smooth each bin toward its coarser parent bin.
PARENT_WEIGHT = 10.0

BIN_KEYS = ("day", "progress_bin", "outlook_bin")


def add_bins(daily_df: DataFrame, outlook: str) -> DataFrame:
    """Add the progress and outlook bins and ``unbooked_usd``. Null outlooks get a separate bin."""

    def bin_sql(share: str) -> str:
        return (
            f"int(least(greatest(floor({share} * {SHARE_BINS}), 0), {SHARE_BINS - 1}))"
        )

    unbooked_usd = F.expr(
        "greatest(plan_hours - hours_booked_to_date, 0) * price_per_hour_usd"
    )
    return daily_df.withColumns(
        {
            "progress_bin": F.expr(bin_sql(share_booked_sql("day"))),
            "outlook_bin": F.expr(
                f"IF({outlook} IS NULL, {SHARE_BINS}, {bin_sql(outlook)})"
            ),
            "unbooked_usd": unbooked_usd.cast(BREAKAGE_TYPE),
        }
    )


def build_unused_share_histogram(daily_df: DataFrame, cycle_days: int) -> np.ndarray:
    """Count closed-cycle days with hours remaining, by bin and share of those hours never booked.

    The first axis splits payments into two hash-based folds for cross-validation.
    """
    planned = "plan_hours * 100L"
    unused_share = (
        f"greatest({planned} - array_max(booked), 0) / ({planned} - booked[day])"
    )
    counts_table = (
        daily_df.filter(f"booked[day] < {planned}")
        .groupBy(
            F.expr("int(xxhash64(payment_id) > 0)").alias("half"),
            *BIN_KEYS,
            F.expr(f"int(rint({unused_share} * {UNUSED_SHARE_STEPS}))").alias("step"),
        )
        .count()
        .toArrow()
    )
    histogram = np.zeros(
        (2, cycle_days + 1, SHARE_BINS, SHARE_BINS + 1, UNUSED_SHARE_STEPS + 1)
    )
    *indices, counts = (column.to_numpy() for column in counts_table.columns)
    histogram[tuple(indices)] = counts
    return histogram


def compute_quantile_steps(counts: np.ndarray, quantile: float) -> np.ndarray:
    """Return each bin's quantile as a step index, smoothing sparse bins toward coarser ones."""
    probs = np.full(counts.shape[-1], 1 / counts.shape[-1])
    for pooled_axes in ((0, 1, 2), (1, 2), (2,), ()):
        weights = counts.sum(axis=pooled_axes, keepdims=True) + PARENT_WEIGHT * probs
        probs = weights / weights.sum(axis=-1, keepdims=True)
    return (probs.cumsum(axis=-1) < quantile).sum(axis=-1)


def calibrate_intervals(
    fold_counts: np.ndarray, coverage: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the narrowest central intervals that achieve ``coverage`` on held-out days.

    Outcomes are discrete (half hours) and concentrated at 0 and 1, so intervals between the nominal
    quantiles would over-cover and be needlessly wide. If no interval reaches the target coverage,
    for example when there is no history, log a warning and return the full range.
    """
    steps = np.arange(fold_counts.shape[-1])

    def compute_bounds(
        counts: np.ndarray, tail: float
    ) -> tuple[np.ndarray, np.ndarray]:
        return compute_quantile_steps(counts, tail), compute_quantile_steps(
            counts, 1 - tail
        )

    def count_covered(
        train_counts: np.ndarray, test_counts: np.ndarray, tail: float
    ) -> float:
        lower, upper = compute_bounds(train_counts, tail)
        return test_counts[
            (steps >= lower[..., None]) & (steps <= upper[..., None])
        ].sum()

    fold_a, fold_b = fold_counts
    for tail in np.linspace(0.4, 0.01, 40):
        n_covered = count_covered(fold_a, fold_b, tail) + count_covered(
            fold_b, fold_a, tail
        )
        if n_covered > coverage * fold_counts.sum():
            return compute_bounds(fold_a + fold_b, tail)
    LOG.warning(
        "no learned range holds %s of unseen days, so all outcomes are allowed",
        coverage,
    )
    return np.full(fold_a.shape[:-1], steps[0]), np.full(fold_a.shape[:-1], steps[-1])


def build_bin_lookup(spark: SparkSession, **steps: np.ndarray) -> DataFrame:
    """Build a lookup table with one row per bin, scaling each step array to fractions in [0, 1]."""
    shape = next(iter(steps.values())).shape
    bin_columns = dict(
        zip(BIN_KEYS, np.indices(shape, dtype=np.int32).reshape(len(shape), -1))
    )
    fractions = {
        name: np.clip(s / UNUSED_SHARE_STEPS, 0, 1).ravel() for name, s in steps.items()
    }
    return spark.createDataFrame(pa.table({**bin_columns, **fractions})).hint(
        "rebalance"
    )


def join_bin_lookup(daily_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join the lookup on the bin keys. The bins fix its size, so it is safe to broadcast."""
    return daily_df.join(F.broadcast(lookup_df), list(BIN_KEYS), "left")
