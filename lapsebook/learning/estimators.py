"""Learned point estimates and prediction intervals for a cycle's final breakage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.learning import leftover
from lapsebook.learning.features import FINAL_SHARE, PROFILE_FACTORS, add_usage_history
from lapsebook.learning.scorecard import apply_effects, fit_ridge
from lapsebook.operators.curves import join_segment_values, build_segment_curves
from lapsebook.operators.cycles import close_date
from lapsebook.operators.mart import daily_positions, add_settlement_columns
from lapsebook.operators.progress import explode_daily_usage
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize, create_scratch_folder
from lapsebook.sources.stored import StoredTable
from lapsebook.sources.tables import Locations

IS_PRICED = "plan_hours > 0 AND price_per_hour_usd > 0"

# A longer usage history is more informative, so the factor level includes its length.
USAGE_PRIOR_FACTORS = {
    **PROFILE_FACTORS,
    "track_record": "least(n_past, 3) || ':' || int(past_share * 10)",
    "newcomer_persona": "IF(n_past IS NULL, persona, NULL)",
    "newcomer_channel": "IF(n_past IS NULL, acquisition_channel, NULL)",
}
USAGE_PRIOR_PENALTY = 0.001


class LearnedEstimator:
    """A persisted two-stage breakage model.

    A ridge regression on plan, labels and usage history gives each payment a usage prior: the
    share of its plan it is expected to use. A lookup table keyed by day, progress to date and
    that prior then gives the median share of unbooked hours that remains unbooked. The median is
    used because it minimizes absolute error.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._spark = spark
        self._settings = settings
        self._effects = StoredTable(spark, f"{folder}/outlook_effects")
        self._medians = StoredTable(spark, f"{folder}/median_leftover")

    def train(self, closed_usage: DataFrame) -> None:
        """Fit the model on the usage of closed cycles, with student labels and usage history."""
        self._effects.replace(
            fit_ridge(
                closed_usage, USAGE_PRIOR_FACTORS, FINAL_SHARE, USAGE_PRIOR_PENALTY
            )
        )
        daily_usage = explode_daily_usage(
            self._with_outlook(closed_usage), self._settings
        )
        counts = leftover.build_unused_share_histogram(
            leftover.add_bins(daily_usage, "score"), self._settings.cycle_days
        )
        medians = leftover.compute_quantile_steps(counts.sum(axis=0), 0.5)
        self._medians.replace(leftover.build_bin_lookup(self._spark, median=medians))

    def predict(self, usage_with_curves: DataFrame) -> DataFrame:
        """Return each cycle's daily snapshots with ``predicted_breakage_usd`` added."""
        snapshots = daily_positions(
            self._with_outlook(usage_with_curves), self._settings
        )
        with_medians = leftover.join_bin_lookup(
            leftover.add_bins(snapshots, "score"), self._medians.read()
        )
        return with_medians.withColumn(
            "predicted_breakage_usd", F.expr("median * unbooked_usd")
        )

    def _with_outlook(self, usage: DataFrame) -> DataFrame:
        return apply_effects(usage, USAGE_PRIOR_FACTORS, self._effects.read())


def _split(usage: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into training cycles closed by the cutoff and test cycles that start after it."""
    cutoff_col = F.lit(cutoff)
    return usage.filter(close_date() <= cutoff_col), usage.filter(
        F.col("cycle_start_date") > cutoff_col
    )


def learned_breakage_estimate(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    model_folder: str | None = None,
) -> DataFrame:
    """Train and store the estimator on earlier cycles, and score every day of later ones."""
    models = Models.load(spark, data, settings)
    usage = materialize(models.with_booked(models.labelled_cycles), "usage")
    features = add_usage_history(usage, settings.cycle_days).filter(IS_PRICED)
    train_df, test_df = _split(
        materialize(features, "features"), settings.training_cutoff
    )

    estimator = LearnedEstimator(
        spark, model_folder or create_scratch_folder(spark, "model"), settings
    )
    estimator.train(train_df)
    return estimator.predict(
        join_segment_values(test_df, build_segment_curves(usage, settings))
    ).select(
        "payment_id",
        "day_in_cycle",
        "estimated_breakage_segment_usd",
        "actual_breakage_usd",
        "predicted_breakage_usd",
    )


def breakage_intervals(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    coverage: float = 0.8,
) -> DataFrame:
    """Return prediction intervals for final breakage.

    Intervals are calibrated on earlier cycles and applied to each open day of later cycles.
    """
    models = Models.load(spark, data, settings)
    usage = add_usage_history(models.with_booked(models.intervals), settings.cycle_days)
    features = materialize(usage.filter(IS_PRICED), "features")
    daily_usage = explode_daily_usage(
        add_settlement_columns(features, settings), settings
    )
    open_days = leftover.add_bins(
        daily_usage.filter(F.col("day") < settings.cycle_days), "past_share"
    )
    train_df, test_df = _split(open_days, settings.training_cutoff)

    counts = leftover.build_unused_share_histogram(train_df, settings.cycle_days)
    low, high = leftover.calibrate_intervals(counts, coverage)
    # Widen each bound by half a step to cover all values that round to it.
    bounds = leftover.build_bin_lookup(spark, low=low - 0.5, high=high + 0.5)
    return leftover.join_bin_lookup(test_df, bounds).selectExpr(
        "payment_id",
        "day_in_cycle",
        "unbooked_usd",
        "actual_breakage_usd",
        "low * unbooked_usd AS low_usd",
        "high * unbooked_usd AS high_usd",
    )
