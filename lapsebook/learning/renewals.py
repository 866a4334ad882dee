"""Renewal propensity scoring and expected lifetime breakage."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import create_literal_df
from lapsebook.functions.amounts import clamp, safe_divide
from lapsebook.learning.features import FINAL_SHARE, PROFILE_FACTORS, add_usage_history
from lapsebook.learning.scorecard import apply_effects, fit_logistic
from lapsebook.operators.curves import SEGMENT_KEYS
from lapsebook.operators.mart import attach_students
from lapsebook.plans.models import Models
from lapsebook.reports.subscriptions import RENEWAL_GRACE_DAYS, renewal_outcomes
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize, create_scratch_folder
from lapsebook.sources.stored import StoredTable
from lapsebook.sources.tables import Locations

# Bin the final share at several resolutions so that similar values have coefficients in common.
RENEWAL_FACTORS = {
    **PROFILE_FACTORS,
    **{f"share_in_{n}_bands": f"int({FINAL_SHARE} * {n})" for n in (2, 3, 5)},
    "past_share_in_3_bands": "int(past_share * 3)",
    "tenure": "least(cycle_number, 6)",
}

# Probabilities are clamped away from 0 and 1 so that neither renewal nor churn is certain.
MIN_PROBABILITY = 0.001

# Residual tolerance for the lifetime value equations, relative to the mean breakage.
SOLVER_TOLERANCE = 1e-12
PRODUCTS_PER_RESTART = 100
MAX_RESTARTS = 50


def score_renewals(df: DataFrame, effects_df: DataFrame) -> DataFrame:
    """Add ``renewal_probability`` to closed-cycle usage rows that have labels and usage history."""
    prob = clamp(F.expr("1 / (1 + exp(-score))"), MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    return apply_effects(df, RENEWAL_FACTORS, effects_df).withColumn(
        "renewal_probability", prob
    )


def renewal_propensity(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    model_folder: str | None = None,
) -> DataFrame:
    """Train and store a renewal model on outcomes known by the cutoff, and score later cycles."""
    models = Models.load(spark, data, settings)
    outcomes_df = add_usage_history(renewal_outcomes(models), settings.cycle_days)
    cycles_df = materialize(attach_students(outcomes_df, models.students), "features")
    cutoff = settings.training_cutoff
    train_df = cycles_df.where(
        F.col("close_date") <= F.lit(cutoff - timedelta(days=RENEWAL_GRACE_DAYS))
    )

    model = StoredTable(spark, model_folder or create_scratch_folder(spark, "model"))
    model.replace(
        fit_logistic(train_df, RENEWAL_FACTORS, "is_renewed"), trained_until=str(cutoff)
    )
    return score_renewals(
        cycles_df.where(F.col("close_date") > F.lit(cutoff)), model.read()
    ).select(
        "payment_id", "student_id", "close_date", "is_renewed", "renewal_probability"
    )


def solve_gmres(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = target`` with restarted GMRES, raising if it does not converge.

    Each matrix-vector product scans a table. Minimizing the residual over the Krylov subspace takes
    only a few products, where fixed-point iteration at a discount of 0.99 would take thousands.
    """
    solution, residual = np.zeros_like(target), target
    tolerance = SOLVER_TOLERANCE * np.linalg.norm(target)
    for _ in range(MAX_RESTARTS):
        if np.linalg.norm(residual) <= tolerance:
            return solution
        basis = (residual / np.linalg.norm(residual))[:, None]
        products = []
        while True:
            products.append(matvec(basis[:, -1]))
            product_matrix = np.column_stack(products)
            coefficients = np.linalg.lstsq(product_matrix, residual)[0]
            converged = (
                np.linalg.norm(residual - product_matrix @ coefficients)
                <= tolerance / 2
            )
            if converged or len(products) == min(PRODUCTS_PER_RESTART, len(target)):
                break
            next_vector = np.linalg.qr(np.column_stack([basis, products[-1]])).Q[:, -1]
            basis = np.column_stack([basis, next_vector])
        solution = solution + basis @ coefficients
        residual = target - matvec(solution)
    raise ArithmeticError(f"the equations are not solved after {MAX_RESTARTS} restarts")


def _solve_segment_values(
    segments_df: DataFrame, transitions_df: DataFrame, discount: float
) -> DataFrame:
    """Solve for each segment's lifetime value.

    Plan sizes are 16-bit, so the value vector fits on the driver. Transitions stay in Spark.
    """
    spark = segments_df.sparkSession
    breakage_table = segments_df.select("segment", "mean_breakage_usd").toArrow()
    index = pd.Index(breakage_table["segment"].to_numpy())

    def to_values_df(values: np.ndarray) -> DataFrame:
        rows = (
            {"segment": s, "value": v} for s, v in zip(index.tolist(), values.tolist())
        )
        return create_literal_df(spark, rows, "segment int, value double")

    def matvec(values: np.ndarray) -> np.ndarray:
        next_values_df = F.broadcast(to_values_df(values).toDF("next_segment", "value"))
        expected_df = (
            transitions_df.join(next_values_df, "next_segment")
            .groupBy("segment")
            .agg(F.expr("sum(share * value)"))
        )
        expected = pd.Series(dict(expected_df.collect()), dtype=float).reindex(
            index, fill_value=0
        )
        return values - discount * expected.to_numpy()

    return to_values_df(
        solve_gmres(matvec, breakage_table["mean_breakage_usd"].to_numpy())
    )


def compute_lifetime_values(outcomes_df: DataFrame, discount: float) -> DataFrame:
    """Compute each segment's mean breakage plus the discounted value of its future renewals."""
    if not 0 < discount < 1:
        raise ValueError(f"discount must lie between 0 and 1, not {discount}")
    totals_df = materialize(
        outcomes_df.where("actual_breakage_usd IS NOT NULL")
        .groupBy(
            *SEGMENT_KEYS,
            F.expr("plan_hours * 2 + int(is_renewal)").alias("segment"),
            F.expr("IF(is_renewed, next_plan_hours * 2 + 1, NULL)").alias(
                "next_segment"
            ),
        )
        .agg(
            F.count("*").alias("n"),
            F.count_if("is_renewed").alias("n_renewed"),
            F.sum("actual_breakage_usd").alias("breakage"),
        ),
        "segment-flows",
    )
    segments_df = totals_df.groupBy(*SEGMENT_KEYS, "segment").agg(
        F.sum("n").alias("n_payments"),
        safe_divide(F.sum("breakage"), F.sum("n")).alias("mean_breakage_usd"),
        safe_divide(F.sum("n_renewed"), F.sum("n")).alias("renewal_rate"),
    )
    transitions_df = (
        totals_df.join(
            segments_df.selectExpr("segment AS next_segment"),
            "next_segment",
            "left_semi",
        )
        .join(segments_df.select("segment", "n_payments"), "segment")
        .selectExpr("segment", "next_segment", "n / n_payments AS share")
    )
    values_df = _solve_segment_values(
        segments_df, materialize(transitions_df, "segment-moves"), discount
    )
    return segments_df.join(values_df, "segment").selectExpr(
        *SEGMENT_KEYS,
        "n_payments",
        "mean_breakage_usd",
        "renewal_rate",
        "value AS lifetime_breakage_usd",
    )


def expected_lifetime_breakage(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    discount: float = 0.99,
) -> DataFrame:
    """Return the expected breakage from a cycle and all its subsequent renewals, per segment."""
    return compute_lifetime_values(
        renewal_outcomes(Models.load(spark, data, settings)), discount
    )
