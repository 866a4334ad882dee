"""Additive models over categorical factors, fitted with MLlib and stored as a coefficient table.

A level is one value of one factor. Levels can be long free text with unbounded cardinality, so
they stay in DataFrames and only their indices are passed to the solver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.frames import create_literal_df
from lapsebook.operators.ordered import scan_with_range_partitions, row_count
from lapsebook.operators.skew import salted_left_join
from lapsebook.sources.scratch import materialize

INTERCEPT = "intercept"

# Levels that occur in fewer payments than this get no coefficient.
MIN_PAYMENTS_PER_LEVEL = 20

# The solver stores and broadcasts a few numbers per level, so larger models are rejected.
MAX_LEVELS = 2_000_000

# The solver runs until the objective converges. Reaching the iteration limit raises an error.
MAX_ITERATIONS = 2_000
TOLERANCE = 1e-14

# Prior weight, in payments, that shrinks each level's log-odds effect toward zero.
LOGISTIC_PRIOR_WEIGHT = 40.0

# Maximum estimated size of the effects table for a broadcast join.
MAX_BROADCAST_BYTES = 8 << 20

_EFFECTS_SCHEMA = "factor string, factor_value string, n_payments bigint, effect double"

# Maps each factor name to its SQL expression.
Factors = Mapping[str, str]

# Takes the encoded cells, the number of payments and the options that all solvers share.
Solver = Callable[..., LinearRegressionModel | LogisticRegressionModel]


def _level_exprs(factors: Factors) -> list[str]:
    return [f"'{name}=' || CAST({expr} AS string)" for name, expr in factors.items()]


def _level_array_sql(factors: Factors) -> str:
    return f"array_compact(array({', '.join(_level_exprs(factors))}))"


def _one_hot_encode(
    cells_df: DataFrame, levels_df: DataFrame, n_levels: int
) -> DataFrame:
    """Replace each cell's levels with a sparse one-hot ``features`` vector."""
    exploded_df = cells_df.selectExpr(
        "cell", "label", "weight", "explode_outer(levels) AS level"
    )
    indexed_df = (
        salted_left_join(
            exploded_df, levels_df.select("level", "number"), "level", "cell"
        )
        .groupBy("cell", "label", "weight")
        .agg(F.expr("collect_list(string(number)) AS numbers"))
    )
    # The vocabulary cannot be empty, so use a placeholder index when there are no levels.
    vocabulary = [str(index) for index in range(max(n_levels, 1))]
    encoder = CountVectorizerModel.from_vocabulary(vocabulary, "numbers", "features")
    return encoder.transform(materialize(indexed_df, "encoded-cells"))


def _fit(cells_df: DataFrame, solver: Solver) -> DataFrame:
    """Fit a model on cells, each of which aggregates ``weight`` payments with identical levels."""
    spark = cells_df.sparkSession
    cells_df = materialize(
        cells_df.withColumn("cell", F.monotonically_increasing_id()), "cells"
    )
    n_payments = cells_df.agg(F.sum("weight")).first()[0] or 0
    intercept = {"factor": INTERCEPT, "n_payments": n_payments, "effect": 0.0}
    if not n_payments:
        return create_literal_df(spark, [intercept], _EFFECTS_SCHEMA)

    frequent_df = (
        cells_df.selectExpr("explode(levels) AS level", "weight")
        .groupBy("level")
        .agg(F.sum("weight").alias("n_payments"))
        .filter(F.col("n_payments") >= MIN_PAYMENTS_PER_LEVEL)
    )
    levels_df = scan_with_range_partitions(
        frequent_df, [], [F.col("level")], {"number": row_count()}
    )
    levels_df = materialize(levels_df, "levels")
    n_levels = levels_df.count()
    if n_levels > MAX_LEVELS:
        raise ValueError(
            f"the factors have {n_levels} levels; at most {MAX_LEVELS} can be fitted"
        )

    model = solver(
        _one_hot_encode(cells_df, levels_df, n_levels),
        n_payments,
        weightCol="weight",
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the fit has not converged after {MAX_ITERATIONS} iterations"
        )
    coefs = model.coefficients.toArray()
    effects_df = spark.createDataFrame(
        pa.table({"number": np.arange(len(coefs)), "effect": coefs})
    )
    return (
        levels_df.join(effects_df, "number")
        .withColumn("parts", F.split("level", "=", 2))
        .selectExpr(
            "parts[0] AS factor", "parts[1] AS factor_value", "n_payments", "effect"
        )
        .union(
            create_literal_df(
                spark, [intercept | {"effect": model.intercept}], _EFFECTS_SCHEMA
            )
        )
    )


def fit_ridge(
    rows: DataFrame, factors: Factors, target: str, penalty: float
) -> DataFrame:
    """Fit effects that minimize mean squared error plus ``penalty`` times their squared L2 norm."""

    def solve(df: DataFrame, n_payments: int, **options) -> LinearRegressionModel:
        label_sum, label_sq_sum, weight_sq_sum = df.selectExpr(
            "sum(weight * label)", "sum(weight * label * label)", "sum(pow(weight, 2))"
        ).first()
        # MLlib divides the penalty by the label's weighted sample standard deviation.
        variance = max(label_sq_sum / n_payments - (label_sum / n_payments) ** 2, 0.0)
        stddev = (variance / (1 - weight_sq_sum / n_payments**2 or 1)) ** 0.5
        return LinearRegression(
            regParam=penalty * stddev, solver="l-bfgs", **options
        ).fit(df)

    by_levels = rows.groupBy(F.expr(_level_array_sql(factors)).alias("levels"))
    mean_label = F.expr(f"avg(double({target})) AS label")
    return _fit(by_levels.agg(mean_label, F.count("*").alias("weight")), solve)


def fit_logistic(rows: DataFrame, factors: Factors, target: str) -> DataFrame:
    """Fit a logistic regression on a boolean target and return the log-odds effects."""

    def solve(df: DataFrame, n_payments: int, **options) -> LogisticRegressionModel:
        return LogisticRegression(
            regParam=LOGISTIC_PRIOR_WEIGHT / n_payments, **options
        ).fit(df)

    train_df = rows.selectExpr(
        f"{_level_array_sql(factors)} AS levels", f"double({target}) AS label"
    )
    cells_df = train_df.groupBy("levels", "label").agg(F.count("*").alias("weight"))
    # Add one pseudo-observation per class to keep the odds finite when only one class is present.
    pseudocounts_df = create_literal_df(
        rows.sparkSession,
        [{"levels": [], "label": label, "weight": 1} for label in (0.0, 1.0)],
        "levels array<string>, label double, weight bigint",
    )
    return _fit(cells_df.unionByName(pseudocounts_df), solve)


def _score_with_broadcast(
    rows: DataFrame, factors: Factors, lookup_df: DataFrame
) -> DataFrame:
    """Sum the effects with one broadcast join per factor to avoid shuffling the payments."""
    broadcast_df = F.broadcast(lookup_df.toDF("_level", "_effect"))
    scored_df = rows.filter("payment_id IS NOT NULL").withColumn(
        "score", F.expr("double(NULL)")
    )
    for level_sql in [*_level_exprs(factors), f"'{INTERCEPT}'"]:
        scored_df = (
            scored_df.join(broadcast_df, F.expr(f"_level = ({level_sql})"), "left")
            .withColumn("score", F.expr("coalesce(score + _effect, score, _effect)"))
            .drop("_level", "_effect")
        )
    return scored_df.select("payment_id", *scored_df.drop("payment_id").columns)


def apply_effects(
    rows: DataFrame, factors: Factors, effects_df: DataFrame
) -> DataFrame:
    """Add ``score``: the intercept plus the payment's effects. Unseen or null levels contribute 0.

    Small models are broadcast. Large models use a salted join to handle skew, since a single level
    may cover half of all payments. ``rows`` must have one row per payment and may be evaluated
    several times.
    """
    lookup_df = effects_df.selectExpr(
        "concat_ws('=', factor, factor_value) AS level", "effect"
    )
    (n_bytes,) = lookup_df.selectExpr(
        "zeroifnull(sum(octet_length(level) + 64))"
    ).first()
    if n_bytes <= MAX_BROADCAST_BYTES:
        return _score_with_broadcast(rows, factors, lookup_df)
    level_sql = (
        f"explode(array_append({_level_array_sql(factors)}, '{INTERCEPT}')) AS level"
    )
    joined_df = salted_left_join(
        rows.selectExpr("payment_id", level_sql), lookup_df, "level", "payment_id"
    )
    return rows.join(
        joined_df.groupBy("payment_id").agg(F.sum("effect").alias("score")),
        "payment_id",
    )
