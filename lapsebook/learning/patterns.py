"""Breakage driver analysis, booking pattern clustering and standard errors for breakage rates."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.functions.amounts import safe_divide
from lapsebook.learning.features import FINAL_SHARE, PROFILE_FACTORS, share_booked_sql
from lapsebook.learning.scorecard import fit_ridge
from lapsebook.operators.mart import attach_students
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations

MIN_POINT_TASKS = 4
POINTS_PER_TASK = 500_000
MAX_CLUSTER_ITERATIONS = 2_000

BOOTSTRAP_REPLICATES = 400
BOOTSTRAP_GROUPS = 2_048
MIN_STUDENTS_FOR_ERROR = 100


def breakage_drivers(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    penalty: float = 0.001,
) -> DataFrame:
    """Estimate the partial effects of plan, renewal status and each label on the unused share."""
    models = Models.load(spark, data, settings)
    closed_df = models.labelled_cycles.filter("is_closed AND plan_hours > 0")
    return fit_ridge(
        models.with_booked(closed_df), PROFILE_FACTORS, f"1 - {FINAL_SHARE}", penalty
    )


def fit_cluster_labels(points_df: DataFrame, k: int) -> Column:
    """Fit k-means and return a cluster label column, numbered by ascending centroid sum.

    Duplicate points are aggregated into weighted points, and partitioning depends only on the
    data. This makes the random initialization, and so the result, the same on any Spark cluster.
    """
    cols = points_df.columns
    weighted_df = materialize(
        points_df.groupBy(*cols).agg(F.count("*").alias("weight")), "points"
    )
    n_points = weighted_df.count()
    if n_points == 0:
        return F.lit(1)
    partitioned_df = weighted_df.repartition(
        MIN_POINT_TASKS + n_points // POINTS_PER_TASK, *cols
    )
    features_df = VectorAssembler(inputCols=cols, outputCol="features").transform(
        partitioned_df.sortWithinPartitions(*cols)
    )
    # Use a tight tolerance: a point can represent many payments, so tiny centroid shifts may matter.
    kmeans = KMeans(
        k=k, weightCol="weight", seed=0, maxIter=MAX_CLUSTER_ITERATIONS, tol=1e-9
    )
    model = kmeans.fit(features_df)
    if model.summary.numIter >= MAX_CLUSTER_ITERATIONS:
        raise ArithmeticError(
            f"the clusters still move after {MAX_CLUSTER_ITERATIONS} iterations"
        )

    distances = ", ".join(
        " + ".join(
            f"pow({col} - {value}D, 2)" for col, value in zip(cols, centroid.tolist())
        )
        for centroid in model.clusterCenters()
    )
    nearest_cluster = F.expr(
        f"array_position(array({distances}), array_min(array({distances})))"
    )
    centroid_sum = F.expr(f"sum(weight * ({' + '.join(cols)})) / sum(weight)")
    sums = dict(weighted_df.groupBy(nearest_cluster).agg(centroid_sum).collect())
    return F.array_position(F.lit(sorted(sums, key=sums.get)), nearest_cluster).cast(
        "int"
    )


def burn_shape_clusters(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    n_clusters: int = 4,
) -> DataFrame:
    """Cluster closed cycles by share booked after each cycle quarter; cluster 1 books the least."""
    models = Models.load(spark, data, settings)
    days = sorted({settings.cycle_days * quarter // 4 for quarter in (1, 2, 3, 4)})
    closed_df = models.with_booked(
        models.intervals.filter("is_closed AND plan_hours > 0")
    )
    curves_df = materialize(
        closed_df.selectExpr(
            "payment_id", *(f"{share_booked_sql(day)} AS share_{day}" for day in days)
        ),
        "shapes",
    )
    return curves_df.withColumn(
        "cluster_id", fit_cluster_labels(curves_df.drop("payment_id"), n_clusters)
    )


def _poisson_draw(*seed_columns: str) -> Column:
    """Sample from Poisson(1) by hashing the seed columns, so task retries are deterministic."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(8))
    thresholds = (int((prob - 0.5) * 2**64) for prob in cdf)
    hash_sql = f"xxhash64({', '.join(seed_columns)})"
    cases = (
        f"WHEN {hash_sql} < {threshold}L THEN {k}"
        for k, threshold in enumerate(thresholds)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE 8 END")


def breakage_rate_uncertainty(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each country's breakage rate and its standard error, bootstrapped over students.

    Students are hashed into a fixed number of buckets per country, and the buckets are resampled.
    This preserves the rate's variance and keeps the resampling cost independent of data volume.
    """
    models = Models.load(spark, data, settings)
    cycles_df = attach_students(
        models.intervals.filter("student_id IS NOT NULL"), models.students
    )
    buckets_df = materialize(
        models.settled_of(cycles_df)
        .filter("paid_usd > 0")
        .groupBy(
            "country_code",
            F.pmod(F.xxhash64("student_id"), BOOTSTRAP_GROUPS).alias("lot"),
        )
        .agg(
            F.count_distinct("student_id").alias("n_students"),
            F.sum("actual_breakage_usd").alias("breakage"),
            F.sum("paid_usd").alias("paid"),
        ),
        "student-groups",
    )
    observed_df = buckets_df.groupBy("country_code").agg(
        F.sum("n_students").alias("n_students"),
        safe_divide(F.sum("breakage"), F.sum("paid")).alias("breakage_rate"),
    )
    resampled_df = (
        buckets_df.selectExpr(
            "country_code",
            "lot",
            "double(breakage) AS breakage",
            "double(paid) AS paid",
            f"explode(sequence(1, {BOOTSTRAP_REPLICATES})) AS replicate",
        )
        .withColumn("times", _poisson_draw("lot", "replicate"))
        .groupBy("country_code", "replicate")
        .agg(
            F.expr(
                "try_divide(sum(times * breakage), sum(times * paid)) AS redrawn_rate"
            )
        )
    )
    has_enough_students = F.max("n_students") >= MIN_STUDENTS_FOR_ERROR
    return (
        union_all([observed_df, resampled_df])
        .groupBy("country_code")
        .agg(
            F.max("n_students").alias("n_students"),
            F.max("breakage_rate").alias("breakage_rate"),
            F.when(has_enough_students, F.stddev("redrawn_rate")).alias(
                "standard_error"
            ),
        )
    )
