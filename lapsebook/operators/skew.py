"""Detect skewed keys and handle them with repartitioning and salted joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.sources.scratch import materialize

# Group sizes are estimated by sampling. A group at the threshold yields about this many rows.
SAMPLED_ROWS_AT_LIMIT = 20

# A task needs about 200 MB to group this many narrow rows, even if every key is distinct.
ROWS_PER_TASK = 1_000_000


def large_groups(
    rows: DataFrame, group: Sequence[str], threshold: int
) -> DataFrame | None:
    """Return the keys of groups with more than about ``threshold`` rows, or None if there are none.

    This eagerly scans ``rows`` once. An estimate is enough because it only selects a group's
    execution strategy, and every strategy processes all rows and gives the same result. The keys
    are materialized so that Spark can tell whether they are small enough to broadcast.
    """
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / threshold)
    counts = rows.select(*group).sample(fraction, seed=0).groupBy(*group).count()
    skewed_keys = materialize(
        counts.filter(f"count > {threshold * fraction}").drop("count"), "large-groups"
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def repartition_by_keys(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Hash-partition about ``n_rows`` rows by ``keys`` to bound task size before grouping.

    Otherwise Spark partially aggregates each task's entire input, which for high-cardinality keys
    fills memory and spills without reducing the data. The keys should not be heavily skewed.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def salt(spark: SparkSession, member: Column | str) -> Column:
    """Return a salt by hashing ``member`` into as many buckets as there are shuffle partitions."""
    return F.pmod(
        F.xxhash64(member), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, on: str, member: str
) -> DataFrame:
    """Left-join a lookup table with one row per ``on`` value, salting the join key to handle skew.

    Lookup rows are replicated only for salts that occur, so they never outnumber ``rows``.
    """
    salted = rows.withColumn("salt", salt(rows.sparkSession, member))
    replicated = salted.select(on, "salt").distinct().join(lookup, on)
    return salted.join(replicated, [on, "salt"], "left").drop("salt")
