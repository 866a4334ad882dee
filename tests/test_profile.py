"""Counting different values exactly, in tasks of a bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from lapsebook.operators import skew
from lapsebook.quality import profile


def test_partition_sizes_are_bounded_with_high_cardinality_and_skew(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(profile, "COMMON_VALUE_ROWS", 100)
    df = spark.range(20_000).selectExpr("IF(id % 2 = 0, -1, nullif(id, 1)) AS value")
    distinct_df = profile.get_distinct_values(df, "value", 20_000)
    partition_sizes = [
        n for _, n in distinct_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000
    assert max(partition_sizes) <= 500
