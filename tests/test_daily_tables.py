"""Tests for partitioning and writing the tables with one row per payment and day."""

from __future__ import annotations

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapsebook.operators import progress
from lapsebook.plans import layers
from lapsebook.settings import DEFAULTS
from lapsebook.sources.stored import StoredTable
from tests.support import collect_multiset


def make_usage_df(spark, n_payments: int, start_day_sql: str):
    return spark.range(n_payments).selectExpr(
        "id AS payment_id",
        f"date_from_unix_date({start_day_sql}) AS cycle_start_date",
        "CAST(cycle_start_date AS timestamp_ntz) AS cycle_start",
        "4S AS plan_hours",
        "false AS is_renewal",
        "true AS is_closed",
        "array_repeat(0L, 29) AS booked",
    )


def test_parquet_stats_cover_ids_and_dates_but_not_strings_or_wide_decimals(
    spark, tmp_path
):
    input_df = spark.range(0, 50, 1, 1).selectExpr(
        "id",
        "date_from_unix_date(id) AS day",
        "string(nullif(id, 7)) AS label",
        "CAST(id AS decimal(38,2)) AS amount",
    )
    stored_df = StoredTable(spark, str(tmp_path)).replace(input_df)
    (file,) = tmp_path.glob("*/*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(index).is_stats_set for index in range(4)] == [
        True,
        True,
        False,
        False,
    ]
    for condition in (
        "true",
        "label IS NULL",
        "label IS NOT NULL",
        "label = '9'",
        "amount > 40",
    ):
        assert collect_multiset(stored_df.filter(condition)) == collect_multiset(
            input_df.filter(condition)
        )


def test_partition_count_is_a_multiple_of_core_count(spark, monkeypatch):
    monkeypatch.setattr(progress, "PAYMENTS_PER_PORTION", 100)
    cores = spark.sparkContext.defaultParallelism
    tables = {layers.CYCLE_USAGE: make_usage_df(spark, 100 * cores + 1, "id")}
    daily_progress_df = layers.STORED_MODELS[layers.DAILY_PROGRESS].build(
        tables, DEFAULTS
    )
    assert daily_progress_df.rdd.getNumPartitions() == 2 * cores


@pytest.mark.parametrize(
    "start", ["1 + id % 400", "IF(id % 2 = 0, 77, nullif(id % 400, 1))"]
)
def test_partitions_are_balanced_and_date_ordered_without_range_sampling(
    spark, capsys, start
):
    cores = spark.sparkContext.defaultParallelism
    usage_df = make_usage_df(spark, 2000 * cores, start).drop("booked")
    partitioned_df = progress.repartition_by_start_date(usage_df, sized_by=usage_df)
    partitioned_df.explain()
    assert "rangepartitioning" not in capsys.readouterr().out
    assert collect_multiset(partitioned_df) == collect_multiset(usage_df)

    partition_stats = partitioned_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"),
        F.min("cycle_start_date").alias("first"),
        F.max("cycle_start_date").alias("last"),
    )
    partition_stats = sorted(partition_stats.collect())
    assert [stats.n for stats in partition_stats] == pytest.approx(
        [2000] * cores, rel=0.1
    )
    assert all(
        previous.last <= current.first
        for previous, current in pairwise(partition_stats)
    )


def test_repartition_preserves_rows_when_sizing_input_is_empty(spark):
    usage_df = make_usage_df(spark, 50, "id").drop("booked")
    assert collect_multiset(
        progress.repartition_by_start_date(usage_df, sized_by=usage_df.filter("false"))
    ) == collect_multiset(usage_df)
