"""Test physical plan properties that matter at scale, with automatic broadcast joins disabled."""

from __future__ import annotations

import re

import pytest

from lapsebook import Models, Settings
from lapsebook.operators.usage import build_usage_from_assignments
from lapsebook.quality import checks
from lapsebook.quality.tallies import CountInput, _build_count_input_rows
from lapsebook.queries import QUERIES
from lapsebook.reports.dashboard import expiring_watchlist
from lapsebook.sources.schemas import LESSONS, PAYMENTS, SOURCES
from tests.support import session_conf


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_final_plan(df, capsys) -> str:
    df.toArrow()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_mart_explodes_to_daily_rows_after_last_shuffle(spark, small, capsys):
    plan = get_final_plan(Models.load(spark, small).mart, capsys)
    downstream_plan, explode_match, _ = plan.partition("explode(sequence(0, last_day")
    assert explode_match
    assert "Exchange" not in downstream_plan
    assert plan.count("BroadcastExchange") == 1
    assert not re.search("Cartesian|NestedLoop|Python|Window|SinglePartition", plan)
    assert len(re.findall(r"FileScan parquet \[student_id#\w+,booking_ts", plan)) == 1
    assert plan.count("RLIKE(booking_ts") == 1
    assert not re.search("lesson_id|persona|join_ts", plan)


def test_aqe_skew_join_splits_skewed_account_across_tasks(spark, medium, capsys):
    skew_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_conf(spark, skew_conf):
        sources = Models.load(spark, medium).sources
        models = Models(sources._replace(lessons=sources.lessons.repartition(4)))
        assert "skew=true" in get_final_plan(models.lesson_cycles, capsys)


def test_watchlist_applies_group_limit_before_shuffle(spark, small, capsys):
    plan = get_final_plan(expiring_watchlist(spark, small), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert "explode(sequence" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "cycle_day_spine",
        "surrogate_key",
        "current_snapshot_flag",
        "attach_price",
        "attach_students",
    ],
)
def test_queries_without_booked_hours_do_not_scan_bookings(spark, small, name):
    assert not any(
        LESSONS.name in path for path in QUERIES[name](spark, small).inputFiles()
    )


@pytest.mark.parametrize("name", ["check_unique"])
def test_checks_do_not_rejoin_bookings_to_cycles(spark, worked, capsys, name):
    assert "_booked_period" not in get_final_plan(QUERIES[name](spark, worked), capsys)


@pytest.mark.parametrize("name", ["quality_report", "daily_refresh"])
def test_build_with_all_checks_has_bounded_job_count(spark, small, name):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        QUERIES[name](spark, small)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 20 < len(sc.statusTracker().getJobIdsForGroup(name)) <= 65


def test_lookback_filter_is_pushed_down_to_typed_bookings_scan(
    spark, small, tmp_path, capsys
):
    source_paths = {source.name: f"{small}/{source.name}.parquet" for source in SOURCES}
    source_paths[LESSONS.name] = f"{tmp_path}/typed"
    Models.load(spark, small).lessons.toDF(*LESSONS.raw_columns).write.parquet(
        source_paths[LESSONS.name]
    )
    with session_conf(spark, {"spark.sql.maxMetadataStringLength": "500"}):
        plan = get_final_plan(
            QUERIES["burn_curves_lookback"](spark, source_paths), capsys
        )
    assert "GreaterThanOrEqual(booking_ts,2026-01-17" in plan


def test_unskewed_bookings_are_not_preaggregated_before_counting_cycles(
    spark, worked, capsys
):
    plan = get_final_plan(QUERIES["check_unique"](spark, worked), capsys)
    assert not re.search(r"Aggregate\(keys=\[student_id#\w+, booked_at", plan)


def test_daily_keys_use_precomputed_date_array(spark, worked, capsys):
    plan = get_final_plan(Models.load(spark, worked).daily_progress, capsys)
    assert "[2026-04-17,2026-04-16," in plan


def test_count_input_rows_are_built_without_per_row_structs(spark, capsys):
    df = spark.range(4).selectExpr("nullif(id, 3) AS value")
    count_inputs = [
        (5, CountInput("t", "value > 1", id="value")),
        (8, CountInput("t", "value IS NULL")),
    ]
    count_input_df = _build_count_input_rows(df, count_inputs)
    assert "struct(" not in get_final_plan(count_input_df, capsys)
    assert sorted(count_input_df.collect()) == [
        (5, 2, None, 1, 0, 0),
        (8, None, None, 1, 0, 0),
    ]


@pytest.mark.parametrize("cycle_days", [1, 30, 90])
def test_usage_computes_starting_total_once_per_cycle(
    spark, worked, capsys, cycle_days
):
    models = Models.load(spark, worked, Settings(cycle_days=cycle_days))
    usage_df = build_usage_from_assignments(
        models.intervals, models.lesson_cycles, cycle_days
    )
    assert not re.search("lambdafunction.*coalesce", get_final_plan(usage_df, capsys))
    actual_df, expected_df = (
        df.select("payment_id", "booked") for df in (usage_df, models.usage)
    )
    assert dict(actual_df.collect()) == dict(expected_df.collect())


def test_quality_report_checks_raw_sources_without_reparsing_them(
    spark, worked, monkeypatch
):
    reads_raw_files = {}

    def record_input_files(_, tables, *args):
        for name, df in tables.items():
            reads_raw_files[name] = any(worked in path for path in df.inputFiles())
        return {}

    monkeypatch.setattr(checks, "count_failures", record_input_files)
    QUERIES["quality_report"](spark, worked)
    for source in (PAYMENTS, LESSONS):
        assert reads_raw_files[source.name]
        assert not reads_raw_files[source.staging_model]
