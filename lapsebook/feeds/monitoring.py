"""Change feed delivery metrics and the impact of late changes on reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.feeds.merge import apply_changes, records_of, touched_records
from lapsebook.frames import union_all
from lapsebook.functions.amounts import BREAKAGE_TYPE
from lapsebook.functions.dates import to_calendar_date
from lapsebook.operators.mart import add_settlement_columns
from lapsebook.operators.ordered import scan_with_range_partitions, min_aggregate
from lapsebook.operators.staging import staging_expressions
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.schemas import LESSONS, PAYMENTS
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import Locations, Sources, read_feeds, read_sources


def summarize_daily_deliveries(feeds: Sources) -> DataFrame:
    """Aggregate delivery metrics by feed and arrival date.

    A change is out of order if a newer change arrived before it.
    """
    deliveries = union_all(
        feed.selectExpr(
            f"'{source.feed}' AS feed_name",
            "change_id",
            "received_at",
            "is_deleted",
            f"{source.key} IS NULL AS is_keyless",
            f"IF(is_deleted, NULL, {staging_expressions(feed, source)[source.time_field]}) AS record_at",
        )
        for source, feed in feeds.items()
    )
    changes = scan_with_range_partitions(
        deliveries.groupBy(*deliveries.columns).agg(F.count("*").alias("n_copies")),
        ["feed_name"],
        [F.desc("change_id")],
        {"first_newer_at": min_aggregate(F.col("received_at"))},
    )
    return changes.groupBy(
        "feed_name", to_calendar_date("received_at").alias("received_date")
    ).agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_changes"),
        F.count_if("is_deleted").alias("n_deletes"),
        F.count_if("is_keyless").alias("n_keyless"),
        F.expr("count_if(first_newer_at < received_at) AS n_out_of_order"),
        F.min("record_at").alias("oldest_record_at"),
    )


def feed_freshness(spark: SparkSession, data: Locations) -> DataFrame:
    """Report each feed's daily volume, duplicates, out-of-order changes and oldest record time."""
    return summarize_daily_deliveries(read_feeds(spark, data))


def find_restated_actuals(
    sources: Sources, feeds: Sources, settings: Settings
) -> DataFrame:
    """Return the payments whose actual breakage differs once the feeds are applied.

    Actual breakage depends only on one student's records, so the before and after values are
    computed only for students affected by a change.
    """
    affected_records = [
        touched_records(sources.payments, feeds.payments, PAYMENTS),
        touched_records(sources.lessons, feeds.lessons, LESSONS),
    ]
    students = materialize(
        union_all(affected_records).select("student_id").distinct(), "touched-students"
    )
    before = records_of(students, sources)
    after = before._replace(
        payments=apply_changes(before.payments, feeds.payments, PAYMENTS),
        lessons=apply_changes(before.lessons, feeds.lessons, LESSONS),
    )

    def compute_actuals(records: Sources, alias: str) -> DataFrame:
        models = Models(records, settings)
        usage = models.with_booked(models.intervals.filter("is_closed"))
        return add_settlement_columns(usage, settings).selectExpr(
            "payment_id", f"actual_breakage_usd AS {alias}"
        )

    adjustment = F.expr(
        "coalesce(actual_after_usd, 0) - coalesce(actual_before_usd, 0)"
    )
    return (
        compute_actuals(before, "actual_before_usd")
        .join(compute_actuals(after, "actual_after_usd"), "payment_id", "full")
        .filter("NOT actual_before_usd <=> actual_after_usd")
        .withColumn("adjustment_usd", adjustment.cast(BREAKAGE_TYPE))
    )


def late_change_impact(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report restatements of settled breakage caused by late, corrected or deleted records."""
    return find_restated_actuals(
        read_sources(spark, data), read_feeds(spark, data), settings
    )
