"""An append-only revenue journal that records late-arriving changes as adjusting entries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.feeds.merge import apply_changes
from lapsebook.frames import union_all
from lapsebook.functions.amounts import COMMISSION_TYPE, to_hours
from lapsebook.operators.mart import compute_commission, add_settlement_columns
from lapsebook.operators.progress import explode_calendar_days
from lapsebook.operators.skew import repartition_by_keys
from lapsebook.operators.staging import staging_expressions
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.schemas import LESSONS, PAYMENTS, Source
from lapsebook.sources.scratch import materialize, create_scratch_folder, scratch_scope
from lapsebook.sources.stored import StoredTable
from lapsebook.sources.tables import Locations, read_sources, read_table

ENTRY_KEY = ("payment_id", "entry_type", "effective_date")

JOURNAL_SCHEMA = (
    "run_date date, payment_id bigint, entry_type string, effective_date date,"
    f" amount_usd {COMMISSION_TYPE}, is_adjustment boolean"
)


def get_earned_amounts(models: Models) -> DataFrame:
    """Return the expected journal amounts: payments, daily commission and settled breakage."""
    settings = models.settings
    usage_df = add_settlement_columns(
        models.with_booked(models.intervals.filter("cycle_start IS NOT NULL")), settings
    )
    day = F.col("day")
    daily_hundredths = F.expr("booked[day] - coalesce(get(booked, day - 1), 0)")
    amounts_by_type = {
        "payment": F.when(day == 0, F.col("paid_usd")),
        "commission": compute_commission(to_hours(daily_hundredths)),
        "breakage": F.when(day == settings.cycle_days, F.col("actual_breakage_usd")),
    }
    entries = (
        F.struct(
            F.lit(entry_type).alias("entry_type"),
            amount.cast(COMMISSION_TYPE).alias("amount_usd"),
        )
        for entry_type, amount in amounts_by_type.items()
    )
    return (
        explode_calendar_days(usage_df, settings)
        .filter(day.isin(0, settings.cycle_days) | (daily_hundredths != 0))
        .select(
            "payment_id",
            F.col("snapshot_date").alias("effective_date"),
            F.inline(F.array(*entries)),
        )
        .filter("amount_usd <> 0")
    )


def _subtract_posted(earned_df: DataFrame, posted_df: DataFrame) -> DataFrame:
    return union_all(
        [earned_df, posted_df.withColumn("amount_usd", -F.col("amount_usd"))]
    )


def _get_nonzero_balances(amounts_df: DataFrame, *keys: str) -> DataFrame:
    totals_df = amounts_df.groupBy(*keys).agg(
        F.sum("amount_usd").cast(COMMISSION_TYPE).alias("amount_usd")
    )
    return totals_df.filter("amount_usd <> 0")


def get_unposted_entries(earned_df: DataFrame, posted_df: DataFrame) -> DataFrame:
    """Return earned minus posted amounts per entry key. Both inputs should be materialized."""
    amounts_df = _subtract_posted(earned_df, posted_df)
    # Partition by payment_id: a payment has few entries, and co-locating them compresses far better.
    return _get_nonzero_balances(
        repartition_by_keys(amounts_df, amounts_df.count(), "payment_id"), *ENTRY_KEY
    )


def _has_distinct_ids(payments_df: DataFrame) -> bool:
    """Return whether payment ids are unique, in which case their entries need no aggregation."""
    return payments_df.groupBy("payment_id").count().filter("count > 1").isEmpty()


def _apply_change_feed(
    raw_df: DataFrame, feed_df: DataFrame, source: Source
) -> DataFrame:
    """Merge a change feed into its source, parsing first because strings cost more to shuffle."""

    def parse_columns(df: DataFrame) -> DataFrame:
        expressions = staging_expressions(df, source)
        return df.withColumns(
            {field.raw: F.expr(expr) for field, expr in expressions.items()}
        )

    return apply_changes(parse_columns(raw_df), parse_columns(feed_df), source)


class RevenueJournal:
    """A journal in which each run atomically posts the earned amounts minus those already posted.

    Reruns are therefore idempotent, an interrupted run posts nothing, and an amount that was
    deleted or moved is reversed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = StoredTable(spark, folder, JOURNAL_SCHEMA)

    def post(self, models: Models) -> None:
        """Post entries for the models' reporting date, committing only if the totals reconcile."""
        run_date = models.settings.as_of
        posted_run_dates = {
            date.fromisoformat(day) for day in self._table.notes.get("latest_runs", [])
        }
        if any(day > run_date for day in posted_run_dates):
            raise ValueError(
                f"the journal is posted up to {max(posted_run_dates)}, beyond {run_date}"
            )
        previous_run_date = max(posted_run_dates - {run_date}, default=None)
        is_late = F.coalesce(
            F.col("effective_date") <= F.lit(previous_run_date), F.lit(False)
        )

        with scratch_scope():
            earned_df = materialize(get_earned_amounts(models), "earned")
            posted_df = self.read()
            can_skip_diff = self._table.is_cleared and _has_distinct_ids(
                models.payments
            )
            postings_df = (
                earned_df
                if can_skip_diff
                else get_unposted_entries(earned_df, posted_df)
            ).select(
                F.lit(run_date).alias("run_date"),
                *ENTRY_KEY,
                "amount_usd",
                is_late.alias("is_adjustment"),
            )
            draft = self._table.write(postings_df)
            journal_df = posted_df.unionByName(draft.rows)
            if imbalance := _get_nonzero_balances(
                _subtract_posted(earned_df, journal_df), "entry_type", "effective_date"
            ).first():
                raise RuntimeError(f"the journal would not balance: {imbalance}")
        latest_runs = [str(day) for day in (previous_run_date, run_date) if day]
        self._table.commit(draft, self._table.folders, latest_runs=latest_runs)

    def read(self) -> DataFrame:
        return self._table.read()


def revenue_journal(
    spark: SparkSession,
    data: Locations,
    settings: Settings = DEFAULTS,
    until: date = date(2026, 4, 30),
) -> DataFrame:
    """Post the sources to a journal, then merge the change feeds and post again at a later date."""
    journal = RevenueJournal(spark, create_scratch_folder(spark, "revenue-journal"))
    sources = read_sources(spark, data)
    journal.post(Models(sources, settings))
    payments_df = _apply_change_feed(
        sources.payments, read_table(spark, data, PAYMENTS.feed), PAYMENTS
    )
    lessons_df = _apply_change_feed(
        sources.lessons, read_table(spark, data, LESSONS.feed), LESSONS
    )
    merged_sources = sources._replace(
        payments=materialize(payments_df, "payments"), lessons=lessons_df
    )
    journal.post(Models(merged_sources, settings.on(max(until, settings.as_of))))
    return journal.read()
