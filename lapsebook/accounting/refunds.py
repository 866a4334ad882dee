"""Breakage net of refunds and chargebacks, which apply whether or not the hours were used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.functions.amounts import PAID_TYPE
from lapsebook.functions.parsing import parse_as_type
from lapsebook.operators.skew import salted_left_join
from lapsebook.plans.models import Models
from lapsebook.settings import DEFAULTS, Settings
from lapsebook.sources.schemas import TIMESTAMP_TYPE
from lapsebook.sources.scratch import materialize, create_scratch_folder, scratch_scope
from lapsebook.sources.stored import StoredTable
from lapsebook.sources.tables import Locations, read_table

REFUNDS = "raw_refunds"
REFUND_COLUMNS = ("refund_id", "payment_id", "refund_ts", "refund_type", "amount_usd")

_POSITION_COLUMNS = (
    "payment_id",
    "student_id",
    "is_closed",
    "paid_usd",
    "breakage_usd",
)
_IS_CHARGEBACK = r"coalesce(refund_type RLIKE r'(?i)\A *chargeback *\z', false)"


def judge_refunds(
    raw: DataFrame, positions: DataFrame, settings: Settings
) -> DataFrame:
    """Deduplicate refunds and add the parsed ``amount`` and first rejection ``reason``, if any."""
    dtypes = dict(raw.dtypes)
    refunds_df = raw.dropDuplicates(["refund_id"]).selectExpr(
        *REFUND_COLUMNS,
        f"date({parse_as_type('refund_ts', dtypes['refund_ts'], TIMESTAMP_TYPE)}) AS refund_date",
        f"{parse_as_type('amount_usd', dtypes['amount_usd'], 'decimal(10,2)')} AS amount",
    )
    reported_df = positions.selectExpr("payment_id", "true AS is_reported")
    reason_sql = f"""CASE WHEN refund_date IS NULL THEN 'no_time' WHEN amount IS NULL THEN 'no_amount'
        WHEN refund_date > DATE '{settings.as_of}' THEN 'after_reporting_date'
        WHEN is_reported IS NULL THEN 'payment_not_reported' END"""
    joined_df = salted_left_join(
        materialize(refunds_df, "refunds"), reported_df, "payment_id", "refund_id"
    )
    return joined_df.selectExpr(*REFUND_COLUMNS, "amount", f"{reason_sql} AS reason")


def apply_refunds(positions: DataFrame, valid_refunds_df: DataFrame) -> DataFrame:
    """Deduct each payment's refunds from its breakage, up to the available breakage."""
    totals_df = valid_refunds_df.groupBy("payment_id").agg(
        F.count("*").alias("n_refunds"),
        F.expr(f"sum(IF({_IS_CHARGEBACK}, 0, amount)) AS refund_usd"),
        F.expr(f"sum(IF({_IS_CHARGEBACK}, amount, 0)) AS chargeback_usd"),
    )
    refunded_sql = "double(refund_usd + chargeback_usd)"
    reversed_sql = f"greatest(least({refunded_sql}, coalesce(breakage_usd, 0D)), 0D)"
    return (
        positions.join(totals_df, "payment_id", "left")
        .selectExpr(
            *_POSITION_COLUMNS,
            "coalesce(n_refunds, 0) AS n_refunds",
            *(
                f"CAST(coalesce({c}, 0) AS {PAID_TYPE}) AS {c}"
                for c in ("refund_usd", "chargeback_usd")
            ),
        )
        .selectExpr(
            "*",
            f"{reversed_sql} AS breakage_reversed_usd",
            f"breakage_usd - {reversed_sql} AS net_breakage_usd",
            f"{refunded_sql} - {reversed_sql} AS unabsorbed_usd",
        )
    )


class RefundAdjustment:
    """Publishes refund-adjusted payments (``adjusted``) and rejected refunds (``set_aside``)."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.adjusted = StoredTable(spark, f"{folder}/refund_adjusted_breakage")
        self.set_aside = StoredTable(spark, f"{folder}/{REFUNDS}_set_aside")

    def publish(self, data: Locations, settings: Settings) -> DataFrame:
        """Overwrite both tables, but only if together they account for every refund id."""
        raw = read_table(self._spark, data, REFUNDS)
        with scratch_scope():
            current_df = Models.load(self._spark, data, settings).current
            positions = materialize(current_df.select(*_POSITION_COLUMNS), "positions")
            classified_df = materialize(
                judge_refunds(raw, positions, settings), "judged-refunds"
            )
            adjusted_draft = self.adjusted.write(
                apply_refunds(positions, classified_df.filter("reason IS NULL"))
            )
            rejected_draft = self.set_aside.write(
                classified_df.filter("reason IS NOT NULL").drop("amount")
            )

        n_received = raw.select("refund_id").distinct().count()
        n_applied = adjusted_draft.rows.agg(F.sum("n_refunds")).first()[0] or 0
        if n_missing := n_received - n_applied - rejected_draft.rows.count():
            raise RuntimeError(
                f"{n_missing} of {n_received} refunds are not accounted for"
            )
        self.set_aside.commit(rejected_draft, parameters=settings.as_text())
        self.adjusted.commit(adjusted_draft, parameters=settings.as_text())
        return self.adjusted.read()


def refund_adjusted_breakage(
    spark: SparkSession, data: Locations, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each payment's breakage before and after refunds and chargebacks."""
    return RefundAdjustment(spark, create_scratch_folder(spark, "refunds")).publish(
        data, settings
    )
