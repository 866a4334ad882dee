"""Tests for reconciling earned and posted journal entries."""

from __future__ import annotations

from lapsebook.accounting.journal import get_unposted_entries
from tests.support import collect_multiset


def test_entries_are_compared_after_one_shuffle_by_payment(spark, capsys):
    earned_df = spark.range(100).selectExpr(
        "id DIV 10 AS payment_id",
        "'commission' AS entry_type",
        "date_from_unix_date(id) AS effective_date",
        "CAST(id + 1 AS decimal(38,5)) AS amount_usd",
    )
    unposted_df = get_unposted_entries(
        earned_df.filter("amount_usd > 1"), earned_df.filter("amount_usd < 100")
    )
    unposted_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert collect_multiset(unposted_df.select("payment_id", "amount_usd")) == {
        (0, -1): 1,
        (9, 100): 1,
    }
