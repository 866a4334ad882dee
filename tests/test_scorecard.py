"""Test payment scoring with models below and above the broadcast threshold."""

from __future__ import annotations

from lapsebook.learning import scorecard
from tests.support import collect_multiset, session_conf


def test_broadcast_model_gives_same_scores_without_shuffle(spark, monkeypatch, capsys):
    payments_df = spark.sql("VALUES (1, 'a', 4), (2, 'b', 4), (3, NULL, 8)").toDF(
        "payment_id", "x", "y"
    )
    effects_df = spark.sql(
        "VALUES ('intercept', NULL, 1D), ('x', 'a', 2D), ('y', '4', 4D)"
    ).toDF("factor", "factor_value", "effect")
    factors = {"x": "x", "y": "y"}
    expected = {(1, "a", 4, 7.0): 1, (2, "b", 4, 5.0): 1, (3, None, 8, 1.0): 1}
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scored_df = scorecard.apply_effects(payments_df, factors, effects_df)
        scored_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_multiset(scored_df) == expected
    monkeypatch.setattr(scorecard, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_multiset(scorecard.apply_effects(payments_df, factors, effects_df))
        == expected
    )
