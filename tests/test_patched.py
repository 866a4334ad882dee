"""Test replacing rows by key without shuffling the unchanged rows."""

from __future__ import annotations

from collections import Counter

import pytest

from lapsebook.sources import patched
from lapsebook.sources.patched import PatchedTable
from lapsebook.sources.stored import StoredTable
from tests.support import collect_multiset, session_conf


@pytest.mark.parametrize("max_keys", [12, 1000], ids=["in groups of files", "at once"])
def test_patch_compaction_does_not_shuffle_base_rows(
    spark, tmp_path, monkeypatch, capsys, max_keys
):
    monkeypatch.setattr(patched, "MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr(patched, "MAX_PATCH_SHARE", 0)
    base_df = spark.range(0, 400, 1, 4).selectExpr(
        "id AS day", "nullif(id DIV 10, 0) AS key"
    )
    StoredTable(spark, f"{tmp_path}/days").replace(base_df)
    replaced_df = base_df.filter("key IS NULL OR (key < 30 AND key % 2 = 0)")
    original_write = StoredTable.write

    def explain_and_write(table, *dfs):
        for df in dfs:
            if "is_marker" not in df.columns:
                df.explain()
        return original_write(table, *dfs)

    monkeypatch.setattr(StoredTable, "write", explain_and_write)
    table = PatchedTable(spark, f"{tmp_path}/days", "key")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.replace_keys(replaced_df, spark.sql("SELECT -1L AS day, 2L AS key"))
    plans = capsys.readouterr().out
    assert "LeftAnti" in plans
    assert "hashpartitioning" not in plans
    assert not table.is_patched
    assert collect_multiset(table.read()) == collect_multiset(
        base_df
    ) - collect_multiset(replaced_df) + Counter([(-1, 2)])
