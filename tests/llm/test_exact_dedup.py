"""Test block-based exact deduplication against grouping by the full text."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import product

import duckdb

from lapsebook.llm import exact_dedup
from lapsebook.llm.exact_dedup import (
    drop_exact_duplicates,
    identities,
    mark_exact_duplicates,
)
from lapsebook.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    add_clashing_columns,
)
from tests.support import collect_multiset


def assert_grouped_by_text(spark, texts, **options) -> None:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    actual = mark_exact_duplicates(
        make_documents_df(spark, enumerate(texts)), **options
    )
    expected = Counter(
        (i, ids[0], len(ids), i == ids[0]) for ids in groups.values() for i in ids
    )
    assert (
        collect_multiset(actual.select("doc_id", "keep_id", "group_size", "kept"))
        == expected
    )


def test_query_matches_reference_sql_without_python_udfs(spark, small, capsys):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{small}/documents.parquet'")
    actual = exact_duplicate_groups(spark, small)
    assert collect_multiset(actual) == Counter(
        connection.sql(EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    )
    actual.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_edge_case_texts_and_long_near_duplicates(spark):
    long_text = EDGE_CASE_TEXTS[-1][:20_000]
    variants = [
        long_text,
        long_text.replace("\n", " \t"),
        long_text + " ",
        long_text[:-1],
        long_text[:9000] + "!" + long_text[9001:],
    ]
    assert_grouped_by_text(
        spark, [*EDGE_CASE_TEXTS, *variants, "🙂" * 3000, "🙂" * 3000]
    )


def test_block_permutations_have_distinct_identities(spark, monkeypatch):
    # Sampling every document with a low cap on hot keys exercises both code paths at each level.
    monkeypatch.setattr(exact_dedup, "PROBE_STRIDE", 1)
    monkeypatch.setattr(exact_dedup, "MAX_COMMON", 2)
    texts = ["".join(letters) for n in range(8) for letters in product("ab", repeat=n)]
    assert_grouped_by_text(
        spark, [*texts, *texts[::3], *["abababa"] * 150], block_chars=2
    )


def test_identities_do_not_depend_on_partitioning(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    assert collect_multiset(identities(docs.coalesce(1), 400)) == collect_multiset(
        identities(docs.repartition(5), 400)
    )


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark):
    docs = add_clashing_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "kept", "identity", "column_0"
    )
    min_id, max_id = -(2**63), 2**63 - 1
    marked = mark_exact_duplicates(docs)
    assert marked.columns[-4:] == ["identity", "keep_id", "group_size", "kept"]
    assert collect_multiset(
        marked.select("doc_id", "keep_id", "group_size", "kept", "key")
    ) == {
        (None, 7, 2, False, "key"): 1,
        (7, 7, 2, True, "key"): 1,
        (7, 7, 1, True, "key"): 1,
        (None, min_id, 3, False, "key"): 2,
        (min_id, min_id, 3, True, "key"): 1,
        (8, 8, 3, True, "key"): 2,
        (max_id, 8, 3, False, "key"): 1,
    }
    expected = make_documents_df(spark, [EDGE_CASE_ROWS[i] for i in (3, 4, 5, 7)])
    assert collect_multiset(drop_exact_duplicates(docs)) == collect_multiset(
        add_clashing_columns(expected, "kept", "identity", "column_0")
    )
