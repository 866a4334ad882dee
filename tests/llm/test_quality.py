"""Tests for base quality counts against a Python reference, and the line model on held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lapsebook.llm.quality import (
    UNTRAINED_MODEL,
    assess_quality,
    assess_texts,
    drop_low_quality,
    train_line_model,
)
from lapsebook.llm.queries import document_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    read_table_rows,
    add_clashing_columns,
    split_words,
)
from tests.support import collect_multiset


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def generate_menu_text(seed: int, n_entries: int) -> str:
    return " | ".join(generate_text(seed, n_entries).split())


@pytest.fixture(scope="module")
def model(spark, medium):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium}/{t}.parquet") for t in ("documents", "labels")
    )
    return train_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))


def test_query_counts_match_reference(spark, small):
    actual = document_quality(spark, small).collect()
    rows = read_table_rows(small, "documents", "doc_id", "text")
    assert Counter(row[:7] for row in actual) == Counter(
        (i, *reference_counts(text)) for i, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_edge_case_rows_match_reference_and_are_filtered_consistently(spark, model):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices("ab|é \n\r", k=n)) for n in range(300)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                generate_text(4, 49),
                generate_text(4, 50),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    docs_df = add_clashing_columns(make_documents_df(spark, rows), "kept", "n_words")
    actual = assess_quality(docs_df, model).collect()
    assert [row[:7] for row in actual] == [
        (i, *reference_counts(text)) for i, text in rows
    ]
    retained_rows = [row for row, assessment in zip(rows, actual) if assessment.kept]
    assert retained_rows.count(EDGE_CASE_ROWS[5]) == 2
    assert collect_multiset(drop_low_quality(docs_df, model)) == collect_multiset(
        add_clashing_columns(make_documents_df(spark, retained_rows), "kept", "n_words")
    )


def test_line_model_classifies_held_out_documents_passing_base_rules(medium, model):
    texts = dict(read_table_rows(medium, "documents", "doc_id", "text"))
    held_out = [
        (i, label)
        for i, label in read_table_rows(medium, "labels", "doc_id", "quality")
        if i % 2
    ]
    report = assess_texts(pa.array([texts[i] for i, _ in held_out]), model, 0.5)
    is_high_quality = np.array([label == 1 for _, label in held_out])[
        ~report["base_failed"]
    ]
    is_retained = report["kept"][~report["base_failed"]]
    assert (~is_high_quality).sum() > 5
    assert (
        is_retained[is_high_quality].mean() >= 0.99
        and is_retained[~is_high_quality].mean() <= 0.05
    )


@pytest.mark.parametrize("trained", [True, False])
def test_documents_are_filtered_by_content_share(model, trained):
    article = "\n".join(
        [generate_menu_text(1, 8), "", generate_text(2, 120), generate_menu_text(3, 8)]
    )
    navigation_page = "\n".join(
        [generate_menu_text(4, 40), generate_text(5, 30), generate_menu_text(6, 40)]
    )
    report = assess_texts(
        pa.array([article, navigation_page, ""]),
        model if trained else UNTRAINED_MODEL,
        0.5,
    )
    assert report["boilerplate_lines"].to_pylist() == [[0, 5], [0, 2], []]
    assert report["content_share"].tolist() == [120 / 150, 30 / 188, 0]
    assert report["kept"].tolist() == [True, False, False]
    assert report["base_failed"].tolist() == [False, False, True]


def test_unusable_labels_return_untrained_model(spark):
    labels_df = make_df(
        spark,
        [(None, 1), (7, None), (-(2**63), 0), (99, 1)],
        doc_id=pa.int64(),
        quality=pa.int32(),
    )
    assert (
        train_line_model(make_documents_df(spark, EDGE_CASE_ROWS), labels_df)
        is UNTRAINED_MODEL
    )
