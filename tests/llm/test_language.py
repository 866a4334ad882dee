"""Tests for language identification: held-out accuracy, mixed-language text and scripts."""

from __future__ import annotations

import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsebook.llm import language
from lapsebook.llm.language import identify_languages, train_language_model
from lapsebook.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    read_table_rows,
    add_clashing_columns,
)

# Synthetic sentences written for these tests.
SENTENCES = {
    "en": "the weather is nice and the children are playing with their friends in the garden",
    "de": "das Wetter ist schön und die Kinder spielen mit ihren Freunden",
    "ru": "погода хорошая и дети играют с друзьями в саду",
    "ja": "今日は天気がいいので子供たちは庭で遊んでいます",
    "zh": "今天天气很好 孩子们在花园里玩",
}


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang=pa.string(), text=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_df(spark, [*SENTENCES.items(), (None, "x"), ("en", None)])
    )


def label(model, *texts):
    return list(
        zip(*(pa.array(column).to_pylist() for column in model.label(pa.array(texts))))
    )


def test_held_out_accuracy(spark, medium):
    true_labels = dict(read_table_rows(medium, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, medium).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100


def test_held_out_labels_do_not_leak_into_training(spark, small, tmp_path):
    docs_df = spark.read.parquet(f"{small}/documents.parquet")
    masked_lang = F.expr("if(crc32(string(doc_id)) % 5 = 0, 'leaked', lang)")
    docs_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert (
        document_languages(spark, str(tmp_path))
        .filter("lang_pred = 'leaked'")
        .isEmpty()
    )


def test_mixed_language_text_is_split_into_spans(model):
    parts = [SENTENCES[lang] for lang in ("de", "en", "ru")]
    text = "🙂 " + ". ".join(parts).upper()
    [(primary_lang, score, spans)] = label(model, text)
    assert [span["lang"] for span in spans] == ["de", "en", "ru"]
    assert [text[span["start"] : span["end"]] for span in spans] == [
        p.upper() for p in parts
    ]
    assert primary_lang == "en" and 0.3 < score < 0.5


def test_single_foreign_word_starts_span_only_if_script_differs(model):
    same_script, mixed_script = label(
        model, "the children Kinder are playing", "the children дети are playing"
    )
    assert [span["lang"] for span in same_script[2]] == ["en"]
    assert [span["lang"] for span in mixed_script[2]] == ["en", "ru", "en"]


def test_falls_back_to_script_for_unknown_ngrams(model):
    predictions = label(
        model, "щэ", "カタカナ", "花园", "ελληνικά", "12 + 3 🙂", "\u0301"
    )
    assert [primary_lang for primary_lang, _, _ in predictions] == [
        "ru",
        "ja",
        "zh",
        "en",
        "und",
        "und",
    ]
    assert predictions[-1][1:] == predictions[-2][1:] == (0.0, [])


def test_edge_case_rows_match_single_text_predictions(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), *EDGE_CASE_ROWS]
    predictions = identify_languages(
        add_clashing_columns(make_documents_df(spark, rows), "score", "lang"), model
    ).collect()
    for (doc_id, text), row in zip(rows, predictions, strict=True):
        [(primary_lang, score, _)] = label(model, text or "")
        assert row[:3] == (doc_id, primary_lang, pytest.approx(score))
        assert (primary_lang == "und") == (not any(map(str.isalpha, text or "")))


def test_model_without_labels_predicts_undetermined(spark):
    untrained_model = train_language_model(
        make_labelled_df(spark, [(None, "some text")])
    )
    assert identify_languages(
        make_documents_df(spark, [(1, "text")]), untrained_model
    ).first() == (1, "und", 0, [])


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="different values"):
        train_language_model(make_labelled_df(spark, SENTENCES.items()))
