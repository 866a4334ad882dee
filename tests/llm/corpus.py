"""Sample documents and helpers for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = (
    "key row salt label content name number node rank edit repeated lane".split()
)


def generate_text(seed: int, n_words: int, per_line: int = 40) -> str:
    """Generate synthetic sentences that share no long passage with those of another seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "be",
        "co",
        "di",
        "el",
        "fu",
        "ga",
        "hi",
        "is",
        "jo",
        "ké",
        "lu",
        "mo",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (words[start : start + per_line] for start in range(0, n_words, per_line))
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "one",
    "One  TWO",
    "one two",
    " one two ",
    "one\ttwo\nthree\r\nfour",
    "ÉCOLE École İstanbul ǅ straße",
    "no\u00a0break\u2003em\u0085next\x1cfile \u00a0x \u3000y",
    "日本語のテキスト 🙂🙂 e\u0301 \0 nul",
    "it's we'll 'd 123 4.5 <|endoftext|> #*$%&|<>",
    "a a a a a a a a",
    "same line\nsame line\n\n \nsame line \nsame line",
    "x" * 5000,
    "trailing  ",
    generate_text(0, 30_000),
]

# Null ids, an id with two texts, and exact duplicate rows.
EDGE_CASE_ROWS = [
    (None, generate_text(1, 80)),
    (None, None),
    (None, None),
    (7, generate_text(1, 80)),
    (7, generate_text(2, 80)),
    (8, generate_text(3, 80)),
    (8, generate_text(3, 80)),
    (-(2**63), ""),
    (2**63 - 1, generate_text(3, 80)),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    schema = pa.schema(column_types)
    table = pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def add_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit(name) for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")
