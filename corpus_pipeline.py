"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the source table directory.
All stages except the last preserve the input columns. Handling of null, empty and duplicate
values is documented on the operator that each stage calls.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.llm.exact_dedup import drop_exact_duplicates
from lapsebook.llm.packing import pack_chunks
from lapsebook.llm.quality import drop_low_quality
from lapsebook.llm.queries import train_line_model_from_tables, build_token_chunks
from lapsebook.llm.simhash import drop_near_duplicates
from lapsebook.llm.stages import publish_stages
from lapsebook.llm.substring_dedup import drop_repeated_passages
from lapsebook.session import build_session
from lapsebook.sources.scratch import materialize
from lapsebook.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and mostly boilerplate documents, including null and empty texts."""
    return drop_low_quality(docs, train_line_model_from_tables(spark, sf_dir))


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each long passage only in its first document, and drop documents left empty."""
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence and its token ids."""
    packed_df = pack_chunks(build_token_chunks(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_one_of_equal),
    ("simhash_near_dedup", keep_one_of_similar),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Publish each stage's output and print one JSON line per stage. Resumes an interrupted run."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and, if any, labels"
    )
    parser.add_argument(
        "--folder", required=True, help="shared folder for the stages' results"
    )
    args = parser.parse_args()
    for row in publish_stages(
        build_session(), STAGES, args.data, args.folder
    ).collect():
        print(json.dumps(row.asDict()))


if __name__ == "__main__":
    main()
