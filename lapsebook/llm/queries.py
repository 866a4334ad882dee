"""Queries that run each corpus operator on a full table, with hashes for comparing results.

Each query takes a SparkSession and the directory containing the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsebook.llm.bpe import BytePairCodec, encode_documents
from lapsebook.llm.chains import ChainCrf
from lapsebook.llm.exact_dedup import mark_exact_duplicates, normalise_whitespace
from lapsebook.llm.html_text import extract_text
from lapsebook.llm.language import identify_languages, train_language_model
from lapsebook.llm.packing import DocumentTokenizer, split_into_chunks, pack_chunks
from lapsebook.llm.quality import UNTRAINED_MODEL, assess_quality, train_line_model
from lapsebook.llm.sharding import assign_shards, build_group_edges
from lapsebook.llm.simhash import find_near_duplicates
from lapsebook.llm.substring_dedup import find_repeated_passages
from lapsebook.llm.vocabulary import get_vocabulary_path
from lapsebook.llm.warc import index_records, read_archives, write_archives
from lapsebook.sources.scratch import materialize, create_scratch_folder
from lapsebook.sources.tables import Locations, has_table, read_table

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"

# One of this many folds is held out from training to evaluate language identification.
LANGUAGE_FOLDS = 5

# DuckDB equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
      FROM documents)
WINDOW same_text AS (PARTITION BY spaced)
"""


def _read_documents(spark: SparkSession, data: Locations) -> DataFrame:
    return read_table(spark, data, "documents")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)


def near_duplicate_components(spark: SparkSession, data: Locations) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(_read_documents(spark, data)).withColumn(
        "fingerprint", hex_fingerprint
    )


def exact_duplicate_groups(spark: SparkSession, data: Locations) -> DataFrame:
    """Return the canonical id and size of each document's exact-duplicate group."""
    hashed_df = _read_documents(spark, data).withColumn(
        "text_sha256", _sha256(normalise_whitespace(F.col("text")))
    )
    marked_df = mark_exact_duplicates(hashed_df)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_round_trip(
    spark: SparkSession, data: Locations, vocabularies: str | None = None
) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    codec = BytePairCodec.load(get_vocabulary_path(MULTILINGUAL_RANKS, vocabularies))
    return encode_documents(
        _read_documents(spark, data), codec, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data: Locations) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data, "pages"))


def document_languages(spark: SparkSession, data: Locations) -> DataFrame:
    """Predict each document's language with a model trained without the held-out fold."""
    docs = _read_documents(spark, data)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def build_token_chunks(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """Chunk documents with the training tokenizer and add a checksum of each chunk's token ids."""
    tokenizer = DocumentTokenizer(get_vocabulary_path(TRAINING_TOKENIZER, vocabularies))
    return split_into_chunks(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(
    spark: SparkSession, data: Locations, vocabularies: str | None = None
) -> DataFrame:
    """Return the sequence id and offset assigned to each document chunk."""
    return pack_chunks(
        build_token_chunks(_read_documents(spark, data), vocabularies).drop("ids")
    )


def deduplicated_passages(spark: SparkSession, data: Locations) -> DataFrame:
    """Remove from each document the long passages that also occur in an earlier document."""
    return find_repeated_passages(_read_documents(spark, data))


def document_shards(spark: SparkSession, data: Locations) -> DataFrame:
    """Assign documents to shards balanced by row count, co-locating identical texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = _read_documents(spark, data).select(
        "doc_id",
        # A document's stored size is its text plus two 8-byte longs.
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.unhex(_sha256(text_bytes)).alias("digest"),
    )
    metadata_df = materialize(metadata_df, "described")
    sharded_df = assign_shards(
        metadata_df.drop("digest"), build_group_edges(metadata_df, "digest")
    )
    return sharded_df.withColumn("grown_shard", F.lit(None).cast("int"))


def archive_round_trip(spark: SparkSession, data: Locations) -> DataFrame:
    """Write all pages to WARC and list the records read back. A corrupt record fails the job."""
    archive_dir = f"{create_scratch_folder(spark, 'crawl')}/archives"
    write_archives(read_table(spark, data, "pages"), archive_dir)
    error_message = F.concat_ws(" ", "archive", F.lit("at"), "offset", "error")
    validated_page_id = F.when(F.col("error").isNull(), F.col("page_id")).otherwise(
        F.raise_error(error_message)
    )
    return index_records(read_archives(spark, archive_dir)).select(
        validated_page_id.alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def train_line_model_from_tables(spark: SparkSession, data: Locations) -> ChainCrf:
    """Fit the line model on stored documents; return UNTRAINED_MODEL if no labels table exists."""
    if not has_table(spark, data, "labels"):
        return UNTRAINED_MODEL
    return train_line_model(
        _read_documents(spark, data), read_table(spark, data, "labels")
    )


def document_quality(spark: SparkSession, data: Locations) -> DataFrame:
    """Return the base counts and quality filter result for each document."""
    return assess_quality(
        _read_documents(spark, data), train_line_model_from_tables(spark, data)
    )
