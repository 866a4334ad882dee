"""Row keys and skew-tolerant group aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsebook.operators.skew import salt


def make_sort_key(row_id: Column, tiebreaker: Column) -> Column:
    """Build a non-null key that sorts by id, with null ids last."""
    return F.struct(
        row_id.isNull().alias("anonymous"),
        row_id.cast("long").alias("id"),
        tiebreaker.alias("variant"),
    )


def document_key() -> Column:
    """Build a document key from doc_id and a text hash that disambiguates duplicate or null ids."""
    return make_sort_key(F.col("doc_id"), F.xxhash64("text"))


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Return each document as a ``key`` and a ``row`` struct, avoiding column name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Deduplicate documents by ``key`` and drop those listed in ``excluded_keys``."""
    deduplicated = wrap_rows_with_key(docs).dropDuplicates(["key"])
    return deduplicated.join(excluded_keys.select("key"), "key", "left_anti").select(
        "row.*"
    )


def add_group_representative(
    df: DataFrame, group_col: str, order_col: str, weight_col: str | None = None
) -> DataFrame:
    """Add each group's ``leader`` (minimum ``order_col``) and ``group_size`` (count or weight sum).

    Groups are salted to handle skew: rows are pre-aggregated and joined back on the salted key, so
    the final aggregation sees one row per salt. ``df`` is read twice and should be materialized.
    """
    salted = df.withColumn("salt", salt(df.sparkSession, order_col))
    partial_aggs = salted.groupBy(group_col, "salt").agg(
        F.min(order_col).alias("leader"),
        F.sum(weight_col or F.lit(1)).alias("group_size"),
    )
    window = Window.partitionBy(group_col)
    totals = partial_aggs.withColumns(
        {
            "leader": F.min("leader").over(window),
            "group_size": F.sum("group_size").over(window),
        }
    )
    # Force a sort-merge join: both sides can have as many rows as ``df``, even if its compressed
    # files look small enough to broadcast.
    return salted.join(totals.hint("merge"), [group_col, "salt"]).drop("salt")
