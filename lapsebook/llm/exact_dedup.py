"""Exact duplicates by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are cut into blocks of a fixed length. Sorting the blocks gives each different one an integer
name. Adjacent names are then paired and the pairs named in the same way, which halves a document
on every level until one name is left: its identity. Names come from comparing contents, so two
different texts never share one. Only built-in functions are used, and the text is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsebook.frames import union_all
from lapsebook.llm.groups import (
    document_key,
    add_group_representative,
    exclude_documents,
)
from lapsebook.sources.scratch import materialize

BLOCK_CHARS = 1024

# A name is its level, its sorting bucket and its rank in that bucket, side by side in one long.
RANK_BITS = 32
BUCKET_BITS = 20

# Contents too common for one bucket are looked for in one document out of PROBE_STRIDE. This only
# picks their route: whatever is missed, or beyond MAX_COMMON, is sorted like everything else.
PROBE_STRIDE = 256
MIN_PROBE_HITS = 4
MAX_COMMON = 4096


def normalise_whitespace(text: Column) -> Column:
    """A text with each run of ASCII white space as one blank; null as the empty text."""
    # Single blanks, which are nearly all of the runs, are not matched at all.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")


def _split_into_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """A row per block. The empty text is one empty block."""
    cut = F.regexp_extract_all(
        normalise_whitespace(F.col("text")), F.lit(rf"(?s).{{1,{block_chars}}}|\A"), 0
    )
    return (
        texts.withColumn("blocks", cut)
        .withColumns({"copies": F.lit(1).cast("long"), "width": F.size("blocks")})
        .select(
            "key",
            "copies",
            "width",
            F.posexplode_outer("blocks").alias("position", "content"),
        )
    )


def _pair_adjacent_ids(names: DataFrame) -> DataFrame:
    """A row per two adjacent names of the unfinished documents. An odd last name stands alone."""
    is_left = F.col("position") % 2 == 0
    return (
        names.filter("width > 1")
        .groupBy("key", "width", F.shiftright("position", 1).alias("pair"))
        .agg(
            F.sum(F.when(is_left, F.col("copies"))).alias("copies"),
            F.max(F.when(is_left, F.col("name"))).alias("left"),
            F.max(F.when(~is_left, F.col("name"))).alias("right"),
        )
        .select(
            "key",
            "copies",
            F.shiftright(F.col("width") + 1, 1).alias("width"),
            F.col("pair").alias("position"),
            F.struct("left", "right").alias("content"),
        )
    )


def _find_frequent_contents(probed: DataFrame) -> DataFrame:
    """At most MAX_COMMON contents that occur often, with their rank in sorted order."""
    counts = probed.groupBy("content").count().filter(F.col("count") >= MIN_PROBE_HITS)
    common = counts.orderBy(F.desc("count"), "content").limit(MAX_COMMON)
    return common.select(
        "content", F.rank().over(Window.orderBy("content")).alias("common_rank")
    )


def _assign_content_ids(
    source: DataFrame, items_of: Callable[[DataFrame], DataFrame], level: int
) -> DataFrame:
    """Store the items of one level with a ``name`` in place of their ``content``.

    A hash deals the contents to buckets, and each bucket is sorted. Common contents form an extra
    bucket that is broadcast; their rows leave the content behind and spread over all tasks.
    """
    probed = source.filter(F.pmod(F.xxhash64("key"), F.lit(PROBE_STRIDE)) == 0)
    common = F.broadcast(_find_frequent_contents(items_of(probed)))
    is_rare = F.col("common_rank").isNull()
    route = F.when(is_rare, F.xxhash64("content")).otherwise(
        F.xxhash64("key", "position")
    )
    items = items_of(source).join(common, "content", "left")
    routed = items.withColumns(
        {
            "bucket": 1 + F.pmod(route, F.lit((1 << BUCKET_BITS) - 1)),
            "content": F.when(is_rare, F.col("content")),
        }
    )
    rank = F.dense_rank().over(Window.partitionBy("bucket").orderBy("content"))
    place = F.coalesce("common_rank", F.shiftleft("bucket", RANK_BITS) + rank)
    name = place + (level << BUCKET_BITS + RANK_BITS)
    named = routed.select("key", "copies", "width", "position", name.alias("name"))
    return materialize(named, f"names-{level}")


def identities(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Each document's ``key``, its number of rows as ``copies`` and its ``identity``.

    Identities are equal exactly where the normalised texts are. They do not depend on how the
    table is partitioned, but mean nothing beside those of another table.
    """
    if block_chars < 1:
        raise ValueError("block_chars must be at least 1")
    texts = docs.select(document_key().alias("key"), "text")
    levels = [
        _assign_content_ids(
            texts, partial(_split_into_blocks, block_chars=block_chars), 0
        )
    ]
    widest = levels[0].agg(F.max("width")).first()[0] or 1
    for level in range(1, (widest - 1).bit_length() + 1):
        levels.append(_assign_content_ids(levels[-1], _pair_adjacent_ids, level))
    finished = (
        union_all(levels)
        .filter("width = 1")
        .groupBy("key", F.col("name").alias("identity"))
    )
    return materialize(finished.agg(F.sum("copies").alias("copies")), "identities")


def _compute_duplicate_flags(docs: DataFrame, block_chars: int) -> DataFrame:
    return add_group_representative(
        identities(docs, block_chars), "identity", "key", "copies"
    ).select(
        "key",
        "identity",
        F.col("leader.id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def mark_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Add identity, keep_id, group_size and kept to every row.

    Texts are equal if they are the same once each run of white space is one blank; null equals
    empty. The smallest id of a group is kept. A null id comes after all others; of different
    spellings under one id, a hash decides. Rows that repeat both id and text all count towards the
    group's size and each get the same result.
    """
    verdicts = _compute_duplicate_flags(docs, block_chars)
    added = verdicts.drop("key").columns
    rest = docs.drop(*added)
    # Plain columns under working names, unlike a struct, are pruned before the join if unused.
    working = [f"column_{index}" for index in range(len(rest.columns))]
    rows = rest.select(document_key(), "*").toDF("key", *working)
    return (
        rows.join(verdicts, "key").select(*working, *added).toDF(*rest.columns, *added)
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Exactly one row, unchanged, of each group that ``mark_exact_duplicates`` finds."""
    return exclude_documents(
        docs, _compute_duplicate_flags(docs, block_chars).filter("NOT kept")
    )
