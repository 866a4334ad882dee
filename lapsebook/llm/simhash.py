"""SimHash near-duplicate detection using a range join over per-segment bit counts.

A fingerprint is split into segments, and each segment's popcount is one coordinate of a point in
a grid. Flipping a bit moves the point by one cell, so the Manhattan distance between two points is
a lower bound on the Hamming distance between their fingerprints. Two points within distance d have
a cell halfway between them, so expanding each point to the cells within d/2 and equi-joining on the
cell finds every such pair. Candidates are then filtered by exact Hamming distance.

A cell is encoded as one long, with each count stored in unary in the bits of its segment. In this
encoding a step flips one bit and the Manhattan distance is the popcount of an XOR.

Many distinct fingerprints can map to the same cell. Fingerprints in these dense cells are instead
matched with each other in the finest grid, where segments are single bits and each has its own cell.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsebook.llm.batches import SMALL_SLICE_BYTES, Words, hash_ranges, map_texts
from lapsebook.llm.components import connected_components
from lapsebook.llm.groups import (
    document_key,
    add_group_representative,
    exclude_documents,
)
from lapsebook.operators.skew import large_groups, salted_left_join
from lapsebook.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Unrelated fingerprints fall within grid distance 2 with probability about 2^-35 for 2-bit
# segments, but 2^-21 for 4-bit and 2^-12 for 8-bit segments, which would make the join quadratic.
SEGMENT_BITS = 2

# A cell is dense if it contains more than roughly this many distinct fingerprints.
DENSE_CELL_THRESHOLD = 200

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint_texts(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Compute each text's SimHash: the bits set in more than half of its shingle hashes."""
    words = Words(texts)
    normalized, offsets = words.single_spaced()
    first = np.arange(len(words))
    stop = np.minimum(first + shingle_words, words.bounds[1:][words.text])
    is_valid = (stop - first == shingle_words) | (first == words.bounds[words.text])
    starts = offsets[:-1][is_valid]
    ends = offsets[stop[is_valid]] - 1
    text_idx = words.text[is_valid]
    hashes = hash_ranges(
        _LOWER_CASE[normalized], starts, ends, xxhash.xxh64_intdigest, HASH_SEED
    )

    histogram = partial(np.bincount, minlength=256 * len(texts))
    hash_bytes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    bit_counts = np.hstack(
        [
            histogram(256 * text_idx + b).reshape(-1, 256) @ _BITS_OF_BYTE
            for b in hash_bytes
        ]
    )
    majority = 2 * bit_counts > np.bincount(text_idx, minlength=len(texts))[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")


def fingerprint_cell(fingerprint: Column, segment_bits: int = SEGMENT_BITS) -> Column:
    """Return the grid cell whose coordinates are the popcounts of the fingerprint's segments."""
    coordinates = []
    for shift in range(0, 64, segment_bits):
        count = F.bit_count(
            fingerprint.bitwiseAND(
                _signed_long_literal((1 << segment_bits) - 1 << shift)
            )
        )
        unary = F.call_function("shiftleft", _signed_long_literal(1), count) - 1
        coordinates.append(F.shiftleft(unary, shift))
    return reduce(lambda cell, coordinate: cell.bitwiseOR(coordinate), coordinates)


def _expand_to_adjacent_cells(points: DataFrame, segment_bits: int) -> DataFrame:
    """Replicate each point to its current cell and every adjacent cell."""
    lsb_mask = sum(1 << shift for shift in range(0, 64, segment_bits))
    msb_mask = lsb_mask << segment_bits - 1
    cell, flip = F.col("cell"), F.col("flip")
    first_zeros = (
        F.shiftleft(cell, 1)
        .bitwiseOR(_signed_long_literal(lsb_mask))
        .bitwiseAND(F.bitwise_not(cell))
    )
    last_ones = (
        F.bitwise_not(F.shiftright(cell, 1))
        .bitwiseOR(_signed_long_literal(msb_mask))
        .bitwiseAND(cell)
    )
    return (
        points.withColumn("movable", first_zeros.bitwiseOR(last_ones))
        .withColumn(
            "flip",
            F.explode(
                F.array(
                    _signed_long_literal(0),
                    *(_signed_long_literal(1 << b) for b in range(64)),
                )
            ),
        )
        .filter(flip.bitwiseAND(F.col("movable")) == flip)
        .select("fingerprint", "home", cell.bitwiseXOR(flip).alias("cell"))
    )


def _hamming_distance(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


def _expand_to_nearby_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Replicate each point to every cell within ``radius`` steps of its own cell (``home``)."""
    probes = points.select("fingerprint", "home", F.col("home").alias("cell"))
    for step in range(radius):
        probes = _expand_to_adjacent_cells(probes, segment_bits)
        if step:
            probes = probes.distinct()
    return probes


def _range_join(
    left: DataFrame, right: DataFrame, max_distance: int, segment_bits: int
) -> DataFrame:
    """Join left (``a``) and right (``b``) fingerprints within ``max_distance``. Pairs may repeat."""
    left_probes = _expand_to_nearby_cells(
        left, (max_distance + 1) // 2, segment_bits
    ).toDF("a", "home_a", "cell")
    right_probes = _expand_to_nearby_cells(right, max_distance // 2, segment_bits).toDF(
        "b", "home_b", "cell"
    )
    path_length = _hamming_distance("home_a", "cell") + _hamming_distance(
        "cell", "home_b"
    )
    # Force a sort-merge join: Spark ignores the expansion when estimating size and would broadcast.
    joined = left_probes.join(right_probes.hint("merge"), "cell")
    # Keep only cells on a shortest path between two points, to avoid dozens of matches per pair.
    candidates = joined.filter(path_length == _hamming_distance("home_a", "home_b"))
    return candidates.filter(_hamming_distance("a", "b") <= max_distance).select(
        "a", "b"
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    crowded_cell: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a`` < ``b`` within Hamming distance ``max_distance``.

    Fingerprints are deduplicated first, so exact copies form a single point. Each point probes
    about 50 cells up to distance 2, and about 1,200 at distance 3 or 4. ``crowded_cell`` bounds the
    candidates per point; it selects the grid in which a pair is found and never changes the result.
    """
    if not 0 <= max_distance <= 4 or segment_bits not in (2, 4, 8, 16):
        raise ValueError("max_distance must be 0 to 4, and segment_bits 2, 4, 8 or 16")
    if crowded_cell < 1:
        raise ValueError("crowded_cell must be at least 1")
    distinct = fingerprints.select("fingerprint").dropna().distinct()
    with_cells = distinct.withColumn(
        "home", fingerprint_cell(F.col("fingerprint"), segment_bits)
    )
    points = materialize(with_cells, "points")
    dense_cells = large_groups(points, ["home"], crowded_cell)
    if dense_cells is None:
        return (
            _range_join(points, points, max_distance, segment_bits)
            .filter("a < b")
            .distinct()
        )

    sparse_points = points.join(dense_cells, "home", "left_anti")
    dense_points = points.join(dense_cells, "home", "left_semi")
    refined = dense_points.withColumn("home", F.col("fingerprint"))
    sparse_pairs = _range_join(points, sparse_points, max_distance, segment_bits)
    dense_pairs = _range_join(refined, refined, max_distance, segment_bits=1).filter(
        "a < b"
    )
    pairs = sparse_pairs.filter("a <> b").union(dense_pairs)
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _compute_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    hash_texts = partial(fingerprint_texts, shingle_words=shingle_words)
    key = document_key().alias("key")
    rows = map_texts(
        docs, hash_texts, "fingerprint long", [key], slice_bytes=SMALL_SLICE_BYTES
    )
    rows = materialize(rows, "fingerprints")
    labels = connected_components(find_similar_pairs(rows, max_distance)).toDF(
        "fingerprint", "label"
    )
    labelled = salted_left_join(rows.hint("merge"), labels, "fingerprint", "key")
    labelled = labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    return add_group_representative(materialize(labelled, "components"), "label", "key")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return doc_id, fingerprint, component_id, component_size and kept for every input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in the connected component, and that document is kept.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts have
    fingerprint 0 and are linked like any other. Null ids sort last, and ties between different
    texts with the same id are broken by hash. Rows with the same id and text get the same result.
    """
    return _compute_duplicate_groups(docs, shingle_words, max_distance).select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        F.col("group_size").alias("component_size"),
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component found by ``find_near_duplicates``."""
    return exclude_documents(
        docs,
        _compute_duplicate_groups(docs, shingle_words, max_distance).filter(
            "key <> leader"
        ),
    )
