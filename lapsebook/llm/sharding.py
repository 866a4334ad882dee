"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents are initially assigned to shards round-robin. In each pass they request a move to
the shard that holds most of their neighbours, subject to capacity quotas. Unlinked documents do not
affect the edge cut, so they are assigned last and fill every shard to its exact size. Only built-in
functions are used, and the driver collects only one count per pair of shards.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsebook.frames import create_literal_df
from lapsebook.llm.components import symmetrize_edges
from lapsebook.llm.groups import add_group_representative
from lapsebook.operators.ordered import scan_with_range_partitions, row_count
from lapsebook.operators.skew import salt
from lapsebook.sources.scratch import materialize

LOG = logging.getLogger(__name__)

NUM_SHARDS = 40
MAX_PASSES = 12

# The demand and quota matrices have one entry per shard pair, so this bounds driver memory use.
MAX_SHARDS = 1024


def build_group_edges(members: DataFrame, group_col: str) -> DataFrame:
    """Build an edge from each doc_id (``a``) to the smallest doc_id (``b``) in its group.

    This produces one edge per member rather than one per pair. Null ids and null groups are
    skipped. ``members`` is read twice, so it should be materialized.
    """
    valid_members = members.select("doc_id", F.col(group_col).alias("group")).dropna()
    edges = add_group_representative(valid_members, "group", "doc_id").filter(
        "doc_id <> leader"
    )
    return edges.selectExpr("doc_id AS a", "leader AS b")


def _add_group_rank(
    df: DataFrame, group_cols: list[str], *order_by: Column
) -> DataFrame:
    """Add a zero-based ``rank`` within each group without sending a whole group to one task."""
    return scan_with_range_partitions(df, group_cols, order_by, {"rank": row_count()})


def _lookup_by_shard(values: np.ndarray, shard: Column) -> Column:
    return F.get(F.array(*map(F.lit, values.tolist())), shard)


def _join_neighbour_columns(
    edges: DataFrame, nodes: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join the neighbour's columns to each edge, salting to avoid skew on high-degree nodes."""
    salted_nodes = nodes.select(
        F.col("node").alias("neighbour"), F.explode("salts").alias("salt"), *columns
    )
    return edges.join(salted_nodes, ["neighbour", "salt"])


def _build_move_requests(
    edges: DataFrame, nodes: DataFrame, free_slots: np.ndarray, seed: int
) -> DataFrame:
    """Return the nodes requesting a move, with their ``target`` shard and edge-cut ``gain``.

    If two neighbours are both candidates, only the one with higher priority requests a move. This
    stops them from swapping shards and ensures every move reduces the cut by exactly its gain.
    """
    target = F.col("target")
    votes = (
        _join_neighbour_columns(edges, nodes, F.col("shard").alias("target"), "degree")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.min("degree").alias("crowd"))
    )
    has_capacity = _lookup_by_shard(free_slots > 0, target).alias("has_room")
    score = F.struct(
        "votes",
        has_capacity,
        F.xxhash64(F.lit(seed), "node", target),
        "target",
        "crowd",
    )
    best_moves = (
        votes.join(nodes, "node")
        .groupBy("node", "shard", "degree", "salts")
        .agg(
            F.max(F.when(target != F.col("shard"), score)).alias("best"),
            F.max(F.when(target == F.col("shard"), F.col("votes")).otherwise(0)).alias(
                "at_home"
            ),
        )
        .withColumn("gain", F.col("best.votes") - F.col("at_home"))
    )
    degree = F.col("degree")
    tiebreaker = F.xxhash64(F.lit(seed), "node")
    priority = F.struct("best.has_room", F.col("gain") / degree, -degree, tiebreaker)
    candidates = best_moves.filter("gain > 0").select(
        "node",
        "salts",
        "shard",
        "best.target",
        "gain",
        "best.crowd",
        priority.alias("urgency"),
    )
    candidates = materialize(candidates, "wishes")
    if candidates.isEmpty():
        return candidates
    conflicts = _join_neighbour_columns(edges, candidates, "urgency").groupBy("node")
    with_conflicts = candidates.join(
        conflicts.agg(F.max("urgency").alias("rival")), "node", "left"
    )
    requests = with_conflicts.filter("rival IS NULL OR urgency > rival")
    return materialize(
        requests.select("node", "shard", "target", "gain", "crowd"), "requests"
    )


def compute_move_quotas(demand: np.ndarray, free_slots: np.ndarray) -> np.ndarray:
    """Compute the moves allowed from each shard (row) to each target (column) within capacity.

    Moves in opposite directions are paired as swaps and need no free capacity. The remaining
    requests share the target's free slots in proportion to their counts.
    """
    swaps = np.minimum(demand, demand.T)
    cum_demand = np.cumsum(demand - swaps, axis=0).astype(object)
    cum_quota = (
        cum_demand
        * np.minimum(free_slots, cum_demand[-1])
        // np.maximum(cum_demand[-1], 1)
    )
    return swaps + np.diff(cum_quota.astype(np.int64), axis=0, prepend=0)


def _apply_move_quotas(requests: DataFrame, quotas: np.ndarray) -> DataFrame:
    """Keep the highest-gain requests within each quota. Ties favour moves toward smaller groups."""
    rows = [
        {"shard": s, "target": t, "quota": int(quotas[s, t])}
        for s, t in np.argwhere(quotas).tolist()
    ]
    quotas_df = create_literal_df(
        requests.sparkSession, rows, "shard int, target int, quota long"
    )
    ranked = _add_group_rank(
        requests, ["shard", "target"], F.desc("gain"), F.asc("crowd"), F.asc("node")
    )
    return ranked.join(F.broadcast(quotas_df), ["shard", "target"]).filter(
        "rank < quota"
    )


def _balanced_shard_sizes(total: int, shards: int) -> np.ndarray:
    return total // shards + (np.arange(shards) < total % shards)


def _propagate_labels(
    edges: DataFrame, nodes: DataFrame, capacity: np.ndarray, max_passes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the nodes with their final ``shard``, and the number of free slots per shard."""
    shards = len(capacity)
    ranked = _add_group_rank(
        nodes.withColumn("lot", F.xxhash64("node")), [], F.asc("lot")
    )
    nodes = materialize(
        ranked.select(
            *nodes.columns, (F.col("rank") % shards).cast("int").alias("shard")
        ),
        "nodes",
    )
    free_slots = capacity - _balanced_shard_sizes(nodes.count(), shards)
    for seed in range(max_passes):
        requests = _build_move_requests(edges, nodes, free_slots, seed)
        demand = np.zeros((shards, shards), np.int64)
        for shard, target, count in (
            requests.groupBy("shard", "target").count().collect()
        ):
            demand[shard, target] = count
        quotas = compute_move_quotas(demand, free_slots)
        if not quotas.any():
            break
        moves = (
            requests
            if (quotas == demand).all()
            else _apply_move_quotas(requests, quotas)
        )
        moved = nodes.join(moves.select("node", "target"), "node", "left")
        nodes = materialize(
            moved.withColumn("shard", F.coalesce("target", "shard")).drop("target"),
            "nodes",
        )
        free_slots += quotas.sum(axis=1) - quotas.sum(axis=0)
    else:
        LOG.warning(
            "shards are even, but more than %d passes might cut fewer links", max_passes
        )
    return nodes, free_slots


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = NUM_SHARDS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. Subject to that, documents connected in ``links`` (by ids
    ``a`` and ``b``) are co-located until no move is possible or ``max_passes`` is reached, which
    logs a warning. Groups larger than a shard are split. Ties are broken by hash.

    Links are undirected. Null links, duplicates, self-loops and links to unknown ids are ignored.
    Every row gets its own slot: rows with a null id are treated as unlinked, as are all but one of
    the rows sharing an id. All other columns are shuffled too, so pass only those you need.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must be 1 to {MAX_SHARDS}")
    rows = docs.drop("shard", "slot").select(
        F.col("doc_id").cast("long").alias("node"),
        F.monotonically_increasing_id().alias("number"),
        F.struct("*").alias("row"),
    )
    rows = materialize(rows, "rows")
    edges = symmetrize_edges(
        links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    )
    edges = edges.filter("node <> neighbour").distinct()
    edges = materialize(
        edges.withColumn("salt", salt(docs.sparkSession, "node")), "edges"
    )
    node_stats = edges.groupBy(F.col("neighbour").alias("node")).agg(
        F.count("*").alias("degree"), F.collect_set("salt").alias("salts")
    )
    nodes = node_stats.join(
        rows.groupBy("node").agg(F.min("number").alias("number")), "node"
    )

    capacity = _balanced_shard_sizes(rows.count(), shards)
    nodes, free_slots = _propagate_labels(edges, nodes, capacity, max_passes)

    assigned = rows.join(nodes.select("number", "shard"), "number", "left")
    ranked = _add_group_rank(
        assigned.withColumn("lot", F.xxhash64("node")),
        ["shard"],
        F.asc("lot"),
        F.asc("number"),
    )
    rank = F.col("rank")
    cum_free = np.cumsum(free_slots)
    fill_shard = F.size(
        F.filter(F.array(*map(F.lit, cum_free.tolist())), lambda end: end <= rank)
    )
    fill_slot = rank + _lookup_by_shard(capacity - cum_free, fill_shard)
    return ranked.select(
        "row.*",
        F.coalesce("shard", fill_shard).alias("shard"),
        F.when(F.col("shard").isNull(), fill_slot).otherwise(rank).alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet partition per shard, sorted by slot when read in file name order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
