"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsebook.sources.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each (``a``, ``b``) edge into one (``node``, ``neighbour``) row per direction."""
    directed_edges = (
        F.struct(F.col(x).alias("node"), F.col(y).alias("neighbour"))
        for x, y in ("ab", "ba")
    )
    return edges.select(F.inline(F.array(*directed_edges)))


def _choose_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the id that has the lowest seeded hash in its closed neighbourhood."""
    candidates = symmetrize_edges(edges).select(
        "node", F.explode(F.array("node", "neighbour")).alias("label")
    )
    label_hash = F.xxhash64(F.lit(seed), "label")
    return candidates.groupBy("node").agg(F.min_by("label", label_hash).alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        joined = edges.join(
            labels.withColumnRenamed("node", endpoint).hint("merge"), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected component ``label`` of every ``node`` that appears in an edge.

    ``edges`` has two non-null long columns, ``a`` and ``b``. Each iteration merges nodes into their
    neighbours, shrinking even a path graph by a constant factor, until no edges remain. Neighbours
    are only aggregated, and every join has a dedicated shuffle on both sides, so adaptive query
    execution can split partitions skewed by high-degree nodes. Broadcast joins are avoided because
    the broadcasts from all iterations would accumulate in a single process.
    """
    edges = materialize(edges.select("a", "b"), "links")
    label_history: list[DataFrame] = []
    while not label_history or not edges.isEmpty():
        label_history.append(
            materialize(_choose_labels(edges, len(label_history)), "labels")
        )
        edges = materialize(_contract_edges(edges, label_history[-1]), "links")

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        final_labels = labels.toDF("label", "final").hint("merge")
        labels = previous_labels.join(final_labels, "label", "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels
