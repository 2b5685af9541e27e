"""Connected components of an edge list with node columns ``a`` and ``b``.

Each round merges every node into the lowest-ranked of its neighbours and itself, following Bögeholz, Brand and
Todor, "In-database Connected Component Analysis" (ICDE 2020). This uses an aggregation and joins of materialised
tables, both of which Spark can distribute for a hot node. Rounds repeat until the contracted graph fits in one task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.sources.scratch import materialise

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the lowest node id reachable from it."""
    return _label_components(materialise(edges.select("a", "b")), edges_per_task, 0)


def local_connected_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory, returning the distinct nodes and their component labels."""
    nodes, edges = np.unique(np.concatenate([a, b]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[root]


def _label_components(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    """Label components by recursive graph contraction.

    The first round ranks nodes by id, which resolves star graphs at once. Later rounds rank them
    pseudo-randomly to shorten chains.
    """
    a, b = F.col("a"), F.col("b")
    lower_ranked = F.when(
        F.xxhash64(F.lit(depth), a) < F.xxhash64(F.lit(depth), b) if depth else a < b, a
    ).otherwise(b)
    rank = F.xxhash64(F.lit(depth), "head") if depth else F.col("head")
    candidates = edges.select(
        F.explode(F.array(a, b)).alias("node"), lower_ranked.alias("head")
    )
    parents = materialise(
        candidates.groupBy("node").agg(F.min_by("head", rank).alias("head"))
    )

    for side in ("a", "b"):
        edges = (
            edges.join(parents.withColumnRenamed("node", side), side)
            .drop(side)
            .withColumnRenamed("head", side)
        )
    merged = materialise(
        edges.where(a != b)
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )
    if merged.count() <= edges_per_task:
        parent_labels = merged.coalesce(1).mapInArrow(
            _label_partition_components, "node long, component long"
        )
    else:
        parent_labels = _label_components(merged, edges_per_task, depth + 1)
    joined = parents.join(
        materialise(parent_labels).withColumnRenamed("node", "head"), "head", "left"
    )
    labels = joined.select("node", F.coalesce("component", "head").alias("component"))
    if not depth:
        return labels
    labels = materialise(labels)
    min_nodes = materialise(
        labels.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return labels.join(min_nodes, "component").select(
        "node", F.col("smallest").alias("component")
    )


def _label_partition_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
