"""Connected components of a graph with integer node IDs.

Edges always point from the larger ID to the smaller. Each iteration runs union-find within each
partition to form star graphs, then applies one step of pointer jumping. This at least halves path
lengths, so the number of iterations is logarithmic in path length (based on Kiveris et al. 2014).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lifeledger.operators.lookups import look_up
from lifeledger.workspace import CheckpointTable

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `component`, identified by its root (smallest node ID).

    `edges` has the endpoints `one` and `other`, and a `locality` key that connected edges tend to
    share. That key only partitions the first iteration, which fully resolves any component
    contained in a single partition.
    """
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "parent"
    )
    links = edges.hint("rebalance", "locality").select(
        *(col.cast("long") for col in endpoints)
    )
    star_table = CheckpointTable("stars")
    shortcut_table = CheckpointTable("shortcuts")
    while True:
        stars = star_table.replace(
            links.mapInArrow(_merge_edges, "node long, parent long")
        )
        shortcuts = shortcut_table.replace(_find_unconverged_nodes(stars))
        if shortcuts.isEmpty():
            return stars.distinct().withColumnRenamed("parent", "component")
        compressed = look_up(stars, shortcuts, "parent").select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
        # High-degree nodes are on the parent side, so partition by child to avoid skew.
        links = compressed.repartition(
            math.ceil(stars.count() / edges_per_task), "node"
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the smallest parent of each node with multiple parents, or a parent and a child.

    An empty result means convergence: each component is a star rooted at its smallest node.
    """
    children = edges.select(F.col("node").alias("id"), F.col("parent").alias("above"))
    parents = edges.select(F.col("parent").alias("id"), F.lit(None).alias("above"))
    is_unconverged = F.bool_or(F.col("above").isNull()) | (
        F.min("above") < F.max("above")
    )
    return (
        children.union(parents)
        .groupBy("id")
        .agg(F.when(is_unconverged, F.min("above")).alias("grandparent"))
        .filter(F.col("grandparent").isNotNull())
        .withColumnRenamed("id", "parent")
    )


def _merge_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one partition, emitting an edge from each non-root node to its root."""
    if buffered := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffered).columns
        )
        yield pa.record_batch(list(union_find(*endpoints)), names=["node", "parent"])


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots, where a root is its component's smallest node."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = indices[: len(src)]
    right = indices[len(src) :]
    root = np.arange(len(nodes))
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    is_non_root = nodes[root] != nodes
    return nodes[is_non_root], nodes[root][is_non_root]
