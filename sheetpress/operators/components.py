"""Connected components of a large graph.

Each iteration has two steps, based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The first contracts each bucket of edges into stars, and the second points every node at its grandparent (pointer
jumping), so paths shrink geometrically and the number of edges never grows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from sheetpress.workspace import checkpoint_to_shared_folder, task_count

EDGES_PER_BUCKET = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_bucket: int = EDGES_PER_BUCKET
) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``; the smallest node itself is omitted.

    Each edge points from a ``node`` to a smaller ``parent``, both of type long. A node may have any number of
    children: they are bucketed by their own ids, and both sides of the join are checkpointed, so adaptive query
    execution can split the skewed partition of a high-degree node. Regardless of graph size, there are at least as
    many buckets as tasks.
    """
    edges = checkpoint_to_shared_folder(
        edges.select("node", "parent", lit(True).alias("is_inner"))
    )
    num_buckets = max(
        task_count(edges.sparkSession), math.ceil(edges.count() / edges_per_bucket)
    )
    while not edges.filter(col("is_inner")).isEmpty():
        bucketed = edges.select(
            "node", "parent", pmod(xxhash64("node"), lit(num_buckets)).alias("bucket")
        )
        stars = bucketed.groupBy("bucket").applyInArrow(
            _collapse, "node long, parent long, is_home boolean"
        )
        stars = checkpoint_to_shared_folder(stars)
        grandparents = stars.filter(col("is_home")).select(
            col("node").alias("parent"), col("parent").alias("higher")
        )
        edges = checkpoint_to_shared_folder(
            stars.join(grandparents, "parent", "left").select(
                "node",
                coalesce("higher", "parent").alias("parent"),
                (~col("is_home") | col("higher").isNotNull()).alias("is_inner"),
            )
        )
    return edges.select("node", col("parent").alias("component"))


def merge_roots(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the components of each ``left`` and ``right`` pair and return the updated roots.

    ``root`` maps each index to the smallest index in its component.
    """
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _collapse(edges: pa.Table) -> pa.Table:
    """Point every node at the smallest node reachable through this bucket's edges.

    ``is_home`` is true only in the bucket that holds the edges from the node to its parents.
    """
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    children, parents = np.split(node_indices, 2)
    root = merge_roots(np.arange(len(nodes)), children, parents)
    is_home = np.bincount(children, minlength=len(nodes)) > 0
    has_parent = nodes[root] != nodes
    return pa.table(
        {
            "node": nodes[has_parent],
            "parent": nodes[root[has_parent]],
            "is_home": is_home[has_parent],
        }
    )
