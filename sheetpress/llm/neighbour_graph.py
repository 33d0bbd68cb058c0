"""Approximate k-nearest-neighbour graph construction with NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures", 2011). Every node starts with random neighbours. Each round groups the
edges into neighbourhoods (a node's neighbours and its nearest reverse neighbours), joins in their vectors, and runs a
local join that compares each neighbourhood's members pairwise. A pair is considered only if at least one member is new
to that neighbourhood.

Identical vectors are deduplicated into one node, and neighbourhood size is bounded even for hub nodes. Neighbourhoods
are processed in blocks, and a vector is shuffled once to each block that needs it. Nothing is collected or broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    lit,
    pmod,
    xxhash64,
)

from sheetpress.llm import neighbour_lists
from sheetpress.llm.text_arrays import to_binary_array, flatten_bytes, concat_ranges
from sheetpress.llm.vector_arrays import is_finite, to_padded_matrix, squared_distances
from sheetpress.operators.skew import with_running_totals
from sheetpress.workspace import checkpoint_to_shared_folder

# Maximum total number of vector components across the nodes assigned to a block.
BLOCK_COMPONENTS = 2**19
NEIGHBOURHOODS_PER_BATCH = 32
# Number of candidate neighbours proposed for a node in each neighbourhood it belongs to.
NUM_CANDIDATES = 4
# Extra edges from each node to arbitrary nodes, so that a search cannot get stuck in one cluster.
LONG_RANGE_LINKS = 2


@dataclass(frozen=True)
class VectorCodec:
    """Binary codec for vectors with ``width`` components of the floating-point dtype ``kind``."""

    width: int
    kind: type

    def pack(self, vector: Column | str) -> Column:
        @arrow_udf("binary")
        def pack_vectors(vectors: pa.Array) -> pa.Array:
            components = to_padded_matrix(vectors, self.width).astype(self.kind).ravel()
            return to_binary_array(components, self.width * np.arange(len(vectors) + 1))

        return pack_vectors(vector)

    def unpack(self, packed: pa.Array) -> np.ndarray:
        return flatten_bytes(packed)[0].view(self.kind).reshape(-1, self.width)


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index: the indexed ``rows``, their distinct vectors (``points``) and adjacency lists (``links``).

    Node ids run from 0 to ``size`` - 1, and a node's block is its id modulo ``blocks``. Each point stores its ``node``
    id, its original ``vector`` and the ``packed`` encoding.
    """

    rows: DataFrame
    points: DataFrame
    links: DataFrame
    size: int
    blocks: int
    packing: VectorCodec


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero ``embedding``."""
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )


def build_graph(
    vectors: DataFrame,
    degree: int = 32,
    max_rounds: int = 30,
    convergence_threshold: float = 0.1,
    blocks: int | None = None,
) -> NeighbourGraph:
    """Build a graph with ``degree`` neighbours per node from the output of ``filter_valid_vectors``.

    Iteration stops once the fraction of neighbours replaced in a round is at most ``convergence_threshold``. Shorter
    vectors are zero-padded, and empty input gives an empty graph. Columns other than ``vec_id`` and ``vector`` are
    ignored.
    """
    rows = checkpoint_to_shared_folder(vectors.select("vec_id", "vector"))
    distinct_vectors = with_running_totals(
        rows.select(xxhash64("vector").alias("key"), "vector").distinct(),
        [],
        ["key", "vector"],
    )
    n_nodes, n_dims = distinct_vectors.agg(
        F.count("*"), coalesce(F.max(F.size("vector")), lit(1))
    ).first()
    codec = VectorCodec(
        n_dims,
        np.float32 if dict(rows.dtypes)["vector"] == "array<float>" else np.float64,
    )
    points = distinct_vectors.select(
        (col("position") - 1).alias("node"),
        "vector",
        codec.pack("vector").alias("packed"),
    )
    points, parallelism = (
        checkpoint_to_shared_folder(points),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = blocks or max(
        parallelism, math.ceil(n_nodes * max(n_dims, 2 * degree) / BLOCK_COMPONENTS)
    )

    def run_local_join(block: pa.Table) -> pa.Table:
        (sorted_batch,) = block.sort_by("node").combine_chunks().to_batches()
        n_members = sorted_batch["owner"].null_count
        return pa.table(
            _find_neighbour_candidates(
                sorted_batch[n_members:], sorted_batch[:n_members], codec, degree
            )
        )

    def generate_candidates(neighbourhoods: DataFrame, members: DataFrame) -> DataFrame:
        neighbourhoods = neighbourhoods.select(
            "owner", "nodes", "new_nodes", (col("owner") % blocks).alias("block")
        )
        block_members = neighbourhoods.select(
            "block", explode("nodes").alias("node")
        ).distinct()
        block_members = block_members.join(
            members.select("node", "packed", "radius").hint("merge"), "node"
        )
        partitioned = neighbour_lists.partition_by_block(
            neighbourhoods.unionByName(block_members, allowMissingColumns=True), blocks
        )
        return partitioned.groupBy("task", "block").applyInArrow(
            run_local_join, neighbour_lists.NEIGHBOUR_LIST_SCHEMA
        )

    def generate_round_candidates(knn_lists: DataFrame, _: int) -> DataFrame:
        radii = knn_lists.select(col("owner").alias("node"), "radius")
        return generate_candidates(
            _build_neighbourhoods(knn_lists, degree, blocks),
            points.join(radii.hint("merge"), "node"),
        )

    seed_nodes = array_append(
        pick_seed_nodes(col("node"), n_nodes, degree), col("node")
    )
    neighbourhoods = points.select("node", seed_nodes, seed_nodes).toDF(
        "owner", "nodes", "new_nodes"
    )
    initial_candidates = generate_candidates(
        neighbourhoods, points.withColumn("radius", lit(math.inf))
    )
    knn_lists = neighbour_lists.refine_neighbour_lists(
        initial_candidates,
        generate_round_candidates,
        degree,
        blocks,
        convergence_threshold * n_nodes * degree,
        max_rounds,
    )

    long_range_links = points.select(
        "node", pick_seed_nodes(col("node"), n_nodes, LONG_RANGE_LINKS).alias("nodes")
    )
    links_by_node = long_range_links.union(
        _build_neighbourhoods(knn_lists, degree, blocks).select("owner", "nodes")
    ).groupBy("node")
    links = links_by_node.agg(
        array_distinct(flatten(collect_list("nodes"))).alias("links")
    )
    return NeighbourGraph(
        rows, points, checkpoint_to_shared_folder(links), n_nodes, blocks, codec
    )


def pick_seed_nodes(node_id: Column, n_nodes: int, count: int) -> Column:
    """Pick ``count`` nodes: the successor of ``node_id``, which connects all nodes in a ring, and pseudorandom others."""
    raw_ids = [node_id + 1, *(xxhash64(node_id, lit(i)) for i in range(1, count))]
    return array(*(pmod(raw_id, lit(max(n_nodes, 1))) for raw_id in raw_ids))


def _build_neighbourhoods(knn_lists: DataFrame, degree: int, blocks: int) -> DataFrame:
    """Return up to two rows per ``owner``: the node itself with its neighbours, and its nearest reverse neighbours."""

    def reverse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, entries = neighbour_lists.unpack_lists(batch)
            source_nodes = batch["owner"].to_numpy()[row_indices]
            edge_attrs = (entries["distance"], entries["is_new"])
            yield neighbour_lists.build_nearest_lists(
                entries["node"],
                np.arange(len(row_indices)),
                source_nodes,
                *edge_attrs,
                degree
            )

    reversed_lists = knn_lists.select("owner", "entries").mapInArrow(
        reverse_edges, neighbour_lists.NEIGHBOUR_LIST_SCHEMA
    )
    reverse_neighbours = neighbour_lists.merge_neighbour_lists(
        reversed_lists, degree, blocks
    ).select("owner", "nodes", "new_nodes")
    return reverse_neighbours.union(
        knn_lists.select("owner", array_append("nodes", col("owner")), "new_nodes")
    )


def _find_neighbour_candidates(
    neighbourhoods: pa.RecordBatch,
    members: pa.RecordBatch,
    codec: VectorCodec,
    degree: int,
) -> pa.RecordBatch:
    """Find the nearest candidates in a block's neighbourhoods that would improve each member's neighbour list.

    ``members`` must be sorted by node.
    """
    nodes = members["node"].to_numpy()
    vectors = codec.unpack(members["packed"])
    # Single precision is faster, and is sufficient unless squared values could overflow or underflow.
    magnitudes = np.abs(vectors).max(axis=1)
    vectors = (
        vectors
        if 1e-12 < magnitudes.min() and magnitudes.max() < 1e12
        else vectors.astype(float)
    )
    sq_radii = np.minimum(
        np.square(members["radius"].to_numpy()), np.finfo(vectors.dtype).max
    ).astype(vectors.dtype)
    member_matrices = _index_neighbourhood_members(neighbourhoods, nodes)
    candidates = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, vectors.dtype))
    ]
    for start in range(0, len(member_matrices[0]), NEIGHBOURHOODS_PER_BATCH):
        node_indices, is_valid, is_new = (
            matrix[start : start + NEIGHBOURHOODS_PER_BATCH]
            for matrix in member_matrices
        )
        # Centre each neighbourhood on one member to preserve precision for near-duplicate vectors.
        centred = vectors[node_indices] - vectors[node_indices[:, :1]]
        sq_norms = np.where(
            is_valid, np.einsum("csd,csd->cs", centred, centred), np.inf
        )
        sq_dists = (
            (-2 * centred) @ centred.transpose(0, 2, 1)
            + sq_norms[:, :, None]
            + sq_norms[:, None, :]
        )
        np.copyto(
            sq_dists,
            np.inf,
            where=~(is_new[:, :, None] | is_new[:, None, :])
            | np.eye(node_indices.shape[1], dtype=bool),
        )
        cutoffs = np.minimum(
            np.sort(sq_dists, axis=2)[:, :, :NUM_CANDIDATES][:, :, -1],
            sq_radii[node_indices],
        )
        neighbourhood, src_pos, dst_pos = np.unravel_index(
            np.flatnonzero(sq_dists <= cutoffs[:, :, None]), sq_dists.shape
        )
        src_indices = node_indices[neighbourhood, src_pos]
        dst_indices = node_indices[neighbourhood, dst_pos]
        pair_sq_dists = sq_dists[neighbourhood, src_pos, dst_pos]
        # Distances much smaller than the norms suffer catastrophic cancellation, so recompute those pairs directly.
        imprecise = np.flatnonzero(
            pair_sq_dists < 1e-3 * sq_norms[neighbourhood, src_pos]
        )
        pair_sq_dists[imprecise] = squared_distances(
            vectors[src_indices[imprecise]], vectors[dst_indices[imprecise]]
        )
        candidates.append((src_indices, nodes[dst_indices], np.sqrt(pair_sq_dists)))
    node_indices, candidate_nodes, distances = map(np.concatenate, zip(*candidates))
    return neighbour_lists.build_nearest_lists(
        nodes,
        node_indices,
        candidate_nodes,
        distances,
        np.ones(len(node_indices), bool),
        degree,
    )


def _index_neighbourhood_members(
    neighbourhoods: pa.RecordBatch, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a padded matrix of member indices into ``nodes``, a validity mask and a mask of new members.

    Each has one row per neighbourhood with at least one new member.
    """
    owner_indices = np.unique(neighbourhoods["owner"].to_numpy(), return_inverse=True)[
        1
    ]
    new_keys, all_keys = (
        owner_indices.repeat(node_lists.value_lengths().to_numpy()) * len(nodes)
        + np.searchsorted(nodes, node_lists.flatten().to_numpy())
        for node_lists in (neighbourhoods["new_nodes"], neighbourhoods["nodes"])
    )
    member_keys = np.append(new_keys, all_keys)
    new_flags = np.repeat([True, False], [len(new_keys), len(all_keys)])
    order = np.argsort(2 * member_keys + ~new_flags)
    order = order[np.diff(member_keys[order], prepend=-1) > 0]
    neighbourhood, node_indices = np.divmod(member_keys[order], len(nodes))
    counts = np.bincount(neighbourhood)
    member_indices, is_valid, is_new = (
        np.zeros((len(counts), counts.max()), dtype) for dtype in (np.int64, bool, bool)
    )
    positions = neighbourhood, concat_ranges(np.zeros_like(counts), counts)
    member_indices[positions], is_valid[positions], is_new[positions] = (
        node_indices,
        True,
        new_flags[order],
    )
    has_new_member = is_new.any(axis=1)
    return (
        member_indices[has_new_member],
        is_valid[has_new_member],
        is_new[has_new_member],
    )
