"""Approximate nearest neighbour search using greedy beam search over a neighbour graph.

Each query keeps a beam of the nearest nodes visited so far. Each hop expands the beam's unexpanded nodes, and the search
stops when no edge leads to a node closer than the farthest one in the beam. All queries advance in lockstep. Query
vectors are shuffled to the blocks holding their candidate nodes, so neither the queries nor the graph need to fit on
one machine.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    dense_rank,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zip_with,
)

from sheetpress.llm import neighbour_lists
from sheetpress.llm.neighbour_graph import (
    NeighbourGraph,
    VectorCodec,
    pick_seed_nodes,
    build_graph,
    filter_valid_vectors,
)
from sheetpress.llm.text_arrays import counts_to_offsets
from sheetpress.llm.vector_arrays import to_padded_matrix, squared_distances
from sheetpress.operators.pruning import MAX_BROADCAST_KEYS
from sheetpress.workspace import checkpoint_to_shared_folder, task_count

ENTRY_NODES = 64
QUERIES_PER_BLOCK = 4096
VISITS_PER_BATCH = 2048


def search_graph(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam_width: int = 160
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries must pass ``filter_valid_vectors`` and have no more dimensions than the graph; extra columns are ignored.
    Every query starts from arbitrary seed nodes, plus its own node if it is in the graph. A larger ``beam_width``
    improves recall; see ``compute_recall``.

    The score is the double-precision Euclidean distance between the original vectors, with ties broken by lowest ID. A
    query never matches its own ID. Both query and graph rows are deduplicated, and different vectors sharing a query ID
    are ranked separately. The result is empty if there are no queries or no other rows to match.
    """
    beam_width, queries = (
        max(beam_width, k + 1),
        queries.select(col("vec_id").alias("query_id"), "vector").distinct(),
    )
    indexed_queries = queries.withColumn("owner", monotonically_increasing_id())
    queries = checkpoint_to_shared_folder(
        indexed_queries.withColumn("packed", graph.packing.pack("vector"))
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_query_blocks = max(parallelism, math.ceil(queries.count() / QUERIES_PER_BLOCK))
    points = graph.points.drop("packed")
    sorted_points = sort_array(collect_list(struct("node", "packed")))
    blocks = graph.points.groupBy((col("node") % graph.blocks).alias("block")).agg(
        sorted_points["packed"].alias("points")
    )
    blocks = checkpoint_to_shared_folder(blocks)

    def expand_frontier(beams: DataFrame, frontier_size: int) -> DataFrame:
        frontier = beams.select("owner", "radius", explode("new_nodes").alias("node"))
        neighbours = graph.links.join(
            frontier.hint(
                "broadcast" if frontier_size <= MAX_BROADCAST_KEYS else "merge"
            ),
            "node",
        )
        by_query = neighbours.repartition(
            task_count(beams.sparkSession), "owner"
        ).groupBy("owner", "radius")
        candidates = by_query.agg(flatten(collect_list("links")).alias("nodes"))
        return _visit_nodes(
            candidates.join(queries.hint("shuffle_hash"), "owner"),
            blocks,
            graph,
            beam_width,
        )

    query_node = array_compact(array("node"))
    entry_points = (
        queries.join(points.hint("merge"), "vector", "left")
        .filter(lit(graph.size > 0))
        .withColumns(
            {
                "nodes": concat(
                    query_node,
                    pick_seed_nodes(
                        F.hash("vector").cast("long"), graph.size, ENTRY_NODES
                    ),
                ),
                "radius": lit(math.inf),
            }
        )
    )
    beams = neighbour_lists.refine_neighbour_lists(
        _visit_nodes(entry_points, blocks, graph, beam_width),
        expand_frontier,
        beam_width,
        n_query_blocks,
    )

    # Among duplicates of a vector, only the k + 1 lowest IDs can appear in any query's top k.
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    eligible_rows = (
        graph.rows.withColumn("copy", id_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
        .distinct()
    )
    beam_points = beams.select("owner", explode("nodes").alias("node")).join(
        points.hint("merge"), "node"
    )
    pairs = beam_points.join(eligible_rows.hint("merge"), "vector").withColumnRenamed(
        "vector", "other"
    )
    zero = lit(0.0)
    diffs = zip_with(
        "vector",
        "other",
        lambda a, b: coalesce(a.cast("double"), zero) - coalesce(b, zero),
    )
    score = sqrt(aggregate(diffs, zero, lambda acc, diff: acc + diff * diff))
    scored = (
        pairs.join(queries.hint("merge"), "owner")
        .filter("vec_id <> query_id")
        .withColumn("score", score)
    )
    rank = row_number().over(Window.partitionBy("owner").orderBy("score", "vec_id"))
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _visit_nodes(
    candidates: DataFrame, blocks: DataFrame, graph: NeighbourGraph, beam_width: int
) -> DataFrame:
    """Build neighbour lists from each ``owner``'s candidate ``nodes`` within ``radius`` of its ``packed`` vector."""
    n_blocks, codec = graph.blocks, graph.packing

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, nodes in enumerate(batch["nodes"]):
                nodes = np.unique(nodes.values.to_numpy(), return_counts=True)[0]
                block_ids, counts = np.unique(nodes % n_blocks, return_counts=True)
                offsets = counts_to_offsets(counts).astype(np.int32)
                nodes_by_block = pa.ListArray.from_arrays(
                    offsets, nodes[np.argsort(nodes % n_blocks)]
                )
                replicated = batch.drop_columns("nodes").take(
                    np.full(len(block_ids), row)
                )
                yield replicated.append_column("nodes", nodes_by_block).append_column(
                    "block", pa.array(block_ids)
                )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each block's data row sorts immediately before the visit rows for that block.
        points = None
        for batch in batches:
            is_block = batch["owner"].is_null().to_numpy(zero_copy_only=False)
            for start, stop in pairwise(
                sorted({0, *np.flatnonzero(is_block), len(batch)})
            ):
                if is_block[start]:
                    points = codec.unpack(batch["points"][start].values).astype(float)
                    start = start + 1
                if start < stop:
                    yield _score_visits(
                        batch[start:stop], points, codec, n_blocks, beam_width
                    )

    schema = "owner long, packed binary, radius double, nodes array<long>, block long"
    visits = candidates.select("owner", "packed", "radius", "nodes").mapInArrow(
        route_to_blocks, schema
    )
    partitioned = neighbour_lists.partition_by_block(
        visits.unionByName(blocks, allowMissingColumns=True), n_blocks
    )
    return partitioned.sortWithinPartitions("block", "owner").mapInArrow(
        score_batches, neighbour_lists.NEIGHBOUR_LIST_SCHEMA
    )


def _score_visits(
    visits: pa.RecordBatch,
    points: np.ndarray,
    codec: VectorCodec,
    n_blocks: int,
    beam_width: int,
) -> pa.RecordBatch:
    vectors = codec.unpack(visits["packed"]).astype(float)
    nodes = visits["nodes"].flatten().to_numpy()
    rows = np.arange(len(visits)).repeat(visits["nodes"].value_lengths().to_numpy())
    distances = np.empty(len(nodes))
    for start in range(0, len(nodes), VISITS_PER_BATCH):
        chunk = slice(start, start + VISITS_PER_BATCH)
        distances[chunk] = np.sqrt(
            squared_distances(vectors[rows[chunk]], points[nodes[chunk] // n_blocks])
        )
    in_radius = np.flatnonzero(distances <= visits["radius"].to_numpy()[rows])
    owners = visits["owner"].to_numpy()
    is_new = np.ones(len(in_radius), bool)
    return neighbour_lists.build_nearest_lists(
        owners,
        rows[in_radius],
        nodes[in_radius],
        distances[in_radius],
        is_new,
        beam_width,
    )


def compute_recall(
    results: DataFrame,
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    max_queries: int = 1000,
) -> float:
    """Compute recall@k of ``results`` against a brute-force search, or 1 if there are no true neighbours.

    Recall is measured on at most ``max_queries`` queries, sampled by ID hash. A result tied with the farthest true
    neighbour counts as a hit.
    """
    ordered_queries = (
        queries.select("vec_id", "vector")
        .dropDuplicates(["vec_id"])
        .orderBy(xxhash64("vec_id"))
    )
    sample = ordered_queries.limit(max_queries).toArrow()
    query_ids = sample["vec_id"].to_numpy()
    vectors = to_padded_matrix(sample["vector"], graph.packing.width).astype(float)

    def compute_exact_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = [np.empty(0)] * len(query_ids)
        for batch in batches:
            points = to_padded_matrix(batch["vector"], vectors.shape[1])
            row_ids = batch["vec_id"].to_numpy()
            for i, (query_id, vector) in enumerate(zip(query_ids, vectors)):
                sq_distances = squared_distances(points, vector)[row_ids != query_id]
                top_k[i] = np.sort(np.append(top_k[i], np.sqrt(sq_distances)))[:k]
        yield pa.record_batch(
            {"query_id": query_ids, "scores": pa.array(top_k, pa.list_(pa.float64()))}
        )

    scores = graph.rows.distinct().mapInArrow(
        compute_exact_top_k, "query_id long, scores array<double>"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score"))
    ground_truth = (
        scores.select("query_id", explode("scores").alias("score"))
        .withColumn("rank", rank)
        .filter(f"rank <= {k}")
    )
    expected = ground_truth.groupBy("query_id").agg(
        count("*").alias("wanted"), F.max("score").alias("last")
    )
    is_hit = col("score") <= col("last") * (1 + 1e-12)
    hits = (
        expected.join(results, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(count_if(is_hit).alias("hits"))
    )
    n_hits, n_expected = hits.agg(F.sum("hits"), F.sum("wanted")).first()
    return n_hits / n_expected if n_expected else 1.0


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Build a graph of all embeddings and find 10 approximate nearest neighbours for each ID divisible by 100."""
    graph = build_graph(
        filter_valid_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    )
    return search_graph(graph, graph.rows.filter(col("vec_id") % 100 == 0), k=10)
