"""Exact top-k inner-product search using branch and bound over a columnar layout.

Queries and candidates are partitioned into blocks, and each pair of blocks forms a tile, so neither side is collected
or broadcast. A tile stores its candidates by dimension and accumulates their scores a few dimensions at a time
(de Vries et al., "Efficient k-NN Search on Vertically Decomposed Data", 2002). By the Cauchy-Schwarz inequality, the
remaining dimensions can add at most the product of the two residual norms. Candidates whose upper bound falls below
the k-th best score are pruned, and the rest are compacted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from sheetpress.workspace import task_count

DIMENSIONS_PER_STEP = 16

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of floor(scale * x) for each component x of ``embedding``.

    Rows are dropped if the id or the embedding is null, or if any component is null or non-finite.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.filter(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("long"),
        transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
            "vector"
        ),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block: int = 16_384,
    candidate_block: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the schema returned by ``quantize``; other columns are ignored. A query never matches its own id,
    and ties are broken by smaller id. Shorter vectors are zero-padded. Duplicate candidates each get their own rank.
    Queries are deduplicated, and different vectors with the same query id are ranked separately. Scores are exact, but
    clamped to plus or minus the maximum long value. If either input is empty, so is the result.
    """
    queries = queries.select("vec_id", "vector").distinct()
    candidates = candidates.select("vec_id", "vector")
    n_tasks = task_count(candidates.sparkSession)
    n_tile_cols = max(1, math.ceil(candidates.count() / candidate_block))
    n_tile_rows = max(
        math.ceil(queries.count() / query_block), math.ceil(n_tasks / n_tile_cols)
    )
    row_hash = xxhash64("vec_id", "vector")
    keyed_queries = queries.withColumns(
        {"query_hash": row_hash, "row": pmod(row_hash, lit(n_tile_rows))}
    )
    keyed_candidates = candidates.withColumns(
        {"query_hash": lit(None), "column": pmod(row_hash, lit(n_tile_cols))}
    )
    tiles = (
        keyed_queries.withColumn(
            "column", explode(sequence(lit(0), lit(n_tile_cols - 1)))
        )
        .unionByName(
            keyed_candidates.withColumn(
                "row", explode(sequence(lit(0), lit(n_tile_rows - 1)))
            )
        )
        .withColumn(
            "task", ((col("row") * n_tile_cols + col("column")) % n_tasks).cast("int")
        )
    )

    def search(tile: pa.Table) -> pa.Table:
        return search_tile(tile, k)

    tile_matches = (
        tiles.repartitionById(n_tasks, "task")
        .groupBy("task", "row", "column")
        .applyInArrow(search, "query_id long, query_hash long, vec_id long, score long")
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        desc("score"), "vec_id"
    )
    ranked = tile_matches.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(col("rank") <= k)


def search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query in a tile. Query rows have a non-null ``query_hash``."""
    vectors = tile["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    n_steps = max(1, math.ceil(lengths.max() / DIMENSIONS_PER_STEP))
    padded = np.zeros((len(lengths), n_steps * DIMENSIONS_PER_STEP), np.int64)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()

    # Sort dimensions by descending sum of squares so that the residual norms shrink quickly.
    squares = np.square(padded, dtype=float)
    order = np.argsort(-squares.sum(axis=0), kind="stable")
    step_sq_norms = squares[:, order].reshape(len(squares), n_steps, -1).sum(axis=2)
    residual_norms = np.sqrt(np.cumsum(step_sq_norms[:, ::-1], axis=1)[:, ::-1]) * (
        1 + 1e-9
    )
    # Doubles are fast, and exact for integers below 2**53; fall back to Python integers for larger values.
    matrix = padded[:, order].astype(
        float if residual_norms.max() ** 2 < 2**52 else object
    )

    ids = tile["vec_id"].to_numpy()
    hashes = tile["query_hash"].fill_null(0).to_numpy()
    is_query = tile["query_hash"].is_valid().to_numpy()
    columns = np.ascontiguousarray(matrix[~is_query].T)
    norms = np.ascontiguousarray(residual_norms[~is_query].T)
    candidate_ids = ids[~is_query]
    results = [np.empty((4, 0), np.int64)]
    for row in np.flatnonzero(is_query):
        active, scores = survivors(
            matrix[row].copy(),
            residual_norms[row],
            columns,
            norms,
            candidate_ids != ids[row],
            k,
        )
        scores = np.clip(scores, 1 - 2**63, 2**63 - 1).astype(np.int64)
        top_k = np.lexsort((candidate_ids[active], -scores))[:k]
        results.append(
            np.stack(
                np.broadcast_arrays(
                    ids[row], hashes[row], candidate_ids[active[top_k]], scores[top_k]
                )
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)),
        ["query_id", "query_hash", "vec_id", "score"],
    )


def survivors(
    query: np.ndarray,
    query_norms: np.ndarray,
    columns: np.ndarray,
    norms: np.ndarray,
    allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the candidates left after pruning, including the top ``k`` and all ties.

    ``query_norms`` and ``norms`` hold the residual norms over all dimensions from each step onwards.
    """
    active = np.flatnonzero(allowed)
    scores = np.zeros(len(active), columns.dtype)
    threshold = -math.inf
    for step, start in enumerate(range(0, len(query), DIMENSIONS_PER_STEP)):
        if start and len(active) > 4 * k:
            # Fully score the current top candidates to get a lower bound on the k-th best score.
            top_indices = np.argpartition(scores, -4 * k)[-4 * k :]
            full_scores = (
                scores[top_indices]
                + query[start:] @ columns[start:, active[top_indices]]
            )
            threshold = max(threshold, np.sort(full_scores)[-k])
            unpruned = np.flatnonzero(
                query_norms[step] * norms[step].take(active) >= threshold - scores
            )
            active = active.take(unpruned)
            scores = scores.take(unpruned)
        dims = slice(start, start + DIMENSIONS_PER_STEP)
        # While many candidates remain, scanning whole columns is cheaper than gathering from them.
        if 4 * len(active) > len(allowed):
            scores = scores + (query[dims] @ columns[dims]).take(active)
        else:
            scores = scores + query[dims] @ columns[dims].take(active, axis=1)
    return active, scores


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Quantise all embeddings in steps of 1/64 and return the top 20 matches for each id divisible by 20."""
    vectors = quantize(spark.read.parquet(f"{folder}/embeddings.parquet"), scale=64)
    return top_inner_products(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)
