import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sheetpress.llm import vector_search
from sheetpress.llm.vector_search import (
    NEAREST_EMBEDDINGS_SQL,
    nearest_embeddings,
    quantize,
    top_inner_products,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_dir


def run_vector_search(spark, rows, k, **block_sizes):
    table = pa.table(
        {
            "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
            "embedding": pa.array(
                [embedding for _, embedding in rows], pa.list_(pa.float32())
            ),
            **{
                name: pa.repeat("clash", len(rows))
                for name in ("vector", "score", "rank", "row", "query_id")
            },
        }
    )
    vectors = quantize(spark.createDataFrame(table), scale=64)
    return collect_sorted_rows(
        top_inner_products(
            vectors.filter(col("vec_id") % 20 == 0), vectors, k, **block_sizes
        )
    )


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, tuple(math.floor(64 * float(np.float32(x))) for x in embedding))
        for vec_id, embedding in rows
        if vec_id is not None
        and embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    results = []
    for query_id, query in {row for row in vectors if row[0] % 20 == 0}:
        candidates = [row for row in vectors if row[0] != query_id]
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_sample_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.1")
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, data_dir).toArrow(), expected)


def test_edge_case_rows_across_tiles_match_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = list(enumerate(rng.normal(0, 0.1, (500, 50)).tolist(), start=-40))
    rows += [(1000 + i, rows[0][1]) for i in range(150)]
    rows += [rows[1], rows[20], (0, rows[7][1]), (None, rows[0][1])]
    rows += [(2000, None), (2020, [0.5, None]), (2040, [math.nan]), (2060, [-math.inf])]
    rows += [
        (2080, []),
        (2100, [0.0] * 50),
        (2120, [-0.001, 0.5]),
        (2140, [3e6 + 1] * 40),
    ]
    rows += [(2141, [3e6 + 0.25] * 39 + [1 / 64]), (2142, [3e6 + 0.25] * 39 + [2 / 64])]
    assert run_vector_search(
        spark, rows, 5, query_block=10, candidate_block=200
    ) == brute_force_top_k(rows, 5)


def test_bounds_prune_most_candidates(monkeypatch):
    vectors = np.floor(np.random.default_rng(7).normal(0, 8, (5001, 64))).astype(
        np.int64
    )
    prune_results = []
    original_prune = vector_search.survivors
    monkeypatch.setattr(
        vector_search,
        "survivors",
        lambda *args: prune_results.append(original_prune(*args)) or prune_results[-1],
    )
    tile = pa.table(
        {
            "vec_id": np.arange(5001),
            "vector": vectors.tolist(),
            "query_hash": [1] + [None] * 5000,
        }
    )
    assert (
        vector_search.search_tile(tile, 5)["score"].to_pylist()
        == sorted(vectors[1:] @ vectors[0])[::-1][:5]
    )
    assert len(prune_results[0][0]) < 1000


@pytest.mark.parametrize(
    "rows", [[], [(20, [1.0])], [(20, [1.0]), (3, [-1.0]), (2, [-1.0])]]
)
def test_fewer_than_k_candidates(spark, rows):
    assert run_vector_search(spark, rows, 20) == brute_force_top_k(rows, 20)
