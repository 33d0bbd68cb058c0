import hashlib
from collections import Counter

import numpy as np
import pytest

from sheetpress.llm.clustering import assign_clusters, embedding_clusters, fit_clusters
from tests.llm import vectors
from tests.support import sort_rows, collect_sorted_rows


def brute_force(rows):
    valid_rows = [
        (vec_id, vectors.quantize_vector(embedding, 256))
        for vec_id, embedding in vectors.filter_finite_rows(rows)
        if len(embedding) == 64
    ]
    valid_rows.sort(
        key=lambda row: (
            row[0] is None,
            hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(),
            row[1],
        )
    )
    points = [point for _, point in valid_rows]
    centroids = vectors.k_means(points, points[:40], 5)
    assignments = [vectors.nearest(point, centroids) for point in points]
    inertia = Counter()
    for distance, cluster_id in assignments:
        inertia[cluster_id] += distance
    return sort_rows(
        (
            vec_id,
            cluster_id,
            *(
                min(total, vectors.LONG_MAX)
                for total in (distance, inertia[cluster_id], inertia.total())
            ),
            vectors.digest(centroids[cluster_id]),
        )
        for (vec_id, _), (distance, cluster_id) in zip(valid_rows, assignments)
    )


HYPERCUBE_VERTICES = 4096 + np.random.default_rng(4).integers(0, 2, (150, 64)) / 256
TABLES = {
    "odd rows": [
        *enumerate(vectors.random_vectors(3, 250)),
        *vectors.edge_case_embeddings(64),
    ],
    "ties far from the origin": list(enumerate(HYPERCUBE_VERTICES.tolist())),
    "beyond a long": list(
        enumerate(
            vectors.random_vectors(5, 60) + [[(-2.0) ** (9 * i)] * 64 for i in range(9)]
        )
    ),
    "fewer than clusters": vectors.edge_case_embeddings(64)[:15],
    "empty": [],
}


@pytest.mark.parametrize("name", TABLES)
def test_clusters_match_brute_force(spark, tmp_path, name):
    clusters = embedding_clusters(
        spark, vectors.write_embeddings(tmp_path, TABLES[name])
    )
    assert [dtype for _, dtype in clusters.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert collect_sorted_rows(clusters) == brute_force(TABLES[name])


def test_leading_components_prune_most_centroids_and_output_overwrites_passthrough_columns(
    spark,
):
    rng = np.random.default_rng(6)
    low_rank = rng.normal(0, 50, (2000, 4)) @ rng.normal(size=(4, 64))
    points = (low_rank + rng.normal(size=(2000, 64))).astype(int)
    rows = [(vec_id, point, "clash") for vec_id, point in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, ["vec_id", "vector", "cluster"])
    clustering = fit_clusters(df, dimensions=64, clusters=40, rounds=2)
    candidates, _ = clustering.survivors(points, clustering.rotation.summarise(points))
    assert clustering.rotation.leading == 4 and len(candidates) < 1.2 * len(points)

    distances = np.square(points[:, None] - clustering.centroids).sum(axis=2)
    expected = list(zip(range(2000), distances.argmin(axis=1), distances.min(axis=1)))
    assert (
        collect_sorted_rows(assign_clusters(df, clustering, keep=["vec_id", "cluster"]))
        == expected
    )
