"""Small embedding tables and a brute-force reference implementation of k-means."""

import hashlib
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the vector operators also use internally.
CONFLICTING_COLUMNS = [
    "vector",
    "code",
    "error",
    "cluster",
    "distance",
    "summary",
    "node",
    "owner",
    "block",
    "score",
    "rank",
]
LONG_MAX = 2**63 - 1


def random_vectors(seed: int, count: int, dim: int = 64) -> list[list[float]]:
    return (
        (np.random.default_rng(seed).normal(size=(count, dim)) / 8)
        .astype(np.float32)
        .tolist()
    )


def edge_case_embeddings(dim: int) -> list[tuple]:
    """Return (id, embedding) rows with invalid, zero and duplicate vectors, and duplicate, null and extreme ids."""
    first, second, third = random_vectors(99, 3, dim)
    return [
        *(
            (9000 + i, [invalid, *first[1:]])
            for i, invalid in enumerate([None, math.nan, math.inf, -math.inf])
        ),
        (9010, None),
        (9011, []),
        (9012, first[:3]),
        (9100, [0.0] * dim),
        (9101, [-0.0] * dim),
        *((9200 + i, first) for i in range(30)),
        *[(9300, second)] * 3,
        (9300, third),
        (None, third),
        (-(2**63), first),
        (LONG_MAX, second),
    ]


def write_embeddings(data_dir: Path, rows: list[tuple]) -> str:
    """Write rows round-robin to three Parquet files, adding a nullable label and the conflicting columns."""
    (data_dir / "embeddings.parquet").mkdir(parents=True)
    for part in range(3):
        part_rows = rows[part::3]
        table = pa.table(
            {
                "vec_id": pa.array([vec_id for vec_id, _ in part_rows], pa.int64()),
                "embedding": pa.array(
                    [vector for _, vector in part_rows], pa.list_(pa.float32())
                ),
                "label": pa.array(
                    [get_label(vec_id) for vec_id, _ in part_rows], pa.int32()
                ),
                **{
                    name: pa.repeat("clash", len(part_rows))
                    for name in CONFLICTING_COLUMNS
                },
            }
        )
        pq.write_table(table, data_dir / "embeddings.parquet" / f"{part}.parquet")
    return str(data_dir)


def get_label(vec_id: int | None) -> int | None:
    return (vec_id or 0) % 3 or None


def filter_finite_rows(rows: list[tuple]) -> list[tuple]:
    return [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]


def quantize_vector(vector: list[float], scale: int) -> list[int]:
    return [max(min(math.floor(scale * x), LONG_MAX), -LONG_MAX - 1) for x in vector]


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    """Return the squared distance to the nearest centroid and that centroid's index."""
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def k_means(
    points: list[list[int]], centroids: list[list[int]], iterations: int
) -> list[list[int]]:
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for point in points:
            clusters[nearest(point, centroids)[1]].append(point)
        centroids = [
            [sum(xs) // len(cluster) for xs in zip(*cluster)] or centroid
            for cluster, centroid in zip(clusters, centroids)
        ]
    return centroids


def digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()
