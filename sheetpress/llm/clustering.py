"""Exact k-means on integer vectors, using a PCA-based lower bound to prune most centroids.

Each vector is stored with a summary: its leading principal components and the norm of the residual. Rotation preserves
distances, and the distance between two residuals is at least the difference of their norms, so the squared distance
between summaries is a lower bound on that between vectors. The exact distance is computed first for the centroid with
the lowest bound, then only for centroids whose bound does not exceed that distance. Exact distances use integer
arithmetic, so rounding cannot affect the result.

Each iteration scans all vectors and shuffles only partial sums. The driver holds the centroids and one covariance
matrix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, sha2, size

from sheetpress.functions.expressions import constant
from sheetpress.llm import vector_arrays as arrays
from sheetpress.llm.columns import resolve_output_columns
from sheetpress.workspace import checkpoint_to_shared_folder

# Summaries are stored as float32. Bounds are relaxed by this fraction of the squared norms to absorb rounding error.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Rotation:
    """A PCA rotation: the ``mean`` vector, the principal ``axes`` as columns, and the number of ``leading`` axes."""

    mean: np.ndarray
    axes: np.ndarray
    leading: int

    def summarise(self, points: np.ndarray) -> np.ndarray:
        """Return each row's leading principal components, followed by its residual norm."""
        rotated = (points - self.mean) @ self.axes
        residual_norms = np.linalg.norm(rotated[:, self.leading :], axis=1)
        return np.column_stack([rotated[:, : self.leading], residual_norms]).astype(
            np.float32
        )


@dataclass(frozen=True)
class Clustering:
    """A k-means model: integer ``centroids``, one per row, and the rotation used to compute distance bounds."""

    centroids: np.ndarray
    rotation: Rotation

    def survivors(
        self, points: np.ndarray, summaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (row, centroid) index pairs left after pruning. Nearest centroids are never pruned."""
        point_summaries = summaries.astype(float)
        centroid_summaries = self.rotation.summarise(self.centroids).astype(float)
        sq_norms = np.square(point_summaries).sum(axis=1)[:, None] + np.square(
            centroid_summaries
        ).sum(axis=1)
        lower_bounds = (
            sq_norms
            - 2 * point_summaries @ centroid_summaries.T
            - ROUNDING_TOLERANCE * (sq_norms + np.square(self.rotation.mean).sum())
        )
        upper_bounds = self._distances(
            points, np.arange(len(points)), lower_bounds.argmin(axis=1)
        )
        return np.nonzero(lower_bounds <= upper_bounds.astype(float)[:, None])

    def nearest(
        self, points: np.ndarray, summaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid index and squared distance, breaking ties by lowest index."""
        rows, cluster_ids = self.survivors(points, summaries)
        distances = self._distances(points, rows, cluster_ids)
        min_distances = np.minimum.reduceat(
            distances, np.searchsorted(rows, np.arange(len(points)))
        )
        ties = np.flatnonzero(distances == min_distances[rows])
        return (
            cluster_ids[ties[np.searchsorted(rows[ties], np.arange(len(points)))]],
            min_distances,
        )

    def _distances(
        self, points: np.ndarray, rows: np.ndarray, cluster_ids: np.ndarray
    ) -> np.ndarray:
        dtype = arrays.select_exact_dtype(points, self.centroids)
        points = points.astype(dtype)
        centroids = self.centroids.astype(dtype)
        distances = np.empty(len(rows), dtype)
        for start in range(0, len(rows), len(points) or 1):
            chunk = slice(start, start + len(points))
            distances[chunk] = arrays.squared_distances(
                points[rows[chunk]], centroids[cluster_ids[chunk]]
            )
        return distances


def fit_rotation(
    vectors: DataFrame, dimensions: int, variance_ratio: float = 0.9
) -> Rotation:
    """Fit PCA on ``vector`` over all rows, using the fewest leading axes that explain ``variance_ratio`` of variance."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a column of ones so a single matrix product yields the count, sums and cross-products.
        products = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            points = np.column_stack(
                [
                    arrays.to_padded_matrix(batch["vector"], dimensions),
                    np.ones(len(batch)),
                ]
            )
            products += points.T @ points
        yield pa.record_batch(
            {"cell": np.flatnonzero(products), "product": products[products != 0]}
        )

    totals = (
        vectors.select("vector")
        .mapInArrow(compute_moments, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    products = np.zeros((dimensions + 1, dimensions + 1))
    for cell, total in totals.collect():
        products.flat[cell] = total
    products /= max(products[-1, -1], 1)
    mean = products[-1, :-1]
    variances, axes = np.linalg.eigh(products[:-1, :-1] - np.outer(mean, mean))
    cumulative_variance = np.cumsum(np.maximum(variances[::-1], 0))
    return Rotation(
        mean,
        axes[:, ::-1].copy(),
        1
        + int(
            np.searchsorted(
                cumulative_variance, variance_ratio * cumulative_variance[-1]
            )
        ),
    )


def fit_clusters(
    vectors: DataFrame, dimensions: int, clusters: int, rounds: int, seed: int = 0
) -> Clustering:
    """Fit k-means on all rows of ``vec_id`` and integer ``vector``. Short vectors are zero-padded.

    Centroids are initialised to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, with null IDs last and
    ties broken by vector. With fewer rows than ``clusters``, every row becomes a centroid, so empty input yields none.
    Each iteration sets every centroid to the floored mean of its assigned vectors; empty clusters keep their centroid.
    Rows are not deduplicated, and other columns are ignored.
    """
    rotation = fit_rotation(vectors, dimensions)

    def add_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = rotation.summarise(
                arrays.to_padded_matrix(batch["vector"], dimensions)
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * summaries.shape[1]
            yield batch.append_column(
                "summary", pa.ListArray.from_arrays(offsets, summaries.ravel())
            )

    hashed = vectors.select(
        sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256), "vector"
    )
    summarised = checkpoint_to_shared_folder(
        hashed.mapInArrow(
            add_summaries, "draw string, vector array<long>, summary array<float>"
        )
    )
    initial_centroids = (
        summarised.select("draw", "vector")
        .orderBy(asc_nulls_last("draw"), "vector")
        .limit(clusters)
        .toArrow()
    )
    clustering = Clustering(
        arrays.to_padded_matrix(initial_centroids["vector"], dimensions), rotation
    )
    for _ in range(rounds if len(initial_centroids) else 0):
        clustering = _update_centroids(summarised.drop("draw"), clustering)
    return clustering


def _update_centroids(summarised: DataFrame, clustering: Clustering) -> Clustering:
    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        points = arrays.to_padded_matrix(batch["vector"], clustering.centroids.shape[1])
        summaries = arrays.to_padded_matrix(
            batch["summary"], clustering.rotation.leading + 1
        )
        return points, clustering.nearest(points, summaries)[0]

    return replace(
        clustering,
        centroids=arrays.recompute_centroids(summarised, clustering.centroids, assign),
    )


def assign_clusters(
    vectors: DataFrame, clustering: Clustering, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus the nearest ``cluster`` and squared ``distance`` for each integer ``vector``.

    Ties are broken by lowest cluster index. Assignment depends only on the vector, so duplicate rows and rows with null
    IDs are assigned too. Empty input yields empty output. Distances that overflow a long are clipped to its maximum.
    Other columns are ignored, and an added column replaces a ``keep`` column of the same name.
    """
    keep, schema = resolve_output_columns(vectors, keep, "cluster int, distance long")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = arrays.to_padded_matrix(
                batch["vector"], clustering.centroids.shape[1]
            )
            cluster_ids, distances = clustering.nearest(
                points, clustering.rotation.summarise(points)
            )
            added_columns = {
                "cluster": cluster_ids.astype(np.int32),
                "distance": arrays.clip_to_long(distances),
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in keep}, **added_columns}
            )

    return vectors.select(*dict.fromkeys([*keep, "vector"])).mapInArrow(assign, schema)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each embedding to one of 40 clusters, with cluster inertia, total inertia and the centroid's digest.

    Embeddings are quantised to steps of 1/256. Only those with exactly 64 finite, non-null components are included.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    valid_embeddings = embeddings.filter(
        arrays.is_finite("embedding") & (size("embedding") == 64)
    )
    vectors = valid_embeddings.select(
        "vec_id", arrays.scale_and_floor("embedding", 256).alias("vector")
    )
    clustering = fit_clusters(vectors, dimensions=64, clusters=40, rounds=5, seed=2)
    assignments = checkpoint_to_shared_folder(assign_clusters(vectors, clustering))
    inertia = dict(
        assignments.groupBy("cluster").agg(arrays.saturating_sum("distance")).collect()
    )
    stats_by_cluster = [
        {
            "inertia": inertia.get(cluster_id, 0),
            "digest": arrays.vector_digest(centroid),
        }
        for cluster_id, centroid in enumerate(clustering.centroids)
    ]
    cluster_stats = constant(
        stats_by_cluster, "array<struct<inertia: long, digest: string>>"
    )[col("cluster")]
    return assignments.withColumns(
        {
            "cluster_inertia": cluster_stats["inertia"],
            "inertia": lit(min(sum(inertia.values()), arrays.MAX_LONG)).cast("long"),
            "centroid_sha256": cluster_stats["digest"],
        }
    )
