"""Vector-to-matrix conversion, exact integer vector arithmetic, and the k-means centroid update."""

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, least, lit, transform

from sheetpress.workspace import checkpoint_to_shared_folder, task_count

MAX_LONG = 2**63 - 1


def is_finite(vector: Column | str) -> Column:
    """Check that the vector is not null and has no null, infinite or NaN components."""
    return forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))


def scale_and_floor(vector: Column | str, scale: int) -> Column:
    """Compute floor(scale * x) for each component x, clamped to the range of a long."""
    return transform(vector, lambda x: floor(x.cast("double") * scale))


def materialize_for_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for several expensive passes, with enough partitions to use all cores."""
    checkpointed = checkpoint_to_shared_folder(df)
    if (
        checkpointed.rdd.getNumPartitions()
        >= df.sparkSession.sparkContext.defaultParallelism
    ):
        return checkpointed
    return checkpoint_to_shared_folder(
        checkpointed.repartition(task_count(df.sparkSession))
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    components = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return components.reshape(len(vectors), width)
    if lengths.max() > width:
        raise ValueError(
            f"A vector has {lengths.max()} components, but there is room for {width} only."
        )
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < lengths[:, None]] = components
    return matrix


def select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return the fastest dtype that exactly represents all squared distances between rows of the integer matrices."""
    upper_bound = 4 * max(
        np.square(matrix, dtype=float).sum(axis=1).max(initial=0) for matrix in matrices
    )
    return (
        np.int32 if upper_bound < 2**28 else np.int64 if upper_bound < 2**60 else object
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise squared Euclidean distances between ``left`` and ``right``."""
    differences = left - right
    return np.einsum("...d,...d->...", differences, differences)


def clip_to_long(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to int64, capping them at ``MAX_LONG``."""
    return (np.minimum(values, MAX_LONG) if values.dtype == object else values).astype(
        np.int64
    )


def saturating_sum(column: str) -> Column:
    """Sum a long column, capping the result at ``MAX_LONG`` instead of overflowing."""
    return least(F.sum(col(column).cast("decimal(38, 0)")), lit(MAX_LONG)).cast("long")


def vector_digest(components: np.ndarray) -> str:
    """Return the SHA-256 hex digest of the components formatted as comma-separated decimal integers."""
    return hashlib.sha256(
        ",".join(map(str, components.ravel().tolist())).encode()
    ).hexdigest()


def recompute_centroids(
    df: DataFrame,
    centroids: np.ndarray,
    assign: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Update each centroid to the exact floor(sum / count) of its points; empty clusters keep their centroid.

    ``assign`` returns a batch's points and their centroid indices. Each task emits only partial sums, so cluster skew
    does not increase the shuffle size, and the driver collects one row per component.
    """
    shape = (len(centroids), centroids.shape[1] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Sum the high and low 32 bits separately to avoid overflow within a task. The last column counts the points.
        high = np.zeros(shape, np.int64)
        low = np.zeros(shape, np.int64)
        for batch in batches:
            points, assignments = assign(batch)
            order = np.argsort(assignments)
            cluster_ids, starts, counts = np.unique(
                assignments[order], return_index=True, return_counts=True
            )
            high[cluster_ids, :-1] += np.add.reduceat(points[order] >> 32, starts)
            low[cluster_ids, :-1] += np.add.reduceat(points[order] & 0xFFFFFFFF, starts)
            low[cluster_ids, -1] += counts
        cells = np.flatnonzero(high | low)
        yield pa.record_batch(
            {"cell": cells, "high": high.ravel()[cells], "low": low.ravel()[cells]}
        )

    partial_sums = df.mapInArrow(compute_partial_sums, "cell long, high long, low long")
    totals = partial_sums.groupBy("cell").agg(
        F.sum(col("high").cast("decimal(20, 0)") * 2**32 + col("low"))
    )
    sums = np.zeros(shape, object)
    for cell, total in totals.collect():
        sums.flat[cell] = int(total)
    counts = sums[:, -1:]
    return np.where(
        counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids
    ).astype(np.int64)
