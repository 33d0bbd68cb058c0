"""Product quantisation to one byte per subvector, using Orchard's algorithm to find the nearest codebook entry.

Each entry has a neighbour list of all other entries, sorted by distance. A search scans the list of the current best
entry and switches lists whenever it finds a closer one. By the triangle inequality, an entry more than twice as far
from the current best as the query vector is cannot be closer, so the scan stops there (Orchard, "A Fast
Nearest-Neighbor Search Algorithm", 1991).

Training scans all vectors in each iteration and shuffles only partial sums. Integer arithmetic makes the codes
independent of partitioning. The driver holds only the codebooks, whose size is fixed by the parameters.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    concat,
    conv,
    lit,
    lower,
    size,
    struct,
    substring,
)

from sheetpress.functions.expressions import constant
from sheetpress.llm import vector_arrays as arrays
from sheetpress.llm.columns import resolve_output_columns
from sheetpress.llm.text_arrays import to_binary_array
from sheetpress.operators.skew import broadcast_or_salted_join
from sheetpress.workspace import checkpoint_to_shared_folder

# Searches run in vectorised batches, and each search scans STRIDE entries of its neighbour list per step.
SEARCHES_PER_BATCH = 1024
STRIDE = 16


class OrchardSearch:
    """Nearest-neighbour search over integer ``entries``. ``distances_computed`` counts distance evaluations."""

    def __init__(self, entries: np.ndarray):
        self.entries, self.distances_computed = entries, 0
        exact_entries = entries.astype(arrays.select_exact_dtype(entries))
        distances = np.array(
            [arrays.squared_distances(exact_entries, entry) for entry in exact_entries]
        )
        order = np.argsort(distances, axis=1, kind="stable")
        # Split each list into strides. Pad the last with the entry itself, which the search has always already visited.
        padding = np.arange(len(entries))[:, None].repeat(
            STRIDE - len(entries) % STRIDE, axis=1
        )
        self.lists = np.hstack([order, padding]).reshape(len(entries), -1, STRIDE)
        self.gaps = np.take_along_axis(
            distances, np.hstack([order, padding]), axis=1
        ).reshape(self.lists.shape)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index and squared distance, with ties broken by lower index."""
        results = [
            self._walk(points[i : i + SEARCHES_PER_BATCH])
            for i in range(0, len(points) or 1, SEARCHES_PER_BATCH)
        ]
        indices, distances = zip(*results)
        return np.concatenate(indices), np.concatenate(distances)

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        dtype = arrays.select_exact_dtype(points, self.entries)
        n_entries = len(self.entries)
        points = points.astype(dtype)
        entries = self.entries.astype(dtype)
        best, stride_idx = np.zeros((2, len(points)), np.int64)
        best_dists = arrays.squared_distances(points, entries[0])
        visited = np.zeros(len(points) * n_entries, bool)
        visited[::n_entries] = True
        active = np.arange(len(points))
        while len(active):
            # Distances are squared, so twice the distance becomes a factor of 4.
            neighbours = self.lists[best[active], stride_idx[active]]
            sq_radius = 4 * best_dists[active, None]
            in_radius = self.gaps[best[active], stride_idx[active]] <= sq_radius
            visit_keys = active[:, None] * n_entries + neighbours
            pending = np.flatnonzero(in_radius & ~visited.take(visit_keys))
            visited[visit_keys.take(pending)] = True
            rows = active.take(pending // STRIDE)
            candidates = neighbours.take(pending)
            dists = arrays.squared_distances(
                points.take(rows, axis=0), entries.take(candidates, axis=0)
            )
            self.distances_computed += len(dists)

            better = np.flatnonzero(dists <= best_dists.take(rows))
            better = better[
                (dists[better] < best_dists[rows[better]])
                | (candidates[better] < best[rows[better]])
            ]
            better = better[
                np.lexsort(
                    (
                        candidates[better],
                        np.unique(dists[better], return_inverse=True)[1],
                    )
                )
            ]
            improved_rows, first = np.unique(rows[better], return_index=True)
            best[improved_rows], best_dists[improved_rows] = (
                candidates[better[first]],
                dists[better[first]],
            )
            stride_idx[active] = np.where(
                in_radius.all(axis=1), stride_idx[active] + 1, self.lists.shape[1]
            )
            stride_idx[improved_rows] = 0
            active = active[stride_idx[active] < self.lists.shape[1]]
        return best, best_dists


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks, with integer ``entries`` of shape (subvector, entry, dimension)."""

    entries: np.ndarray

    @cached_property
    def searches(self) -> list[OrchardSearch]:
        return [OrchardSearch(codebook) for codebook in self.entries]

    def quantise(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subvectors, nearest entry indices and squared distances, each indexed by (vector, subvector)."""
        n_subvectors, _, width = self.entries.shape
        subvectors = arrays.to_padded_matrix(vectors, n_subvectors * width).reshape(
            len(vectors), n_subvectors, width
        )
        indices, distances = zip(
            *(
                search.nearest(subvectors[:, i])
                for i, search in enumerate(self.searches)
            )
        )
        return subvectors, np.column_stack(indices), np.column_stack(distances)

    def decode(self, code: Column) -> Column:
        """Reconstruct an integer vector from its binary code, or return null for a null code."""
        codebooks = constant(self.entries.tolist(), "array<array<array<long>>>")
        hex_bytes = (F.hex(substring(code, i + 1, 1)) for i in range(len(self.entries)))
        return concat(
            *(
                codebooks[i][conv(hex_byte, 16, 10).cast("int")]
                for i, hex_byte in enumerate(hex_bytes)
            )
        )


def train_codebooks(
    vectors: DataFrame, n_subvectors: int = 4, entries: int = 256, n_iterations: int = 4
) -> Codebooks:
    """Train one k-means codebook for each of ``n_subvectors`` contiguous, equal-width subvectors.

    ``vectors`` should be materialised and have ``vec_id`` and integer ``vector`` columns. Entries are initialised from
    the vectors with the smallest ids, with nulls last and ties broken by vector. With fewer rows than ``entries`` there
    is one entry per row, so an empty table gives empty codebooks. Each iteration updates every entry to the floored
    mean of its assigned subvectors and leaves unused entries unchanged. Duplicate rows count each time. Vectors are
    zero-padded to the maximum length, rounded up to a multiple of ``n_subvectors``.
    """
    if not 0 < entries <= 256:
        raise ValueError(
            "A code has one byte per part, so there can be 1 to 256 entries."
        )
    width = math.ceil(
        (vectors.agg(F.max(size("vector"))).first()[0] or 0) / n_subvectors
    )
    seeds = (
        vectors.select("vec_id", "vector")
        .orderBy(asc_nulls_last("vec_id"), "vector")
        .limit(entries)
        .toArrow()
    )
    centroids = arrays.to_padded_matrix(seeds["vector"], n_subvectors * width).reshape(
        len(seeds), n_subvectors, width
    )
    codebooks = Codebooks(np.ascontiguousarray(centroids.transpose(1, 0, 2)))
    for _ in range(n_iterations if len(seeds) else 0):
        codebooks = _update_codebooks(vectors.select("vector"), codebooks)
    return codebooks


def _update_codebooks(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    n_subvectors, n_entries, width = codebooks.entries.shape

    def assign_subvectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        subvectors, indices, _ = codebooks.quantise(batch["vector"])
        return (
            subvectors.reshape(indices.size, width),
            (indices + n_entries * np.arange(n_subvectors)).ravel(),
        )

    means = arrays.recompute_centroids(
        vectors,
        codebooks.entries.reshape(n_subvectors * n_entries, width),
        assign_subvectors,
    )
    return Codebooks(means.reshape(codebooks.entries.shape))


def encode_vectors(
    vectors: DataFrame, codebooks: Codebooks, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return the ``keep`` columns, each integer ``vector``'s binary ``code``, and its squared quantisation ``error``.

    Ties are broken by lower entry index. Each row is encoded independently, including duplicate rows and rows with a
    null id. Empty input gives empty output. Errors are capped at the maximum long value. Other columns are ignored,
    and output columns replace ``keep`` columns of the same name.
    """
    keep, schema = resolve_output_columns(vectors, keep, "code binary, error long")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, indices, distances = codebooks.quantise(batch["vector"])
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in keep},
                    "code": to_binary_array(
                        indices.astype(np.uint8).ravel(),
                        np.arange(len(batch) + 1) * indices.shape[1],
                    ),
                    "error": arrays.clip_to_long(distances.sum(axis=1, dtype=object)),
                }
            )

    return vectors.select(*dict.fromkeys([*keep, "vector"])).mapInArrow(
        encode_batches, schema
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each embedding as four bytes, with its error, its label's total error and the codebook digest.

    Components are first quantised in steps of 1/1024. Embeddings that are null or have a null or non-finite component
    are dropped. Null labels form one group.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").filter(
        arrays.is_finite("embedding")
    )
    vectors = embeddings.select(
        "vec_id", "label", arrays.scale_and_floor("embedding", 1024).alias("vector")
    )
    vectors = arrays.materialize_for_iteration(vectors)
    codebooks = train_codebooks(vectors)
    # Wrap the join key in a struct to make the join null-safe.
    codes = checkpoint_to_shared_folder(
        encode_vectors(vectors, codebooks, ["vec_id", "label"]).withColumn(
            "label", struct("label")
        )
    )
    totals = checkpoint_to_shared_folder(
        codes.groupBy("label").agg(arrays.saturating_sum("error").alias("label_error"))
    )
    return broadcast_or_salted_join(
        codes, totals, ["label"], spread_by="vec_id"
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(arrays.vector_digest(codebooks.entries)).alias("codebooks_sha256"),
    )
