"""Nearest-neighbour lists and their iterative refinement until convergence.

Each list has an ``owner`` (a node during graph construction, a query during search) and ``entries`` sorted by
ascending distance. Entries are packed into a binary column, which Spark transfers many times faster than arrays.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from sheetpress.llm.text_arrays import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from sheetpress.workspace import checkpoint_to_shared_folder, scratch_folder, task_count

NEIGHBOUR_LIST_SCHEMA = "owner long, entries binary"
# An entry is new until an iteration has visited it.
ENTRY_DTYPE = np.dtype([("node", "<i8"), ("distance", "<f4"), ("is_new", "?")])
# Node ids are below 2**NODE_BITS, which leaves the upper bits of a long for a row index within a task.
NODE_BITS = 40
MERGE_BYTES = 2**24
BLOCKS_PER_CORE = 64
# Free an iteration's shuffle files immediately if it found more than this many new entries.
LARGE_STEP = 50_000


def unpack_lists(lists: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Flatten packed neighbour lists into ``(row_indices, entries)``, with the source row index of each entry."""
    data, offsets = flatten_bytes(lists["entries"])
    return np.arange(len(lists)).repeat(
        np.diff(offsets) // ENTRY_DTYPE.itemsize
    ), data.view(ENTRY_DTYPE)


def build_nearest_lists(
    owners: np.ndarray,
    row_indices: np.ndarray,
    nodes: np.ndarray,
    distances: np.ndarray,
    is_new: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the ``k`` nearest distinct nodes per owner. A node is new only if all of its entries are new."""
    owners, owner_indices = np.unique(owners, return_inverse=True)
    pair_keys = owner_indices[row_indices] << NODE_BITS | nodes
    order = np.argsort(pair_keys)
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    entries = np.empty(len(starts), ENTRY_DTYPE)
    row_indices, entries["node"] = np.divmod(pair_keys[order[starts]], 1 << NODE_BITS)
    entries["distance"] = np.minimum.reduceat(distances[order], starts).clip(
        max=np.finfo(np.float32).max
    )
    entries["is_new"] = np.minimum.reduceat(is_new[order], starts)

    # Non-negative floats sort in the same order as their bit patterns.
    order = np.argsort(row_indices << 32 | entries["distance"].view(np.uint32))
    counts = np.bincount(row_indices)
    non_empty = np.flatnonzero(counts)
    lengths = np.minimum(counts[non_empty], k)
    nearest = entries.take(
        order[concat_ranges(counts_to_offsets(counts)[non_empty], lengths)]
    )
    packed = to_binary_array(
        nearest.view(np.uint8), ENTRY_DTYPE.itemsize * counts_to_offsets(lengths)
    )
    return pa.record_batch({"owner": owners[non_empty], "entries": packed})


def partition_by_block(df: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition evenly by ``block`` (below ``n_blocks``), adding a ``task`` column to group by alongside it."""
    n_tasks = min(n_blocks, BLOCKS_PER_CORE * task_count(df.sparkSession))
    return df.withColumn("task", (col("block") % n_tasks).cast("int")).repartitionById(
        n_tasks, "task"
    )


def merge_neighbour_lists(
    lists: DataFrame, k: int, n_blocks: int, visited: DataFrame | None = None
) -> DataFrame:
    """Merge any number of ``lists`` and ``visited`` lists into one list of the ``k`` nearest entries per owner.

    Also adds columns for use in Spark joins: ``nodes``, ``new_nodes`` and ``radius``, the maximum distance at which
    a node can enter the list.
    """

    def merge_batches(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(buffered)
        row_indices, entries = unpack_lists(batch)
        is_new = (
            entries["is_new"]
            & ~batch["followed"].to_numpy(zero_copy_only=False)[row_indices]
        )
        return build_nearest_lists(
            batch["owner"].to_numpy(),
            row_indices,
            entries["node"],
            entries["distance"],
            is_new,
            k,
        )

    def merge_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            buffered.append(batch.drop_columns(["block", "task"]))
            if sum(pending.nbytes for pending in buffered[1:]) > MERGE_BYTES:
                merged = merge_batches(buffered)
                buffered = [
                    merged.append_column(
                        "followed", pa.repeat(False, len(merged))
                    ).cast(buffered[0].schema)
                ]
        yield _add_list_metadata(merge_batches(buffered), k)

    combined = lists.select("owner", "entries", lit(False).alias("followed"))
    if visited is not None:
        combined = combined.union(visited.select("owner", "entries", lit(True)))
    by_block = partition_by_block(
        combined.withColumn("block", col("owner") % n_blocks), n_blocks
    ).groupBy("task", "block")
    return by_block.applyInArrow(
        merge_block,
        f"{NEIGHBOUR_LIST_SCHEMA}, nodes array<long>, new_nodes array<long>, radius double",
    )


def _add_list_metadata(lists: pa.RecordBatch, k: int) -> pa.RecordBatch:
    row_indices, entries = unpack_lists(lists)
    for name, selection in (("nodes", slice(None)), ("new_nodes", entries["is_new"])):
        offsets = np.searchsorted(
            row_indices[selection], np.arange(len(lists) + 1)
        ).astype(np.int32)
        lists = lists.append_column(
            name, pa.ListArray.from_arrays(offsets, entries["node"][selection].copy())
        )
    counts = np.bincount(row_indices)
    radii = np.where(counts == k, entries["distance"][np.cumsum(counts) - 1], np.inf)
    return lists.append_column("radius", pa.array(radii, pa.float64()))


def refine_neighbour_lists(
    candidates: DataFrame,
    generate_candidates: Callable[[DataFrame, int], DataFrame],
    k: int,
    n_blocks: int,
    convergence_threshold: float = 0,
    max_iterations: int | None = None,
) -> DataFrame:
    """Merge candidates into the neighbour lists until at most ``convergence_threshold`` entries are new.

    The first iteration merges ``candidates``, and later ones merge ``generate_candidates(lists, n_new)``.
    Each iteration writes its lists to a table in the shared folder, so losing an executor only recomputes part of
    one iteration. That table is deleted once the next one is complete.
    """
    spark, lists = candidates.sparkSession, None
    with ExitStack() as stack:
        previous_scope = ExitStack()
        for iteration in count(1):
            merged, current_scope = merge_neighbour_lists(
                candidates, k, n_blocks, lists
            ), stack.enter_context(ExitStack())
            folder = current_scope.enter_context(scratch_folder(spark, "lists"))
            merged.write.parquet(folder)
            previous_scope.close()
            lists, previous_scope = (
                spark.read.schema(merged.schema).parquet(folder),
                current_scope,
            )
            n_new = lists.agg(F.sum(size("new_nodes"))).first()[0] or 0
            if n_new > LARGE_STEP:
                # Spark only frees shuffle files after a driver GC, which may not run for half an hour.
                spark._jvm.System.gc()
            if n_new <= convergence_threshold or iteration == max_iterations:
                return checkpoint_to_shared_folder(lists)
            candidates = generate_candidates(lists, n_new)
