"""Build edges between matching documents by comparing payloads, in candidate pairs or in tiles of bounded size.

An edge points from a ``node`` to a ``parent`` with a smaller ID. Payloads are rows of ``doc_id`` and a binary
``payload``; a document with multiple payloads is linked if any of them matches.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sheetpress.llm import text_arrays as arrays
from sheetpress.operators.components import merge_roots
from sheetpress.operators.pruning import prefilter_by_keys
from sheetpress.workspace import checkpoint_to_shared_folder, task_count

NUM_ANCHORS = 6

# Takes an array of payloads and returns a vectorised predicate that checks which pairs of row indices match.
Comparison = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


def to_edges(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return an edge for each row where the two ID columns differ."""
    endpoints = greatest(left_col, right_col).alias("node"), least(
        left_col, right_col
    ).alias("parent")
    return rows.filter(col(left_col) != col(right_col)).select(*endpoints)


def matching_pairs(
    pairs: DataFrame, payloads: DataFrame, compare: Comparison
) -> DataFrame:
    """Filter candidate edges to those whose payloads match."""

    def filter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, "ours"):
            is_match = compare(pa.concat_arrays([batch["ours"], batch["theirs"]]))
            indices = np.arange(len(batch))
            yield batch.select(["node", "parent"]).filter(
                is_match(indices, indices + len(batch))
            )

    payloads = payloads.select("doc_id", "payload").hint("merge")
    payload_pairs = pairs.join(payloads.toDF("parent", "theirs"), "parent").join(
        payloads.toDF("node", "ours"), "node"
    )
    return payload_pairs.mapInArrow(filter_matches, "node long, parent long")


def link_within_groups(
    members: DataFrame, payloads: DataFrame, compare: Comparison, chunk_weight: int
) -> DataFrame:
    """Return edges (``node``, ``parent``) with the same connected components as an all-pairs comparison per ``group``.

    Each group is split into chunks, and members are first compared within their chunk. A few anchors are replicated to
    every chunk of the group, and the members connected to the best anchor form its core. The core is already connected,
    so only non-core chunks need comparing with each other and with the core. A group of true near-duplicates therefore
    takes linear time. Members that share a ``label``, which is one of their IDs, are known to be connected.
    """
    group_sizes = (
        members.groupBy("group")
        .agg(F.sum("weight").alias("total"))
        .filter(col("total") > 1)
    )
    group_sizes = checkpoint_to_shared_folder(
        group_sizes.select("group", ceil(col("total") / chunk_weight).alias("chunks"))
    )
    members = checkpoint_to_shared_folder(
        prefilter_by_keys(members, group_sizes, ["group"]).join(group_sizes, "group")
    )

    anchor_bits = [1 << i for i in range(NUM_ANCHORS)]
    anchor_aggs = [
        min_by(
            struct("doc_id", "label", lit(bit).alias("anchors")),
            xxhash64("doc_id", lit(bit)),
        )
        for bit in anchor_bits
    ]
    anchors = (
        members.filter(col("chunks") > 1)
        .groupBy("group", "chunks")
        .agg(array(*anchor_aggs).alias("picks"))
        .select("group", "chunks", inline("picks"), lit(0).alias("weight"))
        .withColumn("chunk", explode(sequence(lit(0), col("chunks") - 1)))
    )
    chunked = members.withColumns(
        {"anchors": lit(0), "chunk": pmod(xxhash64("doc_id"), col("chunks"))}
    )
    tiles = chunked.unionByName(anchors).withColumns(
        {"tile": xxhash64("group", "chunk"), "side": lit(0)}
    )
    labelled = checkpoint_to_shared_folder(
        link_tiles(tiles.join(payloads, "doc_id"), compare)
    )
    doc_labels = labelled.select("doc_id", "label")

    large_group_members = labelled.filter((col("chunks") > 1) & (col("weight") > 0))
    core_candidates = [
        struct(
            F.sum(
                when(col("anchors").bitwiseAND(bit) > 0, col("weight")).otherwise(0)
            ).alias("weight"),
            F.min(when(col("anchors").bitwiseAND(bit) > 0, col("doc_id"))).alias(
                "label"
            ),
            lit(bit).alias("bit"),
        )
        for bit in anchor_bits
    ]
    cores = checkpoint_to_shared_folder(
        large_group_members.groupBy("group")
        .agg(greatest(*core_candidates).alias("core"), F.sum("weight").alias("total"))
        .filter(col("total") > col("core.weight"))
    )
    if not cores.isEmpty():
        in_core = col("anchors").bitwiseAND(col("core.bit")) > 0
        n_non_core_chunks = ceil((col("total") - col("core.weight")) / chunk_weight)
        n_core_chunks = ceil(col("core.weight") / chunk_weight)
        id_hash = xxhash64("doc_id")
        chunk = when(
            in_core, n_non_core_chunks + pmod(id_hash, n_core_chunks)
        ).otherwise(pmod(id_hash, n_non_core_chunks))
        n_chunks_to_compare = when(in_core, n_non_core_chunks).otherwise(
            n_non_core_chunks + n_core_chunks
        )
        replicated = large_group_members.join(cores, "group").select(
            "group",
            "doc_id",
            "anchors",
            when(in_core, col("core.label")).otherwise(col("label")).alias("label"),
            chunk.alias("chunk"),
            explode(sequence(lit(0), n_chunks_to_compare - 1)).alias("other"),
        )
        tiles = replicated.withColumns(
            {
                "tile": xxhash64(
                    "group", least("chunk", "other"), greatest("chunk", "other")
                ),
                "side": col("chunk") - col("other"),
            }
        )
        doc_labels = doc_labels.unionByName(
            link_tiles(tiles.join(payloads, "doc_id"), compare).select(
                "doc_id", "label"
            )
        )
    return to_edges(doc_labels, "doc_id", "label")


def link_tiles(rows: DataFrame, compare: Comparison) -> DataFrame:
    """Assign each connected component within a ``tile`` a single ``label`` and the bitwise OR of its ``anchors``.

    Rows that share an input label are already connected, and rows on the same non-zero ``side`` are not compared.
    """

    def label_components(batch: pa.RecordBatch) -> pa.RecordBatch:
        tile, side, label, anchors = (
            batch[name].to_numpy() for name in ("tile", "side", "label", "anchors")
        )
        is_match = compare(batch["payload"])
        tile_end = np.searchsorted(tile, tile, "right")
        active = np.arange(batch.num_rows)
        root = np.maximum.accumulate(
            active * ((tile != np.roll(tile, 1)) | (label != np.roll(label, 1)))
        )
        # Vectorised across all tiles: compare each row with the row at offset 1, then offset 2, and so on.
        for offset in range(1, (tile_end - active).max()):
            active = active[active + offset < tile_end[active]]
            left = active[
                (root[active] != root[active + offset])
                & (side[active] * side[active + offset] <= 0)
            ]
            if len(left):
                left = left[is_match(left, left + offset)]
                root = merge_roots(root, left, left + offset)
        merged_anchors = np.zeros_like(anchors)
        np.bitwise_or.at(merged_anchors, root, anchors)
        columns = {
            name: batch[name] for name in batch.schema.names if name != "payload"
        }
        return pa.record_batch(
            {**columns, "label": label[root], "anchors": merged_anchors[root]}
        )

    def label_complete_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in arrays.slice_batches_by_bytes(batches, "payload"):
            buffer.append(batch)
            if buffer[0]["tile"][0] != batch["tile"][-1]:
                last_tile_start = pc.index(batch["tile"], batch["tile"][-1]).as_py()
                yield label_components(
                    pa.concat_batches([*buffer[:-1], batch[:last_tile_start]])
                )
                buffer = [batch[last_tile_start:]]
        if buffer:
            yield label_components(pa.concat_batches(buffer))

    by_tile = rows.repartition(
        task_count(rows.sparkSession), "tile"
    ).sortWithinPartitions("tile", "label")
    return by_tile.mapInArrow(label_complete_tiles, rows.drop("payload").schema)
