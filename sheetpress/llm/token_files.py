"""Read and write token ids compressed with a canonical Huffman code built from corpus-wide token frequencies.

An output directory contains two Parquet tables:

``documents``
    One row per document, sorted by ascending ``doc_id`` within and across files. ``start`` is its global token
    offset and ``n_tokens`` its token count. ``bits`` stores its codewords, most significant bit first. ``checkpoints``
    stores the bit offset of each block of ``IDS_PER_BLOCK`` ids, so blocks can be decoded independently.
``code``
    The code ``length`` in bits of each ``id`` in the corpus. Codewords are assigned in (length, id) order, so the
    lengths fully define the code. This table is written last; if it is missing, the output is incomplete.
"""

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, crc32, get, length, xxhash64

from sheetpress.functions.expressions import constant
from sheetpress.llm import text_arrays as arrays
from sheetpress.llm.sharding import Histogram, find_range_index, to_sortable_hex
from sheetpress.llm.token_counts import ByteLevelEncoder, worker_encoder
from sheetpress.workspace import new_temp_folder, scratch_folder

IDS_PER_BLOCK = 250
# A codeword must fit in the decoder's 4-byte window at any of the eight bit alignments.
MAX_CODE_BITS = 25


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths limited to ``max_bits``. Unused ids get length 0.

    Uses the package-merge algorithm of Larmore and Hirschberg (1990), breaking ties by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"max_bits must be enough for {len(used_ids)} ids, and at most {MAX_CODE_BITS}."
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    weights, leaf_masks = np.empty(0, np.int64), []
    for _ in range(max_bits):
        merged = np.concatenate(
            [counts[ids_by_frequency], weights[:-1:2] + weights[1::2]]
        )
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(used_ids))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids_by_frequency[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from the code length of each token id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        entries_per_id = 1 << (self.width - lengths[ids])
        # Codewords are left-aligned in 64-bit integers.
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[ids] = arrays.counts_to_offsets(entries_per_id)[:-1].astype(
            np.uint64
        ) << (64 - self.width)
        # Decoding table: maps the next ``width`` bits to a token id, with its code length in the low five bits.
        self.table = np.repeat(
            (ids << 5 | lengths[ids]).astype(np.uint32), entries_per_id
        )

    def encode(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[pa.Array, pa.Array]:
        """Encode the documents delimited by ``doc_offsets`` and return their ``bits`` and ``checkpoints``."""
        bit_offsets = arrays.counts_to_offsets(self.lengths.take(ids))
        n_ids = np.diff(doc_offsets)
        doc_bit_offsets = bit_offsets[doc_offsets]
        byte_offsets = arrays.counts_to_offsets((np.diff(doc_bit_offsets) + 7) // 8)
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - doc_bit_offsets[:-1], n_ids
        )
        # Each 64-bit buffer holds the codewords that start in its upper 32 bits; the lower 32 carry into the next.
        bit_buffers = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(
            bit_buffers,
            bit_positions >> 5,
            self.words.take(ids) >> (bit_positions & 31).view(np.uint64),
        )
        data = (
            ((bit_buffers >> 32) | np.roll(bit_buffers, 1)).astype(">u4").view(np.uint8)
        )

        n_blocks = (n_ids + IDS_PER_BLOCK - 1) // IDS_PER_BLOCK
        block_starts = np.repeat(
            doc_offsets[:-1], n_blocks
        ) + IDS_PER_BLOCK * arrays.concat_ranges(np.zeros_like(n_blocks), n_blocks)
        checkpoints = bit_offsets[block_starts] - np.repeat(
            doc_bit_offsets[:-1], n_blocks
        )
        list_offsets = arrays.counts_to_offsets(n_blocks).astype(np.int32)
        return arrays.to_binary_array(data, byte_offsets), pa.ListArray.from_arrays(
            list_offsets, checkpoints
        )

    def decode(
        self, data: np.ndarray, bit_offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode token ids from blocks with the given bit offsets and token counts, vectorized across blocks."""
        uint32_windows = np.ndarray(
            len(data) + 1, ">u4", np.pad(data, (0, 4)), strides=(1,)
        ).astype(np.uint32)
        longest_first = np.argsort(-counts, kind="stable")
        bit_positions = bit_offsets[longest_first]
        output_offsets = arrays.counts_to_offsets(counts)[longest_first]
        entries = np.empty(counts.sum(), "<u4")
        for step, n_active in enumerate(
            len(counts) - np.cumsum(np.bincount(counts))[:-1]
        ):
            bit_positions = bit_positions[:n_active]
            lookahead = uint32_windows.take(bit_positions >> 3) << (
                bit_positions & 7
            ).astype(np.uint32)
            entries[output_offsets[:n_active] + step] = entry = self.table.take(
                lookahead >> (32 - self.width)
            )
            bit_positions += entry & 31
        return entries >> 5


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    end_id: int,
    max_bits: int = 18,
    ids_per_file: int = 2**28,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write both tables to a new ``output_dir``.

    A null text is treated as empty and yields only ``end_id``. Rows with a null ``doc_id`` sort first. Rows with a
    duplicate ``doc_id`` are all written, ordered by a hash of their token ids. Columns other than ``doc_id`` and
    ``text`` are ignored. Empty input produces files that read back as an empty DataFrame.

    Texts are tokenized once into a staging table, and only compressed ids are shuffled. ``tokenizer_file`` is read
    only on the driver.
    """
    spark = docs_df.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = ByteLevelEncoder(definition)
    vocab_size = len(encoder.token_bytes)
    id_type = encoder.id_type
    if not 0 <= end_id < vocab_size:
        raise ValueError(f"The tokenizer has no id {end_id}.")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end_id_bytes = np.array(end_id, id_type).tobytes()
        for batch in arrays.slice_batches_by_bytes(batches, "text", 2**21):
            ids = pc.binary_join_element_wise(
                worker_encoder(definition).encode(batch["text"]), end_id_bytes, b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in arrays.slice_batches_by_bytes(batches, "ids"):
            counts += np.bincount(
                arrays.flatten_bytes(batch["ids"])[0].view(id_type),
                minlength=vocab_size,
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    with scratch_folder(spark, "token-ids") as staging_dir:
        tokenized_df = docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
            tokenize, "doc_id long, ids binary"
        )
        tokenized_df.withColumns(
            {
                "key": concat(to_sortable_hex(col("doc_id")), F.hex(xxhash64("ids"))),
                "n_tokens": (length("ids") / id_type.itemsize).cast("long"),
            }
        ).write.parquet(staging_dir, compression="zstd")
        staged_df = spark.read.schema(
            "doc_id long, key string, n_tokens long, ids binary"
        ).parquet(staging_dir)

        totals = (
            staged_df.select("ids")
            .mapInArrow(count_ids, "id long, n long")
            .groupBy("id")
            .agg(F.sum("n"))
            .toArrow()
        )
        counts = np.zeros(vocab_size, np.int64)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        lengths = limited_code_lengths(counts, max_bits)

        def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            code = HuffmanCode(lengths)
            for batch in arrays.slice_batches_by_bytes(batches, "ids", 2**17):
                packed_ids, byte_offsets = arrays.flatten_bytes(batch["ids"])
                bits, checkpoints = code.encode(
                    packed_ids.view(id_type).astype(np.int64),
                    byte_offsets // id_type.itemsize,
                )
                yield batch.drop_columns("ids").append_column(
                    "checkpoints", checkpoints
                ).append_column("bits", bits)

        # Each splitter stores the exact cumulative token count, which gives the start offset of each file.
        histogram = Histogram(staged_df.select("key", col("n_tokens").alias("weight")))
        n_files = max(
            math.ceil(histogram.total / ids_per_file),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        avg_ids_per_file = histogram.total / n_files
        splitters = histogram.splitters(
            [(i * avg_ids_per_file, avg_ids_per_file / 5) for i in range(1, n_files)]
        )
        file_starts = constant(
            [0, *(splitter.weight_below for splitter in splitters)], "array<long>"
        )
        cumulative_window = (
            Window.partitionBy("file")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        start = (
            get(file_starts, col("file"))
            + F.sum("n_tokens").over(cumulative_window)
            - col("n_tokens")
        )
        (
            staged_df.mapInArrow(
                compress,
                "doc_id long, key string, n_tokens long, checkpoints array<long>, bits binary",
            )
            .withColumn("file", find_range_index(col("key"), splitters))
            .repartitionById(n_files, "file")
            .withColumn("start", start)
            .sortWithinPartitions("file", "key")
            .select("doc_id", "start", "n_tokens", "checkpoints", "bits")
            .write.parquet(f"{output_dir}/documents")
        )
    code_df = spark.createDataFrame(
        pa.table({"id": np.flatnonzero(lengths), "length": lengths[lengths > 0]})
    )
    code_df.coalesce(1).write.parquet(f"{output_dir}/code")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Decode token files into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""
    code_table = spark.read.parquet(f"{input_dir}/code").toArrow()
    lengths = np.bincount(
        code_table["id"].to_numpy(), code_table["length"].to_numpy()
    ).astype(np.int64)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in arrays.slice_batches_by_bytes(batches, "bits", 2**20):
            data, byte_offsets = arrays.flatten_bytes(batch["bits"])
            n_ids = batch["n_tokens"].to_numpy()
            n_blocks = (n_ids + IDS_PER_BLOCK - 1) // IDS_PER_BLOCK
            bit_offsets = batch["checkpoints"].flatten().to_numpy() + np.repeat(
                8 * byte_offsets[:-1], n_blocks
            )
            n_remaining = np.repeat(
                n_ids, n_blocks
            ) - IDS_PER_BLOCK * arrays.concat_ranges(np.zeros_like(n_blocks), n_blocks)
            ids = code.decode(data, bit_offsets, np.minimum(n_remaining, IDS_PER_BLOCK))
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "ids", arrays.to_binary_array(ids, arrays.counts_to_offsets(n_ids))
            )

    docs_df = spark.read.parquet(f"{input_dir}/documents")
    return docs_df.mapInArrow(
        decompress, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_file_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files with end id 0, read them back, and return each document's offset, token count and checksum."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    output_dir = new_temp_folder(spark, "token-files")
    write_token_files(
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        output_dir,
        tokenizer_file,
        end_id=0,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
