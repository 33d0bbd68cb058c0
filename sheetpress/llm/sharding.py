"""Byte-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Spark's range partitioner balances row counts, and its accuracy is limited by sampling. Here all partitions count the
exact bytes between candidate boundaries, and intervals containing a target split point are refined until every
splitter is within tolerance. Probing reads only keys and sizes. The texts are then shuffled once, and the exact counts
give each task the offset of its rows within their shard. Splitters do not depend on sampling, so task retries are
deterministic.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    crc32,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from sheetpress.functions.expressions import constant
from sheetpress.workspace import broadcast_if_small, checkpoint_to_shared_folder

# Terminates the group part of a key. It sorts before every digit, so a group precedes longer ones that start with it.
GROUP_END = "."


class KeyRange(NamedTuple):
    """Statistics for the rows with keys from ``low`` to ``high``, and cumulative totals for all smaller keys."""

    low: str
    high: str
    weight: int
    rows: int
    heaviest: int
    weight_below: int
    rows_below: int


class Splitter(NamedTuple):
    """A range boundary, with the exact weight and count of the rows whose keys are smaller than ``key``."""

    key: str
    weight_below: int
    rows_below: int


class Histogram:
    """Exact weights per key range for a materialised table with a hexadecimal ``key`` and a positive ``weight``."""

    def __init__(self, keyed: DataFrame):
        self.keyed = keyed
        self.intervals = self._probe({"": (0, 0)})
        self.total = sum(interval.weight for interval in self.intervals)

    def splitters(self, targets: Sequence[tuple[float, float]]) -> list[Splitter]:
        """Return sorted splitters for ``targets``, given as (cumulative weight, tolerance) pairs.

        Rows with the same key are never split. Rows whose keys match up to ``GROUP_END`` are split only if
        the error would otherwise exceed both the tolerance and the maximum row weight.
        """
        if not self.intervals:
            return [Splitter("", 0, 0)] * len(targets)
        intervals = self.intervals
        max_weight = max(interval.heaviest for interval in self.intervals)
        splits = []
        while True:
            unresolved, to_refine = [], set()
            for target, tolerance in targets:
                bucket = intervals[
                    bisect_right(
                        intervals, target, key=lambda interval: interval.weight_below
                    )
                    - 1
                ]
                split = Splitter(bucket.low, bucket.weight_below, bucket.rows_below)
                if target - split.weight_below > bucket.weight / 2:
                    # "!" sorts before every digit, so no key lies between the interval and this splitter.
                    split = Splitter(
                        f"{bucket.high}!",
                        split.weight_below + bucket.weight,
                        split.rows_below + bucket.rows,
                    )
                is_one_group = (
                    bucket.low.partition(GROUP_END)[0]
                    == bucket.high.partition(GROUP_END)[0]
                )
                if bucket.low == bucket.high or abs(split.weight_below - target) <= max(
                    tolerance, max_weight * is_one_group
                ):
                    splits.append(split)
                else:
                    unresolved.append((target, tolerance))
                    to_refine.add(bucket)
            if not unresolved:
                return sorted(splits)
            prefix_len = min(
                len(commonprefix([interval.low, interval.high]))
                for interval in to_refine
            )
            intervals = self._probe(
                {
                    interval.low[:prefix_len]: (
                        interval.weight_below,
                        interval.rows_below,
                    )
                    for interval in to_refine
                }
            )
            targets = unresolved

    def _probe(self, prefix_offsets: dict[str, tuple[int, int]]) -> list[KeyRange]:
        """Subdivide equal-length key prefixes by their next digits, given the weight and row count below each prefix.

        Each prefix yields at most 17 x 17 intervals, or at most 17 when the number of prefixes is large.
        """
        prefix_len = len(next(iter(prefix_offsets)))
        n_digits = 2 if len(prefix_offsets) <= 1024 else 1
        prefixes = broadcast_if_small(
            self.keyed.sparkSession.createDataFrame(
                pa.table({"prefix": list(prefix_offsets)})
            )
        )
        interval_stats = (
            self.keyed.join(
                prefixes, substring("key", 1, prefix_len) == col("prefix"), "left_semi"
            )
            .groupBy(substring("key", 1, prefix_len + n_digits))
            .agg(
                F.min("key"), F.max("key"), F.sum("weight"), count("*"), F.max("weight")
            )
        )
        intervals = []
        for _, low, high, weight, n_rows, max_weight in sorted(
            interval_stats.collect()
        ):
            weight_below, rows_below = prefix_offsets[low[:prefix_len]]
            intervals.append(
                KeyRange(
                    low, high, weight, n_rows, max_weight, weight_below, rows_below
                )
            )
            prefix_offsets[low[:prefix_len]] = (
                weight_below + weight,
                rows_below + n_rows,
            )
        return intervals


def to_sortable_hex(value: Column) -> Column:
    """Encode an integer as 17 hexadecimal digits that preserve sort order, with nulls first."""
    unsigned = F.hex(value.cast("long").bitwiseXOR(lit(-(2**63))))
    return coalesce(concat(lit("1"), lpad(unsigned, 16, "0")), lit("0" * 17))


def find_range_index(key: Column, splitters: Sequence[Splitter]) -> Column:
    """Return the number of sorted splitters less than or equal to ``key``, using binary search."""
    keys = constant([splitter.key for splitter in splitters], "array<string>")
    strides = lit([2**power for power in range(len(splitters).bit_length(), -1, -1)])
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(keys, acc + stride - 1) <= key, acc + stride
        ).otherwise(acc),
    )


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    tolerance: float = 0.01,
    order: Column | None = None,
    task_bytes: int = 2**30,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` in it, replacing any columns of those names.

    A row's weight is the UTF-8 byte length of its ``text`` (0 if null) plus 1. Rows are range-partitioned by ``order``,
    a string or binary column with nulls treated as empty, and then by ``doc_id``, nulls first. The default order is a
    hash of the text, which randomises the corpus order. Rows with the same ``order`` value, such as duplicates or
    pages from one host, stay in one shard unless there are too many for a balanced split. Only rows that tie on both
    ``order`` and ``doc_id`` are guaranteed to stay together.

    Each boundary deviates from its ideal position by at most ``tolerance`` times the shard size, or by the weight of
    the largest row or set of fully tied rows if that is greater. Small inputs may therefore leave some shards empty.
    Each shard is sorted in ranges of up to about ``task_bytes``. Empty input gives empty output.
    """
    group_key = (
        lpad(F.hex(xxhash64("text")), 16, "0")
        if order is None
        else coalesce(F.hex(order), lit(""))
    )
    key = concat(group_key, lit(GROUP_END), to_sortable_hex(col("doc_id")))
    weight = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    histogram = Histogram(
        checkpoint_to_shared_folder(
            docs.select(key.alias("key"), weight.alias("weight"))
        )
    )

    n_tasks = max(
        histogram.total / task_bytes,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    ranges_per_shard = math.ceil(n_tasks / shards)
    range_bytes = histogram.total / shards / ranges_per_shard
    # Boundaries within a shard only distribute work across tasks, so they can use a looser tolerance.
    task_tolerance = range_bytes / 5
    shard_tolerance = range_bytes * min(tolerance * ranges_per_shard, 1 / 5)
    targets = [
        (i * range_bytes, task_tolerance if i % ranges_per_shard else shard_tolerance)
        for i in range(1, shards * ranges_per_shard)
    ]
    splitters = histogram.splitters(targets)
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    partitioned = (
        docs.select(struct("*").alias("row"), key.alias("key"))
        .withColumn("range", find_range_index(col("key"), splitters))
        .repartitionById(shards * ranges_per_shard, "range")
        .withColumn(
            "place", row_number().over(Window.partitionBy("range").orderBy("key"))
        )
    )
    slot = get(constant(first_slots, "array<long>"), col("range")) + col("place") - 1
    output_row = (
        col("row")
        .withField("shard", (col("range") / ranges_per_shard).cast("int"))
        .withField("slot", slot)
    )
    return partitioned.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, output_path: str, shards: int) -> None:
    """Write Parquet partitioned by shard to the new folder ``output_path``. Each file holds consecutive slots."""
    sharded = shard_by_bytes(docs, shards)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position among 8 byte-balanced shards, with its size and checksum after the shuffle."""
    sharded = shard_by_bytes(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
        shards=8,
    )
    text = coalesce("text", lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
