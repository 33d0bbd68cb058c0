import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from sheetpress.llm.sharding import document_shards, shard_by_bytes, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import collect_sorted_rows


def assert_contiguous_slots(positions):
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_shards_are_balanced_when_one_text_fills_a_third_of_rows(spark):
    texts = [generate_text(n, 5 + n % 40) for n in range(1500)] * 2 + [
        generate_text(0, 40)
    ] * 1500
    sharded_df = shard_by_bytes(
        spark.createDataFrame(documents(enumerate(texts))),
        8,
        tolerance=0.0001,
        task_bytes=20_000,
    )
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "text")
    assert sorted(row[2:] for row in rows) == list(enumerate(texts))
    assert_contiguous_slots([row[:2] for row in rows])

    row_bytes = [len(row[3].encode()) + 1 for row in rows]
    cumulative_bytes = np.cumsum(np.bincount([row[0] for row in rows], row_bytes))
    assert np.abs(cumulative_bytes - sum(row_bytes) * np.arange(1, 9) / 8).max() <= max(
        row_bytes
    )
    shards_per_text = Counter(text for _, text in {(row[0], row[3]) for row in rows})
    assert [text for text, count in shards_per_text.items() if count > 1] == [texts[-1]]


def test_positions_match_sort_and_prefix_sum_reference(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 1 + doc_id**2 % 97),
            f"page/{doc_id * 7919 % 1000}",
        )
        for doc_id in range(700)
    ]
    sorted_rows = sorted(rows, key=lambda row: row[2])
    cumulative_bytes = np.cumsum(
        [0, *(len(text.encode()) + 1 for _, text, _ in sorted_rows)]
    )
    boundaries = [
        np.abs(cumulative_bytes - cumulative_bytes[-1] * shard / 5).argmin()
        for shard in range(6)
    ]
    sharded_df = shard_by_bytes(
        spark.createDataFrame(documents(rows)), 5, tolerance=0, order=col("source")
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot", "doc_id") == [
        (shard, slot, row[0])
        for shard in range(5)
        for slot, row in enumerate(
            sorted_rows[boundaries[shard] : boundaries[shard + 1]]
        )
    ]


def test_shuffles_once_and_respects_custom_order(spark):
    sources = [
        None,
        "",
        "a",
        "a",
        "a\x00",
        "ab",
        "é",
        *(f"page/{i}" for i in range(200)),
    ]
    docs = spark.createDataFrame(
        documents((doc_id, "text", source) for doc_id, source in enumerate(sources))
    )
    sharded_df = shard_by_bytes(docs, 3, order=col("source"))
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "source")
    assert [source for _, _, source in rows] == sorted(
        sources, key=lambda source: source or ""
    )
    assert Counter(shard for shard, _, _ in rows) == {0: 69, 1: 69, 2: 69}


def test_skewed_sort_key_is_split_across_shards_and_tasks(spark):
    hosts = ["host1"] * 800 + [f"host{i}" for i in range(1600)]
    docs = spark.createDataFrame(
        documents((i - 400, "text", host) for i, host in enumerate(hosts))
    )
    sharded_df = shard_by_bytes(
        docs, 8, order=col("source"), task_bytes=500
    ).withColumn("task", spark_partition_id())
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "source", "doc_id", "task")
    assert [row[2:4] for row in rows] == sorted(
        (host, i - 400) for i, host in enumerate(hosts)
    )
    assert_contiguous_slots([row[:2] for row in rows])
    assert list(Counter(row[0] for row in rows).values()) == pytest.approx(
        [300] * 8, rel=0.02
    )
    assert max(Counter(row[4] for row in rows).values()) <= 140


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "one", "none"]
)
def test_every_row_is_assigned_a_shard_and_slot(spark, tmp_path, rows):
    actual = document_shards(spark, write_corpus(tmp_path, rows)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes") for doc_id, text in encoded
    )
    assert Counter(row[:4] for row in actual) == expected
    assert all(0 <= row.shard < 8 and row.grown_shard is None for row in actual)
    assert_contiguous_slots([(row.shard, row.slot) for row in actual])


def test_written_shards_contain_all_rows(spark, tmp_path):
    rows = [(n, generate_text(n, 20)) for n in range(60)]
    write_shards(spark.createDataFrame(documents(rows)), str(tmp_path / "shards"), 2)
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
        )
        == rows
    )
