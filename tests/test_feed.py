"""Tests that feeds ingest each file exactly once and that checkpoints do not grow with the feed."""

import os
import pickle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sheetpress.sources import feed as feed_module
from sheetpress.sources.feed import Feed, FeedReader
from sheetpress.sources.files import Folder
from sheetpress.streaming.feeds import process_available_batches, read_table_stream
from tests.builders import day, write_table
from tests.support import files_under, collect_sorted_rows

TABLE = "upload_years"


def write_feed_batch(path, *file_ids):
    write_table(path, TABLE, [(file_id, file_id, 2025, day(0)) for file_id in file_ids])


@pytest.fixture
def take(spark, tmp_path):
    """Return a function that consumes the ``feed`` folder and returns the file ids in each new batch."""

    def consume_feed(**options):
        batches = []
        stream = read_table_stream(spark, f"{tmp_path}/feed", TABLE, **options)
        process_available_batches(
            stream,
            f"{tmp_path}/out",
            lambda batch_df, _: batches.append(
                [file_id for file_id, in collect_sorted_rows(batch_df, "file_id")]
            ),
        )
        return [batch for batch in batches if batch]

    return consume_feed


def test_late_file_with_old_mtime_is_ingested_exactly_once(take, tmp_path):
    assert take() == []
    write_feed_batch(tmp_path / "feed/new.parquet", 1)
    write_feed_batch(tmp_path / "feed/_temporary/unfinished.parquet", 9)
    assert take() == [[1]]
    write_feed_batch(tmp_path / "feed/a/b/old.parquet", 2, 3)
    os.utime(tmp_path / "feed/a/b/old.parquet", (1, 1))
    assert take() == [[2, 3]]
    assert take() == []


def test_batch_size_and_order_are_preserved_across_commits_and_restarts(
    take, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed_module, "FILES_PER_COMMIT", 3)
    for first_id, expected in ((0, [[0, 1], [2, 3], [4]]), (5, [[5, 6], [7, 8], [9]])):
        for file_id in range(first_id, first_id + 5):
            write_feed_batch(tmp_path / f"feed/{9 - file_id}.parquet", file_id)
            os.utime(tmp_path / f"feed/{9 - file_id}.parquet", (file_id, file_id))
        assert take(files_per_batch=2, log=f"{tmp_path}/log") == expected
    assert len(files_under(tmp_path / "feed")) == 10
    monkeypatch.undo()
    with pytest.raises(StreamingQueryException, match="beyond the end of its feed"):
        take(log=f"{tmp_path}/another log")


def test_checkpoint_does_not_grow_with_feed(take, tmp_path):
    for file_id in range(150):
        write_feed_batch(
            tmp_path / f"feed/a long and telling name {file_id}.parquet", file_id
        )
    assert take() == [list(range(150))]
    checkpoint_bytes = b"".join(
        (tmp_path / "out" / path).read_bytes() for path in files_under(tmp_path / "out")
    )
    assert (
        b'{"place": [1, 150]}' in checkpoint_bytes
        and b"telling" not in checkpoint_bytes
    )


def test_batch_planning_skips_earlier_manifests_and_retains_no_paths(tmp_path):
    # Only the last two of a million manifests exist, so reading any other would fail.
    (tmp_path / f"{999_999:012d}.json").write_text('[["taken", 5]]')
    (tmp_path / f"{1_000_000:012d}.json").write_text(
        f'[["small", 5], ["large", {2 * feed_module.BYTES_PER_TASK}]]'
    )
    folder = Folder(None, f"file:{tmp_path}")
    reader = FeedReader(folder, folder, 1_000_000, 100, pa.schema([]))
    saved_offset = {"place": [999_999, 1]}
    assert reader.partitions(saved_offset, saved_offset) == []
    pickled_size = len(pickle.dumps(reader))
    partitions = reader.partitions(saved_offset, reader.latestOffset())
    assert [partition.value for partition in partitions] == [
        ("small", 0, 1),
        ("large", 0, 2),
        ("large", 1, 2),
    ]
    assert len(pickle.dumps(reader)) == pickled_size


def test_large_file_is_split_by_row_group_and_read_with_declared_schema(
    tmp_path, monkeypatch
):
    source_table = pa.table(
        {"extra": ["x"] * 50, "file_id": pa.array(range(50), pa.int32())}
    )
    pq.write_table(source_table, tmp_path / "rows", row_group_size=7)
    (tmp_path / f"{1:012d}.json").write_text('[["rows", 300]]')
    monkeypatch.setattr(feed_module, "BYTES_PER_TASK", 100)
    folder = Folder(None, f"file:{tmp_path}")
    schema = pa.schema({"file_id": pa.int64(), "absent": pa.string()})
    reader = FeedReader(folder, folder, 1, 1, schema)
    partitions = reader.partitions(reader.initialOffset(), reader.latestOffset())
    actual = pa.Table.from_batches(
        [batch for partition in partitions for batch in reader.read(partition)]
    ).sort_by("file_id")
    assert len(partitions) == 3 and actual == pa.table(
        [range(50), [None] * 50], schema=schema
    )


def test_published_rows_are_visible_only_after_commit(spark, tmp_path):
    feed, concurrent_feed = (Feed(spark, str(tmp_path), TABLE) for _ in range(2))
    feed.publish(spark.range(3).toDF("file_id"))
    with pytest.raises(RuntimeError, match="Another job"):
        concurrent_feed.publish(spark.range(7, 9).toDF("file_id"))
    feed.admit()
    assert collect_sorted_rows(Feed(spark, str(tmp_path), TABLE).read("file_id")) == [
        (0,),
        (1,),
        (2,),
    ]
