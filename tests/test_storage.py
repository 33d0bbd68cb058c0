import json
import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5
from sheetpress.sources import store as store_module
from sheetpress.sources.files import list_files, read_files, write_files
from sheetpress.sources.store import TableStore, save_table
from sheetpress.workspace import checkpoint_to_shared_folder, new_temp_folder
from tests.support import files_under, collect_sorted_rows

CATALOG = (
    "English,Código,Castellano,Català,Euskera,Galego,Asturianu\n"
    "old,A,viejo,,,,\n"
    '"say ""hi"",\nthen go",A,\xa0año\\ ,N/A, ,,\n'
    "lost,,,,,,\n"
)


def test_files_with_special_names_round_trip(spark, tmp_path):
    files = [
        (f"top/a:b/{name}", name.encode())
        for name in ("_x", ".y", "x.gz", "X 100%20", "ñ*")
    ]
    files.append(("top/c/none", b""))
    assert (
        write_files(
            spark.createDataFrame(files, "path string, content binary"),
            f"file://{tmp_path}",
        )
        == 6
    )
    listing_df = list_files(spark, str(tmp_path), under="top", depth=1)
    assert collect_sorted_rows(
        read_files(listing_df, str(tmp_path)), "path", "content"
    ) == sorted(files)
    assert [entry.name for entry in tmp_path.iterdir()] == ["top"]


def test_write_files_is_idempotent_on_task_retry(spark, tmp_path):
    def crash_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)

    files_df = spark.range(24_000, numPartitions=2).selectExpr(
        "concat(id % 7, '/', id) AS path", "'whole' AS content"
    )
    assert (
        write_files(
            files_df.mapInArrow(crash_on_first_attempt, files_df.schema), str(tmp_path)
        )
        == 24_000
    )
    assert Counter((tmp_path / path).read_text() for path in files_under(tmp_path)) == {
        "whole": 24_000
    }


def test_failed_write_leaves_no_temp_files(spark, tmp_path):
    (tmp_path / "taken" / "by a folder").mkdir(parents=True)
    with pytest.raises(PySparkException):
        write_files(
            spark.createDataFrame([("taken", "text")], ["path", "content"]),
            str(tmp_path),
        )
    assert files_under(tmp_path) == []


def test_writes_are_invisible_until_committed(spark, tmp_path):
    save_table(spark.range(2), str(tmp_path), "numbers")
    writer = TableStore(spark, str(tmp_path))
    concurrent_writer = TableStore(spark, str(tmp_path))
    writer.replace("numbers", writer.read("numbers").filter("id > 0"))
    writer.append("others", spark.range(1))
    reader = TableStore(spark, str(tmp_path))
    assert "others" not in reader and reader.read("numbers").count() == 2
    writer.commit()
    assert TableStore(spark, str(tmp_path)).read("numbers").count() == 1
    assert writer.superseded_folders() == reader.folders("numbers")
    with pytest.raises(RuntimeError, match="Another job"):
        concurrent_writer.commit()


def test_accumulated_upserts_are_compacted(spark, tmp_path, monkeypatch):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    monkeypatch.setattr(store_module, "MAX_UNMERGED_UPSERTS", 2)
    store = TableStore(spark, str(tmp_path))
    for _ in range(4):
        store.upsert("sums", spark.range(3), sum_ids)
    assert len(store.folders("sums")) == 2
    assert collect_sorted_rows(sum_ids(store.read("sums"))) == [(12,)]


def test_temp_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    first_dir = new_temp_folder(spark, "work")
    second_dir = new_temp_folder(spark, "work")
    assert first_dir != second_dir
    assert second_dir.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(9):
        df = checkpoint_to_shared_folder(df.join(df, "id"))
    assert (
        df.count() == 3
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    )


def test_filtered_read_prunes_partitions(spark, tmp_path):
    languages = ["cas", "català", "catalá", "x" * 300, "x" * 301, "../a/b", "", None]
    rows = [(territory, lang) for territory in ("Nor", "SuR") for lang in languages]
    store = TableStore(spark, str(tmp_path))
    store.replace(
        "pages",
        spark.createDataFrame(rows, "territory string, lang string"),
        ["territory", "lang"],
    )
    assert len(store.read("pages").inputFiles()) == 16
    assert len(store.read("pages", territory=["NOR"]).inputFiles()) == 8
    catalan_df = store.read("pages", lang=["CATALÀ"])
    assert len(catalan_df.inputFiles()) == 2 and collect_sorted_rows(catalan_df) == [
        ("Nor", "català"),
        ("SuR", "català"),
    ]
    with pytest.raises(ValueError, match="foldered"):
        store.read("pages", mode=["ENTIDADES"])


def test_compacting_recent_writes_does_not_rewrite_compacted_history(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UNMERGED_UPSERTS", 2)
    store = TableStore(spark, str(tmp_path))
    for start in (0, 100, 200):
        store.append("numbers", spark.range(start, start + 100), key="id")
    (compacted_dir,) = store.folders("numbers")
    for _ in range(5):
        store.commit()
        store = TableStore(spark, str(tmp_path))
        store.append("numbers", spark.range(1), key="id")
    assert (
        compacted_dir in store.folders("numbers") and len(store.folders("numbers")) == 4
    )
    assert collect_sorted_rows(store.read("numbers")) == [(0,)] * 5 + [
        (i,) for i in range(300)
    ]


def test_lookup_pushes_down_small_key_sets_to_sorted_files(spark, tmp_path, capsys):
    store = TableStore(spark, str(tmp_path))
    names_df = spark.range(20_000).select(md5(col("id").cast("string")))
    stored_df = store.append("names", names_df.toDF("name"), key="name")
    for path in tmp_path.rglob("*.parquet"):
        assert (values := pq.read_table(path)["name"].to_pylist()) == sorted(values)
        probe = duckdb.sql(
            f"SELECT bloom_filter_excludes FROM parquet_bloom_probe('{path}', 'name', '8 absent')"
        )
        assert probe.fetchall() == [(True,)]
    sampled_keys = collect_sorted_rows(stored_df)[::10]
    for lookup_keys, expect_pushdown in (
        (sampled_keys[:200], True),
        (sampled_keys, False),
        ([*sampled_keys[:2], ("long" * 99,)], False),
    ):
        matched_df = store.look_up(
            "names", spark.createDataFrame(lookup_keys, ["name"]), ["name"]
        )
        matched_df.explain("formatted")
        assert ("PushedFilters: [In(name" in capsys.readouterr().out) == expect_pushdown
        assert collect_sorted_rows(matched_df) == [
            key for key in lookup_keys if key in sampled_keys
        ]
