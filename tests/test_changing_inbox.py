"""Tests for listing and reading folders that are large or modified concurrently."""

import os
import tracemalloc
from dataclasses import replace

import pyarrow as pa
import pytest
from sheetpress.sources import files
from sheetpress.sources.files import (
    Folder,
    describe_files,
    list_paths,
    list_paths_through_hadoop,
)
from sheetpress.sources.tables import Tables
from sheetpress.streaming import drop_folder, feeds, uploads
from tests.builders import Inputs, respondent, sheet_text
from tests.support import collect_sorted_rows


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, Inputs().write(tmp_path / "lookups"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    for name in ("kept", "_hidden", "renamed", "deleted", "resaved"):
        (tmp_path / "inbox" / f"{name} entidades.csv").write_text(
            sheet_text(respondent(name, "First"))
        )
        os.utime(tmp_path / "inbox" / f"{name} entidades.csv", (1, 1))
    return tmp_path / "inbox"


@pytest.fixture
def meddle(inbox, monkeypatch):
    """Return a function that patches a module to modify the inbox between its next listing and read."""

    def modify_inbox():
        (inbox / "renamed entidades.csv").rename(inbox / "better name entidades.csv")
        (inbox / "deleted entidades.csv").unlink()
        (inbox / "resaved entidades.csv").write_text(
            sheet_text(respondent("resaved", "Later"))
        )

    def patch_read_inbox(module, change=modify_inbox):
        original_read_inbox = module.read_inbox

        def change_and_read(*args):
            monkeypatch.undo()
            change()
            return original_read_inbox(*args)

        monkeypatch.setattr(module, "read_inbox", change_and_read)

    return patch_read_inbox


UNCHANGED_ROWS = [("_hidden", "First", 1), ("kept", "First", 1)]
ALL_EXPECTED_ROWS = [*UNCHANGED_ROWS, ("renamed", "First", 1), ("resaved", "Later", 1)]


def test_drop_folder_records_files_changed_mid_run_and_ingests_them_next_run(
    tables, inbox, meddle, tmp_path
):
    meddle(drop_folder)
    for expected in (UNCHANGED_ROWS, ALL_EXPECTED_ROWS):
        store = drop_folder.process_drop_folder(
            tables, str(inbox), f"{tmp_path}/out", 2025
        )
        assert (
            collect_sorted_rows(drop_folder.read_pages(store), "nif", "name", "writes")
            == expected
        )
    assert collect_sorted_rows(store.read("overwritten"), "file_name", "mid_run") == [
        (f"{name} entidades.csv", True) for name in ("deleted", "renamed", "resaved")
    ]


def test_sheet_moved_mid_run_is_ingested_once_restored(tables, inbox, meddle, tmp_path):
    meddle(
        drop_folder, lambda: (inbox / "kept entidades.csv").rename(tmp_path / "away")
    )
    drop_folder.process_drop_folder(tables, str(inbox), f"{tmp_path}/out", 2025)
    (tmp_path / "away").rename(inbox / "kept entidades.csv")
    pages_df = drop_folder.read_pages(
        drop_folder.process_drop_folder(tables, str(inbox), f"{tmp_path}/out", 2025)
    )
    assert collect_sorted_rows(pages_df.filter("run_id = 2"), "nif", "writes") == [
        ("kept", 1)
    ]


def test_stream_writes_each_page_exactly_once(spark, tables, inbox, meddle, tmp_path):
    meddle(feeds)
    for expected in (UNCHANGED_ROWS, ALL_EXPECTED_ROWS):
        sheet_stream = feeds.stream_inbox(spark, str(inbox), f"{tmp_path}/feed")
        store = uploads.update_reports(sheet_stream, tables, f"{tmp_path}/out", 2025)
        assert (
            collect_sorted_rows(uploads.read_reports(store), "nif", "name", "versions")
            == expected
        )


@pytest.mark.parametrize(
    "change", [lambda path: path.write_text("longer"), lambda path: path.unlink()]
)
@pytest.mark.parametrize("when", ["on opening", "after the last byte"])
def test_read_unchanged_returns_none_if_file_changes_during_read(
    tmp_path, monkeypatch, change, when
):
    (tmp_path / "a").write_text("first")
    folder = Folder(None, f"file:{tmp_path}")
    original_read = Folder.read
    (identity,) = folder.identities(["a"])
    assert folder.read_unchanged("a", identity) == b"first"

    def read_with_concurrent_change(*args):
        content = original_read(*args)
        change(tmp_path / "a")
        return original_read(*args) if when == "on opening" else content

    monkeypatch.setattr(Folder, "read", read_with_concurrent_change)
    assert folder.read_unchanged("a", identity) is None


def test_read_unchanged_propagates_storage_errors(tmp_path, monkeypatch):
    def fail_read(*_):
        raise OSError("the disk is unwell")

    (tmp_path / "a").touch()
    folder = Folder(None, f"file:{tmp_path}")
    monkeypatch.setattr(Folder, "read", fail_read)
    with pytest.raises(OSError, match="unwell"):
        folder.read_unchanged("a", *folder.identities(["a"]))


@pytest.mark.parametrize("lister", [list_paths, list_paths_through_hadoop])
def test_lists_paths_at_fixed_depth_or_recursively(
    spark, tmp_path, monkeypatch, lister
):
    monkeypatch.setattr(files, "PAGE_SIZE", 3)
    paths = [".a", "_b", "c/d 100%", "c/e/_f", "c/e/g", "h/i/j"]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).touch()
    for subdir, depth, expected in (
        ("", 0, paths[:2]),
        ("c", 1, paths[3:5]),
        ("", None, paths),
        ("absent", None, []),
    ):
        assert collect_sorted_rows(lister(spark, str(tmp_path), subdir, depth)) == [
            (path,) for path in expected
        ]


def test_describe_files_skips_missing_and_duplicate_paths(spark, tmp_path):
    (tmp_path / "here").write_text("abc")
    paths_df = spark.createDataFrame([("here",), ("gone",), ("here",)], ["path"])
    assert collect_sorted_rows(
        describe_files(paths_df, str(tmp_path)), "path", "size_bytes"
    ) == [("here", 3)]
