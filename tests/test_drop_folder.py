"""Tests for overwritten sheets in a drop folder, both on disk and as a stream of uploads."""

import os

import pytest

from sheetpress.operators.pages import Selection
from sheetpress.sources.feed import Feed
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.streaming import drop_folder, feeds
from sheetpress.streaming.drop_folder import (
    process_upload_stream,
    read_pages,
    process_drop_folder,
)
from sheetpress.streaming.feeds import read_table_stream
from tests.builders import Inputs, day, respondent, sheet_text, write_table
from tests.support import collect_sorted_rows


def test_uploads_are_ingested_exactly_once_across_overwrites_and_crashes(
    spark, tmp_path, monkeypatch
):
    tables = Tables(spark, Inputs().write(tmp_path))
    folder = tmp_path / "drop"
    output = str(tmp_path / "out")
    folder.mkdir()

    def write_sheet(name, mtime, *respondents):
        (folder / name).write_text(sheet_text(*respondents))
        os.utime(folder / name, (mtime, mtime))

    original_read_inbox = drop_folder.read_inbox

    def overwrite_and_read(listing, inbox):
        write_sheet(
            "a entidades.csv", 2, respondent("A", "Corrected", Idioma="cas;gal")
        )
        return original_read_inbox(listing, inbox)

    def fail_commit(store):
        raise OSError("stopped before the commit")

    write_sheet("a entidades.csv", 1, respondent("A", "First"))
    write_sheet("_b entidades.csv", 1, respondent("B", "First"), respondent(None))
    with monkeypatch.context() as patch:
        patch.setattr(drop_folder, "read_inbox", overwrite_and_read)
        store = process_drop_folder(tables, str(folder), output, 2025)
    assert collect_sorted_rows(read_pages(store), "nif") == [("B",)]

    write_sheet("_b entidades.csv", 3, respondent("B", "Second"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(TableStore, "commit", fail_commit)
        process_drop_folder(tables, str(folder), output, 2025)
    process_drop_folder(tables, str(folder), output, 2025, Selection(languages="CAS"))
    store = process_drop_folder(tables, str(folder), output, 2025)

    assert collect_sorted_rows(
        read_pages(store), "page_path", "name", "run_id", "writes"
    ) == [
        ("html/NOR/CAS/A.html", "Corrected", 2, 1),
        ("html/NOR/CAS/B.html", "Second", 2, 2),
    ]
    assert all(
        f"<h1>{name}</h1>" in html
        for name, html in collect_sorted_rows(read_pages(store), "name", "html")
    )
    assert collect_sorted_rows(store.read("overwritten"), "run_id", "file_name") == [
        (1, "a entidades.csv")
    ]
    assert collect_sorted_rows(store.read("rejected_respondents"), "reason") == [
        ("no_nif",)
    ]


def test_feed_ingests_sheet_overwritten_during_read_exactly_once(
    spark, tmp_path, monkeypatch
):
    sheet_path = tmp_path / "a entidades.csv"
    feed_dir = str(tmp_path / "feed")
    original_read_inbox = feeds.read_inbox
    sheet_path.write_text("first")
    os.utime(sheet_path, (1, 1))

    def overwrite_and_read(listing, inbox):
        sheet_path.write_text("corrected")
        return original_read_inbox(listing, inbox)

    with monkeypatch.context() as patch:
        patch.setattr(feeds, "read_inbox", overwrite_and_read)
        feeds.stream_inbox(spark, str(tmp_path), feed_dir)
    feeds.stream_inbox(spark, str(tmp_path), feed_dir)
    assert collect_sorted_rows(
        Feed(spark, feed_dir, "inbox_files").read("file_text")
    ) == [("corrected",)]


def test_run_spanning_batches_reads_only_latest_upload_per_file_name(spark, tmp_path):
    runs = [(1, 1, "success", None), (2, 2, "failed", None), (3, 3, "success", "NOR")]
    inputs = Inputs().add(
        "report_runs",
        *(
            (run_id, day(run_day), day(run_day), None, status, territories, None)
            for run_id, run_day, status, territories in runs
        ),
    )
    tables = Tables(spark, inputs.write(tmp_path))
    feed_dir = tmp_path / "feed"
    batches = [
        [
            (1, "a entidades.csv", day(0), sheet_text(respondent("LOST"))),
            (
                2,
                ".b entidades.csv",
                day(1),
                sheet_text(respondent("B", "First"), respondent("B", "Second")),
            ),
        ],
        [
            (3, "a entidades.csv", day(1), None),
            (
                4,
                ".b entidades.csv",
                day(1.5),
                sheet_text(respondent("B", "Third"), respondent("C", heading="SuR")),
            ),
        ],
    ]
    for batch_number, rows in enumerate(batches):
        write_table(feed_dir / f"{batch_number}.parquet", "inbox_files", rows)
        upload_stream = read_table_stream(spark, str(feed_dir), "inbox_files")
        store = process_upload_stream(
            upload_stream,
            tables,
            str(tmp_path / "out"),
            2025,
            caught_up=rows is batches[-1],
        )

    assert collect_sorted_rows(
        read_pages(store), "page_path", "run_id", "writes", "file_id", "name"
    ) == [("html/NOR/CAS/B.html", 3, 2, 4, "Third")]
    assert collect_sorted_rows(store.read("consumed"), "file_id", "run_id") == [
        (2, 1),
        (3, 1),
        (4, 3),
    ]
    assert collect_sorted_rows(store.read("overwritten"), "file_id") == [(1,)]
    assert collect_sorted_rows(store.read("rejected_files"), "file_id", "reason") == [
        (3, "no_text")
    ]
