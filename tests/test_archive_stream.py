"""Tests for archiving late and duplicate uploads and year statements, including crash recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from sheetpress.operators.respondents import standing_respondents
from sheetpress.sources import store as store_module
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.streaming.archive import (
    update_archive,
    read_intake_report,
    with_stored_archive,
)
from sheetpress.streaming.feeds import read_table_stream
from tests.builders import Inputs, day, respondent, sheet_text, write_table
from tests.support import collect_sorted_rows


def test_archives_pending_sheets_exactly_once_and_applies_year_corrections(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UNMERGED_UPSERTS", 2)
    inputs = (
        Inputs()
        .sheet(1, respondent("A", "Given"))
        .add("sheet_cells", (2, 4, 1, "Nor", "NIF", "stray", day(0)))
    )
    tables = Tables(spark, inputs.write(tmp_path / "given"))
    output = f"{tmp_path}/out"
    text = sheet_text(
        respondent("A", "New", **{"a/b": " N/A"}), respondent("B"), respondent(None)
    )

    def ingest_batch(batch_number, uploads, year_statements):
        write_table(tmp_path / f"inbox_files/{batch_number}", "inbox_files", uploads)
        write_table(
            tmp_path / f"upload_years/{batch_number}", "upload_years", year_statements
        )
        streams = (
            read_table_stream(spark, f"{tmp_path}/{table}", table)
            for table in ("inbox_files", "upload_years")
        )
        return update_archive(*streams, tables, output)

    def collect_current_respondents(store):
        return collect_sorted_rows(
            standing_respondents(with_stored_archive(store, tables)),
            "survey_year",
            "nif",
            "sheet_id",
        )

    def fail_commit(store, batch_id=None):
        raise OSError("stopped before the commit")

    initial_uploads = [
        (file_id, "a entidades.csv", day(5), text) for file_id in (1, 2, 10)
    ]
    invalid_uploads = [
        (11, "b entidades.csv", day(5), '"'),
        (12, "notes.txt", day(5), text),
    ]
    store = ingest_batch(
        1,
        initial_uploads + invalid_uploads,
        [(1, 13, 1066, day(1)), (2, 1, 1999, day(1)), (3, 10, None, day(9))],
    )
    assert collect_sorted_rows(
        read_intake_report(store, tables), "file_id", "status"
    ) == [(1, "id_taken"), (2, "id_taken"), (10, "waiting"), (11, "unreadable")]

    second_batch = [initial_uploads[2], (13, "modeless.csv", day(6), text)], [
        (5, 10, 2025, day(2))
    ]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TableStore, "commit", fail_commit)
        ingest_batch(2, *second_batch)
    assert TableStore(spark, output).read("sheet_cells").count() == 4
    store = ingest_batch(2, *second_batch)
    assert (10, "landed", 2025, 12, 2, 1) in collect_sorted_rows(
        read_intake_report(store, tables)
    )
    assert collect_current_respondents(store) == [(2025, "A", 10), (2025, "B", 10)]

    store = ingest_batch(
        3,
        [initial_uploads[2]],
        [(6, 10, 2024, day(2)), (9, 10, 2023, day(1)), (5, 10, 2025, day(2))],
    )
    assert collect_current_respondents(store) == [
        (2024, "A", 10),
        (2024, "B", 10),
        (2025, "A", 1),
    ]
    assert collect_sorted_rows(read_intake_report(store, tables)) == [
        (1, "id_taken", 1999, 0, 0, 0),
        (2, "id_taken", None, 0, 0, 0),
        (10, "landed", 2024, 12, 2, 0),
        (11, "unreadable", None, 0, 0, 0),
        (13, "landed", 1066, 12, 0, 0),
    ]
    reasons = collect_sorted_rows(store.read("quarantine"), "file_id", "reason")
    assert reasons == [(1, "id_taken"), (2, "id_taken"), (11, "unclosed_quote")]
    assert (10, 4, 4, "Nor", "a/b", " N/A", day(5)) in collect_sorted_rows(
        store.read("sheet_cells")
    )
    assert store.read("waiting").isEmpty()
