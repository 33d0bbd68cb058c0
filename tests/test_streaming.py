"""Test each streaming job on out-of-order micro-batches, restarting for each batch and replaying one."""

import os
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from sheetpress.operators.matching import STATUSES, get_sheet_candidates
from sheetpress.operators.pages import Selection
from sheetpress.sources import store as store_module
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.streaming import cells, requests, totals, uploads
from sheetpress.streaming.feeds import (
    process_available_batches,
    stream_inbox,
    read_table_stream,
)
from tests import brute_force
from tests.awkward import build_edge_case_tables
from tests.builders import Inputs, day, respondent, sheet_text, write_table
from tests.support import files_under, sort_rows, collect_sorted_rows, query_duckdb


@pytest.fixture
def tables(spark, awkward):
    return Tables(spark, awkward)


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    original_commit = TableStore.commit

    def commit_and_crash(store, batch_id):
        original_commit(store, batch_id)
        raise OSError("crashed before the progress was saved")

    def run_with_replay(table, job):
        rows = build_edge_case_tables().rows[table]
        random.Random(0).shuffle(rows)
        source_dir = tmp_path / "feed"
        output_dir = str(tmp_path / "out")
        write_table(source_dir / "1.parquet", table, rows[::2])
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableStore, "commit", commit_and_crash)
            job(read_table_stream(spark, str(source_dir), table), output_dir)
        write_table(source_dir / "2.parquet", table, rows[1::2])
        store = job(read_table_stream(spark, str(source_dir), table), output_dir)
        assert store.last_batch_id == 1
        return store

    return run_with_replay


def assert_matches_duckdb(df, data_dir, sql):
    assert collect_sorted_rows(df) == sort_rows(query_duckdb(data_dir, sql))


def test_report_table(replay, tables, awkward):
    store = replay(
        "inbox_files",
        lambda stream, output_dir: uploads.update_reports(
            stream, tables, output_dir, 2025
        ),
    )
    reports_df = uploads.read_reports(store)
    assert_matches_duckdb(
        reports_df.select(
            "page_path", "file_id", "col_no", "name", "income", "versions"
        ),
        awkward,
        """
        SELECT page_path, sheet_id, col_no, name, income, count(*) OVER (PARTITION BY page_path)
        FROM uploaded_pages QUALIFY arrival = max(arrival) OVER (PARTITION BY page_path)
    """,
    )
    assert all(row.html.endswith("</html>\n") for row in reports_df.collect())
    rejected_df = store.read("rejected_respondents").select(
        "file_id", "col_no", "reason"
    )
    assert_matches_duckdb(
        rejected_df,
        awkward,
        "SELECT sheet_id, col_no, rejection FROM uploaded WHERE rejection NOTNULL",
    )
    assert_matches_duckdb(
        store.read("rejected_files").select("file_id"),
        awkward,
        """
        SELECT file_id FROM sheets
        EXCEPT SELECT file_id FROM sheets JOIN readable USING (file_id) WHERE mode IN ('entidades', 'autonomas')
    """,
    )


def test_territory_totals(replay, tables, awkward):
    store = replay(
        "inbox_files",
        lambda stream, output_dir: totals.update_territory_totals(
            stream, tables, output_dir
        ),
    )
    assert_matches_duckdb(
        store.read("totals"),
        awkward,
        """
        SELECT territory, mode, count(*), sum(workers), sum(income), max(arrived_at)
        FROM (FROM uploaded WHERE rejection ISNULL QUALIFY arrival = max(arrival) OVER (PARTITION BY nif)) GROUP BY ALL
    """,
    )


def test_cells_are_ingested_exactly_once(replay, awkward):
    store = replay("sheet_cells", cells.land_cells)
    assert_matches_duckdb(
        store.read("cells"), awkward, "SELECT DISTINCT * FROM sheet_cells"
    )
    assert_matches_duckdb(
        cells.read_ledger(store),
        awkward,
        """
        SELECT sheet_id, count(*), count(answer), count(DISTINCT col_no), count(DISTINCT row_no), sum(times - 1),
            min(loaded_at), max(loaded_at)
        FROM (SELECT *, count(*) AS times FROM deliveries WHERE source = 'archive' GROUP BY ALL) GROUP BY sheet_id
    """,
    )


def test_records_are_assembled_across_batches(replay, tables, awkward):
    registry_df = tables["property_registry"]
    store = replay(
        "sheet_cells",
        lambda stream, output_dir: cells.assemble_respondents(
            stream, registry_df, output_dir
        ),
    )
    assert_matches_duckdb(
        cells.read_records(store),
        awkward,
        """
        SELECT sheet_id, col_no, territory, nif, name, income, count(property),
            CASE WHEN count(*) FILTER (required) = 4 THEN max(first_at) FILTER (required) END, max(last_at)
        FROM respondents JOIN (
            SELECT sheet_id, col_no, property, property IN ('Nombre', 'NIF', 'Idioma', 'auditoria_balance') AS required,
                min(loaded_at) AS first_at, max(loaded_at) AS last_at
            FROM cells WHERE source = 'archive' GROUP BY ALL
        ) USING (sheet_id, col_no) GROUP BY ALL
    """,
    )


def test_windowed_intake_metrics(replay, tables, awkward):
    store = replay(
        "sheet_cells",
        lambda stream, output_dir: cells.update_intake_metrics(
            stream, tables["property_registry"], output_dir
        ),
    )
    assert_matches_duckdb(
        cells.read_intake_metrics(store),
        awkward,
        """
        SELECT time_bucket(INTERVAL 1 DAY, loaded_at, INTERVAL 6 HOUR), coalesce(territory, ''), count(*),
            count(*) - count(answer), count(reason_code), count(*) FILTER (unparsed)
        FROM cells WHERE source = 'archive' AND kind <> 'text' GROUP BY ALL
    """,
    )


def test_requests_are_resolved_exactly_once(replay, tables, awkward):
    candidates = get_sheet_candidates(tables)
    store = replay(
        "name_requests",
        lambda stream, output_dir: requests.resolve_request_stream(
            stream, candidates, output_dir
        ),
    )
    expected = brute_force.resolutions(awkward)
    assert (
        collect_sorted_rows(
            store.read("resolutions"),
            "request_id",
            "status",
            "best_score",
            "name",
            "nif",
        )
        == expected
    )
    sheet_id_by_request = dict(
        query_duckdb(awkward, "SELECT request_id, sheet_id FROM name_requests")
    )
    status_counts = Counter(
        (sheet_id_by_request[request_id], status) for request_id, status, *_ in expected
    )
    sheet_stats = query_duckdb(
        awkward,
        """
        SELECT sheet_id, count(DISTINCT request_id), max(requested_at) FROM name_requests GROUP BY sheet_id
    """,
    )
    assert collect_sorted_rows(requests.read_request_counts(store)) == sorted(
        (
            sheet_id,
            total,
            *(status_counts[sheet_id, status] for status in STATUSES),
            latest_ts,
        )
        for sheet_id, total, latest_ts in sheet_stats
    )


def test_sheet_arriving_mid_batch_is_deferred_and_idle_run_is_noop(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    inbox.mkdir()
    (inbox / "first 100% entidades.csv").write_text("a")

    def process_batch(batch_df, store):
        if store.last_batch_id < 0:
            (inbox / "late entidades.csv").write_text("b")
        store.append("seen", batch_df)

    def run_stream():
        stream = stream_inbox(spark, str(inbox), str(output_dir / "feed"))
        return collect_sorted_rows(
            process_available_batches(stream, str(output_dir), process_batch).read(
                "seen"
            ),
            "file_name",
        )

    assert run_stream() == [("first 100% entidades.csv",)]
    assert run_stream() == [("first 100% entidades.csv",), ("late entidades.csv",)]
    files_before = files_under(output_dir)
    assert len(run_stream()) == 2 and files_under(output_dir) == files_before


def test_reused_file_name_is_ingested_as_new_upload(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    inbox.mkdir()
    for file_id in (1, 2):
        (inbox / f"20250301T000000.000000Z_{file_id}_a entidades.csv").write_text(
            sheet_text(respondent("A"))
        )
    store = uploads.ingest_uploads(
        stream_inbox(spark, str(inbox), f"{output_dir}/feed", files_per_batch=1),
        output_dir,
    )
    assert store.last_batch_id == 1
    assert collect_sorted_rows(store.read("cells").groupBy("file_id").count()) == [
        (1, 3),
        (2, 3),
    ]


def test_hidden_files_and_corrections_without_receipt_are_processed_exactly_once(
    spark, tables, tmp_path
):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    inbox.mkdir()

    def run_stream():
        stream = stream_inbox(spark, str(inbox), f"{output_dir}/feed")
        store = uploads.update_reports(
            stream, tables, output_dir, 2025, Selection(languages="CAS")
        )
        return collect_sorted_rows(
            uploads.read_reports(store), "page_path", "name", "versions"
        )

    (inbox / "a entidades.csv").write_text(
        sheet_text(respondent("A", "Old name", Idioma="cas;eus"))
    )
    os.utime(inbox / "a entidades.csv", (1e9, 1e9))
    (inbox / "_b entidades.csv").write_text(sheet_text(respondent("B", "Hidden")))
    assert run_stream() == [
        ("html/NOR/CAS/A.html", "Old name", 1),
        ("html/NOR/CAS/B.html", "Hidden", 1),
    ]
    (inbox / "a entidades.csv").write_text(sheet_text(respondent("A", "New name")))
    assert (
        run_stream()
        == run_stream()
        == [
            ("html/NOR/CAS/A.html", "New name", 2),
            ("html/NOR/CAS/B.html", "Hidden", 1),
        ]
    )


@pytest.fixture
def late_batch(spark, tmp_path_factory, monkeypatch):
    """Provide a runner that ingests history, then a late batch, and returns the store and that batch's lookup row count."""
    original_read = TableStore.read
    original_look_up = TableStore.look_up

    def run_with_late_batch(source_table, history_rows, late_rows, job, target_table):
        base_dir = tmp_path_factory.mktemp("stream")
        scanned_tables = []
        row_counts = []

        def look_up_and_count(store, name, *args):
            matched_df = original_look_up(store, name, *args)
            row_counts.append(matched_df.count())
            return matched_df

        write_table(base_dir / "feed/1.parquet", source_table, history_rows)
        dirs_before = job(
            read_table_stream(spark, f"{base_dir}/feed", source_table),
            f"{base_dir}/out",
        ).folders(target_table)
        write_table(base_dir / "feed/2.parquet", source_table, late_rows)
        with monkeypatch.context() as patch:
            patch.setattr(
                TableStore,
                "read",
                lambda store, name: scanned_tables.append(name)
                or original_read(store, name),
            )
            patch.setattr(TableStore, "look_up", look_up_and_count)
            store = job(
                read_table_stream(spark, f"{base_dir}/feed", source_table),
                f"{base_dir}/out",
            )
        assert store.folders(target_table)[:-1] == dirs_before and scanned_tables.count(
            target_table
        ) == len(row_counts)
        return store, sum(row_counts)

    return run_with_late_batch


def test_late_cells_across_many_sheets_read_only_matching_rows(late_batch):
    history_rows = [
        (sheet_id, 4, row_no, "Nor", "NIF", "A", day(0))
        for sheet_id in range(300)
        for row_no in range(1, 20)
    ]
    late_rows = [
        *history_rows[:3800:19],
        *((sheet_id, 4, 99, "Nor", "ind2", "7", day(9)) for sheet_id in range(200)),
    ]
    store, rows_read = late_batch(
        "sheet_cells", history_rows, late_rows, cells.land_cells, "cells"
    )
    assert rows_read == 200 and store.read("cells").count() == len(history_rows) + 200


@pytest.mark.parametrize("sheets", [2, 20])
def test_corrections_read_only_matching_tax_ids_regardless_of_history_size(
    spark, late_batch, tmp_path, sheets
):
    tables = Tables(spark, Inputs().write(tmp_path))
    history_rows = [
        (
            i,
            "a entidades.csv",
            day(i),
            sheet_text(
                *(respondent(f"N{500 * i + n}", ind118="2") for n in range(500))
            ),
        )
        for i in range(sheets)
    ]
    corrections = (
        respondent(f"N{n * 5 * sheets // 2}", heading="SuR", ind118="9")
        for n in range(200)
    )

    def update_totals(stream, output_dir):
        return totals.update_territory_totals(stream, tables, output_dir)

    late_rows = [(99, "b entidades.csv", day(99), sheet_text(*corrections))]
    store, rows_read = late_batch(
        "inbox_files", history_rows, late_rows, update_totals, "figures"
    )
    assert rows_read == 200 and collect_sorted_rows(store.read("totals")) == [
        (
            "Nor",
            "entidades",
            500 * sheets - 200,
            1000 * sheets - 400,
            None,
            day(sheets - 1),
        ),
        ("SuR", "entidades", 200, 1800, None, day(99)),
    ]


def test_retractions_restore_sums_timestamps_and_nulls_exactly(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UNMERGED_UPSERTS", 1)
    tables = Tables(spark, Inputs().write(tmp_path))
    source_dir = tmp_path / "feed"
    snapshots = []
    batches = [
        {
            1: [respondent("A", q1203="7")],
            3: [respondent("B", q1203="1e300", ind118="5")],
        },
        {
            4: [respondent("B", heading="SuR", q1203="0")],
            0: [respondent("A", q1203="99")],
        },
        {5: [respondent("B", q1203="-2")]},
    ]
    for batch_id, sheets in enumerate(batches):
        rows = [
            (file_id, "a entidades.csv", day(file_id), sheet_text(*respondents))
            for file_id, respondents in sheets.items()
        ]
        write_table(source_dir / f"{batch_id}.parquet", "inbox_files", rows)
        store = totals.update_territory_totals(
            read_table_stream(spark, str(source_dir), "inbox_files"),
            tables,
            f"{tmp_path}/out",
        )
        snapshots.append(collect_sorted_rows(store.read("totals").drop("mode")))
    assert snapshots == [
        [("Nor", 2, 5, pytest.approx(1e300), day(3))],
        [("Nor", 1, None, 7, day(1)), ("SuR", 1, None, 0, day(4))],
        [("Nor", 2, None, 5, day(5))],
    ]
