from dataclasses import replace

import pytest

from sheetpress.operators.pages import Selection
from sheetpress.plans.published.working_tree import export_worklist
from sheetpress.plans.reports.layouts import page_file_tree
from sheetpress.plans.runs.archive import (
    missing_report_run,
    named_report_run,
    selected_report_run,
)
from sheetpress.plans.runs.replay import snapshot_publish
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from tests import brute_force
from tests.builders import Inputs, day, respondent, sheet_text
from tests.support import files_under, collect_sorted_rows, query_duckdb

SHEET = sheet_text(
    respondent("X1", "First", q1203="5", extra="a"),
    respondent("X/1", "<Second>", q1203="12.345,67 €", Idioma="cas;eus"),
    respondent("X3", heading="SuR", Idioma="gal;.."),
    respondent("X4", heading="Zzz"),
)


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, Inputs().write(tmp_path / "lookups"))


def test_missing_report_run_writes_only_missing_pages(spark, tmp_path):
    inputs = Inputs().sheet(
        1,
        respondent("A"),
        respondent("B"),
        respondent("C", "First"),
        respondent("C", "Second"),
    )
    data = inputs.add("output_files", ("html/NOR/CAS/A.html", 0, day(0))).write(
        tmp_path / "in"
    )
    folder = tmp_path / "out/html/NOR/CAS"
    folder.mkdir(parents=True)
    (folder / "B.html").write_text("from the interrupted run")
    assert collect_sorted_rows(
        missing_report_run(spark, data, str(tmp_path / "out")), "nif", "name"
    ) == [("C", "First")]
    assert files_under(folder) == ["B.html", "C.html"]
    assert (folder / "B.html").read_text() == "from the interrupted run"
    assert "<h1>First</h1>" in (folder / "C.html").read_text()
    assert missing_report_run(spark, data, str(tmp_path / "out")).count() == 0


def test_selected_report_run_overwrites_only_selected_pages(spark, tmp_path):
    data = (
        Inputs()
        .sheet(1, respondent("A", Idioma="cas;eus"), respondent("A", heading="SuR"))
        .write(tmp_path / "in")
    )
    html_dir = tmp_path / "out/html"
    paths = ["NOR/CAS/A.html", "NOR/EUS/A.html", "SUR/CAS/A.html"]
    for path in paths:
        (html_dir / path).parent.mkdir(parents=True)
        (html_dir / path).write_text("old")
    selected_report_run(
        spark, data, str(tmp_path / "out"), Selection("NOR, SU", "CAS, GAL")
    )
    assert files_under(html_dir) == paths
    assert [(html_dir / path).read_text() == "old" for path in paths] == [
        False,
        True,
        True,
    ]


def test_named_report_run(spark, awkward, tmp_path):
    requests = dict(
        query_duckdb(
            awkward, "SELECT request_id, (sheet_id, regenerate) FROM name_requests"
        )
    )
    existing_paths = {
        path for path, in query_duckdb(awkward, "SELECT file_path FROM output_files")
    }
    pages = query_duckdb(
        awkward,
        "SELECT sheet_id, page_path, lang, col_no, nif, name FROM report_pages ORDER BY col_no",
    )
    resolutions = brute_force.resolutions(awkward)
    expected = {}
    for request_id, _, _, resolved_name, resolved_nif in resolutions:
        requested_sheet_id, regenerate = requests[request_id]
        for sheet_id, path, lang, col_no, nif, name in (
            pages if regenerate else reversed(pages)
        ):
            if name is not None and (sheet_id, name) == (
                requested_sheet_id,
                resolved_name,
            ):
                written = bool(regenerate) or path not in existing_paths
                expected[request_id, path] = (
                    request_id,
                    path,
                    lang,
                    col_no,
                    nif,
                    name,
                    written,
                    nif == resolved_nif,
                )

    assert collect_sorted_rows(
        named_report_run(spark, awkward, str(tmp_path))
    ) == sorted(expected.values())
    store = TableStore(spark, str(tmp_path))
    quarantined_paths = {row.page_path for row in store.read("set_aside").collect()}
    written_paths = {f"html/{path}" for path in files_under(tmp_path / "html")}
    assert (
        written_paths
        == {row[1] for row in expected.values() if row[6]} - quarantined_paths
    )
    assert store.read("review").count() == sum(row[3] is None for row in resolutions)


def test_page_file_tree_quarantines_unsafe_paths(spark, tmp_path):
    data = (
        Inputs()
        .sheet(1, respondent("_A", "Ñ", Idioma="cas;../../x;."))
        .write(tmp_path / "in")
    )
    files_df = page_file_tree(spark, data, str(tmp_path / "out"))
    assert collect_sorted_rows(files_df, "page_path", "size_bytes") == [
        ("html/NOR/CAS/_A.html", 7)
    ]
    assert (tmp_path / "out/html/NOR/CAS/_A.html").read_bytes() == "Ñ 2025".encode()
    assert TableStore(spark, str(tmp_path / "out")).read("set_aside").count() == 2


def test_export_worklist_options(spark, tmp_path):
    paths = [
        "html/NOR/CAS/X.1.html",
        "png/NOR/CAS/X.1.png",
        "pdf/NOR/CAS/X.1.pdf",
        "html/SUR/CAS/Y.html",
    ]
    data = (
        Inputs()
        .add("output_files", *((path, 1, day(0)) for path in paths))
        .write(tmp_path)
    )
    assert collect_sorted_rows(
        export_worklist(spark, data, nif="X/.1", regenerate=True), "stem", "needs_pdf"
    ) == [("X.1", True)]
    assert export_worklist(spark, data, selection=Selection("NOR")).count() == 0
