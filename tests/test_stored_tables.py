import pytest

from sheetpress.plans.intake.archiving import add_to_archive
from sheetpress.plans.intake.landing import ingest_sheets, store_records
from sheetpress.plans.warehouse.build import Model, build_and_test
from sheetpress.plans.warehouse.nightly import nightly_refresh
from sheetpress.plans.warehouse.registers import (
    build_register,
    merge_into_register,
    refresh_current_respondents,
)
from sheetpress.plans.warehouse.response_mart import warehouse_models_build
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from tests.builders import Inputs, day, respondent, sheet_text
from tests.support import sort_rows, collect_sorted_rows, query_duckdb


def test_reingesting_inbox_adds_only_new_sheets(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    inbox.mkdir()
    (inbox / "a entidades.csv").write_text(
        sheet_text(respondent("A", heading="Nor.1", **{"a/b": "#N/A"}))
    )
    (inbox / "b entidades.csv").write_text("too,short")
    assert ingest_sheets(spark, str(inbox), output_dir).count() == 4
    (inbox / "c.csv").write_text("a,b,c,d,Zzz\n,q")
    assert collect_sorted_rows(
        ingest_sheets(spark, str(inbox), output_dir),
        "mode",
        "territory",
        "property",
        "cell",
    ) == [
        (None, "Zzz", "q", None),
        ("entidades", "Nor", "Idioma", "cas"),
        ("entidades", "Nor", "NIF", "A"),
        ("entidades", "Nor", "Nombre", "Taller Luna"),
        ("entidades", "Nor", "a_b", None),
    ]
    quarantine_df = TableStore(spark, output_dir).read("quarantine")
    assert collect_sorted_rows(quarantine_df, "file_name", "reason") == [
        ("b entidades.csv", "short_header")
    ]


def test_archiving_stores_each_cell_exactly_once(spark, awkward, tmp_path):
    uploads_df = Tables(spark, awkward)["inbox_files"]
    add_to_archive(uploads_df.filter("file_id < 5"), str(tmp_path), 2025)
    cells_df = add_to_archive(uploads_df, str(tmp_path), 2025)["sheet_cells"].drop(
        "loaded_at"
    )
    assert collect_sorted_rows(cells_df) == sort_rows(
        query_duckdb(
            awkward,
            "SELECT * REPLACE (coalesce(property, '') AS property) FROM inbox_cells WHERE row_no > 0",
        )
    )


def test_store_records_keeps_all_answers_and_rejects_unknown_territories(
    spark, tmp_path
):
    inputs = Inputs().sheet(
        1, respondent("A", web=None, unregistered="x"), respondent("B", heading="NOR")
    )
    records_df = store_records(
        Tables(spark, inputs.write(tmp_path)), str(tmp_path / "out")
    )
    assert collect_sorted_rows(records_df) == [
        (
            1,
            4,
            "Nor",
            "A",
            "Taller Luna",
            "a.png",
            "b.png",
            "",
            "norte@example.org",
            5,
            4,
        )
    ]
    store = TableStore(spark, str(tmp_path / "out"))
    assert store.read("records").first().answers["unregistered"] == "x"
    assert collect_sorted_rows(store.read("rejects"), "nif", "reason") == [
        ("B", "unknown_territory")
    ]


def test_nightly_refresh_replaces_its_tables_and_records_the_outcome(spark, tmp_path):
    inputs = Inputs().sheet(1, respondent("A", q1203="5"))
    output_dir = str(tmp_path / "out")
    assert (
        nightly_refresh(spark, inputs.write(tmp_path / "clean"), output_dir)
        .filter("passed")
        .count()
        == 10
    )
    data_dir = inputs.sheet(2, respondent("B", q1203="mucho")).write(tmp_path / "dirty")
    assert collect_sorted_rows(
        nightly_refresh(spark, data_dir, output_dir).filter("NOT passed")
    ) == [("number_accepted", 1, False)]
    store = TableStore(spark, output_dir)
    assert (store.read("respondents").count(), store.read("typed_answers").count()) == (
        2,
        8,
    )
    assert [
        outcome
        for _, outcome in collect_sorted_rows(store.read("runs"), "ended_at", "outcome")
    ] == ["success", "failed"]


def test_failed_build_is_neither_published_nor_tested(spark, tmp_path):
    def fail_if_called(*_):
        raise AssertionError("The checks ran.")

    valid_model = Model("good", lambda *_: spark.range(1), fail_if_called)
    failing_model = Model("bad", lambda _, store: store.read("absent"), fail_if_called)
    with pytest.raises(KeyError):
        build_and_test(
            [valid_model, failing_model],
            Tables(spark),
            TableStore(spark, str(tmp_path)),
        )
    assert "good" not in TableStore(spark, str(tmp_path))


def test_build_runs_only_selected_models(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    failures = dict(
        collect_sorted_rows(
            warehouse_models_build(spark, awkward, output_dir), "check_name", "failures"
        )
    )
    assert [(failures["sheet_known"],)] == query_duckdb(
        awkward, "SELECT count(*) FROM respondents WHERE arrived_at ISNULL"
    )
    assert failures["respondent_unique"] == 0
    store_before = TableStore(spark, output_dir)
    rebuild_df = warehouse_models_build(
        spark, awkward, output_dir, select=["response_rates"]
    )
    store_after = TableStore(spark, output_dir)
    assert set(collect_sorted_rows(rebuild_df, "model")) == {("response_rates",)}
    assert store_after.folders("submissions") == store_before.folders("submissions")
    assert collect_sorted_rows(
        store_after.read("response_rates").drop("rate")
    ) == sorted(
        query_duckdb(
            awkward,
            """
        SELECT survey_year, mode, property, count(*), count(answer)
        FROM respondents JOIN answers USING (sheet_id, col_no) WHERE mode IN ('entidades', 'autonomas') GROUP BY ALL
    """,
        )
    )
    with pytest.raises(ValueError, match="nothing"):
        warehouse_models_build(spark, awkward, output_dir, select=["nothing"])


def test_refresh_overwrites_only_selected_years(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    respondent_a = respondent("A")
    initial_inputs = (
        Inputs()
        .sheet(1, respondent_a, year=2023)
        .sheet(2, respondent_a, year=2024)
        .sheet(3, respondent_a)
    )
    refresh_current_respondents(
        Tables(spark, initial_inputs.write(tmp_path / "before")),
        output_dir,
        full_refresh=True,
    )
    _, unchanged_dir, _ = TableStore(spark, output_dir).folders("standing_respondents")

    updated_tables = Tables(
        spark,
        Inputs()
        .sheet(4, respondent_a, year=2024)
        .sheet(5, respondent_a)
        .write(tmp_path / "after"),
    )
    columns = ("survey_year", "sheet_id", "refreshed")
    for _ in range(2):
        assert collect_sorted_rows(
            refresh_current_respondents(updated_tables, output_dir, [2023, 2025]),
            *columns
        ) == [(2024, 2, False), (2025, 5, True)]
    assert (
        TableStore(spark, output_dir).folders("standing_respondents")[0]
        == unchanged_dir
    )
    assert collect_sorted_rows(
        refresh_current_respondents(updated_tables, output_dir, full_refresh=True),
        *columns
    ) == [(2024, 4, True), (2025, 5, True)]


def test_register_upsert_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def fail_commit(*_):
        raise OSError("connection lost")

    inputs = Inputs().sheet(
        5,
        *(
            respondent(nif, q1203="1")
            for nif in ("changed", "outdated", "same", "unsent")
        )
    )
    incoming = [
        respondent("changed"),
        respondent("same", q1203="1"),
        respondent("new", q1203="3"),
    ]
    inputs.add("inbox_files", (1, "a entidades.csv", day(6), sheet_text(*incoming)))
    inputs.add(
        "inbox_files",
        (2, "a entidades.csv", day(4), sheet_text(respondent("outdated", q1203="2"))),
    )
    tables = Tables(spark, inputs.write(tmp_path))
    output_dir = str(tmp_path / "out")
    initial_rows = collect_sorted_rows(build_register(tables, output_dir))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TableStore, "commit", fail_commit)
        merge_into_register(tables, output_dir)
    assert (
        collect_sorted_rows(TableStore(spark, output_dir).read("register"))
        == initial_rows
    )

    merged_df = merge_into_register(tables, output_dir)
    assert collect_sorted_rows(merged_df, "nif", "action", "income", "as_of") == [
        ("changed", "updated", None, day(6)),
        ("new", "inserted", 3, day(6)),
        ("outdated", "kept", 1, day(5)),
        ("same", "kept", 1, day(5)),
        ("unsent", "kept", 1, day(5)),
    ]
    assert collect_sorted_rows(
        merge_into_register(tables, output_dir).drop("action")
    ) == collect_sorted_rows(merged_df.drop("action"))
