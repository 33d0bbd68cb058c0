"""Byte-level tests for sheets exported from the archive."""

from collections import defaultdict
from hashlib import sha256

import pytest

from sheetpress.cli import main
from sheetpress.plans.intake import export
from sheetpress.plans.intake.export import sheet_export
from sheetpress.plans.intake.landing import ingest_sheets
from tests.builders import Inputs, respondent
from tests.support import files_under, collect_sorted_rows, get_sample_dir, query_duckdb


def brute_force_sheet_export(data_dir):
    sheets = defaultdict(lambda: defaultdict(dict))
    for year, territory, mode, nif, prop, answer in query_duckdb(
        data_dir,
        """
        SELECT survey_year, territory, mode, nif, property, answer FROM standing JOIN answers USING (sheet_id, col_no)
    """,
    ):
        sheets[year, territory, mode][nif][prop] = answer

    def format_csv_row(name, cells):
        fields = [
            "",
            name.replace("auditoria_balance", "auditoria/balance"),
            "",
            "",
            *(cell or "" for cell in cells),
        ]
        return (
            ",".join(
                '"' + f.replace('"', '""') + '"' if set(f) & set(',"\r\n') else f
                for f in fields
            )
            + "\n"
        )

    for key, answers in sorted(sheets.items()):
        properties = sorted(set().union(*answers.values()))
        lines = [
            format_csv_row(prop, [answers[nif].get(prop) for nif in sorted(answers)])
            for prop in properties
        ]
        content = (
            format_csv_row("Codigo Territorio", [key[1]] * len(answers))
            + "".join(lines)
        ).encode()
        yield *key, len(answers), len(properties), len(content), sha256(
            content
        ).hexdigest()


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_export_in_small_column_chunks_matches_brute_force(
    spark, awkward, tables, monkeypatch
):
    monkeypatch.setattr(export, "BUFFER_BYTES", 61)
    data = awkward if tables == "awkward" else get_sample_dir("sf0.001")
    assert collect_sorted_rows(sheet_export(spark, data, strip_width=3)) == list(
        brute_force_sheet_export(data)
    )


def test_exported_sheet_has_latest_answers_and_can_be_reingested(spark, tmp_path):
    inputs = Inputs().sheet(1, respondent("B", "Old", gone="x"))
    inputs.sheet(2, respondent("B", 'Red "Sol",\nS.L.', **{"auditoria/balance": "bal"}))
    inputs.sheet(3, respondent("A", "N/A", heading="Nor.1", q1203="2,5"))
    main(["sheets", f"--data={inputs.write(tmp_path)}", f"--output={tmp_path / 'out'}"])

    (path,) = files_under(tmp_path / "out")
    assert (tmp_path / "out" / path).read_bytes().decode() == (
        ",Codigo Territorio,,,Nor,Nor\n"
        ",Idioma,,,cas,cas\n"
        ",NIF,,,A,B\n"
        ',Nombre,,,,"Red ""Sol"",\nS.L."\n'
        ",auditoria/balance,,,,bal\n"
        ',q1203,,,"2,5",\n'
    )
    cells = ingest_sheets(spark, str(tmp_path / "out/2025"), str(tmp_path / "again"))
    assert ("entidades", "Nor", 5, 'Red "Sol",\nS.L.') in collect_sorted_rows(
        cells, "mode", "territory", "col_no", "cell"
    )


def test_empty_archive_exports_no_files(spark, tmp_path):
    assert (
        sheet_export(spark, Inputs().write(tmp_path), str(tmp_path / "out")).collect()
        == []
    )
    assert files_under(tmp_path / "out") == []
