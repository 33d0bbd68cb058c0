"""Tests for repairing typos in sheets."""

import csv
import io

import pytest

from sheetpress.cli import main
from sheetpress.plans.intake.repair import sheet_repair_run
from tests.builders import Inputs, day, respondent, sheet_text
from tests.support import collect_sorted_rows

# A synthetic sheet with deliberate typos, followed by the expected repaired output.
MISTYPED = [
    'a,Codigo Territorio,,"nor",NOR.1," nor",sur,Zzz,Nor,',
    ',nif,"x, ""y""",,A,,C,D,E,F',
    ",Idioma,,,cas,cas,cas,cas,cas,cas\r",
    ',"Nombre ",,,"Taller\nLuna",nif',
    ",idioma",
    ",,,,nameless",
]
CORRECTED = [
    'a,Codigo Territorio,,"nor",Nor,Nor,sur,Zzz,Nor,',
    ',NIF,"x, ""y""",,A,,C,D,E,F',
    MISTYPED[2],
    ',Nombre,,,"Taller\nLuna",nif',
    *MISTYPED[4:],
]


def test_no_suggestion_without_candidates(spark, tmp_path):
    inputs = Inputs().add("inbox_files", (1, "a.csv", day(1), ",x,,,NOR"))
    inputs.rows["territories"] = []
    assert collect_sorted_rows(sheet_repair_run(spark, inputs.write(tmp_path))) == [
        (1, 0, 4, "NOR", None, None, "review", 0)
    ]


def test_repair_command_writes_valid_inbox_for_daily_run(spark, tmp_path, capsys):
    data = Inputs().write(tmp_path / "lookups")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a entidades.csv").write_text(
        text := sheet_text(respondent("A", heading="NOR"))
    )
    main(["repair", "--data", data, "--inbox", str(inbox), "--output", str(tmp_path)])
    main(
        [
            "daily",
            "--data",
            data,
            "--inbox",
            f"{tmp_path}/repaired",
            "--output",
            f"{tmp_path}/site",
            "--year",
            "2025",
        ]
    )
    assert (
        capsys.readouterr().out.endswith("1 pages\n")
        and (inbox / "a entidades.csv").read_bytes() == text.encode()
    )
