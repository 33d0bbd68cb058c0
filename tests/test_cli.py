import pytest

from sheetpress.cli import main
from tests.builders import Inputs, respondent, sheet_text
from tests.support import files_under

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def from_files(tmp_path):
    """Write CSV-only inputs and return the CLI options that point to them."""
    (tmp_path / "inbox").mkdir()
    sheet = sheet_text(
        respondent("X1", "Taller Luna", q1203="2.500"), respondent("X2", "Huerta Sol")
    )
    (tmp_path / "inbox" / "spring entidades.csv").write_text(sheet)
    (tmp_path / "territories.csv").write_text("Código,web\nNor,norte.example.org\n")
    (tmp_path / "catalog.csv").write_text("Código,Castellano\nTXT059,mil\n")
    paths = {
        "inbox": "inbox",
        "output": "out",
        "territory-file": "territories.csv",
        "catalog-file": "catalog.csv",
    }
    return [
        "--year=2025",
        *(f"--{option}={tmp_path / name}" for option, name in paths.items()),
    ]


def test_daily(from_files, tmp_path):
    assert main(["daily", *from_files, "--logical-at=2025-06-01T06:00:00Z"]) == 0
    (page,) = tmp_path.glob("out/snapshots/2025-06-01_08-00-00_*/html/NOR/CAS/X1.html")
    assert "2,5mil€" in page.read_text() and "norte.example.org" in page.read_text()


def test_single_report_by_name_lists_candidates_until_one_is_picked(
    from_files, tmp_path, capsys
):
    main(["one", *from_files, "--name=huerta"])
    assert (
        "Huerta Sol" in capsys.readouterr().out and not (tmp_path / "out/html").exists()
    )
    main(["one", *from_files, "--name=huerta", "--pick=1"])
    assert files_under(tmp_path / "out/html") == ["NOR/CAS/X2.html"]

    page = tmp_path / "out/html/NOR/CAS/X2.html"
    page.write_text("proofread")
    main(["one", *from_files, "--name=SOL, huerta"])
    assert page.read_text() == "proofread"
    main(["one", *from_files, "--name=SOL, huerta", "--regenerate"])
    assert "<h1>Huerta Sol</h1>" in page.read_text()


def test_pick_selects_one_candidate_across_multiple_sheets(from_files, tmp_path):
    (tmp_path / "inbox" / "spring autonomas.csv").write_text(
        sheet_text(respondent("P1", "Pepe Gomez"))
    )
    main(["one", *from_files, "--name=taller", "--pick=1"])
    assert files_under(tmp_path / "out/html") == ["NOR/CAS/X1.html"]
    main(
        [
            "one",
            *from_files,
            "--name=taller",
            "--pick=1",
            "--sheet=spring autonomas.csv",
        ]
    )
    assert files_under(tmp_path / "out/html") == ["NOR/CAS/P1.html", "NOR/CAS/X1.html"]
    with pytest.raises(SystemExit, match="no sheet"):
        main(["one", *from_files, "--name=taller", "--sheet=autumn entidades.csv"])


def test_failed_check_returns_nonzero_exit_code(tmp_path):
    data_dir = Inputs().sheet(1, respondent(None)).write(tmp_path)
    assert main(["nightly", f"--data={data_dir}", f"--output={tmp_path / 'out'}"]) == 1


def test_query(spark, awkward, tmp_path):
    main(
        [
            "query",
            "analytics.totals.territory_totals",
            f"--data={awkward}",
            f"--save={tmp_path / 'totals'}",
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "totals")).filter("level = 'year'").count()
        > 0
    )


@pytest.mark.parametrize(
    "command, table",
    {
        "archive --inbox {inbox} --year 2025": "landed_sheets.parquet",
        "ingest --inbox {inbox}": "cells",
        "records --data {data}": "records",
        "export --data {data} --territories NOR --regenerate": "export_worklist",
        "refresh --data {data} --years 2024 2025": "standing_respondents",
        "register --data {data}": "register",
        "models --data {data} --select sheets": "sheets",
        "stream totals --inbox {inbox} --data {data}": "totals",
    }.items(),
)
def test_command_writes_output_table(from_files, awkward, tmp_path, command, table):
    args = [
        arg.format(inbox=tmp_path / "inbox", data=awkward) for arg in command.split()
    ]
    main([*args, f"--output={tmp_path / 'out'}"])
    assert any(
        path.endswith(".parquet") for path in files_under(tmp_path / "out" / table)
    )
