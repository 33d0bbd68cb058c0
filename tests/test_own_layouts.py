"""Tests for publishing reports with custom layouts."""

import html

import pytest

from sheetpress.cli import main
from sheetpress.operators.pages import Selection
from sheetpress.plans.reports import content
from sheetpress.plans.runs.own_layouts import publish_in_layouts
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import MODES
from tests.builders import Inputs, respondent, sheet_text
from tests.support import files_under, collect_sorted_rows


@pytest.fixture
def publish(spark, tmp_path):
    def run(inputs, sheets, layouts, selection=Selection()):
        for folder, files in (("inbox", sheets), ("layouts", layouts)):
            (tmp_path / folder).mkdir()
            for name, text in files.items():
                (tmp_path / folder / name).write_text(text, encoding="utf-8")
        folders = (str(tmp_path / name) for name in ("inbox", "layouts", "out"))
        return publish_in_layouts(
            Tables(spark, inputs.write(tmp_path)), *folders, {"YEAR": "2025"}, selection
        )

    return run


def test_placeholders_follow_source_precedence_and_pages_without_layout_are_rejected(
    spark, publish, tmp_path
):
    answers = {
        "q1203": "2.500",
        "YEAR": "1999",
        "TXT014": "own",
        "web": None,
        "Idioma": "cas;oci;eus;gal",
    }
    sheets = {
        "a entidades.csv": sheet_text(
            respondent("A", "<{{YEAR}}>", **answers), respondent(None)
        ),
        "b autonomas.csv": sheet_text(respondent("B")),
        "c entidades.csv": "too,short",
    }
    layouts = {
        "entidades.html": "{{YEAR}}|{{TXT014}}|{{q1203}}|{{q1201}}|{{report_notes.ind118}}|{{web}}|{{email}}|{{x}}",
        "entidades_EUS.html": "{{Nombre}} {{organisation_report.q1203}}{{self_employed_report.q1203}}",
    }
    pages = publish(Inputs(), sheets, layouts, Selection(languages="CAS, OCI, EUS"))
    assert collect_sorted_rows(pages, "lang", "layout_name", "html") == [
        (
            "cas",
            "entidades",
            "2025|cas income|2,5mil|*|* cas no workers||norte@example.org|",
        ),
        ("eus", "entidades_EUS", "&lt;{{YEAR}}&gt; 2,5mila€"),
        ("oci", "entidades", "2025|own|2,5|*|* ||norte@example.org|"),
    ]
    assert files_under(tmp_path / "out/html") == [
        "NOR/CAS/A.html",
        "NOR/EUS/A.html",
        "NOR/OCI/A.html",
    ]
    store = TableStore(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(store.read("rejected_pages"), "page_path", "reason") == [
        ("html/NOR/CAS/B.html", "no_layout")
    ]
    assert collect_sorted_rows(store.read("rejected_files"), "reason") == [
        ("short_header",)
    ]
    assert collect_sorted_rows(store.read("rejected_respondents"), "reason") == [
        ("no_nif",)
    ]


def test_every_report_string_column_is_available_as_placeholder(
    spark, publish, tmp_path
):
    answers = {
        "q1203": "2.500.000",
        "ind97": "-10",
        "ind254A": "7",
        "ind58": "no",
        "q1405": "R1",
        "Logo": "l.png",
    }
    inputs, sheets = Inputs(), {}
    for sheet_id, mode in enumerate(MODES):
        inputs.sheet(sheet_id, respondent(str(sheet_id), **answers), mode=mode)
        sheets[f"a {mode}.csv"] = sheet_text(respondent(str(sheet_id), **answers))
    archive = inputs.write(tmp_path / "archive")
    expected = {}
    for query in (
        content.organisation_report,
        content.self_employed_report,
        content.report_titles,
        content.pay_gap_statements,
        content.report_footers,
    ):
        report_df = query(spark, archive)
        rows = report_df.collect()
        for name in (name for name, dtype in report_df.dtypes if dtype == "string"):
            expected[f"{query.__name__}.{name}"] = {
                row.sheet_id: row[name] for row in rows
            }

    markup = "|".join("{{" + key + "}}" for key in expected)
    pages = publish(inputs, sheets, {f"{mode}.html": markup for mode in MODES})
    assert [
        dict(zip(expected, text.split("|")))
        for _, text in collect_sorted_rows(pages, "page_path", "html")
    ] == [
        {
            key: html.escape(values.get(sheet_id) or "")
            for key, values in expected.items()
        }
        for sheet_id in (0, 1)
    ]


def test_starter_layouts_render_full_report(spark, tmp_path, capsys):
    data = (
        Inputs()
        .add("message_catalog", (200, "TXT050", *["fair shares"] * 6))
        .write(tmp_path / "data")
    )
    for mode in MODES:
        main(["layout", mode])
        (tmp_path / f"{mode}.html").write_text(
            capsys.readouterr().out, encoding="utf-8"
        )
        (tmp_path / f"a {mode}.csv").write_text(
            sheet_text(respondent(mode, q1203="2.500"))
        )
    folder_args = [
        f"--data={data}",
        f"--inbox={tmp_path}",
        f"--layout-folder={tmp_path}",
        f"--output={tmp_path / 'out'}",
    ]
    main(["publish", *folder_args, "--year=2025", "--partner-logo=p.png"])
    for mode in MODES:
        page = (tmp_path / f"out/html/NOR/CAS/{mode}.html").read_text(encoding="utf-8")
        assert all(
            part in page
            for part in (
                "<h2>fair shares</h2>",
                'src="p.png"',
                "cas income",
                "2,5mil€",
                "2025",
            )
        )
