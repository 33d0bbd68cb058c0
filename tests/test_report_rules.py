import pytest
from pyspark.sql.functions import array, col, create_map, lit

from sheetpress.functions import display
from sheetpress.plans.published.working_tree import path_collisions
from sheetpress.plans.reports import content, documents
from sheetpress.report_design import Style, get_report_fields
from sheetpress.sources.standard_registry import standard_registry
from sheetpress.sources.tables import Tables
from tests.builders import Inputs, respondent
from tests.pages import PageParser
from tests.support import (
    evaluate_expression,
    files_under,
    collect_sorted_rows,
    get_sample_dir,
)


def test_pie_start_angle(spark):
    cases = {
        (0, 0, 0): 45,
        (50, 45, 5): 0,
        (80, 15, 5): 90,
        (34, 33, 33): 208.8,
        (40, 40, 40): 234,
        (30, 0, 20): 162,
    }
    angle = display.pie_start_angle(
        array("a", "b", "c").cast("array<double>"), lit("entidades")
    )
    assert evaluate_expression(
        spark, angle, "a int, b int, c int", cases
    ) == pytest.approx(list(cases.values()))


def test_pay_gap_keeps_trailing_zeros_and_omits_sentence_when_null(spark):
    messages = create_map(
        lit("TXT025"), lit("up ind97"), lit("TXT026"), lit("down ind97")
    )
    statement = display.pay_gap(col("gap"), messages, col("lang"))
    actual = evaluate_expression(
        spark,
        statement,
        "gap double, lang string",
        [(-10.0, "cas"), (0.0, "eus"), (None, "cas")],
    )
    assert list(map(tuple, actual)) == [
        ("10%", "TXT026", "down 10"),
        ("%0", "TXT025", "up 0"),
        ("*", None, None),
    ]


def test_report_notes(spark, tmp_path):
    headcounts = {"ind118": "1.200", "q0107": "2,5", "q0101agrupada": "3"}
    data = (
        Inputs()
        .sheet(
            1,
            respondent(
                "A", **headcounts, ind105="T1", ind78="T2", ind97="E1", ind62="E8"
            ),
            respondent("B", **headcounts, ind105="T1", ind80="T4", q1405="R1"),
            respondent("C", **(headcounts | {"ind118": "0,4"})),
        )
        .write(tmp_path)
    )
    assert collect_sorted_rows(
        content.report_notes(spark, data), "col_no", "property", "note"
    ) == [
        (4, "ind78", "* cas note t2"),
        (5, "ind105", "* cas note t1"),
        (5, "ind80", "* "),
        (5, "q1405", "* cas no profit"),
        (6, "ind118", "* cas no workers"),
    ]


def test_report_fields_are_partitioned_by_territory_and_language(spark, tmp_path):
    data = (
        Inputs()
        .sheet(
            1,
            respondent(
                "A",
                Idioma="cas;eus",
                ind118="1.200",
                ind1d="40",
                q1405="R1",
                q1406="500",
            ),
            respondent("B", heading="SuR", Idioma="català;" + "x" * 300, q1406="500"),
        )
        .write(tmp_path / "in")
    )
    report = content.organisation_report(spark, data, str(tmp_path / "out"))
    assert collect_sorted_rows(
        report, "lang", "ind118", "ind1d", "q1406", "ind58", "ind71"
    ) == [
        ("cas", "1,2mil", "40%", "*", "", "✗"),
        ("català", None, "*", "500€", "", "✗"),
        ("eus", "1,2mila", "%40", "*", "", "✗"),
        ("x" * 300, None, "*", "500€", "", "✗"),
    ]
    partition_dirs = [
        path.split("/")[2:4]
        for path in files_under(tmp_path / "out")
        if path.endswith(".parquet")
    ]
    assert [
        tuple(name.rpartition("-")[0] for name in names) for names in partition_dirs
    ] == [
        ("territory_folder=NOR", "lang_folder=CAS"),
        ("territory_folder=NOR", "lang_folder=EUS"),
        ("territory_folder=SUR", "lang_folder=CATAL_"),
        ("territory_folder=SUR", "lang_folder=" + "X" * 32),
    ]


def test_languages_sharing_a_folder_count_once_in_path_collisions(spark, tmp_path):
    data = (
        Inputs()
        .sheet(1, respondent("A", Idioma="ß;ss"), respondent("A.", Idioma="ss"))
        .write(tmp_path)
    )
    assert collect_sorted_rows(path_collisions(spark, data), "page_path", "claims") == [
        ("html/NOR/SS/A.html", 2)
    ]


def test_rendered_reports_match_report_tables(spark, awkward):
    def get_page_key(row):
        return row.sheet_id, row.col_no, row.lang

    pages = {
        get_page_key(row): PageParser(row.html)
        for row in documents.rendered_reports(spark, awkward).collect()
    }
    assert not any(
        "script" in page.tags or "brisa" in page.tags for page in pages.values()
    )
    seen = set()
    for mode in ("entidades", "autonomas"):
        for row in content.build_display_fields(Tables(spark, awkward), mode).collect():
            expected = {
                prop: row[prop.lower()] or ""
                for prop, style in get_report_fields(mode).items()
                if style != Style.CHART
            }
            assert pages[get_page_key(row)].values == expected
            assert (row.name or "") in pages[get_page_key(row)].text
            assert row.logo is None or row.logo in pages[get_page_key(row)].images
            seen.add(get_page_key(row))
    assert seen == set(pages)

    text_columns_by_query = {
        content.report_titles: ("title_lead", "title_rest", "title_year"),
        content.report_notes: ("note",),
        content.pay_gap_statements: ("sentence",),
        content.income_mix_chart: ("label", "figure"),
        content.report_footers: (
            "web",
            "email",
            "promoter_label",
            "legend_yes",
            "legend_no",
        ),
    }
    for query, columns in text_columns_by_query.items():
        for row in query(spark, awkward).collect():
            assert all(
                str(row[column] or "") in pages[get_page_key(row)].text
                for column in columns
            ), row
    for (_, _, lang), page in pages.items():
        assert (f"{lang} income" in page.text) == (
            lang in ("cas", "en", "eus", "gal", "ast")
        )
        assert ("{{part:name}}" in page.text) == (lang == "cas")


def test_report_table_keeps_latest_page_per_path(spark, tmp_path):
    data = (
        Inputs()
        .sheet(1, respondent("A", "Old"))
        .sheet(2, respondent("A", "New"), mode="autonomas")
        .write(tmp_path)
    )
    (page,) = documents.report_table(spark, data).collect()
    assert (page.page_path, page.mode) == ("html/NOR/CAS/A.html", "autonomas")
    assert "<h1>New</h1>" in page.html


def test_standard_registry_matches_sample_tables(spark):
    sample = Tables(spark, get_sample_dir("sf0.001"))["property_registry"]
    assert collect_sorted_rows(standard_registry(spark)) == collect_sorted_rows(
        sample.filter("kind <> 'float'")
    )
