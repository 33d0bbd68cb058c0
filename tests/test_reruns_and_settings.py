"""Tests for job reruns, failure recovery, custom settings and large inputs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from sheetpress.operators import components
from sheetpress.operators.pages import Selection
from sheetpress.operators.rendering import Design
from sheetpress.plans.intake.archiving import archive_uploads
from sheetpress.plans.learning.estimates import (
    ethical_finance_propensity,
    income_imputation,
)
from sheetpress.plans.runs.archive import (
    missing_report_run,
    selected_report_run,
    process_name_requests,
)
from sheetpress.plans.steps.reading import sheet_fields, whole_records
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.workspace import task_count
from tests.builders import Inputs, csv_text, day, respondent, sheet_text
from tests.pages import PageParser
from tests.support import files_under, collect_sorted_rows


def test_quarantined_page_is_recorded_and_not_retried(spark, tmp_path):
    inputs = Inputs().sheet(1, respondent("A"), respondent("B", Idioma="cas/eus"))
    data = inputs.write(tmp_path / "in")
    output = str(tmp_path / "out")
    assert collect_sorted_rows(missing_report_run(spark, data, output), "nif") == [
        ("A",),
        ("B",),
    ]
    updated_data = inputs.sheet(2, respondent("C", Idioma="gal/en")).write(
        tmp_path / "more"
    )
    assert collect_sorted_rows(
        missing_report_run(spark, updated_data, output), "nif"
    ) == [("C",)]
    assert collect_sorted_rows(TableStore(spark, output).read("set_aside")) == [
        ("html/NOR/CAS/EUS/B.html", 1, 5),
        ("html/NOR/GAL/EN/C.html", 2, 4),
    ]


def test_retry_after_partial_write_does_not_double_count_cells(
    spark, tmp_path, monkeypatch
):
    data = (
        Inputs()
        .add("inbox_files", (1, "a entidades.csv", day(1), sheet_text(respondent("A"))))
        .write(tmp_path)
    )
    write_parquet = DataFrameWriter.parquet

    def fail_on_landed_sheets(writer, path):
        if path.endswith("landed_sheets.parquet"):
            raise OSError("stopped between the two writes")
        write_parquet(writer, path)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(DataFrameWriter, "parquet", fail_on_landed_sheets)
        archive_uploads(spark, data, str(tmp_path / "out"))
    assert collect_sorted_rows(archive_uploads(spark, data, str(tmp_path / "out"))) == [
        (1, "a entidades.csv", 2025, day(1), 3)
    ]


def test_distinct_records_serialize_to_distinct_json(spark, tmp_path):
    inputs = Inputs().sheet(1, {"heading": "Nor", "x": "1\ny=2"})
    inputs.sheet(2, {"heading": "Nor", "y": "2", "x": "1", "z": "NA"})
    assert collect_sorted_rows(whole_records(spark, inputs.write(tmp_path))) == [
        (1, 4, "Nor", '{"x":"1\\ny=2"}'),
        (2, 4, "Nor", '{"x":"1","y":"2","z":null}'),
    ]


def test_wide_sheet_is_parsed_across_multiple_tasks(spark, tmp_path):
    text = csv_text([[f"p{row}", *["1"] * 25_000] for row in range(64)])
    fields = sheet_fields(
        spark,
        Inputs()
        .add("inbox_files", (1, "a entidades.csv", day(1), text))
        .write(tmp_path),
    )
    partition_sizes = [
        count
        for count, in collect_sorted_rows(
            fields.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 64 * 25_004 and len(partition_sizes) >= min(
        task_count(spark), 8
    )


def test_small_graph_is_distributed_across_buckets(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    collapse = components._collapse
    monkeypatch.setattr(
        components, "_collapse", lambda edges: calls.add(1) or collapse(edges)
    )
    pairs = spark.range(500).select(
        (2 * col("id") + 1).alias("node"), (2 * col("id")).alias("parent")
    )
    assert collect_sorted_rows(
        components.connected_components(pairs)
    ) == collect_sorted_rows(pairs)
    assert calls.value == task_count(spark)


def test_models_run_with_thousands_of_territories(spark, tmp_path):
    inputs = Inputs().add(
        "territories", *((10 + n, f"T{n}", None, None, None, None) for n in range(5000))
    )
    respondents = [
        respondent(
            f"N{n}",
            heading=f"T{n}",
            q1203=f"{n + 1}000",
            q1201=f"{n + 1}000",
            ind71="si" if n % 2 else "no",
        )
        for n in range(1500)
    ]
    data = (
        inputs.sheet(1, *respondents, year=2024)
        .sheet(2, *respondents, year=2025)
        .write(tmp_path)
    )
    estimates = collect_sorted_rows(
        income_imputation(spark, data), "income", "estimate"
    )
    assert len(estimates) == 1500 and all(
        estimate == pytest.approx(income, rel=0.05) for income, estimate in estimates
    )
    assert (
        ethical_finance_propensity(spark, data)
        .filter(col("probability").between(0, 1))
        .count()
        == 1500
    )


def test_runs_default_to_all_pages_and_respect_selection(spark, tmp_path):
    inputs = Inputs().sheet(
        1,
        respondent("A", Idioma="cas;gal"),
        respondent("B", "Huerta Sol", heading="SuR"),
    )
    data = inputs.add("name_requests", (1, 1, "Taller Luna", None, None, day(3))).write(
        tmp_path / "in"
    )
    tables = Tables(spark, data)
    selected_report_run(spark, data, str(tmp_path / "all"))
    missing_report_run(
        spark, data, str(tmp_path / "missing"), Selection(territories="SUR")
    )
    process_name_requests(
        tables,
        tables["name_requests"],
        str(tmp_path / "named"),
        Selection(languages="GAL"),
    )
    assert [
        files_under(tmp_path / name / "html") for name in ("all", "missing", "named")
    ] == [
        ["NOR/CAS/A.html", "NOR/GAL/A.html", "SUR/CAS/B.html"],
        ["SUR/CAS/B.html"],
        ["NOR/GAL/A.html"],
    ]


def test_page_uses_most_specific_layout_and_renders_partner_logo(spark, tmp_path):
    inputs = Inputs().sheet(1, respondent("A", Idioma="cas;eus;oci", q1203="2.500"))
    inputs.sheet(2, respondent("B"), mode="autonomas").add(
        "message_catalog", (200, "TXT050", *["fair shares"] * 6)
    )
    layouts = {
        "entidades": "{{part:name}}: {{label:q1203}} {{shown:q1203}}{{part:unknown}}",
        "entidades_OCI": "oci {{part:name}} {{setting:partner_logo}}",
    }
    selected_report_run(
        spark,
        inputs.write(tmp_path),
        str(tmp_path / "out"),
        design=Design(layouts, "p.png?a&b"),
    )
    folder = tmp_path / "out/html/NOR"
    assert [
        (folder / lang / "A.html").read_text() for lang in ("CAS", "EUS", "OCI")
    ] == [
        "Taller Luna: cas income 2,5mil€",
        "Taller Luna: eus income 2,5mila€",
        'oci Taller Luna <img alt="" src="p.png?a&amp;b">',
    ]
    default_layout_page = PageParser((folder / "CAS/B.html").read_text())
    assert "fair shares" in default_layout_page.text and default_layout_page.images == [
        "a.png",
        "b.png",
        "p.png?a&b",
    ]
