"""Tests for the physical plans of core queries: scans, shuffles and join strategies."""

import re

import pytest
from pyspark.sql.functions import lit

from sheetpress import workspace
from sheetpress.operators.respondents import (
    build_archive_records,
    build_full_records,
    get_inbox_respondents,
    valid_respondents,
)
from sheetpress.plans.analytics.totals import peer_benchmark, territory_totals
from sheetpress.plans.intake.uploads import upload_waits
from sheetpress.plans.names.directory import near_duplicate_names
from sheetpress.plans.names.requests import name_best_matches
from sheetpress.plans.quality.pages import proofreading_sample
from sheetpress.plans.reports.content import compact_amounts, report_notes
from sheetpress.plans.reports.documents import rendered_reports
from sheetpress.plans.reports.layouts import layout_page_render
from sheetpress.sources.tables import Tables
from tests.builders import Inputs, respondent
from tests.support import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_only_required_cells_are_read_and_shuffled(spark, awkward, plan_of):
    plan = plan_of(
        valid_respondents(Tables(spark, awkward), ["auditoria_balance"], typed=True)
    )
    assert (
        "In(property, [Idioma,NIF,Nombre,auditoria/balance,auditoria_balance])" in plan
    )
    assert "loaded_at" not in plan
    assert "partial_collect_set" in plan and "SortMergeJoin" not in plan


def test_full_records_use_one_scan_and_one_shuffle(spark, awkward, plan_of):
    tables = Tables(spark, awkward)
    records = build_full_records(tables["sheet_cells"])
    plan = plan_of(records)
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1
    two_scan_records = build_archive_records(tables, keep=lit(True))
    assert (
        records.orderBy("sheet_id", "col_no").collect()
        == two_scan_records.orderBy("sheet_id", "col_no").collect()
    )


@pytest.mark.parametrize("query", [report_notes, layout_page_render])
def test_configured_property_filter_is_pushed_down(spark, awkward, plan_of, query):
    assert re.search(
        r"PushedFilters: \[In\(property, \[.*Idioma", plan_of(query(spark, awkward))
    )


def test_key_with_many_underscores_resolves_without_enumerating_variants(
    spark, tmp_path
):
    inputs = Inputs().sheet(1, respondent("A", **{"a/a_" * 30: "found"}))
    inputs.rows["page_layouts"] = [("entidades", "{{" + "a_" * 60 + "}}")]
    assert collect_sorted_rows(
        layout_page_render(spark, inputs.write(tmp_path)), "html"
    ) == [("found",)]


def test_sheets_are_parsed_once_and_shuffled_once_by_column_chunk(
    spark, awkward, plan_of
):
    plan = plan_of(get_inbox_respondents(Tables(spark, awkward), ["q1203"], typed=True))
    assert plan.count("regexp_extract_all(file_text") == 1
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*), 8\)", re.sub("#[0-9]+L?", "", plan)
    )
    assert sorted(shuffle_keys) == ["file_id, strip", "territory"]


def test_lookups_are_broadcast_only_within_size_limit(
    spark, awkward, plan_of, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert plan_of(compact_amounts(session, awkward)).count(") BroadcastHashJoin") == 3
    monkeypatch.setattr(workspace, "MAX_LOOKUP_BYTES", 10)
    assert "Broadcast" not in plan_of(compact_amounts(session, awkward))


def test_reports_are_rendered_without_python_udfs(spark, awkward, plan_of):
    assert not re.search(
        "Python|Arrow|Pandas", plan_of(rendered_reports(spark, awkward))
    )


def test_skewed_keys_are_reduced_before_shuffle(spark, awkward, plan_of):
    totals_plan = plan_of(territory_totals(spark, awkward))
    assert "partial_max_by" in totals_plan and "Window" not in totals_plan
    assert "row_number(), 5, Partial" in plan_of(proofreading_sample(spark, awkward))


@pytest.mark.parametrize(
    "query", [name_best_matches, near_duplicate_names, upload_waits, peer_benchmark]
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, awkward, plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(query(spark, awkward))
    )
