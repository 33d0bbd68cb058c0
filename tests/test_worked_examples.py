"""Tests for statistics and audit queries on small datasets with hand-calculated expected results."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from sheetpress.plans.analytics import panel, totals
from sheetpress.plans.intake import spelling, uploads
from sheetpress.plans.names import directory, identity
from sheetpress.plans.published import history, working_tree
from sheetpress.plans.quality import answers, pages
from sheetpress.plans.reports import content
from tests.builders import Inputs, day, respondent, sheet_text
from tests.support import collect_sorted_rows

FIRST = "2024-05-31_08-00-00"
SECOND = "2024-06-01_08-00-00"


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, inputs: query(spark, inputs.write(tmp_path))


def test_totals_use_latest_submission_and_are_null_without_values(run):
    inputs = Inputs().sheet(
        1, respondent("A", q1203="900"), respondent("B", q1203="-20", ind118="3")
    )
    inputs.sheet(2, respondent("A", q1203="1.000", q1201="E4"), at=day(1))
    inputs.sheet(3, respondent("C", heading="SuR", q1201="5"), mode="autonomas")
    assert collect_sorted_rows(run(totals.territory_totals, inputs)) == [
        ("mode", 2025, "Nor", "entidades", 2, 2, 3.0, 980.0, None),
        ("mode", 2025, "SuR", "autonomas", 1, 0, None, None, 5.0),
        ("territory", 2025, "Nor", "", 2, 2, 3.0, 980.0, None),
        ("territory", 2025, "SuR", "", 1, 0, None, None, 5.0),
        ("year", 2025, "", "", 3, 2, 3.0, 980.0, 5.0),
    ]


def test_adoption_counts_only_recognized_flags(run):
    north = [
        respondent(f"N{n}", ind71=answer)
        for n, answer in enumerate(["SI", "no", "no", "no", "Sí", None])
    ]
    adoption_df = run(
        totals.practice_adoption,
        Inputs().sheet(1, *north, respondent("S", heading="SuR", ind71="si")),
    )
    assert collect_sorted_rows(
        adoption_df.filter(col("property").isin("ind58", "ind71")).drop(
            "survey_year", "mode"
        )
    ) == [
        ("Nor", "ind58", 0, 0, 6, None, None),
        ("Nor", "ind71", 1, 3, 2, 0.25, 0.4),
        ("SuR", "ind58", 0, 0, 1, None, None),
        ("SuR", "ind71", 1, 0, 0, 1.0, 0.4),
    ]


def test_pay_gap_handles_band_boundaries_and_even_count_median(run):
    sizes_and_gaps = [
        ("1", "-10"),
        ("9", "20"),
        ("9", "E4"),
        ("0", "5"),
        ("10", None),
        ("50", "7"),
        (None, "1"),
    ]
    inputs = Inputs().sheet(
        1,
        *(
            respondent(f"N{n}", ind118=size, ind97=gap)
            for n, (size, gap) in enumerate(sizes_and_gaps)
        ),
    )
    assert collect_sorted_rows(run(totals.pay_gap_by_size, inputs)) == [
        (2025, "0", 1, 1, 0, 5.0, None),
        (2025, "1-9", 3, 2, 1, 5.0, 17.0),
        (2025, "10-49", 1, 0, 0, None, None),
        (2025, "50+", 1, 1, 0, 7.0, 7.0),
        (2025, "unknown", 1, 1, 0, 1.0, None),
    ]


def test_percentile_is_equal_for_ties_and_fifty_for_single_member_group(run):
    north = [
        respondent(f"N{n}", ind118=size) for n, size in enumerate(["2", "2", "4", "9"])
    ]
    inputs = Inputs().sheet(1, *north, respondent("S", heading="SuR", ind118="1"))
    assert collect_sorted_rows(run(totals.peer_benchmark, inputs)) == [
        (1, 4, "ind118", 2.0, 4, 3.0, 25.0),
        (1, 5, "ind118", 2.0, 4, 3.0, 25.0),
        (1, 6, "ind118", 4.0, 4, 3.0, 62.5),
        (1, 7, "ind118", 9.0, 4, 3.0, 87.5),
        (1, 8, "ind118", 1.0, 1, 1.0, 50.0),
    ]


def test_growth_pairs_positive_incomes_from_consecutive_years(run):
    inputs = Inputs().sheet(1, respondent("D", q1203="1"), year=2023)
    before = [
        respondent("A", heading="SuR", q1203="100"),
        respondent("B", q1203="50"),
        respondent("C", q1203="0"),
    ]
    after = [
        respondent(nif, q1203=income)
        for nif, income in zip("ABCD", ["300", "50", "7", "8"])
    ]
    inputs.sheet(2, *before, year=2024).sheet(3, *after)
    assert collect_sorted_rows(run(panel.panel_growth, inputs)) == [
        (2025, "Nor", 2, 1, 150.0, 350.0, 2.0)
    ]


def test_churn_counts_no_lapse_on_territory_change_or_after_final_year(run):
    inputs = Inputs().sheet(1, respondent("back"), respondent("mover"), year=2023)
    inputs.sheet(2, respondent("mover", heading="SuR"), year=2024).sheet(
        3, respondent("back"), respondent("new")
    )
    assert collect_sorted_rows(run(panel.participation_churn, inputs)) == [
        (2023, "Nor", 2, 0, 0, 0),
        (2024, "Nor", 0, 0, 0, 1),
        (2024, "SuR", 0, 1, 0, 0),
        (2025, "Nor", 1, 0, 1, 0),
        (2025, "SuR", 0, 0, 0, 1),
    ]


def test_history_keeps_versions_for_zero_length_interval_and_reverted_name(run):
    inputs = Inputs().sheet(1, respondent("A", "Old"), respondent("A", "Old"))
    inputs.sheet(2, respondent("A", None), respondent("A", "Old"))
    assert collect_sorted_rows(run(identity.respondent_history, inputs)) == [
        ("A", 1, "Old", "Nor", "entidades", 2, day(1), day(2)),
        ("A", 2, None, "Nor", "entidades", 1, day(2), day(2)),
        ("A", 3, "Old", "Nor", "entidades", 1, day(2), None),
    ]


def test_directory_ranks_names_by_timestamp_before_id(run):
    inputs = Inputs().sheet(
        9,
        respondent("X", "Sol"),
        respondent("Y", None),
        respondent(None, "Invalid"),
        at=day(0),
    )
    inputs.sheet(
        1, respondent("A", "sol"), respondent("B", "Sol"), respondent("B", "Sol")
    )
    assert collect_sorted_rows(run(directory.name_directory, inputs)) == [
        ("Sol", 1, 9, 4, "X", 3, 2),
        ("sol", 2, 1, 4, "A", 1, 1),
    ]


def test_triage_assigns_first_matching_status(run):
    text = ",,,,Nor,SuR\n,NIF,,,é\n"
    files = [
        ("a entidades.CSV", text),
        ("a otros.csv", text),
        ("a entidades.csv", None),
        ("b autonomas.csv", text),
    ]
    inputs = Inputs().add(
        "inbox_files",
        *((n, name, day(0), body) for n, (name, body) in enumerate(files)),
    )
    assert collect_sorted_rows(run(uploads.inbox_triage, inputs)) == [
        (0, "ignored", None, None, None, 22),
        (1, "bad_mode", "otros", 1, 2, 22),
        (2, "unreadable", "entidades", None, None, None),
        (3, "ready", "autonomas", 1, 2, 22),
    ]


def test_upload_waits_handle_equal_timestamps_and_no_later_successful_run(run):
    upload_times = [day(1), day(1.5), day(2) - timedelta(seconds=1.5), day(4)]
    inputs = (
        Inputs()
        .add(
            "inbox_files", *((n, "a.csv", ts, "") for n, ts in enumerate(upload_times))
        )
        .add(
            "report_runs",
            (1, day(1), day(1), day(1.5), "failed", None, None),
            (3, day(2), day(2), day(2.1), "success", None, None),
            (2, day(2), day(2), day(2.1), "success", None, None),
            (4, day(3), day(3), None, "running", None, None),
            (5, day(5), day(5), day(6), "failed", None, None),
        )
    )
    assert collect_sorted_rows(run(uploads.upload_waits, inputs)) == [
        (0, 2, 86_400, 1, False),
        (1, 2, 43_200, 0, True),
        (2, 2, 1, 0, False),
        (3, None, None, 1, True),
    ]


def test_repeated_upload_references_first_content_match_and_previous_name_match(run):
    files = [
        ("a.csv", "x\n"),
        ("a.csv", "x\r\n"),
        ("b.csv", "x\n"),
        ("a.csv", None),
        ("a.csv", "x\n"),
    ]
    inputs = Inputs().add(
        "inbox_files",
        *((n, name, day(0), text) for n, (name, text) in enumerate(files)),
    )
    assert collect_sorted_rows(run(uploads.repeated_uploads, inputs)) == [
        (1, "new_content", None, 0, 2),
        (2, "copy", 0, None, 1),
        (4, "copy", 0, 1, 3),
    ]


def test_suggestions_correct_only_case_and_surrounding_spaces(run):
    headings = ["NOR", "NOR.1", "Nor", "Norte"]
    text = sheet_text(
        *(
            respondent("A", heading=heading, **{"IND2 ": "1", "ind22": "1"})
            for heading in headings
        )
    )
    assert collect_sorted_rows(
        run(
            spelling.spelling_suggestions,
            Inputs().add("inbox_files", (1, "a.csv", day(0), text)),
        )
    ) == [
        (1, "property", "IND2 ", "ind2", 1),
        (1, "territory", "NOR", "Nor", 2),
    ]


@pytest.fixture
def store_listing():
    return Inputs().add(
        "output_files",
        (f"historico/{FIRST}/html/NOR/CAS/A.html", 10, day(9)),
        (f"historico/{FIRST}/html/NOR/CAS/B.1.html", 20, day(1)),
        (f"{SECOND}/html/NOR/CAS/A.html", 10, day(2)),
        (f"{SECOND}/html/NOR/CAS/A.html", 11, day(2)),
        (f"{SECOND}/png/NOR/CAS/A.png", 500, day(3)),
        (f"{SECOND}/html/static/css/A.html", 1, day(2)),
        ("pdf/SUR/GAL/C.pdf", 7, day(4)),
        ("pdf/SUR/GAL/C.html", 1, day(5)),
    )


def test_changes_between_snapshots(run, store_listing):
    assert collect_sorted_rows(run(history.snapshot_changes, store_listing)) == [
        (SECOND, "html/NOR/CAS/A.html", "resized", 10, 11),
        (SECOND, "html/NOR/CAS/B.1.html", "dropped", 20, None),
        (f"historico/{FIRST}", "html/NOR/CAS/A.html", "added", None, 10),
        (f"historico/{FIRST}", "html/NOR/CAS/B.1.html", "added", None, 20),
    ]


def test_latest_copy_is_selected_by_snapshot_not_modification_time(run, store_listing):
    assert collect_sorted_rows(run(history.latest_report_copies, store_listing)) == [
        (
            "html",
            "NOR",
            "CAS",
            "A",
            f"{SECOND}/html/NOR/CAS/A.html",
            SECOND,
            11,
            2,
            False,
        ),
        (
            "html",
            "NOR",
            "CAS",
            "B.1",
            f"historico/{FIRST}/html/NOR/CAS/B.1.html",
            FIRST,
            20,
            1,
            True,
        ),
        (
            "png",
            "NOR",
            "CAS",
            "A",
            f"{SECOND}/png/NOR/CAS/A.png",
            SECOND,
            500,
            1,
            False,
        ),
    ]


def test_inventory_skips_static_and_misplaced_files(run, store_listing):
    assert collect_sorted_rows(
        run(history.published_report_inventory, store_listing)
    ) == [
        ("", "SUR", "GAL", 0, 0, 1, 7, day(4)),
        (SECOND, "NOR", "CAS", 1, 1, 0, 511, day(3)),
        (f"historico/{FIRST}", "NOR", "CAS", 2, 0, 0, 30, day(9)),
    ]


def test_page_with_same_timestamp_as_sheet_is_fresh(run):
    files = [("A", 5, day(1)), ("B", 5, day(0)), ("C", 0, day(0)), ("d", 5, day(2))]
    inputs = Inputs().sheet(1, *map(respondent, "ABCD"))
    inputs.add(
        "output_files",
        *((f"html/NOR/CAS/{stem}.html", size, ts) for stem, size, ts in files),
    )
    assert collect_sorted_rows(run(working_tree.stale_report_audit, inputs)) == [
        ("html/NOR/CAS/A.html", "fresh", day(1), day(1)),
        ("html/NOR/CAS/B.html", "stale", day(1), day(0)),
        ("html/NOR/CAS/C.html", "empty", day(1), day(0)),
        ("html/NOR/CAS/D.html", "missing", day(1), None),
        ("html/NOR/CAS/d.html", "orphan", None, day(2)),
    ]


def test_unconsented_pages_require_stored_page_and_refusal_in_latest_submission(run):
    consent_answers = [
        ("A", "si"),
        ("A", "NO"),
        ("B", "no"),
        ("B", "si"),
        ("C", None),
        ("D", "no"),
    ]
    inputs = Inputs().sheet(
        1, *(respondent(nif, **{"Público?": answer}) for nif, answer in consent_answers)
    )
    inputs.add(
        "output_files", *((f"html/NOR/CAS/{nif}.html", 5, day(2)) for nif in "ABC")
    )
    assert collect_sorted_rows(run(working_tree.unconsented_pages, inputs)) == [
        ("html/NOR/CAS/A.html", 1, 5, "A", "Taller Luna", day(2))
    ]


def test_quality_profile_classifies_each_answer_once(run):
    inputs = Inputs().sheet(
        1,
        *(respondent("A", ind97=gap) for gap in ["-3", "1.200", "E4", "#N/A", "some"]),
    )
    inputs.add("sheet_cells", *inputs.rows["sheet_cells"])
    assert collect_sorted_rows(run(answers.answer_quality_profile, inputs)) == [
        (2025, "entidades", "ind97", 5, 1, 2, 0, 1, 1, -3.0, 1200.0)
    ]


def test_detects_each_type_of_misread_answer(run):
    submission = respondent(
        "A",
        q1203="12.5",
        q1201="1.200",
        ind27="1.200",
        ind71=" Sí",
        ind97="E4",
        ind2="E4",
        ind118="few",
    )
    assert collect_sorted_rows(
        run(answers.misread_answers, Inputs().sheet(1, submission))
    ) == [
        (1, 4, "ind118", "few", "unparsed"),
        (1, 4, "ind2", "E4", "stray_code"),
        (1, 4, "ind27", "1.200", "thousands_dot"),
        (1, 4, "ind71", " Sí", "near_flag"),
        (1, 4, "q1203", "12.5", "decimal_point"),
    ]


@pytest.fixture
def repeated_rows():
    rows = [
        ["", "Nor", "?", "Nor", "Nor"],
        ["ind2", "a", "1", "x", ""],
        ["ind2", "b", "1", "x", "NA"],
    ]
    rows += [["ind2", "a", None, "x", None], ["ind3d", "x", "X", "1", "E1"]]
    return Inputs().archived(1, rows, "a entidades.csv", 2025, day(1))


def test_overwritten_cells_are_not_counted_as_unparsed(run, repeated_rows):
    assert collect_sorted_rows(
        run(answers.frequent_unparsed_answers, repeated_rows)
    ) == [("X", 1, 4), ("a", 1, 4), ("x", 2, 4)]


def test_overwritten_answers_include_intermediate_changes(run, repeated_rows):
    assert collect_sorted_rows(run(answers.overwritten_answers, repeated_rows)) == [
        (1, 4, "ind2", 3, "a", "a", 3, False),
        (1, 5, "ind2", 3, "1", None, 3, True),
    ]


def test_resubmissions_are_compared_as_strings_within_same_year(run):
    inputs = Inputs().sheet(1, respondent("A", q1203="1.200", ind2="NA", ind6="5"))
    inputs.sheet(2, respondent("A", q1203="1200"), respondent("A", q1203="1200"))
    inputs.sheet(3, respondent("A", q1203="9"), year=2024)
    assert collect_sorted_rows(run(answers.resubmission_changes, inputs)) == [
        (2, 4, "ind6", 2025, "A", 2, "5", None),
        (2, 4, "q1203", 2025, "A", 2, "1.200", "1200"),
    ]


@pytest.fixture
def short_registry():
    inputs = Inputs()
    inputs.rows["property_registry"] = [
        ("ind97", "int", "TXT900", ["entidades"], ["E3", "E4"]),
        ("ind2", "int", "TXT014", ["entidades"], None),
        ("ind254A", "int", "TXT901", ["autonomas"], None),
    ]
    return inputs


def test_layout_gaps_treat_blank_row_as_present_and_misspelled_row_as_missing(
    run, short_registry
):
    short_registry.sheet(
        1, respondent("A", ind2=None, IND97="1"), respondent(None)
    ).sheet(2, respondent("B"), mode="x")
    assert collect_sorted_rows(run(pages.sheet_layout_gaps, short_registry)) == [
        (1, "auditoria_balance", True, 2),
        (1, "ind97", False, 2),
    ]


def test_translation_gaps_count_pages_per_missing_key(run, short_registry):
    short_registry.sheet(
        1,
        respondent("A", ind97="E3"),
        respondent("B", heading="SuR", Idioma="cas;oci", ind97="E9"),
    )
    assert collect_sorted_rows(run(pages.translation_gaps, short_registry)) == [
        ("cas", "E3", 1, 1),
        ("cas", "TXT900", 2, 2),
        ("oci", "TXT002", 1, 1),
        ("oci", "TXT014", 1, 1),
        ("oci", "TXT900", 1, 1),
    ]


def test_share_sum_audit_allows_one_point_rounding_tolerance(run):
    shares = [("50", "49"), ("50", "51"), ("50", "52"), ("101", "-1"), ("E1", None)]
    inputs = Inputs().sheet(
        1,
        *(
            respondent(f"N{n}", ind6=sales, ind7=aid)
            for n, (sales, aid) in enumerate(shares)
        ),
    )
    inputs.sheet(2, respondent("P", ind1d="100", ind1agrupadod="98"), mode="autonomas")
    assert collect_sorted_rows(run(pages.share_sum_audit, inputs)) == [
        (1, 6, "income", 2, 102.0, "bad_total"),
        (1, 7, "income", 2, 100.0, "out_of_range"),
        (2, 4, "gender", 1, 98.0, "bad_total"),
    ]


def test_self_employed_report_displays_zero_and_omits_notes(run):
    submission = respondent(
        "P",
        Idioma="cas;eus",
        ind118="0",
        q1203="2.560.000",
        ind254A="40",
        q3406b="si",
        ind71="E1",
    )
    report_df = run(
        content.self_employed_report,
        Inputs().sheet(1, submission, mode="autonomas").sheet(2, respondent("A")),
    )
    assert collect_sorted_rows(
        report_df,
        "lang",
        "ind118",
        "q1203",
        "q1201",
        "ind254a",
        "q3406b",
        "ind71",
        "ind6",
    ) == [
        ("cas", "0", "2,6M€", "*", "40%", "✔", "✗", 0.0),
        ("eus", "0", "2,6M€", "*", "%40", "✔", "✗", 0.0),
    ]
