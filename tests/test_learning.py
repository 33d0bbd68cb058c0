import math
import statistics
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import array, count, lit

from sheetpress.plans.learning.estimates import (
    ethical_finance_propensity,
    income_imputation,
)
from sheetpress.plans.learning.features import split_by_year
from sheetpress.plans.learning.modes import sheet_mode_inference
from sheetpress.plans.learning.segments import fill_empty_segments, practice_segments
from sheetpress.sources.tables import Tables
from tests.awkward import build_edge_case_tables
from tests.builders import Inputs, day, respondent, sheet_text
from tests.support import collect_sorted_rows, get_sample_dir, query_duckdb

PRIOR_YEARS_SQL = """
    FROM standing JOIN answers USING (sheet_id, col_no) WHERE survey_year < (SELECT max(survey_year) FROM standing)
"""
MODELS = [
    income_imputation,
    ethical_finance_propensity,
    practice_segments,
    sheet_mode_inference,
]
TARGETS = [
    (income_imputation, "q1203", "7"),
    (ethical_finance_propensity, "ind71", "no"),
]


def test_income_estimates_beat_median_baseline_on_holdout_year(spark):
    data_dir = get_sample_dir("sf0.01")
    ((median,),) = query_duckdb(
        data_dir,
        f"SELECT median(number) {PRIOR_YEARS_SQL} AND property = 'q1203' AND number > 0",
    )
    rows = income_imputation(spark, data_dir).collect()
    labelled_rows = [row for row in rows if (row.income or 0) > 0]
    median_log_error = statistics.median(
        abs(math.log(row.estimate / row.income)) for row in labelled_rows
    )
    assert median_log_error <= 0.5 * statistics.median(
        abs(math.log(median / row.income)) for row in labelled_rows
    )
    assert all(0 < row.estimate < math.inf for row in rows)
    assert all(
        row.filled_income == (row.income if (row.income or 0) > 0 else row.estimate)
        for row in rows
    )


def test_propensities_beat_base_rate_on_holdout_year(spark):
    data_dir = get_sample_dir("sf0.01")
    ((base_rate,),) = query_duckdb(
        data_dir, f"SELECT avg(flag::INT) {PRIOR_YEARS_SQL} AND property = 'ind71'"
    )
    labelled_rows = (
        ethical_finance_propensity(spark, data_dir).dropna(subset="flag").collect()
    )
    squared_error = sum((row.probability - row.flag) ** 2 for row in labelled_rows)
    assert squared_error <= 0.85 * sum(
        (base_rate - row.flag) ** 2 for row in labelled_rows
    )


@pytest.mark.parametrize("query, target, cell", TARGETS)
def test_latest_year_labels_do_not_leak_into_estimates(
    spark, awkward, tmp_path, query, target, cell
):
    inputs = build_edge_case_tables()
    latest_sheet_ids = {
        sheet[0] for sheet in inputs.rows["landed_sheets"] if sheet[2] == 2025
    }
    inputs.rows["sheet_cells"] = [
        (
            (*row[:5], cell, row[6])
            if row[0] in latest_sheet_ids and row[4] == target
            else row
        )
        for row in inputs.rows["sheet_cells"]
    ]
    before, after = (
        collect_sorted_rows(query(spark, data_dir))
        for data_dir in (awkward, inputs.write(tmp_path))
    )
    assert [row[:2] for row in before] == sorted(
        query_duckdb(
            awkward, "SELECT sheet_id, col_no FROM standing WHERE survey_year = 2025"
        )
    )
    assert [row[3] for row in after] == pytest.approx(
        [row[3] for row in before], rel=1e-9
    )


@pytest.mark.parametrize("query, target, cell", TARGETS)
def test_estimates_require_at_least_one_training_row(
    spark, tmp_path, query, target, cell
):
    inputs = Inputs().sheet(2, respondent("A"))
    assert [
        row[3] for row in query(spark, inputs.write(tmp_path / "none")).collect()
    ] == [None]
    data_dir = inputs.sheet(1, respondent("A", **{target: cell}), year=2024).write(
        tmp_path / "one"
    )
    assert [row[3] for row in query(spark, data_dir).collect()] == [
        pytest.approx(7 if cell == "7" else 0)
    ]


@pytest.mark.parametrize("query", MODELS)
def test_models_run_after_observed_write_in_same_session(spark, awkward, query):
    observation = Observation()
    spark.range(3).observe(observation, count("*").alias("rows")).write.format(
        "noop"
    ).mode("append").save()
    assert observation.get == {"rows": 3}
    rows = query(spark, awkward).collect()
    assert rows and all(row[-1] is not None for row in rows)


def test_territories_are_one_hot_encoded_without_collisions(spark, tmp_path):
    codes = [f"T{i}" for i in range(4998)]
    inputs = Inputs().add(
        "territories",
        *((line, code, *[None] * 4) for line, code in enumerate(codes, start=3)),
    )
    inputs.sheet(
        1, *(respondent(code, heading=code) for code in [*codes, "Nor", "SuR"])
    )
    year_split = split_by_year(
        Tables(spark, inputs.write(tmp_path)), lit(0.0), array(lit(0.0))
    )
    features = [
        row.features
        for row in year_split.with_features(year_split.latest)
        .select("features")
        .collect()
    ]
    assert {vector.size for vector in features} == {1 + 5000}
    assert sorted(vector.indices.tolist() for vector in features) == [
        [index] for index in range(1, 5001)
    ]


def test_income_estimates_vary_by_territory(spark, tmp_path):
    inputs = Inputs()
    incomes = {"Bru": "100", "Cor": "10.000"}
    inputs.add(
        "territories",
        *((line, code, *[None] * 4) for line, code in enumerate(incomes, start=3)),
    )
    training_respondents = (
        respondent(f"{code}{n}", heading=code, q1203=cell)
        for code, cell in incomes.items()
        for n in range(9)
    )
    inputs.sheet(1, *training_respondents, year=2024).sheet(
        2, *(respondent(code, heading=code) for code in incomes)
    )
    estimates = collect_sorted_rows(
        income_imputation(spark, inputs.write(tmp_path)), "col_no", "estimate"
    )
    assert estimates == [
        (4, pytest.approx(100, rel=0.01)),
        (5, pytest.approx(10_000, rel=0.01)),
    ]


def test_segments_have_low_inertia_and_correct_centroid_distances(spark):
    data_dir = get_sample_dir("sf0.01")
    profiles = {
        row[:2]: np.array(row[2])
        for row in query_duckdb(
            data_dir,
            """
        SELECT sheet_id, col_no, list(coalesce(flag::DOUBLE, 0.5) ORDER BY property)
        FROM standing JOIN property_registry ON kind = 'boolean' AND list_contains(shown_in, 'entidades')
        LEFT JOIN answers USING (sheet_id, col_no, property) WHERE mode = 'entidades' GROUP BY ALL
    """,
        )
    }
    rows = collect_sorted_rows(practice_segments(spark, data_dir))
    members = defaultdict(list)
    for row in rows:
        members[row[3]].append(profiles[row[:2]])
    centroids = {segment: np.mean(group, axis=0) for segment, group in members.items()}
    assert sorted(members) == [0, 1, 2, 3, 4] and len(rows) == len(profiles)
    for *key, practices, segment, distance in rows:
        profile = profiles[tuple(key)]
        assert (practices, distance) == (
            (profile == 1).sum(),
            pytest.approx(((profile - centroids[segment]) ** 2).sum()),
        )
    assert sum(row[4] for row in rows) <= 0.75 * np.var(
        list(profiles.values()), axis=0
    ).sum() * len(rows)


def test_segments_do_not_depend_on_row_order(spark, awkward, tmp_path):
    reordered = build_edge_case_tables()
    reordered.rows["sheet_cells"].reverse()
    assert collect_sorted_rows(
        practice_segments(spark, reordered.write(tmp_path))
    ) == collect_sorted_rows(practice_segments(spark, awkward))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_profiles_yield_one_segment_per_profile(spark, tmp_path, distinct):
    practices = ["ind58", "ind62", "ind71", "ind78", "ind80"][:distinct] + [
        "ind58"
    ] * 200
    organisations = [
        respondent(f"X{i}", **{prop: "si"}) for i, prop in enumerate(practices)
    ]
    data_dir = Inputs().sheet(1, *organisations).write(tmp_path)
    segments = set(
        collect_sorted_rows(practice_segments(spark, data_dir), "segment", "distance")
    )
    assert len(segments) == distinct and all(distance == 0 for _, distance in segments)


def test_empty_segment_is_filled_from_segment_with_multiple_profiles(spark):
    rows = [([0.0], 9, 0), ([0.5], 1, 0), ([1.0], 5, 1)]
    profiles_df = spark.createDataFrame(
        rows, "profile array<double>, count long, segment int"
    )
    assert collect_sorted_rows(fill_empty_segments(profiles_df, [2, 3]), "segment") == [
        (0,),
        (1,),
        (2,),
    ]


def test_mode_inference_meets_accuracy_threshold(spark):
    labelled_rows = (
        sheet_mode_inference(spark, get_sample_dir("sf0.01"))
        .dropna(subset="named_mode")
        .collect()
    )
    assert (
        sum(row.named_mode == row.predicted_mode for row in labelled_rows)
        >= 0.97 * len(labelled_rows)
        > 0
    )
    assert all(0.5 <= row.confidence <= 1 for row in labelled_rows)


def test_predicted_mode_depends_only_on_property_set(spark, tmp_path):
    inputs = Inputs().add(
        "inbox_files",
        (
            1,
            "a entidades.csv",
            day(0),
            sheet_text(respondent("A", q6813a="si", unseen="x")),
        ),
        (
            2,
            "nameless.csv",
            day(0),
            sheet_text(respondent("B", unseen=None, q6813a=None)) + ",q6813a",
        ),
        (3, "header only.csv", day(0), "a,b,c,d,Nor"),
        (4, "unreadable.csv", day(0), None),
    )
    assert collect_sorted_rows(
        sheet_mode_inference(spark, inputs.write(tmp_path / "untrained"))
    ) == [
        (1, "entidades", None, None),
        (2, None, None, None),
        (3, None, None, None),
    ]
    inputs.sheet(1, respondent("A", ind58="si")).sheet(
        2, respondent("A", q6813a="si"), mode="autonomas"
    )
    first, second, header_only = collect_sorted_rows(
        sheet_mode_inference(spark, inputs.write(tmp_path / "trained"))
    )
    assert first[2:] == second[2:] == ("autonomas", pytest.approx(2 / 3))
    assert header_only[3] == 0.5
