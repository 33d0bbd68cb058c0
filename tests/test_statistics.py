from collections import Counter, defaultdict

import pytest

from sheetpress.plans.analytics.adjustments import (
    income_outlier_clipping,
    survey_weight_raking,
)
from sheetpress.plans.analytics.sketches import (
    QUANTILES,
    approx_distinct_respondents,
    approx_indicator_quantiles,
)
from sheetpress.plans.quality.pages import proofreading_sample
from sheetpress.sources.store import TableStore
from tests.awkward import build_edge_case_tables
from tests.builders import Inputs, respondent
from tests.support import collect_sorted_rows, get_sample_dir, query_duckdb


@pytest.fixture(params=["awkward", "sample"])
def data(request, awkward):
    return awkward if request.param == "awkward" else get_sample_dir("sf0.01")


def test_approx_distinct_tax_id_counts_are_within_five_percent(spark, data, tmp_path):
    exact_counts = sorted(
        query_duckdb(
            data,
            """
        SELECT ['year_territory', 'year', 'territory', 'all'][grouping(survey_year, territory) + 1],
            coalesce(survey_year, 0), coalesce(territory, ''), count(*), count(DISTINCT nif)
        FROM valid GROUP BY CUBE (survey_year, territory)
    """,
        )
    )
    actual = collect_sorted_rows(
        approx_distinct_respondents(spark, data, str(tmp_path))
    )
    assert actual == [
        (*row[:4], pytest.approx(row[4], rel=0.05, abs=2)) for row in exact_counts
    ]
    sketches_df = TableStore(spark, str(tmp_path)).read("tax_id_sketches")
    assert sketches_df.count() == sum(
        row[0] == "year_territory" for row in exact_counts
    )


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data):
    groups = {
        row[:3]: row[3]
        for row in query_duckdb(
            data,
            """
        SELECT survey_year, mode, property, list(number)
        FROM standing JOIN answers USING (sheet_id, col_no) WHERE number NOTNULL GROUP BY ALL
    """,
        )
    }
    actual = collect_sorted_rows(approx_indicator_quantiles(spark, data))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in actual:
        values = groups[row[:3]]
        for estimate, quantile in zip(row[4:], QUANTILES.values(), strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.005) * len(values) + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.005) * len(values) - 1
            )


def test_raking_matches_per_respondent_reference(spark, data):
    rows = sorted(
        query_duckdb(
            data,
            """
        SELECT sheet_id, col_no, survey_year, territory, mode,
            CASE WHEN workers >= 50 THEN '50+' WHEN workers >= 10 THEN '10-49' WHEN workers >= 1 THEN '1-9'
                WHEN workers < 1 THEN '0' ELSE 'unknown' END
        FROM standing
    """,
        )
    )
    weights = dict.fromkeys(rows, 1.0)
    for year in {row[2] for row in rows}:
        year_rows = [row for row in rows if row[2] == year]
        for col_idx in [3, 4, 5] * 20:
            pooled_counts, weight_sums = Counter(
                row[col_idx] for row in rows
            ), defaultdict(float)
            for row in year_rows:
                weight_sums[row[col_idx]] += weights[row]
            scale = len(year_rows) / sum(
                pooled_counts[category] for category in weight_sums
            )
            for row in year_rows:
                weights[row] *= (
                    pooled_counts[row[col_idx]] * scale / weight_sums[row[col_idx]]
                )
    expected = [(*row[:3], row[5], pytest.approx(weights[row])) for row in rows]
    assert collect_sorted_rows(survey_weight_raking(spark, data)) == expected


def test_income_in_wrong_units_is_clipped_as_outlier(spark, tmp_path):
    inliers = [
        respondent(f"X{i}", q1203=str(30_000 + i), ind118="0") for i in range(20)
    ]
    edge_cases = [
        respondent("slip", q1203="60.000.000", ind118="2"),
        respondent("none", q1203="0", ind118="2"),
    ]
    data_dir = (
        Inputs()
        .sheet(1, *edge_cases, respondent("unknown", q1203="5"), *inliers)
        .write(tmp_path)
    )
    actual_df = income_outlier_clipping(spark, data_dir)
    assert actual_df.count() == 21
    assert collect_sorted_rows(actual_df.filter("removed_in > 0")) == [
        (
            1,
            4,
            2025,
            "entidades",
            pytest.approx(17.2167, abs=1e-4),
            1,
            pytest.approx(10.3093, abs=1e-4),
        )
    ]


def test_proofreading_sample_is_stratified_and_deterministic(spark, awkward, tmp_path):
    pages = query_duckdb(
        awkward,
        """
        SELECT page_path, territory, lang, mode, sheet_id, col_no
        FROM report_pages QUALIFY arrival = max(arrival) OVER (PARTITION BY page_path)
    """,
    )
    stratum_sizes = Counter(page[1:4] for page in pages)
    sample = collect_sorted_rows(proofreading_sample(spark, awkward))
    assert Counter(row[1:4] for row in sample) == {
        stratum: min(size, 5) for stratum, size in stratum_sizes.items()
    }
    assert len({row[:6] for row in sample} & set(pages)) == len(sample)
    assert all(
        row[6:] == (stratum_sizes[row[1:4]], max(1, stratum_sizes[row[1:4]] / 5))
        for row in sample
    )

    reordered = build_edge_case_tables()
    reordered.rows["sheet_cells"].reverse()
    assert (
        collect_sorted_rows(proofreading_sample(spark, reordered.write(tmp_path)))
        == sample
    )
    assert collect_sorted_rows(proofreading_sample(spark, awkward, seed=1)) != sample
