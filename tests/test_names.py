import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct

from sheetpress.functions.names import (
    ALPHABET,
    EDIT_TIERS,
    covering_alphabets,
    normalize_name,
)
from sheetpress.operators import matching, name_index
from sheetpress.operators.matching import (
    find_best_matches,
    resolve_requests,
    score_sheet_candidates,
    find_confident_name_pairs,
)
from sheetpress.operators.scoring import CandidateBitset, name_score
from sheetpress.plans.names.directory import archive_name_search, near_duplicate_names
from sheetpress.plans.names.identity import respondent_identity_clusters
from sheetpress.plans.names.requests import name_best_matches, name_resolution
from sheetpress.plans.steps.choosing import likely_matches
from sheetpress.sources.store import TableStore
from tests import brute_force
from tests.support import (
    evaluate_expression,
    collect_sorted_rows,
    get_sample_dir,
    query_duckdb,
)

name_strategy = st.text("abc λ", max_size=14)


@pytest.fixture(params=["awkward", "sample"])
def data(request, awkward):
    return awkward if request.param == "awkward" else get_sample_dir("sf0.001")


def add_typos(rng: random.Random, name: str, edits: int) -> str:
    for _ in range(edits):
        pos = rng.randrange(len(name))
        name = (
            name[:pos]
            + rng.choice(["", name[pos] + rng.choice(ALPHABET + "λ")])
            + name[pos + 1 :]
        )
    return name


def test_normalize_name(spark):
    cases = {
        "LUNA, Coop": "coop luna",
        "Peña\xa0Alta": "peaalta",
        "b_1  Łódź-a": "a b_1 łdź",
        "¿?": "",
    }
    assert evaluate_expression(
        spark, normalize_name(col("name")), "name string", cases
    ) == list(cases.values())


def test_name_score_near_threshold():
    pairs = [
        ("coop luna", "coop lunas"),
        ("coop sol", "coop sola"),
        ("tide", "diet"),
        ("diet", "tide"),
        ("", ""),
    ]
    assert [name_score(*pair) for pair in pairs] == [95, 94, 25, 50, 100]


@settings(max_examples=400, deadline=None, database=None)
@given(
    name_strategy,
    st.lists(name_strategy, min_size=1, max_size=12),
    st.sampled_from([0, 60]),
    st.integers(1, 4),
)
def test_pruned_search_matches_brute_force(query, candidates, min_score, limit):
    scored = [
        (i, brute_force.similarity_score(query, candidate))
        for i, candidate in enumerate(candidates)
    ]
    expected = sorted(
        (pair for pair in scored if pair[1] >= min_score), key=lambda pair: -pair[1]
    )[:limit]
    assert CandidateBitset(candidates, min_score, limit).best(query) == expected


@pytest.mark.parametrize("edits", EDIT_TIERS)
def test_some_covering_alphabet_excludes_all_edited_characters(edits):
    alphabets = [set(alphabet) for alphabet in covering_alphabets(edits)]
    rng = random.Random(edits)
    trials = (
        combinations(ALPHABET, edits)
        if edits <= 4
        else (rng.sample(ALPHABET, edits) for _ in range(20_000))
    )
    assert all(
        any(alphabet.isdisjoint(edited) for alphabet in alphabets) for edited in trials
    )


def test_finds_all_confident_pairs_at_any_name_length(spark):
    rng, variant_groups = random.Random(3), []
    for length in [*range(8, 100, 2), 130, 170, 175, 185, 290, 300, 1090]:
        name = "".join(rng.choices(ALPHABET[:20] + "λ", k=length))
        variant_groups.append(
            {
                name,
                *(add_typos(rng, name, length // 9 + extra) for extra in (-1, 0, 0, 1)),
            }
        )
    expected = sorted(
        (candidate, query, score)
        for group in variant_groups
        for query in group
        for candidate in group
        if (score := brute_force.similarity_score(query, candidate)) >= 95
    )
    rows = [
        (candidate, True, True) for group in variant_groups for candidate in group
    ] + [("", True, True)]
    pairs_df = find_confident_name_pairs(
        spark.createDataFrame(rows, ["form", "is_typed", "is_candidate"]), tile_size=3
    )
    assert sum(score == 95 for *_, score in expected) > 100
    assert collect_sorted_rows(pairs_df) == expected


def test_tiling_large_sheet_preserves_top_three_matches(spark):
    rng = random.Random(5)
    names = list(
        dict.fromkeys(
            add_typos(rng, "taller luna", rng.randrange(6)) for _ in range(150)
        )
    )
    queries = [add_typos(rng, "luna taller", 3) for _ in range(30)] + [
        "taller luna"
    ] * 30
    constant_columns = {"sheet_id": lit(1), "nif": lit("X")}
    candidates = spark.createDataFrame(
        enumerate(names), ["col_no", "name"]
    ).withColumns(constant_columns)
    requests = spark.createDataFrame(
        enumerate(queries), ["request_id", "typed_name"]
    ).withColumns(constant_columns)
    assert collect_sorted_rows(
        find_best_matches(requests, candidates, tile_size=16),
        "request_id",
        "match_rank",
        "name",
    ) == [
        (i, rank, name)
        for i, query in enumerate(queries)
        for rank, name in enumerate(
            sorted(names, key=lambda name: -brute_force.score(query, name))[:3], start=1
        )
    ]


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of name pairs passed to each `score_tiles` call."""
    counts, score_tiles = [], matching.score_tiles

    def score_tiles_spy(tiles_df, *args, **kwargs):
        counts.append(
            tiles_df.agg(F.sum(size("typed") * size("candidate"))).first()[0] or 0
        )
        return score_tiles(tiles_df, *args, **kwargs)

    monkeypatch.setattr(matching, "score_tiles", score_tiles_spy)
    return counts


@pytest.mark.parametrize(
    "letters, length", [("абвгдежзиклмнопрстуфхцчшэюя", 20), (ALPHABET[:20], 200)]
)
def test_blocking_prunes_unrelated_names_for_any_script_or_length(
    spark, compared_pairs, letters, length
):
    rng = random.Random(7)
    names = ["".join(rng.choices(letters, k=length)) for _ in range(1000)]
    rows = [(name, True, True) for name in [*names, names[0][1:]]]
    pairs_df = find_confident_name_pairs(
        spark.createDataFrame(rows, ["form", "is_typed", "is_candidate"])
    )
    assert pairs_df.filter(col("form") != col("typed_form")).count() == 2
    assert sum(compared_pairs) < 5 * len(names)


def test_large_sheet_compares_far_fewer_pairs_than_cross_join(spark, compared_pairs):
    rng = random.Random(8)
    queries = [
        "".join(rng.choices("aeorinlsctdu", k=length)) for length in range(12, 72, 2)
    ]
    names = [
        name[:pos] + "x" + name[pos + 1 :] for name in queries for pos in range(4)
    ] + [name + "z" for name in queries]
    constant_columns = {"sheet_id": lit(1), "nif": lit("X")}
    candidates = spark.createDataFrame(
        enumerate(names), ["col_no", "name"]
    ).withColumns(constant_columns)
    requests = spark.createDataFrame(
        enumerate(queries * 2), ["request_id", "typed_name"]
    ).withColumns(constant_columns)
    top_matches = {
        query: sorted(names, key=lambda name: -brute_force.score(query, name))[:3]
        for query in queries
    }
    assert collect_sorted_rows(
        find_best_matches(requests, candidates, tile_size=16),
        "request_id",
        "match_rank",
        "name",
    ) == [
        (i, rank, name)
        for i, query in enumerate(queries * 2)
        for rank, name in enumerate(top_matches[query], start=1)
    ]
    assert sum(compared_pairs) < len(queries) * len(names) / 8


def create_single_sheet_dfs(
    spark, queries: list[str], names: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Create request and candidate DataFrames for one sheet, with IDs assigned in input order."""
    constant_columns = {"sheet_id": lit(1), "pick": lit("2")}
    requests = spark.createDataFrame(
        pa.table({"request_id": range(len(queries)), "typed_name": queries})
    )
    candidates = spark.createDataFrame(
        pa.table({"col_no": range(len(names)), "name": names, "nif": names})
    )
    return requests.withColumns(constant_columns), candidates.withColumns(
        constant_columns
    )


def generate_similar_names(rng: random.Random, count: int) -> list[str]:
    """Generate random names with the same length, script and first word."""
    return [
        "asociacion " + "".join(rng.choices("eorinlsctdumpbg", k=18))
        for _ in range(count)
    ]


def test_compared_pairs_scale_linearly_for_equal_length_names(spark, compared_pairs):
    pair_counts = []
    for num_queries in (400, 1600):
        queries = generate_similar_names(random.Random(9), num_queries)
        names = [
            name[:pos] + "x" + name[pos + 1 :]
            for name in queries
            for pos in (26, 14, 18, 22)
        ]
        compared_pairs.clear()
        actual = collect_sorted_rows(
            find_best_matches(*create_single_sheet_dfs(spark, queries, names)),
            "request_id",
            "match_rank",
            "name",
        )
        pair_counts.append(sum(compared_pairs))
        # Brute-force scoring is too slow to run for every request, so most only rank their own variants.
        candidates = [
            names if i < 5 else names[4 * i : 4 * i + 4] for i in range(num_queries)
        ]
        assert actual == [
            (i, rank, name)
            for i, query in enumerate(queries)
            for rank, name in enumerate(
                sorted(candidates[i], key=lambda name: -brute_force.score(query, name))[
                    :3
                ],
                1,
            )
        ]
    assert pair_counts[1] < 5 * pair_counts[0] and pair_counts[1] < 10 * 1600


def test_confident_match_resolves_without_ranking_unrelated_names(
    spark, compared_pairs
):
    names = generate_similar_names(random.Random(10), 5000)
    queries = [name[:20] + name[21:] for name in names[:1000]] + ["asociacion"]
    resolved_df = resolve_requests(
        *create_single_sheet_dfs(spark, queries, names)
    ).withColumn("offers", size("offers"))
    second_best = sorted(names, key=lambda name: -brute_force.score(queries[-1], name))[
        1
    ]
    assert collect_sorted_rows(
        resolved_df, "request_id", "status", "name", "offers"
    ) == [
        *((i, "accepted", name, 1) for i, name in enumerate(names[:1000])),
        (1000, "picked", second_best, 3),
    ]
    assert sum(compared_pairs) < 5 * 1000 + len(names)


def test_low_threshold_still_prunes_names_without_shared_characters(
    spark, compared_pairs
):
    rng = random.Random(11)
    queries = [
        "".join(rng.choices([chr(0x4E00 + offset) for offset in range(3000)], k=12))
        for _ in range(200)
    ]
    related = [
        name[:prefix_len] + "x" * (12 - prefix_len)
        for name in queries
        for prefix_len in (7, 8)
    ]
    scored_df = score_sheet_candidates(
        *create_single_sheet_dfs(
            spark, queries, related + generate_similar_names(rng, 3000)
        ),
        floor=60,
    )
    assert collect_sorted_rows(scored_df, "request_id", "name", "score") == [
        (i, related[2 * i + 1], 67) for i in range(200)
    ]
    assert sum(compared_pairs) < 5 * len(queries)


def test_index_has_full_recall_at_any_threshold(spark, monkeypatch):
    monkeypatch.setattr(name_index, "FEW_POSTINGS", 10**9)
    rng = random.Random(12)
    queries = [
        "".join(rng.choices("abcdefghλ𠀀", k=length))
        for length in (1, 2, 3, 5, 8, 12, 17, 19, 20, 31, 40, 64)
    ]
    names = sorted(
        {
            add_typos(rng, query, rng.randrange(len(query) // 2 + 1))
            for query in queries
            for _ in range(40)
        }
    )
    searches = [
        (query, threshold)
        for query in queries
        for threshold in (1, 40, 60, 75, 82, 86, 90, 93, 95, 97, 100)
    ]
    candidates = spark.createDataFrame(enumerate(names), ["col_no", "form"]).select(
        struct("*").alias("candidate")
    )
    index = name_index.NameIndex(
        candidates.withColumn("sheet_id", lit(1)), tile_size=50
    )
    searches_df = spark.createDataFrame(
        [(i, *search) for i, search in enumerate(searches)],
        ["search_no", "form", "bar"],
    )
    tiles_df = index.candidate_tiles(
        index.probes(
            searches_df.withColumns({"sheet_id": lit(1), "names": lit(len(names))})
        )
    )
    retrieved = Counter(
        (tile.typed[0].search_no, name.form)
        for tile in tiles_df.collect()
        for name in tile.candidate
    )
    scores = {
        (query, name): brute_force.similarity_score(query, name)
        for query in queries
        for name in names
    }
    expected = {
        (i, name)
        for i, (query, threshold) in enumerate(searches)
        for name in names
        if scores[query, name] >= threshold
    }
    assert (
        expected <= set(retrieved)
        and set(retrieved.values()) == {1}
        and len(retrieved) < len(searches) * len(names) / 2
    )


def test_indexed_search_matches_full_sheet_scan(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(matching, "SMALL_SHEET", 1)
    test_best_and_likely_matches(spark, awkward)
    test_resolution_and_review(spark, awkward, tmp_path)


def test_best_and_likely_matches(spark, data):
    rankings = sorted(brute_force.compute_expected_rankings(data).items())
    assert collect_sorted_rows(name_best_matches(spark, data)) == [
        (request_id, rank, *match[:2])
        for request_id, matches in rankings
        for rank, match in enumerate(matches[:3], 1)
    ]
    assert collect_sorted_rows(likely_matches(spark, data)) == sorted(
        (request_id, *match[:2])
        for request_id, matches in rankings
        for match in matches
        if match[1] >= 60
    )


def test_resolution_and_review(spark, data, tmp_path):
    expected = brute_force.resolutions(data)
    rankings = brute_force.compute_expected_rankings(data)
    assert collect_sorted_rows(name_resolution(spark, data, str(tmp_path))) == expected
    review = TableStore(spark, str(tmp_path)).read("review").collect()
    assert {
        row.request_id: [match.name for match in row.offers or []] for row in review
    } == {
        row[0]: [match[0] for match in rankings[row[0]][:3]]
        for row in expected
        if row[3] is None
    }


def test_archive_search(spark, data):
    names = query_duckdb(
        data, "SELECT name, count(*) FROM valid WHERE name NOTNULL GROUP BY name"
    )
    requests = query_duckdb(
        data,
        "SELECT DISTINCT request_id, typed_name FROM name_requests WHERE typed_name NOTNULL",
    )
    assert collect_sorted_rows(archive_name_search(spark, data)) == sorted(
        (request_id, name, score, count)
        for request_id, query in requests
        for name, count in names
        if brute_force.form(name) and (score := brute_force.score(query, name)) >= 95
    )


def test_near_duplicates(spark, data):
    nifs = defaultdict(set)
    for territory, name, nif in query_duckdb(
        data, "SELECT territory, name, nif FROM valid WHERE name NOTNULL"
    ):
        nifs[territory, name].add(nif)
    assert collect_sorted_rows(near_duplicate_names(spark, data)) == [
        (*a, b[1], score, bool(nifs[a] & nifs[b]))
        for a, b in combinations(sorted(nifs), 2)
        if a[0] == b[0]
        and brute_force.form(a[1])
        and (score := brute_force.score(a[1], b[1])) >= 95
    ]


def test_identity_clusters(spark, data):
    respondents = query_duckdb(
        data,
        """
        SELECT sheet_id, col_no, nif, coalesce(max(answer) FILTER (property = 'Correo electrónico'), ''),
            coalesce(max(answer) FILTER (property = 'código entidad'), '')
        FROM valid JOIN answers USING (sheet_id, col_no) GROUP BY sheet_id, col_no, nif, arrival ORDER BY arrival
    """,
    )
    match_keys = []
    for *_, nif, email, code in respondents:
        identifiers = [
            re.sub("[^A-Za-z0-9]", "", nif).upper(),
            email.strip().lower(),
            code.strip(),
        ]
        match_keys.append(
            {pair for pair in zip(("[0-9]", "@", "."), identifiers) if re.search(*pair)}
        )
    labels = list(range(len(respondents)))
    for a, b in combinations(range(len(respondents)), 2):
        if match_keys[a] & match_keys[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    cluster_sizes = Counter(labels)
    assert collect_sorted_rows(respondent_identity_clusters(spark, data)) == sorted(
        (*row[:2], *respondents[label][:2], cluster_sizes[label])
        for row, label in zip(respondents, labels)
    )
