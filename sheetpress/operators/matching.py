"""Fuzzy matching of user-entered names to respondents."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sheetpress.functions.names import (
    CONFIDENT_MATCH_SCORE,
    normalize_name,
    blocking_signatures,
)
from sheetpress.operators.name_index import NameIndex
from sheetpress.operators.respondents import build_archive_records, with_known_territory
from sheetpress.operators.scoring import TILE_SIZE, score_tiles, build_tiles
from sheetpress.sources.tables import Tables
from sheetpress.workspace import checkpoint_to_shared_folder, task_count

MAX_SUGGESTIONS = 3
STATUSES = ("accepted", "picked", "review", "no_candidates")

# Up to this many names, a full scan is cheaper than an index lookup.
SMALL_SHEET = 1000
# A top-k search tries these thresholds first, because a high threshold needs few postings.
SCORE_THRESHOLDS = (CONFIDENT_MATCH_SCORE, 90)


def get_sheet_candidates(tables: Tables) -> DataFrame:
    """Return each sheet's distinct names in known territories, with their first occurrence's ``col_no`` and ``nif``."""
    records = with_known_territory(build_archive_records(tables), tables["territories"])
    named_records = records.filter(col("known_territory") & col("name").isNotNull())
    return named_records.groupBy("sheet_id", "name").agg(
        F.min("col_no").alias("col_no"), min_by("nif", "col_no").alias("nif")
    )


def score_sheet_candidates(
    requests: DataFrame,
    candidates: DataFrame,
    floor: int = 0,
    limit: int | None = None,
    tile_size: int = TILE_SIZE,
    sure_is_enough: bool = False,
) -> DataFrame:
    """Score distinct requests against their sheet's candidates, keeping pairs with a ``score`` of at least ``floor``.

    With ``limit``, only that many top matches per request are guaranteed to be returned. With ``sure_is_enough``, only
    the best match is guaranteed if it is confident. Small sheets are scored as a single tile, and large sheets are
    searched through an index.
    """
    query = struct("request_id", normalize_name(col("typed_name")).alias("form")).alias(
        "typed"
    )
    candidate = struct(
        "col_no", "name", "nif", normalize_name(col("name")).alias("form")
    ).alias("candidate")
    queries = requests.filter(col("typed_name").isNotNull()).select("sheet_id", query)
    combined = checkpoint_to_shared_folder(
        queries.unionByName(
            candidates.select("sheet_id", candidate), allowMissingColumns=True
        )
    )

    def score_small_sheets(df: DataFrame) -> DataFrame:
        sheets = (
            df.repartition(task_count(df.sparkSession), "sheet_id")
            .groupBy("sheet_id")
            .agg(
                *(
                    sort_array(collect_list(side)).alias(side)
                    for side in ("typed", "candidate")
                )
            )
        )
        tiles = sheets.filter((size("typed") > 0) & (size("candidate") > 0))
        return score_tiles(tiles, floor, limit).select(
            "typed.request_id", "candidate", "score"
        )

    sheet_sizes = combined.groupBy("sheet_id").agg(
        count("typed").alias("requests"), count("candidate").alias("names")
    )
    large_sheets = sheet_sizes.filter(least("requests", "names") > 0).filter(
        (col("names") > min(SMALL_SHEET, tile_size)) | (col("requests") > tile_size)
    )
    if large_sheets.isEmpty():
        scores = score_small_sheets(combined)
    else:
        combined = checkpoint_to_shared_folder(
            combined.join(checkpoint_to_shared_folder(large_sheets), "sheet_id", "left")
        )
        is_large_sheet = col("names").isNotNull()
        queries = combined.filter(is_large_sheet & col("typed").isNotNull()).select(
            "sheet_id", "names", "typed.*"
        )
        names = combined.filter(is_large_sheet & col("candidate").isNotNull()).select(
            "sheet_id", "candidate"
        )
        # Deduplicate the queries so that each normalized name is searched only once per sheet.
        searches = (
            queries.drop("request_id")
            .distinct()
            .withColumn("search_no", monotonically_increasing_id())
        )
        searches = checkpoint_to_shared_folder(searches)
        matches = _search_large_sheets(
            searches, names, floor, limit, tile_size, sure_is_enough
        ).join(searches, "search_no")
        scores = score_small_sheets(combined.filter(~is_large_sheet)).unionByName(
            queries.join(matches, ["sheet_id", "form"]).select(
                "request_id", "candidate", "score"
            )
        )
    return scores.select(
        "request_id", "candidate.col_no", "candidate.name", "candidate.nif", "score"
    )


def _search_large_sheets(
    searches: DataFrame,
    names: DataFrame,
    floor: int,
    limit: int | None,
    tile_size: int,
    sure_is_enough: bool,
) -> DataFrame:
    """Return ``candidate`` and ``score`` rows for each ``search_no``, lowering the score threshold on each pass.

    A pass scores every name that could meet its threshold. A search is complete once its ``limit``-th best score meets
    the threshold; otherwise that score becomes the lower bound for later thresholds. If the threshold is so low that
    most names could meet it, the search falls back to a tiled full scan of its sheet.
    """

    def compute_scores(tiles: DataFrame) -> DataFrame:
        return score_tiles(tiles, floor, limit).select(
            "typed.search_no", "candidate", "score"
        )

    index = NameIndex(names, tile_size)
    results = []
    incomplete = searches
    pending = searches.withColumn("reached", lit(floor))
    threshold = col("bar")
    for pass_threshold in (*SCORE_THRESHOLDS, floor) if limit else (floor,):
        probes = checkpoint_to_shared_folder(
            index.probes(
                pending.withColumn("bar", greatest("reached", lit(pass_threshold)))
            )
        )
        if probes.isEmpty():
            break
        scores = compute_scores(index.candidate_tiles(probes))
        is_complete = col("reached") >= threshold
        if limit:
            scores = checkpoint_to_shared_folder(scores)
            rank = row_number().over(
                Window.partitionBy("search_no").orderBy(desc("score"))
            )
            top_scores = scores.select("search_no", "score", rank.alias("rank")).filter(
                col("rank") <= limit
            )
            score_bounds = top_scores.groupBy("search_no").agg(
                F.max("score").alias("best"),
                when(count("*") == limit, F.min("score")).alias("last"),
            )
            probes = probes.join(score_bounds, "search_no", "left").withColumn(
                "reached", greatest("reached", "last")
            )
            probes = checkpoint_to_shared_folder(
                probes.fillna({"best": 0}).drop("tokens")
            )
            if sure_is_enough:
                is_complete |= col("best") >= greatest(
                    threshold, lit(CONFIDENT_MATCH_SCORE)
                )
        results.append(
            scores.join(probes.filter(is_complete), "search_no", "left_semi")
        )
        incomplete = incomplete.join(
            probes.filter(is_complete), "search_no", "left_anti"
        )
        pending = probes.filter(~is_complete).select(*pending.columns)

    members = incomplete.select("sheet_id", struct("search_no", "form").alias("typed"))
    members = members.unionByName(names, allowMissingColumns=True).withColumnRenamed(
        "sheet_id", "bucket"
    )
    return reduce(
        DataFrame.unionByName, results, compute_scores(build_tiles(members, tile_size))
    )


def find_best_matches(
    requests: DataFrame,
    candidates: DataFrame,
    tile_size: int = TILE_SIZE,
    sure_is_enough: bool = False,
) -> DataFrame:
    """Return the exact top three candidates for each request with their ``match_rank``, breaking ties by sheet order.

    With ``sure_is_enough``, a request with a confident best match returns only that match. This skips the search for
    the second and third names, which are often unrelated and therefore the most expensive to find.
    """
    rank_window = Window.partitionBy("request_id").orderBy(desc("score"), "col_no")
    scored = score_sheet_candidates(
        requests,
        candidates,
        limit=MAX_SUGGESTIONS,
        tile_size=tile_size,
        sure_is_enough=sure_is_enough,
    )
    top_matches = scored.withColumn(
        "match_rank", row_number().over(rank_window)
    ).filter(col("match_rank") <= MAX_SUGGESTIONS)
    if not sure_is_enough:
        return top_matches
    is_needed = (col("match_rank") == 1) | (
        first("score").over(rank_window) < CONFIDENT_MATCH_SCORE
    )
    return (
        top_matches.withColumn("is_needed", is_needed)
        .filter(col("is_needed"))
        .drop("is_needed")
    )


def resolve_requests(requests: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``offers``, ``best_score``, ``status`` and the selected ``name`` and ``nif`` to distinct requests.

    A confident match is the only suggestion and is accepted regardless of the user's ``pick``. Otherwise the pick is
    used if it refers to one of the suggestions.
    """
    suggestion = struct("match_rank", "name", "score", "nif")
    suggestions = find_best_matches(requests, candidates, sure_is_enough=True).groupBy(
        "request_id"
    )
    suggestions = suggestions.agg(sort_array(collect_list(suggestion)).alias("offers"))

    valid_pick = when(
        col("pick").isin([str(rank + 1) for rank in range(MAX_SUGGESTIONS)]),
        col("pick"),
    )
    best_match = get("offers", 0)
    picked_match = get("offers", valid_pick.cast("int") - 1)
    is_confident = best_match["score"] >= CONFIDENT_MATCH_SCORE
    status = (
        when(best_match.isNull(), "no_candidates")
        .when(is_confident, "accepted")
        .when(picked_match.isNotNull(), "picked")
        .otherwise("review")
    )
    selected = when(is_confident, best_match).otherwise(picked_match)
    return requests.join(suggestions, "request_id", "left").withColumns(
        {
            "status": status,
            "best_score": best_match["score"],
            "name": selected["name"],
            "nif": selected["nif"],
        }
    )


def build_review_list(resolutions: DataFrame) -> DataFrame:
    """Return the unresolved requests and their suggested names for manual review."""
    return resolutions.filter(col("name").isNull()).select(
        "request_id", "sheet_id", "typed_name", "status", "offers"
    )


def find_confident_name_pairs(
    normalized_names: DataFrame, scope: Sequence[str] = (), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return every ``typed_form`` and ``form`` pair within a scope with a confident ``score``, including exact matches.

    ``normalized_names`` has the ``scope`` columns, ``form``, and the flags ``is_typed`` and ``is_candidate``. Only
    names that share a blocking signature are compared. Every confident pair shares one, so the result is exact.
    Empty names never match.
    """
    num_partitions = task_count(normalized_names.sparkSession)
    distinct_names = normalized_names.filter(col("form") != "").groupBy(*scope, "form")
    distinct_names = distinct_names.agg(
        *(bool_or(side).alias(side) for side in ("is_typed", "is_candidate"))
    )
    distinct_names = distinct_names.repartition(num_partitions, xxhash64("form"))
    distinct_names = checkpoint_to_shared_folder(
        distinct_names.withColumn("signatures", blocking_signatures(col("form")))
    )

    scoped_name = struct(*scope, "form")
    members = distinct_names.withColumn("signature", explode("signatures")).select(
        xxhash64(*scope, "signature").alias("bucket"),
        when(col("is_typed"), scoped_name).alias("typed"),
        when(col("is_candidate"), scoped_name).alias("candidate"),
    )
    # Deduplicate the tiles: similar names share many signatures, so many buckets produce the same tile.
    tiles = (
        build_tiles(members, tile_size)
        .repartition(num_partitions, "typed", "candidate")
        .distinct()
    )
    scored = score_tiles(tiles, floor=CONFIDENT_MATCH_SCORE).filter(
        col("typed.form") != col("candidate.form")
    )
    for column in scope:
        scored = scored.filter(col("typed")[column] == col("candidate")[column])
    fuzzy_matches = scored.select(
        "candidate.*", col("typed.form").alias("typed_form"), "score"
    ).distinct()
    exact_matches = distinct_names.filter(col("is_typed") & col("is_candidate"))
    exact_matches = exact_matches.withColumns(
        {"typed_form": col("form"), "score": lit(100)}
    )
    return fuzzy_matches.unionByName(exact_matches.select(*fuzzy_matches.columns))
