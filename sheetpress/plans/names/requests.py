"""Fuzzy matching of report requests to respondent names within a sheet."""

from pyspark.sql import DataFrame, SparkSession

from sheetpress.operators.matching import (
    find_best_matches,
    resolve_requests,
    build_review_list,
    get_sheet_candidates,
)
from sheetpress.sources.store import open_store
from sheetpress.sources.tables import Tables


def name_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three matches for each requested name within its sheet, ignoring word order."""
    tables = Tables(spark, data_dir)
    matches = find_best_matches(
        tables["name_requests"].dropDuplicates(["request_id"]),
        get_sheet_candidates(tables),
    )
    return matches.select("request_id", "match_rank", "name", "score")


def name_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resolve each request to a name and tax id, and save unresolved requests to the ``review`` table."""
    tables = Tables(spark, data_dir)
    store = open_store(spark, output)
    requests = tables["name_requests"].dropDuplicates(["request_id"])
    store.replace(
        "resolutions", resolve_requests(requests, get_sheet_candidates(tables))
    )
    resolutions = store.read("resolutions")
    store.replace("review", build_review_list(resolutions))
    store.commit()
    return resolutions.select("request_id", "status", "best_score", "name", "nif")
