"""Steps that select which pages a run generates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, posexplode

from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.matching import get_sheet_candidates, score_sheet_candidates
from sheetpress.operators.pages import (
    PAGE_KEY,
    Selection,
    build_page_candidates,
    explode_languages,
    deduplicate_page_candidates,
    exclude_listed_pages,
)
from sheetpress.operators.respondents import (
    get_archive_respondents,
    get_inbox_respondents,
    filter_valid_respondents,
    valid_respondents,
)
from sheetpress.operators.skew import salted_join
from sheetpress.plans.runs.archive import PILOT_SELECTION
from sheetpress.sources.tables import Tables
from sheetpress.workspace import checkpoint_to_shared_folder


def respondent_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the languages requested by each archived respondent, valid or not, in input order."""
    languages = posexplode("languages").alias("lang_no", "lang")
    return get_archive_respondents(Tables(spark, data_dir)).select(
        *RESPONDENT_KEY, languages
    )


def page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page path for each valid respondent and requested language."""
    return explode_languages(valid_respondents(Tables(spark, data_dir))).select(
        *PAGE_KEY, "territory", "nif", "page_path"
    )


def pages_of_pilot_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter candidate pages by the pilot run's territory allow-list."""
    return Selection(territories=PILOT_SELECTION.territories).apply(
        page_paths(spark, data_dir)
    )


def pages_of_pilot_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter candidate pages by the pilot run's language allow-list."""
    return Selection(languages=PILOT_SELECTION.languages).apply(
        page_paths(spark, data_dir)
    )


def pages_of_uploaded_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages whose tax id also appears in the inbox, including ids that contain dots or slashes."""
    uploaded_tax_ids = (
        filter_valid_respondents(get_inbox_respondents(Tables(spark, data_dir)))
        .select("nif")
        .distinct()
    )
    return page_winners(spark, data_dir).join(uploaded_tax_ids, "nif", "left_semi")


def page_winners(
    spark: SparkSession, data_dir: str, regenerate: bool = True
) -> DataFrame:
    """Return the respondent selected for each page path after deduplication."""
    selected_pages = deduplicate_page_candidates(
        build_page_candidates(
            valid_respondents(Tables(spark, data_dir)).drop("answers")
        ),
        regenerate,
    )
    return selected_pages.select("page_path", *RESPONDENT_KEY, "nif", "name")


def unlisted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first candidate for each page path that is not yet in the report store listing."""
    return exclude_listed_pages(
        page_winners(spark, data_dir, regenerate=False),
        Tables(spark, data_dir)["output_files"],
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the respondent, candidate page and output file counts for a full run."""
    return page_paths(spark, data_dir).agg(
        count_distinct(*RESPONDENT_KEY).alias("respondents"),
        count("*").alias("wanted_pages"),
        count_distinct("page_path").alias("written_pages"),
    )


def requested_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all respondents whose name exactly matches a request for their sheet."""
    tables = Tables(spark, data_dir)
    requested_names = tables["name_requests"].select(
        "sheet_id", col("typed_name").alias("name"), lit(True).alias("asked")
    )
    respondents = checkpoint_to_shared_folder(
        valid_respondents(tables).select(*RESPONDENT_KEY, "name", "nif")
    )
    flagged_respondents = salted_join(
        respondents,
        requested_names.distinct(),
        ["sheet_id", "name"],
        spread_by="col_no",
    )
    return flagged_respondents.filter(col("asked")).select(*respondents.columns)


def tax_ids_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each name in a sheet to the tax id of the first respondent with that name."""
    return get_sheet_candidates(Tables(spark, data_dir))


def likely_matches(
    spark: SparkSession, data_dir: str, min_score: int = 60
) -> DataFrame:
    """Return the match score of every name in a request's sheet that scores at least ``min_score``."""
    tables = Tables(spark, data_dir)
    scores = score_sheet_candidates(
        tables["name_requests"].dropDuplicates(["request_id"]),
        get_sheet_candidates(tables),
        min_score,
    )
    return scores.select("request_id", "name", "score")
