"""Fully rendered reports as a table, for archives too large to store as one file per page."""

from pyspark.sql import DataFrame, SparkSession

from sheetpress.operators.pages import (
    PAGE_KEY,
    build_page_candidates,
    explode_languages,
    deduplicate_page_candidates,
)
from sheetpress.operators.rendering import REPORT_PROPERTIES, render_reports
from sheetpress.operators.respondents import valid_respondents, with_answers
from sheetpress.operators.sheets import partition_count_for_cells
from sheetpress.sources.store import save_table
from sheetpress.sources.tables import Tables
from sheetpress.workspace import checkpoint_to_shared_folder


def rendered_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the full HTML report for every valid archived respondent in each of its languages."""
    tables = Tables(spark, data_dir)
    pages = explode_languages(valid_respondents(tables, REPORT_PROPERTIES, typed=True))
    return render_reports(pages, tables).select(*PAGE_KEY, "layout", "html")


def report_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the latest report for each page path as Parquet, partitioned by territory and language."""
    tables = Tables(spark, data_dir)
    # Deduplicate while the rows are narrow, before joining the answers.
    latest_pages = checkpoint_to_shared_folder(
        deduplicate_page_candidates(
            build_page_candidates(valid_respondents(tables).drop("answers")),
            regenerate=True,
        )
    )
    num_partitions = partition_count_for_cells(spark, tables["sheet_cells"].count())
    pages = with_answers(
        latest_pages, tables, REPORT_PROPERTIES, typed=True, tasks=num_partitions
    )
    reports = render_reports(pages, tables).select(
        "page_path", "territory", "mode", *PAGE_KEY, "nif", "html"
    )
    return save_table(reports, output, "reports", ["territory", "lang"])
