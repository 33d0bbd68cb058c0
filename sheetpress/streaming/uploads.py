"""Streaming jobs for uploaded sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct

from sheetpress.operators.pages import Selection, build_page_candidates
from sheetpress.operators.rendering import REPORT_PROPERTIES, Design, render_reports
from sheetpress.operators.respondents import (
    ARRIVAL_ORDER,
    get_inbox_respondents,
    get_rejected_respondents,
    filter_valid_respondents,
)
from sheetpress.operators.sheets import (
    partition_count_for_sheets,
    rejected_files,
    parse_sheets,
)
from sheetpress.plans.intake.landing import append_sheets
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.streaming.feeds import process_available_batches
from sheetpress.workspace import checkpoint_to_shared_folder, run_concurrently


def ingest_uploads(uploads: DataFrame, output: str) -> TableStore:
    """Ingest each uploaded sheet once into ``cells``, ``quarantine`` and ``loaded_files``.

    Progress is checkpointed instead of emptying the inbox, so a sheet that arrives mid-run is never lost.
    """
    return process_available_batches(uploads, output, append_sheets)


def update_reports(
    uploads: DataFrame,
    tables: Tables,
    output: str,
    year: int,
    selection: Selection = Selection(),
    design: Design = Design(),
) -> TableStore:
    """Render the selected pages of each batch of uploads and upsert them by path; see ``read_reports``.

    Invalid input is quarantined with a reason in ``rejected_files`` and ``rejected_respondents``.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        sheets = checkpoint_to_shared_folder(parse_sheets(batch).drop("file_text"))
        inbox_respondents = get_inbox_respondents(
            tables.replacing(inbox_files=sheets),
            REPORT_PROPERTIES,
            typed=True,
            year=year,
            tasks=partition_count_for_sheets(sheets),
        )
        respondents = checkpoint_to_shared_folder(inbox_respondents)
        latest_pages = _merge_reports(
            selection.apply(
                build_page_candidates(filter_valid_respondents(respondents))
            ).withColumn("versions", lit(1))
        )
        rejected_respondents = get_rejected_respondents(respondents).withColumnRenamed(
            "sheet_id", "file_id"
        )
        run_concurrently(
            tables.spark,
            lambda: store.upsert(
                "reports", render_reports(latest_pages, tables, design), _merge_reports
            ),
            lambda: store.append("rejected_files", rejected_files(sheets)),
            lambda: store.append("rejected_respondents", rejected_respondents),
        )

    return process_available_batches(uploads, output, process_batch, cache=False)


def read_reports(store: TableStore) -> DataFrame:
    """Return the latest page for each path by arrival order, with the path's total number of ``versions``."""
    reports = _merge_reports(store.read("reports"))
    return reports.withColumnsRenamed(
        {"sheet_id": "file_id", "arrived_at": "uploaded_at"}
    )


def _merge_reports(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by path, keeping the latest and summing ``versions``.

    Each column is aggregated separately, so column pruning avoids shuffling the HTML when it is not selected.
    """
    arrival_order = struct(*ARRIVAL_ORDER)
    latest_values = (
        max_by(name, arrival_order).alias(name)
        for name in pages.columns
        if name not in ("page_path", "versions")
    )
    return pages.groupBy("page_path").agg(
        *latest_values, F.sum("versions").alias("versions")
    )
