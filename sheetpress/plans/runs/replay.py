"""Replay a log of scheduled runs and publish their snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct

from sheetpress.functions.paths import is_allowed, is_sheet, run_stamp
from sheetpress.operators.pages import build_page_candidates
from sheetpress.operators.respondents import (
    ARRIVAL_ORDER,
    get_inbox_respondents,
    deduplicate_by_key,
    filter_valid_respondents,
)
from sheetpress.operators.timeline import with_next_run
from sheetpress.sources.snapshots import Snapshots
from sheetpress.sources.tables import Tables
from sheetpress.workspace import (
    checkpoint_to_shared_folder,
    new_temp_folder,
    run_concurrently,
)


def snapshot_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign each sheet to the first successful run after its upload, publish those runs and return the ledger.

    Runs with no assigned sheets are skipped. Subsequent calls resume after the last published run and process
    only the sheets that are not yet in a snapshot.
    """
    tables = Tables(spark, data_dir)
    snapshots = Snapshots(spark, output or new_temp_folder(spark, "snapshots"))
    sheets = tables["inbox_files"].filter(is_sheet(col("file_name")))
    runs = tables["report_runs"].filter(col("outcome") == "success")
    if not snapshots.is_empty():
        run_order = struct("started_at", "run_id")
        runs = runs.filter(
            run_order > snapshots.published().agg(F.max(run_order)).scalar()
        )
        sheets = snapshots.unpublished("sheets", sheets)

    run_assignments = (
        with_next_run(sheets, runs).select("file_id", "run_id").join(runs, "run_id")
    )
    run_assignments = checkpoint_to_shared_folder(
        run_assignments.withColumn("stamp", run_stamp(col("logical_at")))
    )
    if not run_assignments.isEmpty():
        _publish_runs(tables.replacing(inbox_files=sheets), run_assignments, snapshots)
    return snapshots.published().select(
        "run_id", "stamp", "sheets", "respondents", "pages", "is_current"
    )


def _publish_runs(
    tables: Tables, run_assignments: DataFrame, snapshots: Snapshots
) -> None:
    """Write all pending runs in one pass, partitioned by run, and only then record them in the ledger."""
    draft = snapshots.draft("replay")

    def stage_table(table: str, df: DataFrame) -> None:
        snapshot_df = df.withColumn("snapshot", concat_ws("_", "stamp", "run_id")).drop(
            "stamp"
        )
        draft.replace(table, snapshot_df, subfolders=["snapshot"])

    def stage_pages() -> tuple[DataFrame, DataFrame]:
        inbox_respondents = filter_valid_respondents(
            get_inbox_respondents(tables)
        ).drop("answers")
        respondents = checkpoint_to_shared_folder(
            inbox_respondents.join(
                run_assignments.withColumnRenamed("file_id", "sheet_id"), "sheet_id"
            )
        )
        candidates = build_page_candidates(respondents).filter(
            is_allowed(col("territory"), col("territory_list"))
            & is_allowed(col("lang"), col("language_list"))
        )
        candidates = candidates.select(
            "run_id",
            "page_path",
            "stamp",
            "territory",
            "lang",
            "mode",
            *ARRIVAL_ORDER,
            "nif",
            "name"
        )
        pages = checkpoint_to_shared_folder(
            deduplicate_by_key(candidates, ["run_id", "page_path"])
        )
        stage_table(
            "pages", pages.withColumnRenamed("sheet_id", "file_id").drop("arrived_at")
        )
        return respondents, pages

    input_sheets = tables["inbox_files"].join(
        run_assignments.select("file_id", "run_id", "stamp"), "file_id"
    )
    input_sheets = input_sheets.withColumn(
        "content", col("file_text").cast("binary")
    ).drop("file_text")
    (respondents, pages), _ = run_concurrently(
        tables.spark, stage_pages, lambda: stage_table("sheets", input_sheets)
    )

    ledger = run_assignments.groupBy("run_id", "started_at", "stamp").agg(
        count("*").alias("sheets")
    )
    for name, df in (("respondents", respondents), ("pages", pages)):
        ledger = ledger.join(
            df.groupBy("run_id").agg(count("*").alias(name)), "run_id", "left"
        )
    snapshots.publish(ledger.fillna(0), draft)
