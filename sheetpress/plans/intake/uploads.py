"""Pre-run checks and diagnostics for inbox uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
)

from sheetpress.functions.paths import is_sheet
from sheetpress.functions.text import null_to_empty
from sheetpress.operators.respondents import (
    get_inbox_respondents,
    get_rejected_respondents,
)
from sheetpress.operators.sheets import parse_sheets, find_unregistered_records
from sheetpress.operators.skew import with_running_totals, salted_join
from sheetpress.operators.timeline import with_next_run
from sheetpress.sources.store import save_table
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import MODES
from sheetpress.workspace import checkpoint_to_shared_folder


def inbox_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload by whether a run would ignore, reject or process it, and report its size."""
    is_readable = col("problem").isNull()
    status = (
        when(~is_sheet(col("file_name")), "ignored")
        .when(~null_to_empty(col("mode")).isin(*MODES), "bad_mode")
        .when(~is_readable, "unreadable")
        .otherwise("ready")
    )
    return parse_sheets(Tables(spark, data_dir)["inbox_files"]).select(
        "file_id",
        status.alias("status"),
        "mode",
        when(is_readable, array_size("records") - 1).cast("long").alias("records"),
        when(is_readable, array_size("headings")).cast("long").alias("respondents"),
        octet_length("file_text").cast("long").alias("size_bytes"),
    )


def rejected_respondents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the uploaded respondents that would get no report, with the reason, so none is silently dropped."""
    rejects = get_rejected_respondents(
        get_inbox_respondents(Tables(spark, data_dir))
    ).withColumnRenamed("sheet_id", "file_id")
    return save_table(rejects, output, "rejected_respondents")


def unregistered_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a warning for each uploaded sheet row with an unregistered property, with its populated cell count."""
    tables = Tables(spark, data_dir)
    return find_unregistered_records(tables["inbox_files"], tables["property_registry"])


def upload_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each sheet waited for a successful run, and whether it was uploaded during a run."""
    tables = Tables(spark, data_dir)
    sheets = tables["inbox_files"].filter(is_sheet(col("file_name")))
    wait_seconds = (
        (col("started_at") - col("uploaded_at")).cast("long").alias("wait_seconds")
    )
    return with_next_run(sheets, tables["report_runs"]).select(
        "file_id", "run_id", wait_seconds, "failed_runs", "mid_run"
    )


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets that duplicate an earlier upload's content (``copy``) or only its file name (``new_content``).

    File contents are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    sheets = (
        Tables(spark, data_dir)["inbox_files"]
        .filter(is_sheet(col("file_name")))
        .dropna(subset="file_text")
    )
    sheets = checkpoint_to_shared_folder(
        sheets.withColumn("digest", sha2("file_text", 256)).drop("file_text")
    )
    upload_order = ["uploaded_at", "file_id"]
    originals = sheets.groupBy("digest").agg(
        min_by("file_id", struct(*upload_order)).alias("original_id")
    )
    sheets_with_original = salted_join(
        sheets, originals, ["digest"], spread_by="file_id"
    )
    versions = with_running_totals(
        sheets_with_original, ["file_name"], upload_order, carry=["file_id"]
    )

    is_copy = col("original_id") != col("file_id")
    return versions.filter(is_copy | (col("position") > 1)).select(
        "file_id",
        when(is_copy, "copy").otherwise("new_content").alias("status"),
        when(is_copy, col("original_id")).alias("same_text_id"),
        col("previous.file_id").alias("same_name_id"),
        col("position").alias("name_version"),
    )
