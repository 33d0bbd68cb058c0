"""Inventories and diffs of published snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, posexplode, struct, when

from sheetpress.operators.listing import (
    FILE_FORMATS,
    HISTORY_PREFIX,
    WORKING_TREE,
    get_latest_page_files,
    parse_page_listings,
)
from sheetpress.operators.skew import with_running_totals
from sheetpress.sources.tables import Tables

_SNAPSHOT_ORDER = ("stamp", "root")


def published_report_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the pages, images and PDFs in the working tree and each snapshot, by territory and language."""
    return (
        get_latest_page_files(Tables(spark, data_dir)["output_files"])
        .groupBy("root", "territory", "lang")
        .agg(
            *(
                count_if(col("file_format") == fmt).alias(f"{fmt}_files")
                for fmt in FILE_FORMATS
            ),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )


def latest_report_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest copy of each report file across snapshots, since each contains only its own run's pages."""
    copies = get_latest_page_files(Tables(spark, data_dir)["output_files"]).filter(
        col("root") != WORKING_TREE
    )
    report_key = ("file_format", "territory", "lang", "stem")
    latest_copy = F.max(struct(*_SNAPSHOT_ORDER, "file_path", "size_bytes")).alias(
        "newest"
    )
    return (
        copies.groupBy(*report_key)
        .agg(latest_copy, count("*").alias("copies"))
        .select(
            *report_key,
            "newest.file_path",
            "newest.stamp",
            "newest.size_bytes",
            "copies",
            col("newest.root").startswith(HISTORY_PREFIX).alias("in_history"),
        )
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages added, dropped or resized in each snapshot relative to the previous one."""
    listing = Tables(spark, data_dir)["output_files"]
    in_snapshot = col("root") != WORKING_TREE
    snapshots = (
        parse_page_listings(listing)
        .filter(in_snapshot)
        .select(*_SNAPSHOT_ORDER)
        .distinct()
    )
    successors = with_running_totals(snapshots, [], _SNAPSHOT_ORDER, carry=["root"])
    successors = successors.select("root", col("following.root").alias("next_root"))

    # Emit each page twice: as the "before" side of the next snapshot's diff and the "after" side of its own.
    pages = (
        get_latest_page_files(listing.filter(col("file_path").endswith(".html")))
        .filter(in_snapshot)
        .join(successors, "root")
    )
    diff_sides = pages.select(
        "page_path",
        "size_bytes",
        posexplode(array("next_root", "root")).alias("side", "root"),
    )
    before, after = (
        F.max(when(col("side") == side, col("size_bytes"))) for side in (0, 1)
    )
    status = (
        when(before.isNull(), "added")
        .when(after.isNull(), "dropped")
        .when(before != after, "resized")
    )
    diff = diff_sides.dropna(subset="root").groupBy("root", "page_path")
    diff = diff.agg(
        status.alias("status"), before.alias("size_before"), after.alias("size_after")
    )
    return diff.dropna(subset="status")
