"""Load inbox sheets into the archive, the source for all statistics and audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from sheetpress.operators.sheets import unpivot_records, explode_sheet_records
from sheetpress.sources.hadoop import HadoopPath
from sheetpress.sources.tables import Tables
from sheetpress.workspace import checkpoint_to_shared_folder, new_temp_folder


def inbox_as_archive(tables: Tables, year: int) -> Tables:
    """Return ``tables`` with the archive replaced by the readable inbox sheets, assigned to the given survey year."""
    headers = explode_sheet_records(
        tables["inbox_files"], "file_name", "uploaded_at"
    ).filter(col("row_no") == 0)
    sheets = headers.select("file_id", "file_name", lit(year), "uploaded_at")
    return tables.replacing(
        landed_sheets=sheets.toDF("sheet_id", "file_name", "survey_year", "landed_at"),
        sheet_cells=build_archive_cells(tables["inbox_files"]),
    )


def build_archive_cells(uploads: DataFrame) -> DataFrame:
    """Unpivot readable sheets into ``sheet_cells`` rows, with one raw cell per respondent and non-header record."""
    cells = unpivot_records(
        explode_sheet_records(uploads, "uploaded_at").filter(col("row_no") > 0)
    )
    renamed = cells.withColumnsRenamed(
        {"file_id": "sheet_id", "uploaded_at": "loaded_at"}
    )
    return renamed.select(
        "sheet_id", "col_no", "row_no", "heading", "property", "cell", "loaded_at"
    )


def add_to_archive(uploads: DataFrame, archive_dir: str, year: int) -> Tables:
    """Append readable sheets that are not yet archived to ``sheet_cells`` and ``landed_sheets``.

    Cells are written first. If the job fails before ``landed_sheets`` is updated, a retry appends them again.
    This is safe because all readers deduplicate cells.
    """
    spark = uploads.sparkSession
    archive = Tables(spark, archive_dir)
    if HadoopPath(spark, f"{archive_dir}/landed_sheets.parquet").exists():
        archived_ids = checkpoint_to_shared_folder(
            archive["landed_sheets"].select(col("sheet_id").alias("file_id"))
        )
        uploads = uploads.join(archived_ids, "file_id", "left_anti")
    new_tables = inbox_as_archive(Tables(spark, inbox_files=uploads), year)
    for table in ("sheet_cells", "landed_sheets"):
        new_tables[table].write.mode("append").parquet(f"{archive_dir}/{table}.parquet")
    return archive


def archive_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None, year: int = 2025
) -> DataFrame:
    """Add ``inbox_files`` to the archive in ``output`` and return all archived sheets with their cell counts."""
    archive = add_to_archive(
        Tables(spark, data_dir)["inbox_files"],
        output or new_temp_folder(spark, "archive"),
        year,
    )
    cell_counts = (
        archive["sheet_cells"]
        .groupBy("sheet_id")
        .agg(count_distinct("col_no", "row_no").alias("cells"))
    )
    return (
        archive["landed_sheets"]
        .join(cell_counts, "sheet_id", "left")
        .fillna({"cells": 0})
    )
