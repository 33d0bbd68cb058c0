"""Steps that parse file text into fields, cells and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    map_entries,
    map_from_entries,
    posexplode,
    sort_array,
    to_json,
)

from sheetpress.functions.answers import answer_values, property_name, territory_code
from sheetpress.functions.csv_text import split_fields
from sheetpress.functions.paths import is_sheet, mode_from_name, run_stamp
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.listing import get_latest_page_files
from sheetpress.operators.lookups import territory_attributes
from sheetpress.operators.respondents import build_archive_records, build_full_records
from sheetpress.operators.sheets import (
    unpivot_records,
    explode_sheet_records,
    unpivot_sheets,
)
from sheetpress.operators.timeline import with_next_run
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import TERRITORY_ATTRIBUTES
from sheetpress.workspace import broadcast_if_small, task_count


def sheet_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every readable inbox sheet, with quoting removed, by record and position."""
    # Repartition records before splitting them so that a very wide sheet is processed across all tasks.
    records = explode_sheet_records(Tables(spark, data_dir)["inbox_files"]).repartition(
        task_count(spark), "file_id", "row_no"
    )
    return records.select(
        "file_id",
        "row_no",
        posexplode(split_fields(col("record"))).alias("col_no", "field"),
    )


def transposed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox respondent's raw cells, treating the header as an additional property."""
    cells = unpivot_records(
        explode_sheet_records(Tables(spark, data_dir)["inbox_files"])
    )
    return cells.select("file_id", "col_no", "row_no", "property", "cell")


def united_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned cells of all inbox sheets in one table, regardless of their properties and mode."""
    return unpivot_sheets(Tables(spark, data_dir)["inbox_files"])


def sheet_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each archived sheet's mode from its file name."""
    sheets = Tables(spark, data_dir)["landed_sheets"]
    return sheets.select(
        "sheet_id", "file_name", mode_from_name(col("file_name")).alias("mode")
    )


def sheet_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the snapshot that publishes each inbox sheet, or null if the sheet is still pending."""
    tables = Tables(spark, data_dir)
    runs = tables["report_runs"]
    run_assignments = with_next_run(
        tables["inbox_files"].filter(is_sheet(col("file_name"))), runs
    )
    return run_assignments.join(runs, "run_id", "left").select(
        "file_id", "run_id", run_stamp(col("logical_at")).alias("stamp")
    )


def heading_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the territory code from each archived column's heading."""
    headings = (
        Tables(spark, data_dir)["sheet_cells"]
        .select(*RESPONDENT_KEY, "heading")
        .distinct()
    )
    return headings.withColumn("territory", territory_code(col("heading")))


def property_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalised property name of each archived sheet row."""
    raw_names = Tables(spark, data_dir)["sheet_cells"].select(
        "sheet_id", "row_no", col("property").alias("typed")
    )
    return raw_names.distinct().withColumn("property", property_name(col("typed")))


def whole_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived respondent's full record as a JSON object sorted by property; missing answers are null."""
    record_json = to_json(map_from_entries(sort_array(map_entries(answer_values()))))
    records = build_full_records(Tables(spark, data_dir)["sheet_cells"])
    return records.select(*RESPONDENT_KEY, "territory", record_json.alias("record"))


def territory_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join archived respondents to their territory's attributes, dropping those with an unknown territory."""
    tables = Tables(spark, data_dir)
    respondents = build_archive_records(tables).join(
        broadcast_if_small(territory_attributes(tables["territories"])), "territory"
    )
    return respondents.select(*RESPONDENT_KEY, "territory", *TERRITORY_ATTRIBUTES)


def stored_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page file in the report store, with its path parsed into components."""
    files = get_latest_page_files(Tables(spark, data_dir)["output_files"])
    return files.select(
        "root", "file_format", "territory", "lang", "stem", "size_bytes", "modified_at"
    )
