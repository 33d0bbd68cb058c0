"""Parse uploaded CSV text into records and cells."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    exists,
    floor,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from sheetpress.functions.answers import property_name, territory_code
from sheetpress.functions.csv_text import (
    field_at,
    field_count,
    has_closed_quotes,
    split_fields,
    split_records,
)
from sheetpress.functions.expressions import built_once, expand_struct, let
from sheetpress.functions.paths import is_sheet, mode_from_name
from sheetpress.functions.text import present
from sheetpress.vocabulary import MODES
from sheetpress.workspace import broadcast_if_small

PROPERTY_FIELD = 1
FIRST_RESPONDENT_FIELD = 4
RESPONDENTS_PER_CHUNK = 500
# A task needs about 100 MB to sort this many cells by respondent.
CELLS_PER_TASK = 500_000


def parse_sheets(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``mode``, raw ``records``, respondent ``headings`` and parse error (``problem``), if any.

    All four are null for uploads that are not sheets. Already parsed input is returned unchanged, so a job with
    several outputs can parse once, materialize the result and pass it to any function that takes uploads.
    """
    if "records" in uploads.columns:
        return uploads
    return uploads.select("*", expand_struct(_parse_sheet_structure()))


def explode_sheet_records(uploads: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode readable sheets into one row per ``record``, with its ``row_no``, raw ``property`` and any ``extra_columns``."""
    readable_sheets = parse_sheets(uploads).filter(col("problem").isNull())
    numbered_records = posexplode("records").alias("row_no", "record")
    records = readable_sheets.select(
        "file_id", *extra_columns, "mode", "headings", numbered_records
    )
    return records.withColumn("property", field_at(col("record"), PROPERTY_FIELD))


def respondent_fields(record: Column) -> Column:
    """Return the fields of a record that belong to respondents."""
    return let(
        split_fields(record),
        lambda fields: F.slice(fields, FIRST_RESPONDENT_FIELD + 1, size(fields)),
    )


def partition_count_for_cells(spark: SparkSession, cell_count: int) -> int | None:
    """Return the partition count for ``cell_count`` cells, or None if the input is small enough to let Spark choose.

    A shuffled cell takes only a few bytes, so adaptive execution would give a task more cells than it can sort in memory.
    """
    cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(cell_count / CELLS_PER_TASK / cores)
    return task_waves * cores if task_waves > 1 else None


def partition_count_for_sheets(sheets: DataFrame) -> int | None:
    """Apply ``partition_count_for_cells`` to the cell count of parsed, materialized sheets."""
    cells_per_sheet = array_size("records").cast("long") * array_size("headings")
    cell_count = (
        sheets.filter(col("problem").isNull()).agg(F.sum(cells_per_sheet)).first()[0]
    )
    return partition_count_for_cells(sheets.sparkSession, cell_count or 0)


def repartition_by_key(
    df: DataFrame, key: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``key``, letting Spark choose the partition count if ``num_partitions`` is None."""
    return (
        df.repartition(num_partitions, *key) if num_partitions else df.repartition(*key)
    )


def unpivot_records(records: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Unpivot to one row per record and respondent, like ``sheet_cells``. Short records produce null cells.

    Sheets are split into chunks of ``RESPONDENTS_PER_CHUNK`` respondents and shuffled in that compact form, so a large
    sheet is spread across many tasks. Grouping by keys that include ``file_id`` and ``strip`` (the chunk index)
    needs no further shuffle.
    """
    passthrough_columns = records.drop("headings", "record").columns
    chunks = repartition_by_key(
        records.select(*passthrough_columns, inline(_split_record_into_chunks())),
        ["file_id", "strip"],
        num_partitions,
    )
    cells = chunks.select(
        *passthrough_columns,
        "strip",
        posexplode(arrays_zip("heading", "cell")).alias("at", "column"),
    )
    col_no = FIRST_RESPONDENT_FIELD + col("strip") * RESPONDENTS_PER_CHUNK + col("at")
    return cells.select(
        *passthrough_columns, "strip", col_no.alias("col_no"), "column.*"
    )


def unpivot_sheets(uploads: DataFrame) -> DataFrame:
    """Unpivot all readable sheets into a long-format table of cleaned cells, regardless of property or mode."""
    return unpivot_records(
        explode_sheet_records(uploads).filter(col("row_no") > 0)
    ).select(
        "file_id",
        "col_no",
        "row_no",
        "mode",
        territory_code(col("heading")).alias("territory"),
        property_name(col("property")).alias("property"),
        present(col("cell")).alias("cell"),
    )


def rejected_files(uploads: DataFrame) -> DataFrame:
    """Return the sheets with an invalid mode or a parse error, each with its rejection ``reason``."""
    reason = when(col("mode").isin(*MODES), col("problem")).otherwise("bad_mode")
    sheets = parse_sheets(uploads.filter(is_sheet(col("file_name"))))
    return sheets.select(
        "file_id", "file_name", "uploaded_at", reason.alias("reason")
    ).dropna(subset="reason")


def find_unregistered_records(uploads: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the records, including headers, whose raw property name is missing or not in the registry."""
    records = explode_sheet_records(uploads).withColumn(
        "property", present(col("property"))
    )
    filled_cells = F.filter(
        respondent_fields(col("record")), lambda cell: present(cell).isNotNull()
    )
    return records.join(broadcast_if_small(registry), "property", "left_anti").select(
        "file_id",
        "row_no",
        "property",
        size(filled_cells).cast("long").alias("filled_cells"),
    )


@built_once
def _split_record_into_chunks() -> Column:
    def build_chunk(fields: Column, chunk_index: Column) -> Column:
        start = chunk_index * RESPONDENTS_PER_CHUNK + 1
        return struct(
            chunk_index.alias("strip"),
            F.slice("headings", start, RESPONDENTS_PER_CHUNK).alias("heading"),
            F.slice(
                fields, start + FIRST_RESPONDENT_FIELD, RESPONDENTS_PER_CHUNK
            ).alias("cell"),
        )

    chunk_indices = sequence(
        lit(0), floor((size("headings") - 1) / RESPONDENTS_PER_CHUNK).cast("int")
    )
    return let(
        split_fields(col("record")),
        lambda fields: transform(
            chunk_indices, lambda chunk_index: build_chunk(fields, chunk_index)
        ),
    )


@built_once
def _parse_sheet_structure() -> Column:
    def build_sheet_struct(records: Column, headings: Column) -> Column:
        header_width = size(headings) + FIRST_RESPONDENT_FIELD
        parse_error = (
            when(records.isNull(), "no_text")
            .when(
                ~has_closed_quotes(try_element_at(records, lit(-1))), "unclosed_quote"
            )
            .when(get(headings, 0).isNull(), "short_header")
            .when(
                exists(records, lambda record: field_count(record) > header_width),
                "long_record",
            )
        )
        mode = mode_from_name(col("file_name")).alias("mode")
        return struct(
            mode,
            records.alias("records"),
            headings.alias("headings"),
            parse_error.alias("problem"),
        )

    def with_headings(records: Column) -> Column:
        return let(
            respondent_fields(get(records, 0)),
            lambda headings: build_sheet_struct(records, headings),
        )

    return when(
        is_sheet(col("file_name")), let(split_records(col("file_text")), with_headings)
    )
