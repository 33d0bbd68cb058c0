"""Export the archive as transposed CSV sheets that can be corrected and uploaded again.

Sheets can be arbitrarily wide, so a full sheet or record is never held in memory. Respondents are numbered within
sorted ranges, and their fields are quoted and concatenated in strips (chunks of adjacent columns) across the cluster.
Only the final stage handles each file in a single task, which streams the finished strips to storage.
"""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import dirname

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    floor,
    format_string,
    get,
    lit,
    map_concat,
    map_entries,
    map_from_entries,
    regexp_replace,
    repeat,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from sheetpress.functions.answers import answer_values
from sheetpress.functions.csv_text import to_csv_field
from sheetpress.operators.respondents import standing_respondents, with_answers
from sheetpress.operators.sheets import (
    FIRST_RESPONDENT_FIELD,
    RESPONDENTS_PER_CHUNK,
    repartition_by_key,
    partition_count_for_cells,
)
from sheetpress.operators.skew import with_running_totals
from sheetpress.sources.files import Folder
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import ASSESSMENT
from sheetpress.workspace import (
    checkpoint_to_shared_folder,
    new_temp_folder,
    task_count,
)

SHEET_KEY = ("survey_year", "territory", "mode")
BUFFER_BYTES = 2**20

# Labels of the header row and the assessment type row, as spelled in the questionnaire.
HEADER_NAME = "Codigo Territorio"
ASSESSMENT_NAME = "auditoria/balance"


def sheet_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    strip_width: int = RESPONDENTS_PER_CHUNK,
) -> DataFrame:
    """Export current respondents as one sheet per year, territory and mode, and return stats of the written files.

    Respondents are ordered by tax id. The header is followed by one record for each property that any respondent
    has a cell for, sorted by property. Null or absent answers are written as empty fields. File names follow the
    pattern ``2025/Nor-<digest> entidades.csv``, so the mode is detected correctly on re-upload.
    """
    tables = Tables(spark, data_dir)
    folder = Folder(spark, output or new_temp_folder(spark, "sheets"))
    respondents = standing_respondents(tables).select(
        *SHEET_KEY, "nif", "sheet_id", "col_no"
    )
    numbered = checkpoint_to_shared_folder(
        with_running_totals(respondents, SHEET_KEY, ["nif"]).withColumnRenamed(
            "position_total", "width"
        )
    )

    # Key the header by the empty property name, which sorts first and cannot collide with an answer.
    cell_map = map_concat(create_map(lit(""), col("territory")), answer_values())
    num_partitions = partition_count_for_cells(spark, tables["sheet_cells"].count())
    # Sorting the entries gives respondents nearly identical property lists, which compress well in the shuffle.
    respondent_columns = (
        with_answers(numbered, tables, keep=lit(True), tasks=num_partitions)
        .select(
            *SHEET_KEY,
            "width",
            "position",
            map_from_entries(sort_array(map_entries(cell_map))).alias("column"),
        )
        .withColumn("strip", floor(col("position") / strip_width))
    )
    fields = repartition_by_key(
        respondent_columns, [*SHEET_KEY, "strip"], num_partitions
    ).select(
        *SHEET_KEY,
        "width",
        "strip",
        "position",
        explode("column").alias("property", "answer"),
    )
    field = struct("position", to_csv_field(coalesce("answer", lit(""))).alias("text"))
    strips = fields.groupBy(*SHEET_KEY, "width", "strip", "property").agg(
        sort_array(collect_list(field)).alias("fields"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )

    def prepend_delimiters(field: Column, index: Column) -> Column:
        previous_position = coalesce(
            get("fields", index - 1)["position"], field["position"]
        )
        return concat(
            repeat(lit(","), (field["position"] - previous_position).cast("int")),
            field["text"],
        )

    # The digest prevents collisions between codes that differ only in case or in characters invalid in file names.
    territory_slug = regexp_replace(substring("territory", 1, 32), "[^A-Za-z0-9]", "-")
    digest = substring(sha2("territory", 256), 1, 16)
    prop = col("property")
    row_label = (
        when(prop == "", HEADER_NAME)
        .when(prop == ASSESSMENT, ASSESSMENT_NAME)
        .otherwise(prop)
    )
    serialized_strips = strips.withColumns(
        {
            "path": format_string(
                "%d/%s-%s %s.csv", "survey_year", territory_slug, digest, "mode"
            ),
            "opening": concat(lit(","), to_csv_field(row_label), lit(",,")).cast(
                "binary"
            ),
            "text": array_join(transform("fields", prepend_delimiters), "").cast(
                "binary"
            ),
        }
    )
    return _with_file_stats(
        _write_sheets(serialized_strips.drop("fields"), folder), folder
    ).drop("path")


def _write_sheets(strips: DataFrame, folder: Folder) -> DataFrame:
    """Stream each sheet's strips to its file, padding gaps with empty fields, and return one row per file.

    Files are written to a staging directory and moved into place only when complete. Deleting that directory at
    the end of the call also removes partial files left by failed tasks.
    """
    staging_dir = f"_drafts-{uuid.uuid4().hex}"
    output_schema = strips.select(*SHEET_KEY, "path").schema

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (year, territory, mode, path), sheet_strips in groupby(
            rows, itemgetter(*SHEET_KEY, "path")
        ):
            staging_path = folder.locate(f"{staging_dir}/{uuid.uuid4().hex}")
            with folder.system.open_output_stream(
                staging_path, compression=None, buffer_size=BUFFER_BYTES
            ) as file:
                for (_, prefix, width), record_strips in groupby(
                    sheet_strips, itemgetter("property", "opening", "width")
                ):
                    file.write(prefix)
                    position = 0
                    for strip in record_strips:
                        file.write(b"," * (strip["first"] - position) + strip["text"])
                        position = strip["last"]
                    file.write(b"," * (width - position) + b"\n")
            folder.make(dirname(path))
            folder.system.move(staging_path, folder.locate(path))
            yield pa.record_batch(
                [pa.array([year], pa.int32()), [territory], [mode], [path]],
                output_schema.names,
            )

    partitioned = strips.repartition(task_count(strips.sparkSession), "path")
    folder.make(staging_dir)
    try:
        return checkpoint_to_shared_folder(
            partitioned.sortWithinPartitions("path", "property", "strip").mapInArrow(
                write_partition, output_schema
            )
        )
    finally:
        folder.system.delete_dir(folder.locate(staging_dir))


def _with_file_stats(files: DataFrame, folder: Folder) -> DataFrame:
    """Read each file and add ``respondents``, ``records`` (excluding the header), ``size_bytes`` and ``sha256``."""

    def compute_file_stats(path: str) -> dict[str, int | str]:
        digest = hashlib.sha256()
        size = 0
        quote_count = 0
        line_count = 0
        header_fields = 1
        with folder.system.open_input_stream(
            folder.locate(path), compression=None
        ) as file:
            while chunk := file.read(BUFFER_BYTES):
                digest.update(chunk)
                data = np.frombuffer(chunk, np.uint8)
                # Commas and line feeds are delimiters only outside quoted fields, i.e. after an even number of quotes.
                cumulative_quotes = quote_count + np.cumsum(data == ord('"'))
                is_unquoted = cumulative_quotes % 2 == 0
                cumulative_lines = line_count + np.cumsum(
                    is_unquoted & (data == ord("\n"))
                )
                header_fields += np.count_nonzero(
                    is_unquoted & (cumulative_lines == 0) & (data == ord(","))
                )
                size, quote_count, line_count = (
                    size + len(chunk),
                    cumulative_quotes[-1],
                    cumulative_lines[-1],
                )
        respondent_count = header_fields - FIRST_RESPONDENT_FIELD
        return {
            "respondents": respondent_count,
            "records": line_count - 1,
            "size_bytes": size,
            "sha256": digest.hexdigest(),
        }

    @arrow_udf(
        "struct<respondents: long, records: long, size_bytes: long, sha256: string>"
    )
    def file_stats_udf(paths: pa.Array) -> pa.Array:
        return pa.array([compute_file_stats(path) for path in paths.to_pylist()])

    return files.withColumn("measures", file_stats_udf("path")).select(
        *files.columns, "measures.*"
    )
