"""The input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

# All timestamps are UTC.
SCHEMAS = {
    "inbox_files": "file_id bigint, file_name string, uploaded_at timestamp_ntz, file_text string",
    "upload_years": "statement_id bigint, file_id bigint, survey_year int, stated_at timestamp_ntz",
    "landed_sheets": "sheet_id bigint, file_name string, survey_year int, landed_at timestamp_ntz",
    "sheet_cells": (
        "sheet_id bigint, col_no int, row_no int, heading string, property string, cell string, "
        "loaded_at timestamp_ntz"
    ),
    "name_requests": (
        "request_id bigint, sheet_id bigint, typed_name string, pick string, regenerate boolean, "
        "requested_at timestamp_ntz"
    ),
    "output_files": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
    "report_runs": (
        "run_id bigint, logical_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "outcome string, territory_list string, language_list string"
    ),
    "territories": "line_no bigint, code string, logo_1 string, logo_2 string, web string, email string",
    "message_catalog": (
        "line_no bigint, msg_key string, castellano string, english string, catala string, euskera string, "
        "galego string, asturianu string"
    ),
    "bundle_files": "file_name string, file_text string",
    "property_registry": (
        "property string, kind string, label_key string, shown_in array<string>, note_codes array<string>"
    ),
    "page_layouts": "layout_name string, markup string",
}


class Tables:
    """Input tables by name, read from ``<folder>/<name>.parquet`` unless overridden with a DataFrame."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        unknown = sorted(overrides.keys() - SCHEMAS.keys())
        if unknown:
            raise ValueError(f"Unknown tables: {', '.join(unknown)}")
        self.spark = spark
        self._folder = folder
        self._given = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self._folder is None:
            raise KeyError(
                f"The table {name} is needed, but neither it nor a folder was given."
            )
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self._folder, **{**self._given, **overrides})
