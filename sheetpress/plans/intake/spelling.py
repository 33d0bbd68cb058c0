"""Detect typos that cause a respondent's report, or one of its figures, to be omitted."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    transform,
    when,
)

from sheetpress.functions.answers import territory_code
from sheetpress.functions.text import present, trimmed
from sheetpress.operators.sheets import explode_sheet_records
from sheetpress.sources.tables import Tables
from sheetpress.workspace import broadcast_if_small


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown territories and properties in uploads that match a known value after trimming and lowercasing.

    Returns one row per sheet, ``typed`` value and ``suggestion``. ``occurrences`` counts the columns or rows affected.
    """
    tables = Tables(spark, data_dir)
    headings = when(col("row_no") == 0, transform("headings", territory_code))
    value_arrays = explode_sheet_records(tables["inbox_files"]).select(
        "file_id",
        headings.alias("territory"),
        array(present(col("property"))).alias("property"),
    )
    input_values = value_arrays.unpivot(
        "file_id", ["territory", "property"], "sort", "texts"
    ).withColumn("typed", explode("texts"))
    value_counts = input_values.groupBy("file_id", "sort", "typed").agg(
        count("*").alias("occurrences")
    )

    codes = tables["territories"].select(
        lit("territory").alias("sort"), col("code").alias("known")
    )
    names = tables["property_registry"].select(
        lit("property").alias("sort"), col("property").alias("known")
    )
    spellings = codes.unionByName(names).groupBy(
        "sort", _normalize_text(col("known")).alias("loose")
    )
    spellings = broadcast_if_small(spellings.agg(collect_set("known").alias("known")))

    matched = value_counts.withColumn("loose", _normalize_text(col("typed"))).join(
        spellings, ["sort", "loose"]
    )
    return matched.filter(~array_contains("known", col("typed"))).select(
        "file_id", "sort", "typed", explode("known").alias("suggestion"), "occurrences"
    )


def _normalize_text(text: Column) -> Column:
    return lower(trimmed(text))
