"""Queries that parse cell text into typed values. Each returns one row per input cell, without a shuffle."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sheetpress.functions import numbers
from sheetpress.functions.answers import yes_no
from sheetpress.operators.answers import CELL_KEY, clean_cells, with_typed_values
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import AMOUNT_KINDS
from sheetpress.workspace import broadcast_if_small


def present_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw cell with its cleaned answer, which is null for blanks and markers such as ``#N/A``."""
    return clean_cells(Tables(spark, data_dir)["sheet_cells"]).select(
        *CELL_KEY, "cell", "answer"
    )


def typed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cell according to its property's kind, including cells superseded by a later row."""
    tables = Tables(spark, data_dir)
    typed = with_typed_values(
        clean_cells(tables["sheet_cells"]), tables["property_registry"]
    )
    return typed.select(
        *CELL_KEY, "property", "kind", "answer", "number", "flag", "reason_code"
    )


def locale_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts in the Spanish number format, without rounding."""
    return _convert_cells(
        Tables(spark, data_dir),
        AMOUNT_KINDS,
        number=numbers.parse_locale_number(col("answer")),
    )


def whole_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse integer amounts, rounding half to even."""
    return _convert_cells(
        Tables(spark, data_dir), ["int"], number=_parse_rounded_amount()
    )


def scaled_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale integer amounts to units (scale 0), thousands (1) or millions (2)."""
    amounts = whole_amounts(spark, data_dir)
    number = col("number")
    return amounts.withColumns(
        {"scale": numbers.magnitude_scale(number), "scaled": numbers.scaled(number)}
    )


def compact_figures(
    spark: SparkSession, data_dir: str, thousand_word: str = "K"
) -> DataFrame:
    """Format integer amounts in compact notation."""
    figure = numbers.format_compact_number(col("number"), lit(thousand_word))
    return whole_amounts(spark, data_dir).withColumn("figure", figure)


def yes_no_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each yes/no cell into a flag."""
    return _convert_cells(
        Tables(spark, data_dir), ["boolean"], flag=yes_no(col("answer"))
    )


def comma_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each number-or-text cell as a number, treating a dot as a decimal point."""
    return _convert_cells(
        Tables(spark, data_dir),
        ["combined"],
        number=numbers.parse_finite_number(col("answer")),
    )


def numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each number-or-text cell is numeric."""
    return _convert_cells(
        Tables(spark, data_dir),
        ["combined"],
        is_numeric=numbers.is_numeric(col("answer")),
    )


def lenient_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer part of each number-or-text cell, defaulting to 0."""
    return _convert_cells(
        Tables(spark, data_dir),
        ["combined"],
        whole_part=numbers.parse_int_or_zero(col("answer")),
    )


def _parse_rounded_amount() -> Column:
    return numbers.round_half_even(numbers.parse_locale_number(col("answer")))


def _convert_cells(
    tables: Tables, kinds: Iterable[str], **columns: Column
) -> DataFrame:
    properties = tables["property_registry"].filter(col("kind").isin(*kinds))
    cells = clean_cells(tables["sheet_cells"]).join(
        broadcast_if_small(properties), "property", "left_semi"
    )
    return cells.select(*CELL_KEY, "property", "answer").withColumns(columns)
