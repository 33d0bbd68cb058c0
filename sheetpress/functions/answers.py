"""Parsers for headings, property names and answers, and accessors for a respondent's ``answers`` map."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    lower,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    size,
    substring_index,
    when,
)

from sheetpress.functions.expressions import constant
from sheetpress.functions.text import split_and_trim, present, replace_literals


def territory_code(heading: Column) -> Column:
    """Return the heading up to its first dot, since exports suffix duplicate headings as ``Nor.1``, ``Nor.2``."""
    return present(substring_index(heading, ".", 1))


def property_name(typed: Column) -> Column:
    """Normalise a sheet row's raw label to a property name, or null if it is blank."""
    return replace_literals(present(typed), {"/": "_"})


def yes_no(text: Column) -> Column:
    """Parse ``si`` as true and ``no`` as false, case-insensitively. Anything else is null."""
    return constant({"si": True, "no": False}, "map<string, boolean>")[lower(text)]


def language_list(text: Column) -> Column:
    """Split a ``;``-separated answer into distinct lower-case languages. A missing answer gives an empty array."""
    return array_distinct(split_and_trim(lower(text), ";"))


def size_band(worker_count: Column) -> Column:
    """Bucket a worker count into a size band."""
    return (
        when(worker_count.isNull(), "unknown")
        .when(worker_count < 1, "0")
        .when(worker_count < 10, "1-9")
        .when(worker_count < 50, "10-49")
        .otherwise("50+")
    )


def is_indicator() -> Column:
    """Check whether a typed answer belongs to an indicator, i.e. a non-text property whose answers are parsed."""
    return col("kind") != "text"


def is_unparsed() -> Column:
    """Check whether a typed answer is a non-null indicator value that did not parse as a number, flag or reason code."""
    no_parsed_value = (
        col("number").isNull() & col("flag").isNull() & col("reason_code").isNull()
    )
    return is_indicator() & col("answer").isNotNull() & no_parsed_value


def asked(prop: Column | str) -> Column:
    """Check whether a respondent has a cell for the property, even a blank one."""
    return map_contains_key("answers", prop)


def answer(prop: Column | str) -> Column:
    """Return a respondent's raw answer, or null if the value is missing or the property is absent."""
    return col("answers")[prop]["answer"]


def number(prop: Column | str) -> Column:
    """Return a typed respondent's numeric value for the property, if any."""
    return col("answers")[prop]["number"]


def flag(prop: Column | str) -> Column:
    """Return a typed respondent's boolean value for the property, if any."""
    return col("answers")[prop]["flag"]


def reason_code(prop: Column | str) -> Column:
    """Return the reason code a typed respondent gave in place of a value, if any."""
    return col("answers")[prop]["reason_code"]


def answer_values(field: str = "answer") -> Column:
    """Map each of a respondent's properties to its raw answer, or to its ``number`` or ``flag``."""
    return map_from_arrays(map_keys("answers"), map_values("answers")[field])


def lookup_answers(properties: Column) -> Column:
    """Return a respondent's answer for each key of the ``properties`` map, in order.

    Uses a single pass, since each individual lookup would scan the map.
    """
    aligned = map_zip_with(properties, "answers", lambda prop, _, value: value)
    return F.slice(map_values(aligned), 1, size(properties))
