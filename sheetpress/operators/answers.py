"""Transform raw cells into answers: clean them, convert them by kind, and keep the last row for each property."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    when,
)

from sheetpress.functions.answers import property_name, yes_no
from sheetpress.functions.expressions import built_once, expand_struct, let
from sheetpress.functions.numbers import (
    strip_amount_formatting,
    finite_or_null,
    round_half_even,
    parse_number,
)
from sheetpress.functions.text import present
from sheetpress.vocabulary import AMOUNT_KINDS, INDICATOR_KINDS, REASON_CODES
from sheetpress.workspace import broadcast_if_small

RESPONDENT_KEY = ("sheet_id", "col_no")
CELL_KEY = (*RESPONDENT_KEY, "row_no")
TYPED_VALUE_COLUMNS = ("kind", "answer", "number", "flag", "reason_code", "note_key")


def clean_cells(cells: DataFrame) -> DataFrame:
    """Normalize the ``property`` of raw cells (null if unnamed) and add ``answer`` (null if missing)."""
    return cells.withColumns(_cleaning_expressions())


def with_typed_values(answers: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``kind`` and the ``number``, ``flag`` or ``reason_code`` parsed from each ``answer``.

    ``note_key`` holds the reason code if the registry lists it among the property's note codes.
    ``takes_notes`` indicates whether the property has any note codes.
    """
    registry_exprs, answer_exprs, parse_exprs, typed_values = _conversion_steps()
    indicators = registry.filter(col("kind").isin(*INDICATOR_KINDS)).select(
        "property", "kind", "note_codes"
    )
    enriched = answers.join(
        broadcast_if_small(indicators.withColumns(registry_exprs)), "property", "left"
    )
    enriched = enriched.withColumns(answer_exprs).withColumns(parse_exprs)
    return enriched.select(
        *answers.columns, "kind", "takes_notes", expand_struct(typed_values)
    )


def answer_entry(value_columns: Iterable[str]) -> Column:
    """Build the struct that ``answers_map`` aggregates from a cleaned cell; null if ``property`` is null."""
    entry = struct("property", "row_no", struct(*value_columns).alias("value"))
    return when(col("property").isNotNull(), entry).alias("entry")


@built_once
def answers_map(copies: bool = True) -> Column:
    """Aggregate one respondent's entries into a map, keeping each property's last row even if it is blank.

    ``collect_set`` deduplicates before the shuffle, so it holds one entry per questionnaire row regardless of the
    number of respondents or deliveries. If no duplicates are expected, ``copies=False`` builds the same map with
    the cheaper ``collect_list``.
    """

    def to_map(entries: Column) -> Column:
        return map_from_arrays(entries["property"], entries["value"])

    def to_deduplicated_map(sorted_entries: Column) -> Column:
        latest = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["property"].eqNullSafe(
                get(sorted_entries, i + 1)["property"]
            ),
        )
        return let(latest, to_map)

    collected = collect_set("entry") if copies else collect_list("entry")
    has_unique_keys = size(array_distinct(collected["property"])) == size(collected)
    return (
        when(has_unique_keys, to_map(collected))
        .otherwise(let(sort_array(collected), to_deduplicated_map))
        .alias("answers")
    )


def get_latest_typed_answers(cells: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest typed answer for each respondent and property present in ``cells``."""
    entries = clean_cells(cells).select(*RESPONDENT_KEY, answer_entry(["answer"]))
    answers = explode_answers(
        entries.groupBy(*RESPONDENT_KEY).agg(answers_map()), *RESPONDENT_KEY
    )
    return with_typed_values(answers, registry).select(
        *RESPONDENT_KEY, "property", *TYPED_VALUE_COLUMNS
    )


def explode_answers(respondents: DataFrame, *columns: str) -> DataFrame:
    """Explode ``answers`` into long format: the given columns, ``property`` and the fields of its answer."""
    exploded = respondents.select(
        *columns, explode("answers").alias("property", "value")
    )
    return exploded.select(*columns, "property", "value.*")


@built_once
def _cleaning_expressions() -> dict[str, Column]:
    return {"property": property_name(col("property")), "answer": present(col("cell"))}


@built_once
def _conversion_steps() -> (
    tuple[dict[str, Column], dict[str, Column], dict[str, Column], Column]
):
    """Build the type conversion expressions.

    They run for every cell, so each step is a separate projection to keep it within codegen.
    """
    kind, text, stripped, value, code = (
        col(name) for name in ("kind", "answer", "bare", "value", "code")
    )
    registry_exprs = {
        "is_amount": kind.isin(*AMOUNT_KINDS),
        "is_whole": kind == "int",
        "is_flag": kind == "boolean",
        "takes_notes": array_size("note_codes") > 0,
    }
    answer_exprs = {
        "kind": coalesce(kind, lit("text")),
        "bare": when(col("is_amount"), strip_amount_formatting(text)).when(
            kind.isNotNull(), text
        ),
    }
    parse_exprs = {
        "value": when(~col("is_flag"), parse_number(stripped)),
        "code": when(stripped.isin(*REASON_CODES), stripped),
    }
    typed_values = struct(
        finite_or_null(
            when(col("is_whole"), round_half_even(value)).otherwise(value)
        ).alias("number"),
        when(col("is_flag"), yes_no(stripped)).alias("flag"),
        code.alias("reason_code"),
        when(array_contains("note_codes", code), code).alias("note_key"),
    )
    return registry_exprs, answer_exprs, parse_exprs, typed_values
