"""Display rules for report pages. A page is a typed respondent row with ``lang`` and ``messages`` columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    map_entries,
    map_filter,
    map_values,
    struct,
    transform,
    when,
    zip_with,
)

from sheetpress.functions import display
from sheetpress.functions.answers import lookup_answers, number, reason_code
from sheetpress.functions.expressions import built_once, constant, let
from sheetpress.functions.numbers import format_compact_number, format_plain_number
from sheetpress.report_design import HEADCOUNT_NOTE_KEYS, Style
from sheetpress.vocabulary import (
    CARE_SPACES,
    INCOME_SHARES,
    LABOUR_RULES,
    ORGANISATIONS,
    PROFIT_SPLIT,
)


def field_styles(fields_by_mode: Mapping[str, Mapping[str, Style]]) -> Column:
    """Return the property-to-style map for the page's mode."""
    styles = {
        mode: {prop: style.value for prop, style in fields.items()}
        for mode, fields in fields_by_mode.items()
    }
    return constant(styles, "map<string, map<string, string>>")[col("mode")]


@built_once
def shown_values() -> Column:
    """Return the display text for each property in the page's ``styles`` column, in order.

    Fields are stored as data, so a single small expression mapped over them formats the whole report.
    """
    lang = col("lang")

    def format_value(
        value: Column, style: Column, thousand_word: Column, profit_code: Column
    ) -> Column:
        text = value["answer"]
        amount = value["number"]
        flag = value["flag"]

        def add_unit(formatted: Column) -> Column:
            return (
                when(style == Style.PERCENT.value, display.percent(formatted, lang))
                .when(style == Style.MONEY.value, display.money(formatted))
                .when(
                    style == Style.PROFIT.value, display.profit(formatted, profit_code)
                )
                .when(
                    style == Style.HEADCOUNT.value, display.headcount(formatted, amount)
                )
                .otherwise(display.value_or_star(formatted))
            )

        return (
            when(style == Style.YES_OR_NO.value, display.two_state_mark(flag))
            .when(style == Style.YES_NO_OR_BLANK.value, display.three_state_mark(flag))
            .when(style == Style.AS_TYPED.value, display.numeric_or_star(text, amount))
            .when(
                style == Style.HEADCOUNT_AS_TYPED.value, display.headcount(text, amount)
            )
            .when(
                style == Style.GAP.value,
                let(
                    format_plain_number(F.abs(amount)),
                    lambda gap: display.percent(gap, lang),
                ),
            )
            .when(
                style != Style.CHART.value,
                let(format_compact_number(amount, thousand_word), add_unit),
            )
        )

    styles = col("styles")
    return let(
        array(col("messages")[display.THOUSAND_WORD], reason_code(PROFIT_SPLIT[0])),
        lambda context: zip_with(
            lookup_answers(styles),
            map_values(styles),
            lambda value, style: format_value(value, style, context[0], context[1]),
        ),
    )


def income_shares() -> Column:
    """Return the three income shares, defaulting to 0 where there is no numeric value."""
    return array(*(coalesce(number(prop), lit(0.0)) for prop in INCOME_SHARES))


def code_notes() -> Column:
    """Return ``property`` and ``note_key`` for each answer whose reason code maps to a note."""
    entries_with_notes = map_entries(
        map_filter("answers", lambda _, value: value["note_key"].isNotNull())
    )
    return transform(
        entries_with_notes,
        lambda entry: struct(
            entry["key"].alias("property"), entry["value"]["note_key"].alias("note_key")
        ),
    )


def shown_notes() -> Column:
    """Return ``property`` and ``note_key`` for each note on the page. Only organisation pages have notes."""
    is_care_note_hidden = display.hides_care_note(reason_code(LABOUR_RULES))
    reason_notes = F.filter(
        code_notes(),
        lambda note: ~((note["property"] == CARE_SPACES) & is_care_note_hidden),
    )
    headcount_notes = constant(
        [
            {"property": prop, "note_key": key}
            for prop, key in HEADCOUNT_NOTE_KEYS.items()
        ],
        "array<struct<property: string, note_key: string>>",
    )
    zero_headcount_notes = F.filter(
        headcount_notes, lambda note: coalesce(number(note["property"]), lit(0.0)) == 0
    )
    return when(
        col("mode") == ORGANISATIONS, concat(reason_notes, zero_headcount_notes)
    ).otherwise(array())
