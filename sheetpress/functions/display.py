"""Formatting rules for answers in reports. ``messages`` is the translation map for the page's language, or null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    array_size,
    coalesce,
    lit,
    lower,
    replace,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from sheetpress.functions.expressions import let
from sheetpress.functions.numbers import format_plain_number
from sheetpress.functions.text import concat_text, null_to_empty
from sheetpress.vocabulary import (
    BASQUE,
    LABOUR_CODES,
    NO_PROFIT_CODE,
    PAY_GAP,
    SELF_EMPLOYED,
)

NO_VALUE, YES, NO = "*", "✔", "✗"

# Message catalog keys used by the formatting rules.
BALANCE_TITLE, AUDIT_TITLE = "TXT001", "TXT002"
MEN_EARN_MORE = "TXT025"
WOMEN_EARN_MORE = "TXT026"
SLICE_LABELS = ("TXT052", "TXT053", "TXT054")
THOUSAND_WORD = "TXT059"
PROMOTER_LABEL, PARTNER_LABEL = "TXT060", "TXT061"
YES_LABEL, NO_LABEL = "TXT076", "TXT077"


def value_or_star(value: Column) -> Column:
    """Return the formatted value, or an asterisk if it is null."""
    return coalesce(value, lit(NO_VALUE))


def percent(value: Column, lang: Column) -> Column:
    """Format a percentage as ``40%``, or ``%40`` in Basque."""
    return value_or_star(
        when(lang == BASQUE, concat_text("%", value)).otherwise(concat_text(value, "%"))
    )


def money(amount: Column) -> Column:
    """Append the euro sign to a compactly formatted amount."""
    return value_or_star(concat_text(amount, "€"))


def profit(amount: Column, first_reason_code: Column) -> Column:
    """Format one profit distribution amount. A "no profit" code on the first amount masks all of them."""
    return when(first_reason_code == NO_PROFIT_CODE, NO_VALUE).otherwise(money(amount))


def numeric_or_star(text: Column, number: Column) -> Column:
    """Return the raw answer if it parsed as a number, otherwise an asterisk."""
    return value_or_star(when(number.isNotNull(), text))


def headcount(formatted_count: Column, count: Column) -> Column:
    """Return the formatted headcount, or null if it is zero or missing, in which case a note is shown instead."""
    return when(count != 0, formatted_count)


def two_state_mark(flag: Column) -> Column:
    """Return a tick for true, and a cross for false or null."""
    return when(flag, YES).otherwise(NO)


def three_state_mark(flag: Column) -> Column:
    """Return a tick for true, a cross for false, and an empty string for null."""
    return when(flag, YES).when(~flag, NO).otherwise("")


def note_text(messages: Column, note_key: Column) -> Column:
    """Format a footnote. Only the asterisk is shown if the translation is missing."""
    return concat_text("* ", null_to_empty(messages[note_key]))


def hides_care_note(labour_rules_code: Column) -> Column:
    """Check whether to hide the care spaces note because the labour rules note directly below it covers both."""
    return coalesce(labour_rules_code.isin(*LABOUR_CODES), lit(False))


def title_key(assessment: Column) -> Column:
    """Return the balance title key for ``bal``, and the audit title key for any other answer."""
    return when(lower(assessment) == "bal", BALANCE_TITLE).otherwise(AUDIT_TITLE)


def title(assessment: Column, messages: Column, year: Column) -> Column:
    """Build the title, split after its second word. If the translation is missing, the year is also null."""
    key = title_key(assessment)
    return let(
        split(messages[key], " "),
        lambda words: struct(
            key.alias("title_key"),
            array_join(F.slice(words, 1, 2), " ").alias("title_lead"),
            array_join(F.slice(words, 3, array_size(words)), " ").alias("title_rest"),
            when(words.isNotNull(), year).alias("title_year"),
        ),
    )


def pay_gap(gap: Column, messages: Column, lang: Column) -> Column:
    """Format the absolute pay gap and a sentence on who earns more, substituting the gap for the ``ind97`` placeholder."""
    key = when(gap >= 0, MEN_EARN_MORE).when(gap < 0, WOMEN_EARN_MORE)
    return let(
        format_plain_number(F.abs(gap)),
        lambda gap_text: struct(
            percent(gap_text, lang).alias("figure"),
            key.alias("sentence_key"),
            replace(messages[key], lit(PAY_GAP), gap_text).alias("sentence"),
        ),
    )


def income_slices(shares: Column, messages: Column, lang: Column) -> Column:
    """Build the labelled slices of the income pie chart. Shares are not normalised, and zero gets a null ``figure``."""
    label_keys = lit(list(SLICE_LABELS))
    return transform(
        shares,
        lambda share, i: struct(
            (i + 1).alias("slice_no"),
            share.alias("share"),
            messages[label_keys[i]].alias("label"),
            when(share != 0, percent(format_plain_number(share), lang)).alias("figure"),
        ),
    )


def pie_start_angle(shares: Column, mode: Column) -> Column:
    """Return the start angle, in degrees, that keeps the labels of small slices from overlapping."""
    num_large_slices = size(F.filter(shares, lambda share: share >= 40))
    min_nonzero_share = array_min(array_remove(shares, 0.0))
    return (
        when(mode == SELF_EMPLOYED, 100.0)
        .when(num_large_slices == 2, 0.0)
        .when(num_large_slices == 1, 90.0)
        .otherwise(coalesce(90 + 3.6 * min_nonzero_share, lit(45.0)))
    )


def footer_labels(messages: Column) -> Column:
    """Build the footer's promoter and partner labels and the tick/cross legend."""
    return struct(
        upper(null_to_empty(messages[PROMOTER_LABEL])).alias("promoter_label"),
        upper(null_to_empty(messages[PARTNER_LABEL])).alias("partner_label"),
        concat_text(f"{YES}=", null_to_empty(messages[YES_LABEL])).alias("legend_yes"),
        concat_text(f"{NO}=", null_to_empty(messages[NO_LABEL])).alias("legend_no"),
    )


def footer_logos(*logos: Column | str) -> Column:
    """Return the logos as an array, dropping empty strings."""
    return array_remove(array(*logos), "")
