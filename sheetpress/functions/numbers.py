"""Number parsing and formatting for the Spanish locale."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    concat,
    format_number,
    get,
    greatest,
    lit,
    log10,
    log2,
    lpad,
    regexp_replace,
    rint,
    split,
    transform,
    when,
)

from sheetpress.functions.expressions import let
from sheetpress.functions.text import null_to_empty, replace_literals, trimmed

# Possessive quantifiers prevent backtracking, so even a million-digit cell is rejected in one pass.
_SPACE = r"\p{IsWhite_Space}*+"
_NUMBER = rf"\A{_SPACE}[+-]?+(?:[0-9]++[.,]?+[0-9]*+|[.,][0-9]++)(?:[eE][+-]?+[0-9]++)?+{_SPACE}\z"

# At or above this magnitude every double is an integer, and the JVM prints only its leading digits exactly.
_WHOLE_DOUBLE_THRESHOLD = 2.0**53


def strip_amount_formatting(text: Column) -> Column:
    """Remove spaces, euro signs and thousands separators (dots) from an amount."""
    return replace_literals(text, {" ": "", "€": "", ".": ""})


def parse_number(text: Column) -> Column:
    """Parse a number with a decimal comma or point; null if invalid. A large exponent can overflow to infinity."""
    return when(
        text.rlike(_NUMBER),
        trimmed(replace_literals(text, {",": "."})).try_cast("double"),
    )


def finite_or_null(number: Column) -> Column:
    """Return the number if it is finite, otherwise null. Negative zero is normalised to zero."""
    return when(F.abs(number) < math.inf, number + 0.0)


def parse_finite_number(text: Column) -> Column:
    """Parse a number with a decimal comma or point; null if invalid or infinite."""
    return finite_or_null(parse_number(text))


def parse_locale_number(text: Column) -> Column:
    """Parse an amount like ``12.345,67 €``. Dots are always thousands separators, so ``12.5`` is 125."""
    return parse_finite_number(strip_amount_formatting(text))


def is_numeric(text: Column) -> Column:
    """Check whether ``parse_finite_number`` can parse the text."""
    return parse_finite_number(text).isNotNull()


def parse_int_or_zero(text: Column) -> Column:
    """Parse a number in decimal-point notation and truncate it to a long; 0 for other text or on overflow."""
    return coalesce(
        when(~text.contains(","), parse_finite_number(text)).try_cast("long"), lit(0)
    )


def round_half_even(number: Column) -> Column:
    """Round to the nearest integer, with ties to even. Negative zero is normalised to zero."""
    return rint(number) + 0.0


def magnitude_scale(number: Column) -> Column:
    """Return 0 for units, 1 for thousands and 2 for millions and above. Negative numbers always give 0."""
    return (
        when(number / 1000 >= 1000, 2)
        .when(number >= 1000, 1)
        .when(number.isNotNull(), 0)
    )


def scaled(number: Column) -> Column:
    """Scale the number to the unit given by its ``magnitude_scale``."""
    thousands = number / 1000
    return (
        when(thousands >= 1000, thousands / 1000)
        .when(number >= 1000, thousands)
        .otherwise(number)
    )


def format_compact_number(number: Column, thousands_suffix: Column) -> Column:
    """Format a number in compact notation, such as ``950``, ``12,3mil`` or ``2,6M``."""
    scale = magnitude_scale(number)
    suffix = when(scale == 2, "M").when(scale == 1, thousands_suffix)
    # Fast path: most answers are counts or integer percentages, which need no scaling or decimal formatting.
    is_small_int = (number > 0) & (number < 1000) & (number == rint(number))
    formatted = concat(let(scaled(number), _format_one_decimal), null_to_empty(suffix))
    return when(is_small_int, number.cast("long").cast("string")).otherwise(formatted)


def format_plain_number(number: Column) -> Column:
    """Format a number without thousands separators. Integers have no exponent or trailing ``.0``."""
    return (
        when(F.abs(number) >= _WHOLE_DOUBLE_THRESHOLD, _format_large_double(number))
        .when(number == rint(number), number.try_cast("long").cast("string"))
        .otherwise(number.cast("string"))
    )


def _format_one_decimal(number: Column) -> Column:
    # format_number rounds the binary value, so 1.15 gives 1.1; round and format_string would give 1.2.
    default_text = replace_literals(format_number(number, 1), {".0": "", ".": ","})
    large_number_text = regexp_replace(
        _format_large_double(number), r"(?<=[0-9])(?=(?:[0-9]{3})+$)", ","
    )
    return when(F.abs(number) >= _WHOLE_DOUBLE_THRESHOLD, large_number_text).otherwise(
        default_text
    )


def _format_large_double(number: Column) -> Column:
    """Format a large double exactly by halving it until it fits in a long, then doubling it back digit by digit."""

    def double_digits(digits: Column, _: Column) -> Column:
        return transform(
            digits,
            lambda digit, i: digit * 2 % 10
            + when(get(digits, i + 1) >= 5, 1).otherwise(0),
        )

    magnitude = F.abs(number)
    exponent = log2(magnitude).cast("int") - 54
    mantissa = (
        (magnitude / F.pow(2.0, greatest(exponent, lit(0))))
        .try_cast("long")
        .cast("string")
    )
    digits = split(lpad(mantissa, log10(magnitude).cast("int") + 2, "0"), "").cast(
        "array<int>"
    )
    text = array_join(
        aggregate(array_repeat(lit(0), exponent), digits, double_digits), ""
    )
    return regexp_replace(text, lit("^0*"), when(number < 0, "-").otherwise(""))
