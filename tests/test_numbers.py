import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from sheetpress.functions import numbers
from sheetpress.functions.text import WHITE_SPACE
from tests.support import evaluate_expression

few_examples = settings(max_examples=8, deadline=None, database=None)

AMOUNTS = {
    "0": (0, "0"),
    "2,5": (2, "2"),
    "3,5": (4, "4"),
    "-0,4": (0, "0"),
    "12.5": (125, "125"),
    "999,5": (1000, "1K"),
    "1.050": (1050, "1,1K"),
    "1.150": (1150, "1,1K"),
    "1.250": (1250, "1,2K"),
    "12.345,67 €": (12346, "12,3K"),
    "12.345,67\xa0€": (12346, "12,3K"),
    "999.949": (999949, "999,9K"),
    "999.950": (999950, "1,000K"),
    "1.000.000": (1e6, "1M"),
    "1.234.567.890": (1234567890, "1,234,6M"),
    "-1.234": (-1234, "-1,234"),
    "2,25E+04": (22500, "22,5K"),
    **dict.fromkeys(
        ["E3", "12,5%", "inf", "1e999", "1_000", "1d", "0x1p3"], (None, None)
    ),
    **dict.fromkeys(["1\xa0000", "\x015", "", None], (None, None)),
}


def format_compact(number: float) -> str:
    scale = 0
    while number >= 1000 and scale < 2:
        number, scale = number / 1000, scale + 1
    return f"{number:,.1f}".removesuffix(".0").replace(".", ",") + ("", "K", "M")[scale]


def test_amounts_are_parsed_and_formatted_compactly(spark):
    number = numbers.round_half_even(numbers.parse_locale_number(col("text")))
    actual = evaluate_expression(
        spark,
        struct(number, numbers.format_compact_number(number, lit("K"))),
        "text string",
        AMOUNTS,
    )
    assert dict(zip(AMOUNTS, map(tuple, actual))) == AMOUNTS


def test_negative_zero_is_normalized(spark):
    number = numbers.parse_finite_number(col("text"))
    actual = evaluate_expression(
        spark,
        array(number, numbers.round_half_even(number - 0.25)),
        "text string",
        ["-0", "-1e-999"],
    )
    assert [math.copysign(1, zero) for zeros in actual for zero in zeros] == [1] * 4


def test_rounding_ties_match_python_float_formatting(spark):
    ties = [float(number) for number in range(1050, 1_000_000, 100)] + [
        number * 1e4 for number in range(105, 9000, 10)
    ]
    actual = evaluate_expression(
        spark,
        numbers.format_compact_number(col("number"), lit("K")),
        "number double",
        ties,
    )
    assert actual == [format_compact(number) for number in ties]


@few_examples
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=40, max_size=40)
)
def test_whole_numbers_of_any_size_format_without_losing_digits(spark, floats):
    whole_numbers = [round(number, 0) + 0.0 for number in floats] + [
        2.0**53,
        -(2.0**63),
        1e22,
        1e23,
        1.7976931348623157e308,
    ]
    whole_numbers += [float(3**power) for power in range(30, 50)]
    formatted = struct(
        numbers.format_plain_number(col("number")),
        numbers.format_compact_number(col("number"), lit("K")),
    )
    actual = evaluate_expression(spark, formatted, "number double", whole_numbers)
    assert list(map(tuple, actual)) == [
        (str(int(number)), format_compact(number)) for number in whole_numbers
    ]


@few_examples
@given(
    st.lists(
        st.text("0123456789.,eE+- \t\xa0€d", max_size=6) | st.text(max_size=3),
        min_size=200,
        max_size=200,
    )
)
def test_arbitrary_text_parses_to_number_or_null(spark, texts):
    def parse_expected(text: str) -> float | None:
        normalized = text.replace(",", ".").strip(WHITE_SPACE)
        is_number = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", normalized
        )
        return (
            float(normalized)
            if is_number and math.isfinite(float(normalized))
            else None
        )

    assert evaluate_expression(
        spark, numbers.parse_finite_number(col("text")), "text string", texts
    ) == list(map(parse_expected, texts))


def test_long_cell_is_parsed_without_truncation(spark):
    texts = ["1" * 200_000 + "x", "0" * 200_000 + "7"]
    assert evaluate_expression(
        spark, numbers.parse_locale_number(col("text")), "text string", texts
    ) == [None, 7]


def test_parse_int_truncates_or_defaults_to_zero(spark):
    cases = {"7": 7, " -2.9 ": -2, "1e3": 1000, "2,5": 0, "E4": 0, "1e30": 0, None: 0}
    assert evaluate_expression(
        spark, numbers.parse_int_or_zero(col("text")), "text string", cases
    ) == list(cases.values())
