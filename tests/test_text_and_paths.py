from datetime import datetime

import pytest
from pyspark.sql.functions import col, when

from sheetpress.functions import answers, paths, text
from tests.support import evaluate_expression

CASES = {
    text.present: {
        "x": "x",
        " ": " ",
        "na": "na",
        "": None,
        "#N/A N/A": None,
        "-1.#IND": None,
        None: None,
    },
    text.trimmed: {"\t\xa0a b\u3000\n": "a b", "\u200ba": "\u200ba", "  ": ""},
    text.escape_html: {
        "<a href='x'>&\"": "&lt;a href=&#39;x&#39;&gt;&amp;&quot;",
        None: "",
    },
    answers.territory_code: {
        "Nor.1.2": "Nor",
        "Nor ": "Nor ",
        ".1": None,
        "nan.1": None,
    },
    answers.property_name: {"a/b/c": "a_b_c", "N/A": None},
    answers.yes_no: {"sI": True, "NO": False, "Sí": None, "si ": None, "Sİ": None},
    answers.language_list: {"CAS; eus;;cas": ["cas", "eus"], "\xa0;": [], None: []},
    paths.is_sheet: {
        "a.csv": True,
        ".csv": True,
        "a.CSV": False,
        "b/a.csv": False,
        "a.csv\n": False,
    },
    paths.mode_from_name: {
        "a b c.d.csv": "c.d",
        "a .csv": "",
        "a_b.csv": None,
        "a b.txt": None,
    },
    paths.file_stem: {
        " X/0:1. .": "X01",
        "\t X\x7f": "X",
        ". X.1": ". X.1",
        "???": "",
        "X\xa0": "X\xa0",
    },
    paths.is_writable: {
        "html/A/B/.x %20.html": True,
        "html/A/B/C/x.html": False,
        "html/A/../x.html": False,
        "html/A/\0/x.html": False,
        f"html/A/B/{'x' * 250}.html": True,
        f"html/A/B/{'ñ' * 126}.html": False,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = CASES[function]
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, function(col("text")), "text string", cases),
            )
        )
        == cases
    )


def test_allowlist_requires_exact_uppercase_match(spark):
    cases = {
        ("Alt", "BRU, ALT "): True,
        ("Tes", "TE"): False,
        ("Bru", "bru"): False,
        ("Tes", " , "): True,
        ("Tes", None): True,
    }
    allowed = paths.is_allowed(col("code"), col("list"))
    assert evaluate_expression(
        spark, allowed, "code string, list string", cases
    ) == list(cases.values())


def test_run_stamp_uses_madrid_time_regardless_of_session_timezone(spark):
    timestamps = [
        datetime(2025, 10, 26, 0, 30),
        datetime(2025, 10, 26, 1, 30, 0, 999),
        datetime(2025, 3, 9, 1, 30),
    ]
    new_york_session = spark.newSession()
    new_york_session.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert evaluate_expression(
        new_york_session, paths.run_stamp(col("at")), "at timestamp_ntz", timestamps
    ) == [
        "2025-10-26_02-30-00",
        "2025-10-26_02-30-00",
        "2025-03-09_02-30-00",
    ]


def test_merge_maps_keeps_first_value_even_if_null(spark):
    merged = text.merge_maps(col("a"), col("b"))
    rows = [({"x": None}, {"x": "2", "y": "3"}), (None, {"y": "3"})]
    schema = "a map<string, string>, b map<string, string>"
    assert evaluate_expression(spark, merged, schema, rows) == [
        {"x": None, "y": "3"},
        {"y": "3"},
    ]


def test_placeholder_substitution_is_not_recursive(spark):
    markup = col("markup")
    rendered = text.fill_placeholders(
        text.split_on_placeholders(markup),
        text.placeholder_keys(markup),
        lambda key: when(key == "a", "{{a}}$1\\"),
    )
    assert evaluate_expression(
        spark, rendered, "markup string", ["{{a}}-{{b}}-{a}", ""]
    ) == ["{{a}}$1\\--{a}", ""]
