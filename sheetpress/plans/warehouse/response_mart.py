"""A small star schema for questionnaire response rates."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, transform_values, year

from sheetpress.functions.paths import mode_from_name
from sheetpress.functions.text import null_to_empty
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.checks import (
    count_violations,
    count_orphan_rows,
    count_duplicate_keys,
)
from sheetpress.operators.respondents import build_full_records
from sheetpress.plans.warehouse.build import Model, build_and_test
from sheetpress.sources.store import TableStore, open_store
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import MODES

_RATE_KEY = ["survey_year", "mode", "property"]


def warehouse_models_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    select: Iterable[str] = (),
) -> DataFrame:
    """Build and test the selected models (default: all), and return one row per model and check.

    The models are ``sheets``, ``submissions`` and ``response_rates``. Unselected models are not rebuilt,
    and downstream models read their existing tables.
    """
    models = [
        Model("sheets", _build_sheets, _sheet_checks),
        Model("submissions", _build_submissions, _submission_checks),
        Model("response_rates", _build_response_rates, _rate_checks),
    ]
    select = set(select)
    unknown = select - {model.name for model in models}
    if unknown:
        raise ValueError(f"There is no model named {', '.join(sorted(unknown))}.")
    selected_models = [model for model in models if model.name in select or not select]
    return build_and_test(
        selected_models, Tables(spark, data_dir), open_store(spark, output)
    )


def _build_sheets(tables: Tables, store: TableStore) -> DataFrame:
    return tables["landed_sheets"].withColumn("mode", mode_from_name(col("file_name")))


def _sheet_checks(
    sheets: DataFrame, tables: Tables, store: TableStore
) -> list[DataFrame]:
    violations = {
        "mode_accepted": ~null_to_empty(col("mode")).isin(*MODES),
        "not_landed_before_its_year": year("landed_at") < col("survey_year"),
    }
    return [
        count_violations(sheets, violations),
        count_duplicate_keys("sheet_unique", sheets, ["sheet_id"]),
    ]


def _build_submissions(tables: Tables, store: TableStore) -> DataFrame:
    """Build one row per respondent, with a map from each property asked to whether it was answered."""
    answered = transform_values("answers", lambda _, value: value["answer"].isNotNull())
    records = build_full_records(tables["sheet_cells"])
    return records.select(
        *RESPONDENT_KEY, "territory", "nif", "name", answered.alias("answered")
    )


def _submission_checks(
    submissions: DataFrame, tables: Tables, store: TableStore
) -> list[DataFrame]:
    violations = {
        "nif_not_null": col("nif").isNull(),
        "territory_not_null": col("territory").isNull(),
    }
    return [
        count_violations(submissions, violations),
        count_duplicate_keys("respondent_unique", submissions, RESPONDENT_KEY),
        count_orphan_rows(
            "sheet_known", submissions, store.read("sheets"), ["sheet_id"]
        ),
    ]


def _build_response_rates(tables: Tables, store: TableStore) -> DataFrame:
    submissions = store.read("submissions").join(
        store.read("sheets").filter(col("mode").isin(*MODES)), "sheet_id"
    )
    answers = submissions.select(
        "survey_year", "mode", explode("answered").alias("property", "is_answered")
    )
    counts = answers.groupBy(*_RATE_KEY).agg(
        count("*").alias("asked"), count_if("is_answered").alias("answered")
    )
    return counts.withColumn("rate", col("answered") / col("asked"))


def _rate_checks(
    rates: DataFrame, tables: Tables, store: TableStore
) -> list[DataFrame]:
    unanswered = count_violations(rates, {"answered_by_someone": col("rate") == 0})
    return [unanswered, count_duplicate_keys("rate_unique", rates, _RATE_KEY)]
