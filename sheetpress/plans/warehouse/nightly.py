"""The nightly rebuild of typed answers and respondents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetpress.functions.answers import is_unparsed
from sheetpress.functions.text import null_to_empty, present
from sheetpress.operators.answers import get_latest_typed_answers
from sheetpress.operators.checks import count_violations, count_duplicate_keys
from sheetpress.operators.respondents import get_archive_respondents
from sheetpress.plans.warehouse.build import Model, build_and_test
from sheetpress.sources.store import TableStore, open_store
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import MODES


def nightly_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild ``typed_answers`` and ``respondents`` from the full archive, and return their ten check results."""
    models = [
        Model("typed_answers", _answers, _answer_checks),
        Model("respondents", _build_respondents, _respondent_checks),
    ]
    return build_and_test(
        models, Tables(spark, data_dir), open_store(spark, output)
    ).drop("model")


def _answers(tables: Tables, store: TableStore) -> DataFrame:
    return get_latest_typed_answers(tables["sheet_cells"], tables["property_registry"])


def _answer_checks(
    answers: DataFrame, tables: Tables, store: TableStore
) -> list[DataFrame]:
    is_flag = col("kind") == "boolean"
    return [
        count_violations(
            answers.filter(is_unparsed()),
            {"flag_accepted": is_flag, "number_accepted": ~is_flag},
        )
    ]


def _build_respondents(tables: Tables, store: TableStore) -> DataFrame:
    return get_archive_respondents(tables).drop("answers")


def _respondent_checks(
    respondents: DataFrame, tables: Tables, store: TableStore
) -> list[DataFrame]:
    """Validate the respondents and check join key uniqueness in the two lookup tables used for their pages."""
    violations = {
        "nif_not_null": col("nif").isNull(),
        "name_not_null": col("name").isNull(),
        "sheet_known": col("arrived_at").isNull(),
        "mode_accepted": ~null_to_empty(col("mode")).isin(*MODES),
        "territory_known": ~col("known_territory"),
    }
    territory_codes = tables["territories"].select(present(col("code")).alias("key"))
    message_keys = tables["message_catalog"].select(
        present(col("msg_key")).alias("key")
    )
    return [
        count_violations(respondents, violations),
        count_duplicate_keys("nif_unique", respondents, ["sheet_id", "nif"]),
        count_duplicate_keys("territory_code_unique", territory_codes, ["key"]),
        count_duplicate_keys("message_key_unique", message_keys, ["key"]),
    ]
