"""Respondent tables that are updated incrementally rather than fully rebuilt."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from sheetpress.functions.answers import number
from sheetpress.operators.respondents import (
    ARRIVAL_ORDER,
    get_inbox_respondents,
    deduplicate_by_key,
    filter_sheets,
    standing_respondents,
    filter_valid_respondents,
    valid_respondents,
)
from sheetpress.sources.store import TableStore, save_table
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import INCOME
from sheetpress.workspace import checkpoint_to_shared_folder, new_temp_folder

STANDING = "standing_respondents"
REGISTER = "register"
_REGISTER_COLUMNS = ("name", "territory", "mode", "income")


def refresh_current_respondents(
    tables: Tables, output: str, years: Iterable[int] = (), full_refresh: bool = False
) -> DataFrame:
    """Overwrite the selected year partitions of the current respondents table, and return the full table.

    Files for other years are neither read nor rewritten. ``full_refresh`` rebuilds every year.
    ``refreshed`` is false for rows from the initial build and true for rows from a later one.
    """
    store = TableStore(tables.spark, output)
    years = None if full_refresh else list(years)
    if years is not None:
        tables = filter_sheets(tables, col("survey_year").isin(years))
    respondents = standing_respondents(
        tables, [INCOME], typed=True, income=number(INCOME)
    ).drop("arrived_at")
    store.replace_slices(
        STANDING,
        respondents.withColumn("refreshed", lit(STANDING in store)),
        "survey_year",
        years,
    )
    store.commit()
    return store.read(STANDING)


def rebuilt_standing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full refresh of the current respondents table."""
    return refresh_current_respondents(
        Tables(spark, data_dir),
        output or new_temp_folder(spark, "tables"),
        full_refresh=True,
    )


def build_register(tables: Tables, output: str) -> DataFrame:
    """Build and save the register, which holds the latest valid archived respondent for each tax id."""
    return save_table(
        _get_latest_per_nif(valid_respondents(tables, [INCOME], typed=True)),
        output,
        REGISTER,
    )


def merge_into_register(tables: Tables, output: str) -> DataFrame:
    """Upsert the inbox into the stored register, and return the register with the ``action`` taken on each row.

    New tax ids are inserted and changed ones updated. An upload that is older than the stored row, or has
    the same values, is ignored, so the merge is idempotent. Rows are never deleted.
    """
    store = TableStore(tables.spark, output)
    updates = _get_latest_per_nif(
        filter_valid_respondents(get_inbox_respondents(tables, [INCOME], typed=True))
    )
    row = struct(struct(*_REGISTER_COLUMNS).alias("values"), "as_of")
    old = col("old")
    new = col("new")
    existing = store.read(REGISTER).select("nif", row.alias("old"))
    joined = existing.join(updates.select("nif", row.alias("new")), "nif", "full")
    action = (
        when(old.isNull(), "inserted")
        .when(
            (new["as_of"] >= old["as_of"]) & (new["values"] != old["values"]), "updated"
        )
        .otherwise("kept")
    )
    merged = joined.select(
        "nif",
        action.alias("action"),
        when(action == "kept", old).otherwise(new).alias("row"),
    )
    merged = checkpoint_to_shared_folder(
        merged.select("nif", "action", "row.values.*", "row.as_of")
    )
    store.replace(REGISTER, merged.drop("action"))
    store.commit()
    return merged


def _get_latest_per_nif(respondents: DataFrame) -> DataFrame:
    records = respondents.withColumn("income", number(INCOME)).select(
        "nif", *ARRIVAL_ORDER, *_REGISTER_COLUMNS
    )
    return deduplicate_by_key(records, ["nif"]).select(
        "nif", *_REGISTER_COLUMNS, col("arrived_at").alias("as_of")
    )
