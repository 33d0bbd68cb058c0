"""Build materialized tables and run their data quality checks."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, current_timestamp, lit, when

from sheetpress.operators.checks import check_results
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables


class Model(NamedTuple):
    """A materialized table, built from the input tables and the models listed before it."""

    name: str
    rows: Callable[[Tables, TableStore], DataFrame]
    checks: Callable[[DataFrame, Tables, TableStore], list[DataFrame]]


def build_and_test(
    models: Sequence[Model], tables: Tables, store: TableStore
) -> DataFrame:
    """Atomically replace the models' tables, then run their checks and return the stored ``check_results``.

    A failed build changes nothing and skips the checks. A failed check does not roll back the build, but the
    run is recorded as failed in the ``runs`` table.
    """
    for model in models:
        store.replace(model.name, model.rows(tables, store))
    store.commit()

    checks = [
        check.select(lit(model.name).alias("model"), "*")
        for model in models
        for check in model.checks(store.read(model.name), tables, store)
    ]
    store.replace("check_results", check_results(*checks))
    results = store.read("check_results")
    outcome = when(bool_and("passed"), "success").otherwise("failed").alias("outcome")
    failed_count = count_if(~col("passed")).alias("failed_checks")
    store.append(
        "runs",
        results.agg(current_timestamp().alias("ended_at"), outcome, failed_count),
    )
    store.commit()
    return results
