"""Data quality checks. Each returns ``check_name`` and ``failures`` rows, so one failure never masks another."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit


def count_violations(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each condition in a single scan, for not-null and accepted-value checks."""
    counts = df.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return counts.unpivot([], list(conditions), "check_name", "failures")


def count_duplicate_keys(
    check_name: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Count the keys that occur more than once, ignoring rows with a null in any key column."""
    return count_violations(
        df.dropna(subset=key_columns).groupBy(*key_columns).count(),
        {check_name: col("count") > 1},
    )


def count_orphan_rows(
    check_name: str, df: DataFrame, reference_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Count the rows whose key is missing from ``reference_df``."""
    orphans = (
        df.groupBy(*key_columns)
        .count()
        .join(reference_df, list(key_columns), "left_anti")
    )
    return orphans.agg(
        lit(check_name).alias("check_name"),
        coalesce(F.sum("count"), lit(0)).alias("failures"),
    )


def check_results(*checks: DataFrame) -> DataFrame:
    """Union the results of all checks and add a ``passed`` column."""
    return reduce(lambda acc, check: acc.unionByName(check), checks).withColumn(
        "passed", col("failures") == 0
    )
