"""Panel analysis that tracks tax ids across survey years.

Respondents are deduplicated to one per tax id and year, so a window partitioned by tax id holds only a few rows,
even for a placeholder id shared by thousands of respondents.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, lit, stack, when

from sheetpress.functions.answers import number
from sheetpress.operators.respondents import standing_respondents
from sheetpress.operators.skew import exact_median, with_cumulative_counts
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import INCOME
from sheetpress.workspace import checkpoint_to_shared_folder

_PANEL_TRANSITIONS = ("newcomers", "continuing", "returned", "lapsed")


def panel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute income growth per year and territory for respondents with positive income in two consecutive years."""
    latest_respondents = standing_respondents(
        Tables(spark, data_dir), [INCOME], typed=True, after=number(INCOME)
    )
    year = col("survey_year")
    previous_income = col("before")
    current_income = col("after")
    nif_window = Window.partitionBy("nif").orderBy(year)
    pairs = latest_respondents.withColumn(
        "before",
        when(
            lag(year).over(nif_window) == year - 1, lag(current_income).over(nif_window)
        ),
    )

    group_keys = ["survey_year", "territory"]
    ratio_counts = (
        pairs.filter((previous_income > 0) & (current_income > 0))
        .groupBy(*group_keys, (current_income / previous_income).alias("ratio"))
        .agg(
            count("*").alias("tally"),
            count_if(current_income > previous_income).alias("grew"),
            F.sum(previous_income).alias("income_before"),
            F.sum(current_income).alias("income_after"),
        )
    )
    return (
        with_cumulative_counts(ratio_counts, group_keys, "ratio")
        .groupBy(*group_keys)
        .agg(
            F.sum("tally").alias("pairs"),
            *(
                F.sum(name).alias(name)
                for name in ("grew", "income_before", "income_after")
            ),
            exact_median("ratio").alias("median_ratio"),
        )
    )


def participation_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and lapsed respondents per year and territory."""
    year = col("survey_year")
    nif_window = Window.partitionBy("nif").orderBy(year)
    participation = standing_respondents(Tables(spark, data_dir)).select(
        year,
        "territory",
        lag(year).over(nif_window).alias("last_seen"),
        lead(year).over(nif_window).alias("next_seen"),
    )
    entry_status = (
        when(col("last_seen").isNull(), "newcomers")
        .when(col("last_seen") == year - 1, "continuing")
        .otherwise("returned")
    )
    exit_status = when(~col("next_seen").eqNullSafe(year + 1), "lapsed")
    transitions = participation.select(
        "territory",
        stack(lit(2), year, entry_status, year + 1, exit_status).alias(
            "survey_year", "movement"
        ),
    )
    counts = transitions.dropna(subset="movement").groupBy(year, "territory")
    counts = checkpoint_to_shared_folder(
        counts.agg(
            *(
                count_if(col("movement") == name).alias(name)
                for name in _PANEL_TRANSITIONS
            )
        )
    )
    # Drop the year after the latest survey: it has no data yet, so every respondent would count as lapsed.
    return counts.filter(year < counts.agg(F.max(year)).scalar())
