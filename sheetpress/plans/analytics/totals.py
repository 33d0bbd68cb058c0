"""Totals, shares and ranks over the latest valid respondent per year and tax id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, try_divide, when

from sheetpress.functions.answers import answer_values, number, reason_code, size_band
from sheetpress.functions.text import null_to_empty
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.lookups import shown_properties
from sheetpress.operators.respondents import standing_respondents
from sheetpress.operators.skew import exact_median, with_cumulative_counts
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import (
    EXPENSES,
    INCOME,
    ORGANISATIONS,
    PAY_GAP,
    SALARY_RATIO,
    WORKERS,
)
from sheetpress.workspace import broadcast_if_small, checkpoint_to_shared_folder

# The literal codes are women in senior posts, and purchases within the sector for each mode.
BENCHMARK_INDICATORS = (
    INCOME,
    WORKERS,
    "ind20d",
    PAY_GAP,
    SALARY_RATIO,
    "ind254",
    "ind254A",
)


def territory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate respondents, workers, income and expenses by year, territory and mode, with subtotals."""
    metric_properties = {"workers": WORKERS, "income": INCOME, "expenses": EXPENSES}
    metrics = {name: number(prop) for name, prop in metric_properties.items()}
    latest_respondents = standing_respondents(
        Tables(spark, data_dir), metric_properties.values(), typed=True, **metrics
    )
    group_keys = ["survey_year", "territory", "mode"]
    totals = latest_respondents.groupingSets(
        [group_keys, group_keys[:2], group_keys[:1]], *group_keys
    ).agg(
        count("*").alias("respondents"),
        count("income").alias("with_income"),
        *(F.sum(name).alias(name) for name in metric_properties),
    )
    level = (
        when(col("territory").isNull(), "year")
        .when(col("mode").isNull(), "territory")
        .otherwise("mode")
    )
    return totals.select(level.alias("level"), "*").withColumns(
        {key: null_to_empty(col(key)) for key in group_keys[1:]}
    )


def practice_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adoption rate of each yes/no practice per territory, alongside the rate across all territories."""
    tables = Tables(spark, data_dir)
    is_practice = col("kind") == "boolean"
    adopted = col("adopted")
    practices = shown_properties(
        tables["property_registry"].filter(is_practice)
    ).select("mode", "property")
    latest_respondents = standing_respondents(
        tables, is_practice, typed=True, flags=answer_values("flag")
    )
    answers = latest_respondents.join(broadcast_if_small(practices), "mode")
    answers = answers.withColumn("adopted", col("flags")[col("property")])
    counts = answers.groupBy("survey_year", "territory", "mode", "property").agg(
        count_if(adopted).alias("yes_count"),
        count_if(~adopted).alias("no_count"),
        count_if(adopted.isNull()).alias("other_count"),
    )
    # Each window partition holds only one row per territory.
    overall_window = Window.partitionBy("survey_year", "mode", "property")
    return counts.withColumns(
        {
            "yes_share": _share(col("yes_count"), col("no_count")),
            "overall_share": _share(
                F.sum("yes_count").over(overall_window),
                F.sum("no_count").over(overall_window),
            ),
        }
    )


def pay_gap_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender pay gap by year and organisation size, and how often it cannot be calculated."""
    metrics = {
        "workers": number(WORKERS),
        "gap": number(PAY_GAP),
        "code": reason_code(PAY_GAP),
    }
    latest_respondents = standing_respondents(
        Tables(spark, data_dir), [WORKERS, PAY_GAP], typed=True, **metrics
    )
    workers = col("workers")
    gap = col("gap")
    group_keys = ["survey_year", "size_band"]
    organisations = latest_respondents.filter(col("mode") == ORGANISATIONS).withColumn(
        "size_band", size_band(workers)
    )
    gap_counts = organisations.groupBy(*group_keys, "gap").agg(
        count("*").alias("organisations"),
        count(gap).alias("tally"),
        count("code").alias("coded"),
        F.sum(when(gap.isNotNull() & (workers > 0), workers)).alias("workers"),
    )
    return (
        with_cumulative_counts(gap_counts, group_keys, "gap")
        .groupBy(*group_keys)
        .agg(
            F.sum("organisations").alias("organisations"),
            F.sum("tally").alias("with_gap"),
            F.sum("coded").alias("coded"),
            exact_median("gap").alias("median_gap"),
            try_divide(F.sum(gap * col("workers")), F.sum("workers")).alias(
                "weighted_gap"
            ),
        )
    )


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each respondent's key indicators against peers in the same year, territory and mode; ties share a percentile."""
    latest_respondents = standing_respondents(
        Tables(spark, data_dir),
        BENCHMARK_INDICATORS,
        typed=True,
        numbers=answer_values("number"),
    )
    peer_keys = ["survey_year", "territory", "mode", "property"]
    indicators = latest_respondents.select(
        *RESPONDENT_KEY, *peer_keys[:-1], explode("numbers").alias("property", "number")
    )
    indicators = checkpoint_to_shared_folder(
        indicators.filter(col("property").isin(*BENCHMARK_INDICATORS)).dropna(
            subset="number"
        )
    )

    ranks = with_cumulative_counts(
        indicators.groupBy(*peer_keys, "number").agg(count("*").alias("tally")),
        peer_keys,
        "number",
    )
    medians = ranks.groupBy(*peer_keys).agg(exact_median("number").alias("peer_median"))
    percentile = 100 * (col("upto") - col("tally") / 2) / col("upto_total")
    return (
        indicators.join(ranks, [*peer_keys, "number"])
        .join(medians, peer_keys)
        .select(
            *RESPONDENT_KEY,
            "property",
            "number",
            col("upto_total").alias("peers"),
            "peer_median",
            percentile.alias("percentile"),
        )
    )


def _share(yes_count: Column, no_count: Column) -> Column:
    return try_divide(yes_count, yes_count + no_count)
