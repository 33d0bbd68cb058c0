"""Approximate aggregates from sketches that can be merged across tasks, years and territories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from sheetpress.functions.answers import answer_values
from sheetpress.operators.respondents import standing_respondents, valid_respondents
from sheetpress.sources.store import save_table
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import NUMERIC_KINDS

# 2**14 registers give a standard error of about 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def approx_distinct_respondents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count submissions and estimate distinct tax ids by year and territory, by each alone, and overall.

    The HyperLogLog sketch for each year and territory is saved to ``tax_id_sketches``, so any other
    grouping can be computed by merging sketches without rescanning the archive.
    """
    group_keys = ["survey_year", "territory"]
    sketches = (
        valid_respondents(Tables(spark, data_dir))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("submissions"),
            hll_sketch_agg("nif", SKETCH_BITS).alias("sketch"),
        )
    )
    level = lit(["year_territory", "year", "territory", "all"])[
        grouping_id().cast("int")
    ]
    merged = (
        save_table(sketches, output, "tax_id_sketches")
        .cube(*group_keys)
        .agg(
            level.alias("level"),
            F.sum("submissions").alias("submissions"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tax_ids"),
        )
    )
    return merged.select("level", *group_keys, "submissions", "tax_ids").fillna(
        {"survey_year": 0, "territory": ""}
    )


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each numeric indicator per year and mode, as benchmarks for reports."""
    is_numeric = col("kind").isin(*NUMERIC_KINDS)
    latest_respondents = standing_respondents(
        Tables(spark, data_dir), is_numeric, typed=True, numbers=answer_values("number")
    )
    indicators = latest_respondents.select(
        "survey_year", "mode", explode("numbers").alias("property", "number")
    )
    quantiles = (
        indicators.dropna(subset="number")
        .groupBy("survey_year", "mode", "property")
        .agg(
            count("*").alias("numbers"),
            percentile_approx(
                "number", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    return quantiles.withColumns(
        {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
    ).drop("quantiles")
