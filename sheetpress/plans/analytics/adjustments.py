"""Iterative adjustments (sigma clipping and raking) that make incomes and years comparable."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit, ln, when

from sheetpress.functions.answers import number, size_band
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.clipping import sigma_clip
from sheetpress.operators.respondents import standing_respondents
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import INCOME, WORKERS
from sheetpress.workspace import checkpoint_to_shared_folder

RAKING_DIMENSIONS = ("territory", "mode", "size_band")
RAKING_PASSES = 20


def income_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incomes that are implausible for the headcount, such as unit errors and misread decimal points."""
    income, workers = number(INCOME), number(WORKERS)
    log_ratio = when(
        (income > 0) & workers.isNotNull(), ln(income / greatest(workers, lit(1.0)))
    )
    latest_respondents = standing_respondents(
        Tables(spark, data_dir), [INCOME, WORKERS], typed=True, log_ratio=log_ratio
    )
    ratios = latest_respondents.select(
        *RESPONDENT_KEY, "survey_year", "mode", "log_ratio"
    ).dropna(subset="log_ratio")
    return sigma_clip(ratios, ["survey_year", "mode"], "log_ratio")


def survey_weight_raking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that match each year's territory, mode and size distributions to those of all years pooled.

    Respondents with the same three categories share a weight, so Spark pre-aggregates them into counts. Raking
    then runs per year on a table of at most ten rows per territory.
    """
    band = size_band(number(WORKERS))
    latest_respondents = standing_respondents(
        Tables(spark, data_dir), [WORKERS], typed=True, size_band=band
    )
    cell_key = ["survey_year", *RAKING_DIMENSIONS]
    respondents = checkpoint_to_shared_folder(
        latest_respondents.select(*RESPONDENT_KEY, *cell_key)
    )
    cells = (
        respondents.groupBy(*cell_key)
        .count()
        .withColumns(
            {
                f"pooled_{dimension}": F.sum("count").over(
                    Window.partitionBy(dimension)
                )
                for dimension in RAKING_DIMENSIONS
            }
        )
    )
    weights = cells.groupBy("survey_year").applyInPandas(
        _rake,
        "survey_year int, territory string, mode string, size_band string, weight double",
    )
    return respondents.join(weights, cell_key).select(
        *RESPONDENT_KEY, "survey_year", "size_band", "weight"
    )


def _rake(cells: pd.DataFrame) -> pd.DataFrame:
    sample_size = cells["count"].sum()
    targets = {
        dimension: cells[f"pooled_{dimension}"]
        / cells.drop_duplicates(dimension)[f"pooled_{dimension}"].sum()
        * sample_size
        for dimension in RAKING_DIMENSIONS
    }
    weight = pd.Series(1.0, cells.index)
    for _ in range(RAKING_PASSES):
        for dimension, target in targets.items():
            weight *= target / (weight * cells["count"]).groupby(
                cells[dimension]
            ).transform("sum")
    return cells[["survey_year", *RAKING_DIMENSIONS]].assign(weight=weight)
