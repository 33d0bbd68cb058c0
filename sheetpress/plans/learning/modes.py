"""Infer a sheet's mode from the properties it contains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, exp, lit, ln, when

from sheetpress.functions.answers import property_name
from sheetpress.functions.paths import mode_from_name
from sheetpress.operators.sheets import explode_sheet_records
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import MODES, ORGANISATIONS, SELF_EMPLOYED
from sheetpress.workspace import checkpoint_to_shared_folder


def sheet_mode_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mode of each readable upload using naive Bayes over its properties.

    The model is a table of log-likelihood ratios per property, trained on the archive and applied with a join.
    Properties not seen in the archive do not affect the prediction.
    """
    tables = Tables(spark, data_dir)
    mode = col("mode")
    labels = tables["landed_sheets"].select(
        "sheet_id", mode_from_name(col("file_name")).alias("mode")
    )
    sheet_properties = (
        tables["sheet_cells"]
        .select("sheet_id", property_name(col("property")).alias("property"))
        .distinct()
    )
    training = checkpoint_to_shared_folder(
        sheet_properties.join(labels.filter(mode.isin(*MODES)), "sheet_id")
    )

    mode_counts = [count_if(mode == ORGANISATIONS), count_if(mode == SELF_EMPLOYED)]
    organisation_count, self_employed_count = (
        training.select("sheet_id", "mode").distinct().agg(*mode_counts).first()
    )
    likelihood_ratio = ((mode_counts[0] + 1) / (organisation_count + 2)) / (
        (mode_counts[1] + 1) / (self_employed_count + 2)
    )
    # Decimal sums are order-independent, so identical property sets get identical predictions.
    log_ratios = training.groupBy("property").agg(
        ln(likelihood_ratio).cast("decimal(15, 12)").alias("evidence")
    )

    upload_properties = explode_sheet_records(tables["inbox_files"]).select(
        "file_id",
        when(mode.isin(*MODES), mode).alias("named_mode"),
        when(col("row_no") > 0, property_name(col("property"))).alias("property"),
    )
    prior_log_odds = ln(
        lit(
            (organisation_count + 1) / (self_employed_count + 1)
            if organisation_count + self_employed_count
            else None
        )
    )
    log_odds = prior_log_odds + coalesce(F.sum("evidence").cast("double"), lit(0.0))
    return (
        upload_properties.distinct()
        .join(log_ratios, "property", "left")
        .groupBy("file_id", "named_mode")
        .agg(
            when(log_odds >= 0, ORGANISATIONS)
            .when(log_odds < 0, SELF_EMPLOYED)
            .alias("predicted_mode"),
            (1 / (1 + exp(-F.abs(log_odds)))).alias("confidence"),
        )
    )
