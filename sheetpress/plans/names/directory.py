"""Archive-wide name directory, fuzzy name search and near-duplicate detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    struct,
)

from sheetpress.functions.names import normalize_name
from sheetpress.operators.matching import find_confident_name_pairs
from sheetpress.operators.respondents import ARRIVAL_ORDER, valid_respondents
from sheetpress.operators.skew import with_running_totals
from sheetpress.sources.tables import Tables
from sheetpress.workspace import checkpoint_to_shared_folder


def name_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct name, ranked in first-seen order, with the tax id of its first occurrence."""
    names = (
        _get_named_respondents(Tables(spark, data_dir))
        .groupBy("name")
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "nif")).alias("first"),
            count("*").alias("respondents"),
            count_distinct("nif").alias("tax_ids"),
        )
    )
    ranked = with_running_totals(
        names.select("name", "first.*", "respondents", "tax_ids"), [], ARRIVAL_ORDER
    )
    return ranked.select(
        "name",
        col("position").alias("seen_rank"),
        "sheet_id",
        "col_no",
        "nif",
        "respondents",
        "tax_ids",
    )


def archive_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the confident matches for each requested name across all archived sheets. The results are exhaustive."""
    tables = Tables(spark, data_dir)
    names = (
        _get_named_respondents(tables)
        .groupBy("name")
        .agg(count("*").alias("respondents"))
    )
    names = checkpoint_to_shared_folder(
        names.withColumn("form", normalize_name(col("name")))
    )
    requests = (
        tables["name_requests"]
        .select("request_id", normalize_name(col("typed_name")).alias("form"))
        .distinct()
    )
    normalized_names = _with_match_side_flags(
        requests, is_typed=True, is_candidate=False
    ).unionByName(
        _with_match_side_flags(names, is_typed=False, is_candidate=True),
        allowMissingColumns=True,
    )
    matches = find_confident_name_pairs(normalized_names).join(names, "form")
    return matches.join(
        requests.withColumnRenamed("form", "typed_form"), "typed_form"
    ).select("request_id", "name", "score", "respondents")


def near_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of distinct names within a territory that are a confident fuzzy match. The results are exhaustive.

    ``shares_nif`` is true if the two names have at least one tax id in common.
    """
    name_tax_ids = checkpoint_to_shared_folder(
        _get_named_respondents(Tables(spark, data_dir))
        .select("territory", "name", "nif")
        .distinct()
    )
    names = name_tax_ids.groupBy("territory", "name").agg(count("*").alias("tax_ids"))
    names = names.select(
        "territory",
        normalize_name(col("name")).alias("form"),
        struct("tax_ids", "name").alias("b"),
    )
    pairs = (
        find_confident_name_pairs(
            _with_match_side_flags(names, is_typed=True, is_candidate=True),
            scope=["territory"],
        )
        .join(
            names.withColumnsRenamed({"form": "typed_form", "b": "a"}),
            ["territory", "typed_form"],
        )
        .join(names, ["territory", "form"])
        .filter(col("a.name") < col("b.name"))
    )
    # Probe from the name with fewer tax ids to avoid join fan-out on very common names.
    probes = pairs.withColumns(
        {
            "name_a": col("a.name"),
            "name_b": col("b.name"),
            "rarer": least("a", "b")["name"],
            "name": greatest("a", "b")["name"],
        }
    ).join(name_tax_ids.withColumnRenamed("name", "rarer"), ["territory", "rarer"])
    probe_results = probes.join(
        name_tax_ids.withColumn("shared", lit(True)),
        ["territory", "name", "nif"],
        "left",
    )
    return probe_results.groupBy("territory", "name_a", "name_b", "score").agg(
        (count("shared") > 0).alias("shares_nif")
    )


def _get_named_respondents(tables: Tables) -> DataFrame:
    return valid_respondents(tables).filter(col("name").isNotNull())


def _with_match_side_flags(
    normalized_names: DataFrame, is_typed: bool, is_candidate: bool
) -> DataFrame:
    return normalized_names.withColumns(
        {"is_typed": lit(is_typed), "is_candidate": lit(is_candidate)}
    )
