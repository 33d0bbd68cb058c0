"""Synchronisation of the JSON language bundles with the translation catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from sheetpress.operators.lookups import unpivot_catalog, build_language_bundles
from sheetpress.operators.pages import explode_languages
from sheetpress.operators.respondents import valid_respondents
from sheetpress.sources.bundles import read_bundles, write_bundles
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import CATALOG_LANGUAGES
from sheetpress.workspace import new_temp_folder


def build_bundles(
    catalog: DataFrame, folder: str, languages: Iterable[str] = ()
) -> DataFrame:
    """Write bundles for the given languages (default: all six) and read them back."""
    spark, languages = catalog.sparkSession, sorted(set(languages) or CATALOG_LANGUAGES)
    unknown = [lang for lang in languages if lang not in CATALOG_LANGUAGES]
    if unknown:
        raise ValueError(f"The catalog has no language {', '.join(unknown)}.")
    requested_languages = spark.range(1, numPartitions=1).select(
        explode(lit(languages)).alias("lang")
    )
    write_bundles(
        requested_languages.join(
            build_language_bundles(unpivot_catalog(catalog)), "lang", "left"
        ),
        folder,
    )
    return read_bundles(spark, folder).filter(col("lang").isin(languages))


def bundles_in_use(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write bundles only for the languages requested by archived respondents, and read them back."""
    tables = Tables(spark, data_dir)
    output = output or new_temp_folder(spark, "bundles")
    requested_languages = (
        explode_languages(valid_respondents(tables)).select("lang").distinct()
    )
    write_bundles(
        build_language_bundles(unpivot_catalog(tables["message_catalog"])).join(
            requested_languages, "lang"
        ),
        output,
    )
    return read_bundles(spark, output)


def find_bundle_drift(catalog: DataFrame, folder: str) -> DataFrame:
    """Compare the bundles in ``folder`` with the catalog and return missing, extra and changed messages."""
    stored = read_bundles(catalog.sparkSession, folder).filter(
        col("lang").isin(*CATALOG_LANGUAGES)
    )
    stored = stored.withColumnRenamed("message", "bundle_text").withColumn(
        "in_bundle", lit(True)
    )
    expected = unpivot_catalog(catalog).withColumn("in_catalog", lit(True))
    status = (
        when(col("in_bundle").isNull(), "only_catalog")
        .when(col("in_catalog").isNull(), "only_bundle")
        .when(~col("bundle_text").eqNullSafe(col("message")), "changed")
    )
    joined = stored.join(expected, ["lang", "msg_key"], "full")
    return joined.select(
        "lang", "msg_key", status.alias("status"), "bundle_text", "message"
    ).dropna(subset="status")
