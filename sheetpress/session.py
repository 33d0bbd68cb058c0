"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cells compress to a few bytes each, so even small files and shuffles benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Most jobs start with the same stages; this lets them reuse the cached generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with ``DEFAULTS``, overridden by ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(settings or {})}.items()))
    return SparkSession.builder.appName("sheetpress").config(conf=conf).getOrCreate()
