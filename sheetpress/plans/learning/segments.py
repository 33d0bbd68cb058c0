"""Cluster organisations into segments with similar practices."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    lit,
    when,
    xxhash64,
    zip_with,
)

from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.lookups import shown_properties
from sheetpress.operators.respondents import standing_respondents
from sheetpress.plans.learning.features import feature_names, boolean_features
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import ORGANISATIONS
from sheetpress.workspace import checkpoint_to_shared_folder

NUM_SEGMENTS = 5

# K-means samples its initial centroids per partition, so fixed partitioning makes the clustering reproducible.
_TRAINING_PARTITIONS = 8


def practice_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current organisations into five segments using k-means on their yes/no practices.

    The model is fitted on the distinct profiles, weighted by organisation count. Each practice has at most
    three values, so the number of distinct profiles is bounded regardless of the size of the archive.
    """
    tables = Tables(spark, data_dir)
    displayed_properties = shown_properties(tables["property_registry"])
    practices = feature_names(
        displayed_properties.filter(
            (col("mode") == ORGANISATIONS) & (col("kind") == "boolean")
        ),
        "property",
    )
    respondents = standing_respondents(
        tables, practices, typed=True, profile=boolean_features(practices)
    )
    organisations = checkpoint_to_shared_folder(
        respondents.filter(col("mode") == ORGANISATIONS).select(
            *RESPONDENT_KEY, "profile"
        )
    )

    profiles = (
        organisations.groupBy("profile")
        .count()
        .repartition(_TRAINING_PARTITIONS, xxhash64("profile"))
    )
    profiles = _with_segment(
        checkpoint_to_shared_folder(profiles.sortWithinPartitions("profile"))
    )
    centroid = array(
        *(
            F.sum(col("profile")[i] * col("count")) / F.sum("count")
            for i in range(len(practices))
        )
    )
    centroids = profiles.groupBy("segment").agg(
        centroid.cast("array<double>").alias("mean")
    )
    squared_diffs = zip_with(
        "profile", "mean", lambda value, mean: (value - mean) * (value - mean)
    )
    profile_stats = profiles.join(centroids, "segment").select(
        "profile",
        F.size(F.filter("profile", lambda value: value == 1)).alias("practices"),
        "segment",
        aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("distance"),
    )
    return organisations.join(profile_stats, "profile").drop("profile")


def fill_empty_segments(profiles: DataFrame, empty_segments: list[int]) -> DataFrame:
    """Reassign one profile to each empty segment, as long as that leaves no other segment empty."""
    if not empty_segments:
        return profiles
    reserved_profiles = profiles.groupBy("segment").agg(
        F.min("profile").alias("profile")
    )
    profiles_to_move = (
        profiles.join(reserved_profiles, "profile", "left_anti")
        .orderBy(desc("count"), "profile")
        .take(len(empty_segments))
    )
    segment = col("segment")
    for row, target in zip(profiles_to_move, empty_segments):
        segment = when(col("profile") == lit(row.profile), target).otherwise(segment)
    return profiles.withColumn("segment", segment)


def _with_segment(profiles: DataFrame) -> DataFrame:
    if profiles.count() < 2:
        return profiles.withColumn("segment", lit(0))
    kmeans = KMeans(
        k=NUM_SEGMENTS,
        seed=42,
        tol=0.01,
        featuresCol="profile",
        weightCol="count",
        predictionCol="segment",
    )
    # The block solver fails when there are too few profiles to initialise all five centroids.
    model = kmeans.setSolver("row").fit(profiles)
    empty_segments = [
        segment for segment, size in enumerate(model.summary.clusterSizes) if size == 0
    ]
    return fill_empty_segments(model.transform(profiles), empty_segments)
