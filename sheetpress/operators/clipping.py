"""Iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    stddev_pop,
    struct,
    transform,
    when,
)

from sheetpress.workspace import checkpoint_to_shared_folder

MAX_BROADCAST_GROUPS = 100_000

# Prevents floating-point error from clipping a value that lies exactly on a bound.
_TOLERANCE = 1e-12


def sigma_clip(
    df: DataFrame, group_columns: list[str], value_column: str, sigma: float = 3.0
) -> DataFrame:
    """Clip values more than ``sigma`` standard deviations from their group's mean, iterating until convergence.

    Adds ``removed_in``, the 1-based iteration that clipped the row (0 if retained), and ``kept_mean``, the mean of
    the group's retained values. The input is checkpointed once and never rewritten. Each iteration is one partial
    aggregation that appends a pair of bounds to a table with one row per group.
    """
    df = checkpoint_to_shared_folder(df)
    value = col(value_column)
    out_of_bounds = transform(
        "limits", lambda bounds: ~value.between(bounds["low"], bounds["high"])
    )
    removed_in = array_position(out_of_bounds, True).cast("int")

    mean, margin = avg(value), sigma * stddev_pop(value)
    margin += _TOLERANCE * (margin + F.abs(mean))
    all_equal = F.min(value) == F.max(value)
    low, high = (
        when(all_equal, F.min(value)).otherwise(bound)
        for bound in (mean - margin, mean + margin)
    )
    agg_exprs = [
        array_append("limits", struct(low.alias("low"), high.alias("high"))).alias(
            "new_limits"
        ),
        mean.alias("kept_mean"),
        ((F.min(value) < low) | (F.max(value) > high)).alias("removes"),
    ]

    inliers = df.withColumn(
        "limits", array().cast("array<struct<low: double, high: double>>")
    )
    while True:
        group_stats = (
            inliers.groupBy(*group_columns, "limits").agg(*agg_exprs).drop("limits")
        )
        group_stats = checkpoint_to_shared_folder(
            group_stats.withColumnRenamed("new_limits", "limits")
        )
        num_groups, has_outliers = group_stats.agg(
            count("*"), bool_or("removes")
        ).first()
        joined = df.join(
            (
                broadcast(group_stats)
                if num_groups <= MAX_BROADCAST_GROUPS
                else group_stats
            ),
            group_columns,
        )
        if not has_outliers:
            return joined.select(
                *df.columns, removed_in.alias("removed_in"), "kept_mean"
            )
        inliers = joined.filter(removed_in == 0)
