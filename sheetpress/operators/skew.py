"""Skew-resistant ranks, running totals, medians and joins that scale even when one key has a third of all rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sheetpress.workspace import MAX_LOOKUP_BYTES, checkpoint_to_shared_folder

NUM_SALT_BUCKETS = 1024


def with_running_totals(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    running: Mapping[str, Column] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Emulate a window partitioned by ``group_keys`` and sorted by ``order``, without sending a whole group to one task.

    Adds ``position`` (1-based) and a running sum for each entry of ``running``, each with the group's
    ``<name>_total``. The lag and lead values of the columns in ``carry`` are added as the structs
    ``previous`` and ``following``. Group keys must be non-null, and ``order`` must be unique within a group.

    Rows are range-partitioned evenly, regardless of group boundaries. Windows run per partition, and a summary
    with one row per group and partition propagates sums and lag/lead values across partition boundaries.
    """
    sum_exprs = {"position": lit(1), **(running or {})}
    # Range boundaries come from sampling, so checkpoint to fix them before anything depends on them.
    partitioned = checkpoint_to_shared_folder(
        rows.repartitionByRange(*group_keys, *order).withColumn(
            "slice", spark_partition_id()
        )
    )
    carry_struct = struct(*(carry or order))
    sort_key = struct(*order)

    summary = partitioned.groupBy("slice", *group_keys).agg(
        *(F.sum(value).alias(name) for name, value in sum_exprs.items()),
        min_by(carry_struct, sort_key).alias("head"),
        max_by(carry_struct, sort_key).alias("tail"),
    )
    summary_window = Window.partitionBy(*group_keys).orderBy("slice")
    preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)
    group_total_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only groups that span a partition boundary are kept, so this has at most two rows per partition.
    boundary_groups = summary.select(
        "slice",
        *group_keys,
        count("*").over(group_total_window).alias("spanned"),
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_earlier")
            for name in sum_exprs
        ),
        *(
            F.sum(name).over(group_total_window).alias(f"{name}_across")
            for name in sum_exprs
        ),
        lag("tail").over(summary_window).alias("earlier_tail"),
        lead("head").over(summary_window).alias("later_head"),
    ).filter(col("spanned") > 1)

    local_window = Window.partitionBy("slice", *group_keys).orderBy(*order)
    local_running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_total_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {}
    for name, value in sum_exprs.items():
        new_columns[name] = F.sum(value).over(local_running_window) + coalesce(
            f"{name}_earlier", lit(0)
        )
        new_columns[f"{name}_total"] = coalesce(
            f"{name}_across", F.sum(value).over(local_total_window)
        )
    if carry:
        new_columns["previous"] = coalesce(
            lag(carry_struct).over(local_window), "earlier_tail"
        )
        new_columns["following"] = coalesce(
            lead(carry_struct).over(local_window), "later_head"
        )
    joined = partitioned.join(
        broadcast(boundary_groups), ["slice", *group_keys], "left"
    )
    return joined.select(
        *rows.columns, *(column.alias(name) for name, column in new_columns.items())
    )


def with_cumulative_counts(
    value_counts: DataFrame, group_keys: Sequence[str], value: str
) -> DataFrame:
    """Add cumulative counts to a frequency table with one row per group and ``value``, and its count in ``tally``.

    Adds ``upto``, the number of values less than or equal to this one, and ``upto_total``, the group's total count.
    """
    return with_running_totals(
        value_counts, group_keys, [value], running={"upto": col("tally")}
    )


def exact_median(value: str) -> Column:
    """Aggregate a group of ``with_cumulative_counts`` rows into its median, averaging the middle two for an even count."""
    cumulative_count = col("upto")
    value_count = col("tally")
    total_count = col("upto_total")
    middle_value = when(
        (2 * cumulative_count >= total_count)
        & (2 * (cumulative_count - value_count) <= total_count),
        col(value),
    )
    return F.min(middle_value) / 2 + F.max(middle_value) / 2


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join key with a hash of ``spread_by``.

    Adaptive execution cannot split a hot key when the lookup is itself an aggregate on that key. Each
    lookup row is replicated only for the salts that occur with its key, so rare keys cost one copy.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(spread_by), lit(NUM_SALT_BUCKETS)))
    salted_lookup = salted.select(*key, "salt").distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, "salt"], "left").drop("salt")


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Broadcast-join the lookup if its measured size is small, else use ``salted_join``. Inputs should be materialized."""
    lookup_bytes = (
        lookup.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
    )
    if lookup_bytes <= MAX_LOOKUP_BYTES:
        return rows.join(broadcast(lookup), list(key), "left")
    return salted_join(rows, lookup, key, spread_by)
