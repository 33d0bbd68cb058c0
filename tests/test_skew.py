"""Compare the skew-resistant operators with naive implementations on data dominated by one hot key."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    median,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from sheetpress.operators.clipping import sigma_clip
from sheetpress.operators.components import connected_components
from sheetpress.operators.pruning import flag_possible_duplicates, prefilter_by_keys
from sheetpress.operators.skew import (
    exact_median,
    with_running_totals,
    salted_join,
    with_cumulative_counts,
)
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def lopsided(spark):
    key = when(col("id") % 3 > 0, "hot").otherwise((col("id") % 40).cast("string"))
    value = when(col("id") % 11 > 0, (pmod(F.hash("id"), lit(25)) - 5).cast("double"))
    return spark.range(600).select("id", key.alias("key"), value.alias("value"))


@pytest.mark.parametrize("group", [["key"], []], ids=["grouped", "whole"])
def test_running_totals_match_window_functions(lopsided, group):
    actual_df = with_running_totals(
        lopsided, group, ["id"], running={"ids": col("id")}, carry=["value"]
    )
    window = Window.partitionBy(*group).orderBy("id")
    expected_df = lopsided.withColumns(
        {
            "position": row_number().over(window),
            "position_total": count("*").over(Window.partitionBy(*group)),
            "ids": F.sum("id").over(window),
            "ids_total": F.sum("id").over(Window.partitionBy(*group)),
            "previous": lag(struct("value")).over(window),
            "following": lead(struct("value")).over(window),
        }
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_median_is_exact(lopsided):
    value_counts_df = lopsided.groupBy("key", "value").agg(
        count("value").alias("tally")
    )
    actual_df = (
        with_cumulative_counts(value_counts_df, ["key"], "value")
        .groupBy("key")
        .agg(exact_median("value"))
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        lopsided.groupBy("key").agg(median("value"))
    )


def test_salted_join_matches_left_join_and_distributes_hot_key(spark, lopsided):
    key_counts_df = lopsided.filter("key <> '3'").groupBy("key").count()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        actual = (
            salted_join(lopsided, key_counts_df, ["key"], "id")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    expected = collect_sorted_rows(
        lopsided.join(key_counts_df, "key", "left"), "id", "count"
    )
    assert sorted((row.id, row["count"]) for row in actual) == expected
    assert len({row.task for row in actual if row.key == "hot"}) == 8


@pytest.mark.parametrize("edges_per_bucket", [40, 10_000])
def test_connected_components_of_chain_and_star_graphs(spark, edges_per_bucket):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    shuffled = nodes[:150]
    ascending = sorted(nodes[150:300])
    star = nodes[300:398]
    pair = nodes[398:]
    edges = [
        *zip(shuffled, shuffled[1:]),
        *zip(ascending, ascending[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair,
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    assert collect_sorted_rows(
        connected_components(edges_df, edges_per_bucket)
    ) == sorted(
        (node, min(component))
        for component in (shuffled, ascending, star, pair)
        for node in component
        if node != min(component)
    )


def test_sigma_clip_iterates_until_convergence(spark):
    groups = {
        "tail": [i / 10 for i in range(60)] + [20.0, 300.0, -9000.0, 1e6],
        "equal": [0.1] * 7,
        "on the limit": [0.3] * 9 + [1.7],
        "alone": [5.0],
    }
    expected = []
    for name, values in groups.items():
        inliers, removed_in = values, {}
        for iteration in range(1, len(values) + 1):
            mean, threshold = statistics.mean(inliers), 3 * statistics.pstdev(
                inliers
            ) * (1 + 1e-12)
            removed_in |= {
                value: iteration for value in inliers if abs(value - mean) > threshold
            }
            inliers = [value for value in inliers if value not in removed_in]
        expected += [
            (
                name,
                value,
                removed_in.get(value, 0),
                pytest.approx(statistics.mean(inliers)),
            )
            for value in values
        ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "name string, value double"
    )
    assert max(row[2] for row in expected) == 4
    assert collect_sorted_rows(sigma_clip(df, ["name"], "value")) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_pruning_keeps_all_rows_when_broadcast_limit_is_exceeded(spark):
    rows = [(1, 1, "a/b"), (1, 2, "a_b"), (1, 3, "c"), (1, 3, "c"), (2, 1, "a/b")]
    cells_df = spark.createDataFrame(rows, "sheet_id long, row_no int, property string")
    assert flag_possible_duplicates(cells_df).filter("maybe_repeated").count() == 2
    assert (
        flag_possible_duplicates(cells_df, limit=0).filter("maybe_repeated").count()
        == 5
    )
    keys_df = spark.createDataFrame([(2,)], "sheet_id long")
    assert prefilter_by_keys(cells_df, keys_df, ["sheet_id"]).count() == 1
    assert prefilter_by_keys(cells_df, keys_df, ["sheet_id"], limit=0).count() == 5
