"""Exact prefix filtering to generate candidates for a set similarity join.

Each set is sorted by ascending element frequency. The overlap of two sets is bounded by their suffix lengths from the
first common element, so that element must appear early in both (Xiao et al., "Efficient Similarity Joins for
Near Duplicate Detection", 2008). Frequent elements from shared boilerplate sort last and never produce candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, xxhash64

from sheetpress.workspace import checkpoint_to_shared_folder


def build_prefix_postings(elements: DataFrame, min_percent: int) -> DataFrame:
    """Return a posting for each ``element`` that could be the first one its set shares with a similar set.

    A set is identified by ``doc_id`` and ``text_key`` and has a ``size``. ``reach`` is the size of the largest set
    that could still meet the similarity threshold if this were their first common element.
    """
    shared_elements = checkpoint_to_shared_folder(
        elements.groupBy("element").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "text_key").orderBy(
        desc("count"), "element"
    )
    suffix_length = row_number().over(frequency_window).cast("long")
    ranked = elements.join(shared_elements.hint("merge"), "element").withColumn(
        "rest", suffix_length
    )
    max_match_size = floor(col("rest") * (100 + min_percent) / min_percent) - col(
        "size"
    )
    prefixes = ranked.filter(100 * col("rest") >= min_percent * col("size"))
    return prefixes.select("doc_id", "size", "element", max_match_size.alias("reach"))


def find_cross_component_groups(postings: DataFrame) -> DataFrame:
    """Group documents so that every candidate pair from different ``component``s shares a ``group``.

    Postings are bucketed by element. The smaller of two similar sets has ``reach >= size``, so a bucket needs at least
    one such anchor posting, and other postings are retained only if they fit the anchors' size bounds. Near-duplicates
    share many buckets, so buckets with the same minimum ``doc_id`` hash form one group. Unlike merging all overlapping
    buckets, this splits a chain of similar texts into small groups.
    """
    postings = checkpoint_to_shared_folder(postings)
    size = col("size")
    reach = col("reach")
    size_bounds = (
        postings.filter(reach >= size)
        .groupBy("element")
        .agg(F.min(size).alias("least"), F.max(reach).alias("most"))
    )
    candidates = postings.join(
        checkpoint_to_shared_folder(size_bounds).hint("merge"), "element"
    )
    candidates = checkpoint_to_shared_folder(
        candidates.filter((reach >= col("least")) & (size <= col("most")))
    )
    buckets = candidates.groupBy("element").agg(
        F.min(xxhash64("doc_id")).alias("group"), _has_multiple_components()
    )
    members = candidates.join(
        checkpoint_to_shared_folder(buckets.filter(col("is_divided"))).hint("merge"),
        "element",
    )
    return members.groupBy("group", "doc_id", "component").agg(
        F.max(size).alias("size")
    )


def filter_multi_component_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Return the members of groups that span more than one ``component``."""
    groups = members.groupBy(group_col).agg(_has_multiple_components())
    return members.join(
        checkpoint_to_shared_folder(groups.filter(col("is_divided"))).hint("merge"),
        group_col,
        "left_semi",
    )


def _has_multiple_components() -> Column:
    return (F.min("component") < F.max("component")).alias("is_divided")
