"""Entity resolution and change history for respondents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    upper,
    when,
)

from sheetpress.functions.answers import answer
from sheetpress.functions.text import concat_text, trimmed
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.components import connected_components
from sheetpress.operators.respondents import ARRIVAL_ORDER, valid_respondents
from sheetpress.operators.skew import with_running_totals, salted_join
from sheetpress.sources.store import save_table
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import EMAIL, MEMBER_CODE
from sheetpress.workspace import checkpoint_to_shared_folder

_DETAIL_COLUMNS = ("name", "territory", "mode")


def respondent_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster submissions that are transitively linked by a shared tax id, e-mail address or member code."""
    respondents = valid_respondents(Tables(spark, data_dir), [EMAIL, MEMBER_CODE])
    # Checkpoint so the nondeterministic node ids are stable before they are referenced.
    nodes = checkpoint_to_shared_folder(
        respondents.select(
            monotonically_increasing_id().alias("node"),
            *ARRIVAL_ORDER,
            _linkage_keys().alias("values"),
        )
    )
    # Link all nodes that share a key to a single hub node to avoid generating pairwise edges.
    node_keys = nodes.select("node", explode("values").alias("value"))
    hubs = node_keys.groupBy("value").agg(F.min("node").alias("parent"))
    edges = salted_join(node_keys, hubs, ["value"], spread_by="node").filter(
        col("node") > col("parent")
    )

    members = nodes.join(connected_components(edges), "node", "left")
    members = members.select(
        "node", *ARRIVAL_ORDER, coalesce("component", "node").alias("component")
    )
    clusters = members.groupBy("component").agg(
        F.min(struct(*ARRIVAL_ORDER)).alias("first"), count("*").alias("cluster_size")
    )
    return salted_join(members, clusters, ["component"], spread_by="node").select(
        *RESPONDENT_KEY,
        col("first.sheet_id").alias("first_sheet_id"),
        col("first.col_no").alias("first_col_no"),
        "cluster_size",
    )


def respondent_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save an SCD Type 2 history of each tax id's name, territory and mode, with versions and validity periods."""
    submissions = valid_respondents(Tables(spark, data_dir)).select(
        "nif", *ARRIVAL_ORDER, *_DETAIL_COLUMNS
    )
    ordered = with_running_totals(
        submissions, ["nif"], ARRIVAL_ORDER, carry=_DETAIL_COLUMNS
    )
    changes = ordered.filter(
        ~col("previous").eqNullSafe(struct(*_DETAIL_COLUMNS))
    ).select(
        "nif",
        *_DETAIL_COLUMNS,
        "arrived_at",
        col("position").alias("start"),
        (col("position_total") + 1).alias("end"),
    )
    history = with_running_totals(
        changes, ["nif"], ["start"], carry=["start", "arrived_at"]
    ).select(
        "nif",
        col("position").alias("version"),
        *_DETAIL_COLUMNS,
        (coalesce("following.start", "end") - col("start")).alias("submissions"),
        col("arrived_at").alias("valid_from"),
        col("following.arrived_at").alias("valid_to"),
    )
    return save_table(history, output, "respondent_history")


def _linkage_keys() -> Column:
    """Return a respondent's record linkage keys, each prefixed with its type. Placeholder values are excluded."""
    tax_id = upper(regexp_replace("nif", "[^A-Za-z0-9]", ""))
    email = lower(trimmed(answer(EMAIL)))
    member_code = trimmed(answer(MEMBER_CODE))
    return array_compact(
        array(
            when(tax_id.rlike("[0-9]"), concat_text("tax id:", tax_id)),
            when(email.contains("@"), concat_text("e-mail:", email)),
            when(member_code != "", concat_text("member:", member_code)),
        )
    )
