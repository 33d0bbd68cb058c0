"""As-of join of uploads to the run log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from sheetpress.operators.skew import with_running_totals

# Tie-break order for events with the same timestamp.
_UPLOAD, _SUCCESSFUL_START, _OTHER_START, _END = range(4)


def with_next_run(uploads: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each ``file_id`` with the ``run_id`` and ``started_at`` of the first successful run at or after ``uploaded_at``.

    ``failed_runs`` counts the failed runs that started in between, and ``mid_run`` flags uploads made while a run was
    in progress. Upload, start and end events are unioned into one timeline and all three results are derived from
    running counts, which avoids a cross join of uploads and runs.
    """
    started_at, ended_at, outcome, event_type = (
        col(name) for name in ("started_at", "ended_at", "outcome", "step")
    )
    upload_events = uploads.select(
        col("uploaded_at").alias("at"),
        lit(_UPLOAD).alias("step"),
        col("file_id").alias("id"),
    )
    start_events = runs.select(
        started_at.alias("at"),
        when(outcome == "success", _SUCCESSFUL_START)
        .otherwise(_OTHER_START)
        .alias("step"),
        col("run_id").alias("id"),
        (outcome == "failed").alias("failed"),
        (ended_at.isNull() | (ended_at >= started_at)).alias("lasts"),
    )
    end_events = runs.filter(ended_at >= started_at).select(
        ended_at.alias("at"), lit(_END).alias("step"), col("run_id").alias("id")
    )
    events = start_events.unionByName(
        upload_events.unionByName(end_events), allowMissingColumns=True
    )
    increments = {
        "successes": when(event_type == _SUCCESSFUL_START, 1).otherwise(0),
        "failures": when(col("failed"), 1).otherwise(0),
        "under_way": when(col("lasts"), 1).when(event_type == _END, -1).otherwise(0),
    }
    timeline = with_running_totals(events, [], ["at", "step", "id"], running=increments)

    next_runs = timeline.filter(event_type == _SUCCESSFUL_START).select(
        (col("successes") - 1).alias("successes"),
        col("id").alias("run_id"),
        col("at").alias("started_at"),
        col("failures").alias("failures_by_then"),
    )
    return (
        timeline.filter(event_type == _UPLOAD)
        .join(next_runs, "successes", "left")
        .select(
            col("id").alias("file_id"),
            col("at").alias("uploaded_at"),
            "run_id",
            "started_at",
            (coalesce("failures_by_then", "failures_total") - col("failures")).alias(
                "failed_runs"
            ),
            (col("under_way") > 0).alias("mid_run"),
        )
    )
