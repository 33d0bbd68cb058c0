"""Streaming job that resolves requests for individual reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sheetpress.operators.matching import STATUSES, resolve_requests
from sheetpress.operators.pruning import prefilter_by_keys
from sheetpress.sources.store import TableStore
from sheetpress.streaming.feeds import process_available_batches, make_deduplicator


def resolve_request_stream(
    requests: DataFrame, candidates: DataFrame, output: str
) -> TableStore:
    """Resolve each request once and append the result to ``resolutions``; see ``read_request_counts``.

    ``candidates`` is the output of ``get_sheet_candidates``.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        new_requests = batch.transform(
            make_deduplicator(batch, store, "resolutions", ["request_id"])
        )
        batch_candidates = prefilter_by_keys(candidates, batch, ["sheet_id"])
        resolved = store.append(
            "resolutions",
            resolve_requests(new_requests, batch_candidates),
            key="request_id",
        )
        increments = resolved.select(
            "sheet_id",
            lit(1).alias("requests"),
            *(
                (col("status") == status).cast("int").alias(status)
                for status in STATUSES
            ),
            col("requested_at").alias("last_requested_at"),
        )
        store.upsert("tally", _sum_request_counts(increments), _sum_request_counts)

    return process_available_batches(requests, output, process_batch)


def read_request_counts(store: TableStore) -> DataFrame:
    """Return the total and per-status request counts for each requested sheet."""
    return _sum_request_counts(store.read("tally"))


def _sum_request_counts(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("requests", *STATUSES))
    return rows.groupBy("sheet_id").agg(
        *sums, F.max("last_requested_at").alias("last_requested_at")
    )
