"""Read folders as streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sheetpress.operators.pruning import prefilter_by_keys
from sheetpress.sources.feed import FILES_PER_BATCH, Feed
from sheetpress.sources.inbox import decoded, list_inbox, read_inbox
from sheetpress.sources.store import TableStore
from sheetpress.workspace import checkpoint_to_shared_folder


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
    log: str | None = None,
) -> DataFrame:
    """Recursively read the Parquet files under ``folder`` as a stream of the given input table.

    Each file is ingested once, regardless of its modification time. See ``Feed`` for ``log``.
    """
    feed = Feed(spark, folder, table, log)
    feed.admit()
    return feed.stream(files_per_batch)


def stream_inbox(
    spark: SparkSession, inbox: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Publish new inbox sheets to the feed in ``folder`` and return the feed as a stream of ``inbox_files`` rows.

    A file stream on the inbox itself would ingest each path only once and skip names that start with ``_`` or ``.``.
    This function includes those names and treats a modified sheet as a new upload. A sheet that changes or disappears
    before it is read is deferred to the next call. The feed's file ids track what has been ingested, so the next call
    after an interruption ingests only the remaining files.
    """
    feed = Feed(spark, folder, "inbox_files")
    pending = checkpoint_to_shared_folder(list_inbox(spark, inbox))
    if feed.commits:
        ingested_ids = prefilter_by_keys(
            feed.read("file_id"), pending, ["file_id"]
        ).hint("merge")
        pending = checkpoint_to_shared_folder(
            pending.join(ingested_ids, "file_id", "left_anti")
        )
    if not pending.isEmpty():
        # Batch size is measured in files, so limiting the sheets per batch requires one file per sheet.
        feed.publish(
            decoded(read_inbox(pending, inbox)).hint("rebalance"),
            rows_per_file=1 if files_per_batch else 0,
        )
    return feed.stream(files_per_batch or FILES_PER_BATCH)


def process_available_batches(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, TableStore], None],
    cache: bool = True,
) -> TableStore:
    """Apply all available micro-batches to the store at ``output`` and return the store.

    A batch's writes are committed atomically with its id. If Spark replays a batch after a crash, it was either
    never committed or is detected and skipped. Data added to a feed in the meantime is deferred to the next call.
    Jobs that read each batch only once should disable ``cache``, as populating it costs more than a single read.
    """
    spark = stream.sparkSession

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, output)
        if batch_id < store.last_batch_id:
            raise RuntimeError(
                f"The saved progress under {output} is older than the tables there."
            )
        if batch_id > store.last_batch_id:
            # Cache the batch so that its files are decoded only once when a job reads it several times.
            try:
                process_batch(batch.persist() if cache else batch, store)
            finally:
                batch.unpersist()
            store.commit(batch_id)

    query = (
        stream.writeStream.option("checkpointLocation", f"{output}/_progress")
        .foreachBatch(process_batch_once)
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    store = TableStore(spark, output)
    if store.last_batch_id < 0:
        # No data has arrived yet. Process an empty batch without committing, so the caller has empty tables to read.
        process_batch(spark.createDataFrame([], stream.schema), store)
    return store


def make_deduplicator(
    batch: DataFrame, store: TableStore, table: str, key: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that drops exact duplicates and already stored keys from rows derived from the batch.

    The table holds the deduplication state, so the streaming state does not grow. It should be sorted by the
    first key column. Only rows matching the batch's keys are shuffled.
    """
    if table not in store:
        return lambda df: df.distinct()
    # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast a table that is too large.
    existing_rows = store.look_up(table, batch, key).hint("merge")
    return lambda df: df.distinct().join(existing_rows, list(key), "left_anti")
