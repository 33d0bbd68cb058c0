"""Incrementally render pages from a plain drop folder, where a correction overwrites the original sheet.

Each run reads the files present when it starts, applies its own allow-lists and upserts its pages by path.
``process_drop_folder`` executes one run against a real folder. ``process_upload_stream`` replays a log of runs against
a stream of uploaded file versions. Both maintain the following tables, which are committed atomically:

``pages``
    The rendered pages; see ``read_pages``. Pages are never deleted.
``consumed``, ``overwritten``
    The file versions that a run read, and those superseded before they could be read. ``mid_run`` flags files that
    were overwritten, renamed or deleted after the run had listed them.
``rejected_files``, ``rejected_respondents``
    The inputs that produced no page, with the rejection reason.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, max_by, struct

from sheetpress.functions.paths import is_allowed, is_sheet
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.pages import Selection, build_page_candidates
from sheetpress.operators.rendering import REPORT_PROPERTIES, Design, render_reports
from sheetpress.operators.respondents import (
    ARRIVAL_ORDER,
    get_inbox_respondents,
    deduplicate_by_key,
    get_rejected_respondents,
    filter_valid_respondents,
)
from sheetpress.operators.sheets import (
    partition_count_for_sheets,
    rejected_files,
    parse_sheets,
)
from sheetpress.operators.timeline import with_next_run
from sheetpress.sources.inbox import decoded, list_inbox, read_inbox
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.streaming.feeds import process_available_batches
from sheetpress.workspace import checkpoint_to_shared_folder, run_concurrently

FILE_VERSION_COLUMNS = ("file_id", "file_name", "uploaded_at")
RUN_ORDER = ("started_at", "run_id")
ALLOW_LISTS = ("territory_list", "language_list")


def process_drop_folder(
    tables: Tables,
    folder: str,
    output: str,
    year: int,
    selection: Selection = Selection(),
    design: Design = Design(),
) -> TableStore:
    """Execute one run over the sheets in ``folder`` that are new or were modified since they were last read.

    The folder is never modified. A sheet that is saved or renamed during the run is deferred to the next one, and an
    interrupted run consumes nothing. ``tables`` supplies ``territories``, ``message_catalog`` and
    ``property_registry``.
    """
    spark = tables.spark
    store = TableStore(tables.spark, output)
    started_at = datetime.now(timezone.utc)
    run_id = 1
    pending = list_inbox(spark, folder)
    if "consumed" in store:
        run_id += store.read("consumed").agg(F.max("run_id")).first()[0] or 0
        processed = store.read("consumed").unionByName(
            store.read("overwritten").filter("NOT mid_run").drop("mid_run")
        )
        pending = pending.join(processed, "file_id", "left_anti")
    pending = checkpoint_to_shared_folder(pending)
    unchanged_files = decoded(read_inbox(pending, folder))
    file_versions = pending.select(
        *FILE_VERSION_COLUMNS,
        lit(started_at.strftime("%Y-%m-%d %H:%M:%S.%f"))
        .cast("timestamp_ntz")
        .alias("started_at"),
        lit(run_id).cast("long").alias("run_id"),
        lit(selection.territories).alias("territory_list"),
        lit(selection.languages).alias("language_list"),
    )
    _execute_runs(file_versions, unchanged_files, tables, store, year, design)
    store.commit()
    return store


def process_upload_stream(
    uploads: DataFrame,
    tables: Tables,
    output: str,
    year: int,
    caught_up: bool = True,
    design: Design = Design(),
) -> TableStore:
    """Replay the successful runs in ``report_runs`` against a stream of ``inbox_files`` rows in arrival order.

    Each sheet is assigned to the first run that starts at or after its upload. A run's uploads may span batches, so
    they are buffered in the ``waiting`` table until a later upload shows that the run's input is complete.
    ``caught_up`` means the stream contains every upload up to the last logged run, so the remaining runs are executed
    when the stream ends. A late upload whose run has already been executed is assigned to the next run.
    """

    def execute_ready_runs(
        pending: DataFrame, store: TableStore, expect_more_uploads: bool
    ) -> None:
        runs = tables["report_runs"].filter(col("outcome") == "success")
        if "consumed" in store:
            last_executed_run = (
                store.read("consumed").agg(F.max(struct(*RUN_ORDER))).scalar()
            )
            runs = runs.filter(
                coalesce(struct(*RUN_ORDER) > last_executed_run, lit(True))
            )
        if expect_more_uploads:
            runs = runs.filter(
                col("started_at") < pending.agg(F.max("uploaded_at")).scalar()
            )
        runs = checkpoint_to_shared_folder(runs)
        run_assignments = (
            with_next_run(pending, runs)
            .select("file_id", "run_id")
            .join(runs, "run_id")
        )
        file_versions = checkpoint_to_shared_folder(
            pending.join(run_assignments, "file_id").select(
                *FILE_VERSION_COLUMNS, *RUN_ORDER, *ALLOW_LISTS
            )
        )
        if "pages" not in store or not file_versions.isEmpty():
            _execute_runs(file_versions, pending, tables, store, year, design)
        store.replace("waiting", pending.join(file_versions, "file_id", "left_anti"))

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        sheets = batch.filter(is_sheet(col("file_name"))).select(
            *FILE_VERSION_COLUMNS, "file_text"
        )
        if "waiting" in store:
            sheets = sheets.unionByName(store.read("waiting"))
        execute_ready_runs(
            checkpoint_to_shared_folder(sheets), store, expect_more_uploads=True
        )

    store = process_available_batches(uploads, output, process_batch, cache=False)
    if caught_up:
        execute_ready_runs(store.read("waiting"), store, expect_more_uploads=False)
        store.commit()
    return store


def read_pages(store: TableStore) -> DataFrame:
    """Return the latest page for each path. ``writes`` is the number of runs that wrote to the path."""
    return _merge_pages(store.read("pages"))


def _execute_runs(
    file_versions: DataFrame,
    uploads: DataFrame,
    tables: Tables,
    store: TableStore,
    year: int,
    design: Design,
) -> None:
    """Execute complete runs in bulk. ``file_versions`` maps each version to its run; ``uploads`` has the contents."""
    latest_versions = file_versions.groupBy("run_id", "file_name").agg(
        max_by("file_id", struct("uploaded_at", "file_id")).alias("file_id")
    )
    sheets = checkpoint_to_shared_folder(
        parse_sheets(uploads.join(latest_versions, "file_id", "left_semi")).drop(
            "file_text"
        )
    )
    all_respondents = get_inbox_respondents(
        tables.replacing(inbox_files=sheets),
        REPORT_PROPERTIES,
        typed=True,
        year=year,
        tasks=partition_count_for_sheets(sheets),
    )
    respondents = checkpoint_to_shared_folder(all_respondents)

    # Deduplicate on narrow rows, and render only the latest page per path across these runs.
    candidates = (
        build_page_candidates(filter_valid_respondents(respondents).drop("answers"))
        .join(file_versions.withColumnRenamed("file_id", "sheet_id"), "sheet_id")
        .filter(is_allowed(col("territory"), col("territory_list")))
        .filter(is_allowed(col("lang"), col("language_list")))
        .drop(*ALLOW_LISTS)
    )
    write_counts = candidates.groupBy("page_path").agg(
        count_distinct("run_id").alias("writes")
    )
    latest_candidates = (
        deduplicate_by_key(
            candidates, ["page_path"], order=(*RUN_ORDER, *ARRIVAL_ORDER)
        )
        .join(write_counts, "page_path")
        .join(respondents.select(*RESPONDENT_KEY, "answers"), list(RESPONDENT_KEY))
    )
    pages = (
        render_reports(latest_candidates, tables, design)
        .withColumnRenamed("sheet_id", "file_id")
        .drop("arrived_at")
    )
    run_files = file_versions.select(*FILE_VERSION_COLUMNS, *RUN_ORDER)
    expected = latest_versions.select("file_id", lit(True).alias("mid_run"))
    unread = (
        run_files.join(sheets, "file_id", "left_anti")
        .join(expected, "file_id", "left")
        .fillna({"mid_run": False})
    )
    run_concurrently(
        tables.spark,
        lambda: store.upsert("pages", pages, _merge_pages),
        lambda: store.append(
            "consumed", run_files.join(sheets, "file_id", "left_semi")
        ),
        lambda: store.append("overwritten", unread),
        lambda: store.append("rejected_files", rejected_files(sheets)),
        lambda: store.append(
            "rejected_respondents",
            get_rejected_respondents(respondents).withColumnRenamed(
                "sheet_id", "file_id"
            ),
        ),
    )


def _merge_pages(pages: DataFrame) -> DataFrame:
    """Keep the latest page per path and sum its write counts.

    Each column is aggregated separately, so column pruning avoids shuffling the HTML when it is not selected.
    """
    latest_values = (
        max_by(name, struct(*RUN_ORDER)).alias(name)
        for name in pages.drop("page_path", "writes").columns
    )
    return pages.groupBy("page_path").agg(
        *latest_values, F.sum("writes").alias("writes")
    )
