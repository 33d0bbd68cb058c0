"""Ingest inbox uploads into the archive. Uploads and their survey year declarations may arrive in any order.

The store is seeded with a copy of an archive, and all its tables are committed atomically, so a sheet is never
listed without its cells. Each batch looks up only the uploads that it references.

``landed_sheets``, ``sheet_cells``
    The archive; see ``with_stored_archive``. A year correction adds a row with a higher ``revision``, moving no cells.
``given_ids``
    All sheet ids in the seed archive. These are reserved and cannot be used by uploads.
``received``, ``quarantine``
    The deduplicated uploaded sheets, and those that are permanently rejected, with the ``reason``.
``waiting``
    The records of sheets that arrived before their year declaration.
``stated_years``
    The latest year declaration per upload, whether or not the upload has arrived.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    when,
)

from sheetpress.functions.paths import is_sheet
from sheetpress.operators.respondents import (
    ARRIVAL_ORDER,
    deduplicate_by_key,
    valid_respondents,
)
from sheetpress.operators.sheets import parse_sheets
from sheetpress.plans.intake.archiving import build_archive_cells
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.streaming.feeds import process_available_batches, make_deduplicator
from sheetpress.workspace import checkpoint_to_shared_folder, run_concurrently

ID_TAKEN = "id_taken"
UPLOAD_COLUMNS = ("file_id", "file_name", "uploaded_at")


def update_archive(
    uploads: DataFrame, statements: DataFrame, archive: Tables, output: str
) -> TableStore:
    """Apply streams of ``inbox_files`` and ``upload_years`` rows to the copy of ``archive`` stored at ``output``.

    A readable sheet is archived as soon as it has a declared year, however implausible, with its ``file_id`` as
    ``sheet_id`` and its raw text preserved. A later declaration updates the year; one with a null year is ignored.
    Each side waits indefinitely for the other. The source archive is copied on the first call and never modified.
    """
    store = TableStore(archive.spark, output)
    if "landed_sheets" not in store:
        sheets = archive["landed_sheets"]
        cells = archive["sheet_cells"]
        seed_ids = (
            sheets.select("sheet_id")
            .union(cells.select("sheet_id"))
            .distinct()
            .toDF("file_id")
        )
        run_concurrently(
            store.spark,
            lambda: store.append(
                "landed_sheets", sheets.withColumn("revision", lit(0)), key="sheet_id"
            ),
            lambda: store.append("sheet_cells", cells),
            lambda: store.append("given_ids", seed_ids, key="file_id"),
        )
        store.commit()
    return process_available_batches(
        uploads.unionByName(statements, allowMissingColumns=True), output, _apply_batch
    )


def _apply_batch(batch: DataFrame, store: TableStore) -> None:
    statements = batch.select(
        "file_id", "survey_year", "stated_at", "statement_id"
    ).dropna(subset="survey_year")
    accepted, declared_years = run_concurrently(
        store.spark,
        lambda: _register_new_sheets(
            batch.filter(is_sheet(col("file_name"))).select(
                *UPLOAD_COLUMNS, "file_text"
            ),
            store,
        ),
        lambda: store.upsert(
            "stated_years",
            _get_latest_year_declarations(statements),
            _get_latest_year_declarations,
            key="file_id",
        ),
    )

    # Look up the declared year and current archive revision of every upload referenced by this batch.
    affected_ids = checkpoint_to_shared_folder(
        accepted.select("file_id").union(declared_years.select("file_id")).distinct()
    )
    archived = _get_latest_revisions(
        store.look_up("landed_sheets", affected_ids.toDF("sheet_id"), ["sheet_id"])
    )
    years = checkpoint_to_shared_folder(
        _get_latest_year_declarations(
            store.look_up("stated_years", affected_ids, ["file_id"])
        )
        .select("file_id", "survey_year")
        .join(
            archived.select(
                col("sheet_id").alias("file_id"), struct("*").alias("filed")
            ),
            "file_id",
            "left",
        )
    )
    unarchived = years.filter(col("filed").isNull())
    available_sheets = accepted
    if "waiting" in store:
        available_sheets = available_sheets.unionByName(
            store.look_up("waiting", unarchived, ["file_id"])
        )
    to_archive = checkpoint_to_shared_folder(
        available_sheets.join(unarchived.drop("filed"), "file_id")
    )

    inserts = to_archive.select(
        "file_id", "file_name", "survey_year", "uploaded_at", lit(1)
    ).toDF(*archived.columns)
    # Exclude seed sheets (revision 0): a declaration for an upload with a colliding id must not update them.
    corrected = years.filter(
        (col("filed.revision") > 0) & (col("survey_year") != col("filed.survey_year"))
    )
    updates = corrected.select(
        "filed.sheet_id",
        "filed.file_name",
        "survey_year",
        "filed.landed_at",
        col("filed.revision") + 1,
    )
    archived_ids = store.read("landed_sheets").select(col("sheet_id").alias("file_id"))

    def exclude_archived(sheets: DataFrame) -> DataFrame:
        return sheets.join(archived_ids, "file_id", "left_anti")

    run_concurrently(
        store.spark,
        lambda: store.append("sheet_cells", build_archive_cells(to_archive)),
        lambda: store.upsert(
            "landed_sheets",
            inserts.union(updates),
            _get_latest_revisions,
            key="sheet_id",
        ),
        lambda: store.upsert(
            "waiting",
            accepted.join(years, "file_id", "left_anti"),
            exclude_archived,
            key="file_id",
        ),
    )


def _register_new_sheets(sheets: DataFrame, store: TableStore) -> DataFrame:
    """Register previously unseen sheets, quarantine the invalid ones and return the rest, parsed into records."""
    new_sheets = parse_sheets(
        sheets.transform(make_deduplicator(sheets, store, "received", ["file_id"]))
    ).drop("file_text")
    reserved_ids = store.look_up("given_ids", sheets, ["file_id"]).withColumn(
        "reason", lit(ID_TAKEN)
    )
    validated = checkpoint_to_shared_folder(
        new_sheets.join(reserved_ids, "file_id", "left").withColumn(
            "reason", coalesce("problem", "reason")
        )
    )
    run_concurrently(
        store.spark,
        lambda: store.append(
            "received", validated.select(*UPLOAD_COLUMNS), key="file_id"
        ),
        lambda: store.append(
            "quarantine",
            validated.select(*UPLOAD_COLUMNS, "reason").dropna(subset="reason"),
        ),
    )
    return validated.filter(col("reason").isNull()).drop("reason")


def with_stored_archive(store: TableStore, tables: Tables) -> Tables:
    """Return ``tables`` with the archive tables overridden by the store's, for use by any job or operator."""
    sheets = _get_latest_revisions(store.read("landed_sheets")).drop("revision")
    return tables.replacing(
        landed_sheets=checkpoint_to_shared_folder(sheets),
        sheet_cells=store.read("sheet_cells"),
    )


def read_intake_report(store: TableStore, tables: Tables) -> DataFrame:
    """Return each uploaded sheet's status and counts in the stored archive. ``tables`` supplies ``territories``.

    The ``status`` is ``unreadable``, ``id_taken``, ``waiting`` or ``landed``. ``standing`` counts the sheet's valid
    respondents that are the latest for their year and tax id, and ``replacing`` counts those among them that
    supersede a respondent in the seed archive.
    """
    archive = with_stored_archive(store, tables)
    seed_ids = store.read("given_ids").toDF("sheet_id")
    cell_counts = (
        archive["sheet_cells"].groupBy("sheet_id").agg(count("*").alias("cells"))
    )
    respondent_counts = (
        valid_respondents(archive)
        .join(seed_ids.withColumn("is_given", lit(True)), "sheet_id", "left")
        .groupBy("survey_year", "nif")
        .agg(
            max_by("sheet_id", struct(*ARRIVAL_ORDER)).alias("sheet_id"),
            bool_or("is_given").alias("had_one"),
        )
        .groupBy("sheet_id")
        .agg(count("*").alias("standing"), count("had_one").alias("replacing"))
    )
    ingested_ids = (
        archive["landed_sheets"]
        .join(seed_ids, "sheet_id", "left_anti")
        .select("sheet_id")
    )
    counts = ingested_ids.join(cell_counts, "sheet_id", "left").join(
        respondent_counts, "sheet_id", "left"
    )
    status = (
        when(col("reason") == ID_TAKEN, ID_TAKEN)
        .when(col("reason").isNotNull(), "unreadable")
        .when(col("sheet_id").isNull(), "waiting")
        .otherwise("landed")
    )
    return (
        store.read("received")
        .join(store.read("quarantine"), "file_id", "left")
        .join(
            _get_latest_year_declarations(store.read("stated_years")), "file_id", "left"
        )
        .join(counts, col("file_id") == col("sheet_id"), "left")
        .select(
            "file_id",
            status.alias("status"),
            "survey_year",
            "cells",
            "standing",
            "replacing",
        )
        .fillna(0, ["cells", "standing", "replacing"])
    )


def _get_latest_year_declarations(statements: DataFrame) -> DataFrame:
    return deduplicate_by_key(
        statements, ["file_id"], order=["stated_at", "statement_id"]
    )


def _get_latest_revisions(sheets: DataFrame) -> DataFrame:
    return deduplicate_by_key(sheets, ["sheet_id"], order=["revision"])
