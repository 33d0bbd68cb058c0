"""Incrementally sync the working tree along the dependency chain: respondent -> page -> image -> PDF."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    substring,
    substring_index,
    when,
)

from sheetpress.functions.paths import is_writable
from sheetpress.functions.text import concat_text
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.listing import FILE_FORMATS, get_latest_page_files
from sheetpress.operators.pages import (
    build_page_candidates,
    deduplicate_page_candidates,
)
from sheetpress.operators.rendering import (
    REPORT_PROPERTIES,
    Design,
    render_reports,
    unwritable_pages,
    write_page_files,
)
from sheetpress.operators.respondents import valid_respondents, with_answers
from sheetpress.sources.files import with_file_fingerprint
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.workspace import (
    checkpoint_to_shared_folder,
    new_temp_folder,
    run_concurrently,
)

ORPHAN = "orphan"
_PAGE_COLUMNS = (
    "page_path",
    *RESPONDENT_KEY,
    "territory",
    "lang",
    "mode",
    "survey_year",
    "name",
)


def report_store_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``sync_working_tree`` on the tables in ``data_dir`` and return the files this run found outdated or orphaned."""
    store = sync_working_tree(
        Tables(spark, data_dir), output or new_temp_folder(spark, "pages")
    )
    outdated_files = store.read("outdated").filter(~col("carried_over"))
    return outdated_files.select("file_path", "file_format", "reason", *RESPONDENT_KEY)


def sync_working_tree(
    tables: Tables, output: str, design: Design = Design()
) -> TableStore:
    """Rewrite outdated pages under ``output/html``, queue outdated images and PDFs, and mark orphans as retired.

    File status is based on the ``output_files`` listing; see ``build_sync_plan``. The job commits its plan to the
    ``outdated`` table before writing any page, and commits ``export_queue``, ``retired`` and ``set_aside`` once all
    pages are written. No other file is modified and nothing is deleted; orphans are only recorded in ``retired``.

    The plan records a fingerprint of the file at each page path. On restart, a page whose fingerprint has changed is
    treated as complete, without relying on any clock, unless it now belongs to a different respondent. An image or PDF
    stays queued until the listing shows that it was regenerated, or it is no longer required.
    """
    spark = tables.spark
    store = TableStore(tables.spark, output)
    is_page = col("file_format") == FILE_FORMATS[0]
    is_orphan = col("reason") == ORPHAN
    path_to_write = when(
        is_page & ~is_orphan & is_writable(col("file_path")), col("file_path")
    )

    files = build_sync_plan(tables)
    if "outdated" in store:
        previous_plan = store.read("outdated").select(
            "file_path", struct("*").alias("earlier")
        )
        files = files.join(previous_plan, "file_path", "left")
        is_listing_unchanged = col("earlier").isNotNull() & col("listed").eqNullSafe(
            col("earlier.listed")
        )
        is_export_pending = (
            is_listing_unchanged & ~is_page & (col("earlier.reason") != ORPHAN)
        )
        files = files.withColumns(
            {
                "carried_over": col("reason").isNull(),
                "reason": coalesce(
                    "reason", when(is_export_pending, col("earlier.reason"))
                ),
            }
        )
        is_resumed = is_listing_unchanged & (
            struct(*_PAGE_COLUMNS)
            == struct(*(f"earlier.{name}" for name in _PAGE_COLUMNS))
        )
        baseline_fingerprint = when(is_resumed, col("earlier.planned_over")).otherwise(
            col("identity")
        )
    else:
        files = files.withColumn("carried_over", lit(False))
        baseline_fingerprint = col("identity")
    plan = with_file_fingerprint(files.dropna(subset="reason"), output, path_to_write)
    store.replace(
        "outdated",
        plan.withColumn("planned_over", baseline_fingerprint).drop("earlier"),
    )
    store.commit()

    plan = store.read("outdated")
    is_finished = (col("identity.size_bytes") > 0) & ~col("identity").eqNullSafe(
        col("planned_over")
    )
    pages = checkpoint_to_shared_folder(
        plan.filter(is_page & ~is_orphan & ~coalesce(is_finished, lit(False))).select(
            *_PAGE_COLUMNS
        )
    )
    write_page_files(
        render_reports(
            with_answers(pages, tables, REPORT_PROPERTIES, typed=True), tables, design
        ),
        output,
    )

    exports = plan.filter(~is_page & ~is_orphan).select(
        "file_path", "file_format", "made_from", "reason", *RESPONDENT_KEY
    )
    run_concurrently(
        spark,
        lambda: store.replace("export_queue", exports, ["file_format"]),
        lambda: store.replace(
            "retired",
            plan.filter(is_orphan).select("file_path", "file_format", "listed.*"),
        ),
        lambda: store.replace("set_aside", unwritable_pages(pages)),
    )
    store.commit()
    return store


def build_sync_plan(tables: Tables) -> DataFrame:
    """Return each required or existing working tree file with its page, ``listed`` metadata and any sync ``reason``.

    Each page path is assigned to its latest valid respondent. A required file is flagged ``missing``, ``empty``,
    ``upstream`` if its source file (``made_from``) is flagged, or ``stale`` if it is older than its source file (for
    a page, the respondent's sheet). A stored file that is not required is an ``orphan``. Snapshots are ignored.
    """
    in_working_tree = substring_index("file_path", "/", 1).isin(*FILE_FORMATS)
    listing_metadata = struct("size_bytes", "modified_at")
    file_format = col("file_format")
    stored_files = (
        get_latest_page_files(tables["output_files"].filter(in_working_tree))
        .groupBy(
            _convert_path_format(col("file_path"), file_format, FILE_FORMATS[0]).alias(
                "page_path"
            )
        )
        .agg(
            *(
                F.max(when(file_format == format_name, listing_metadata)).alias(
                    format_name
                )
                for format_name in FILE_FORMATS
            )
        )
    )
    pages = deduplicate_page_candidates(
        build_page_candidates(valid_respondents(tables).drop("answers")),
        regenerate=True,
    )

    file_structs = []
    source_time = col("arrived_at")
    source_reason = lit(None)
    source_path = lit(None)
    for format_name in FILE_FORMATS:
        file_metadata = col(format_name)
        path = _convert_path_format(col("page_path"), lit(FILE_FORMATS[0]), format_name)
        reason = (
            when(col("sheet_id").isNull(), when(file_metadata.isNotNull(), ORPHAN))
            .when(file_metadata.isNull(), "missing")
            .when(file_metadata["size_bytes"] == 0, "empty")
            .when(source_reason.isNotNull(), "upstream")
            .when(file_metadata["modified_at"] < source_time, "stale")
        )
        fields = {
            "file_path": path,
            "file_format": format_name,
            "made_from": source_path,
            "listed": file_metadata,
            "reason": reason,
        }
        file_structs.append(
            struct(*(lit(value).alias(field) for field, value in fields.items()))
        )
        source_time = file_metadata["modified_at"]
        source_reason = reason
        source_path = path
    return pages.join(stored_files, "page_path", "full").select(
        *_PAGE_COLUMNS, inline(array(*file_structs))
    )


def _convert_path_format(path: Column, from_format: Column, to_format: str) -> Column:
    """Replace the path's top-level folder and extension with ``to_format``."""
    path_middle = substring(
        path, length(from_format) + 1, length(path) - 2 * length(from_format)
    )
    return concat_text(to_format, path_middle, to_format)
