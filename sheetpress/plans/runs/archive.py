"""Jobs that update a working tree of ``html/TERRITORY/LANGUAGE/NIF.html`` files from the archive.

Each job returns the pages it processed. Pages with an unwritable path are appended to the ``set_aside`` table
in the output folder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp, struct, when

from sheetpress.functions.answers import number
from sheetpress.functions.paths import is_writable
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.matching import (
    resolve_requests,
    build_review_list,
    get_sheet_candidates,
)
from sheetpress.operators.pages import (
    Selection,
    listed_paths,
    build_page_candidates,
    deduplicate_page_candidates,
    exclude_listed_pages,
)
from sheetpress.operators.rendering import (
    REPORT_PROPERTIES,
    Design,
    render_reports,
    unwritable_pages,
    write_page_files,
)
from sheetpress.operators.respondents import (
    deduplicate_by_key,
    valid_respondents,
    with_answers,
)
from sheetpress.operators.skew import with_running_totals, salted_join
from sheetpress.sources.files import exclude_existing_files
from sheetpress.sources.store import TableStore, save_table
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import INCOME
from sheetpress.workspace import (
    checkpoint_to_shared_folder,
    new_temp_folder,
    run_concurrently,
)

# The territories and languages used to pilot new reports.
PILOT_SELECTION = Selection(territories="BRU, LQU, ALT, TE", languages="CAS, EUS")


def missing_report_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: Selection = Selection(),
    design: Design = Design(),
) -> DataFrame:
    """Generate only the selected pages that are missing from both the ``output_files`` listing and ``output``.

    Existing pages are never overwritten, so restarting an interrupted run writes only the remaining pages. Pages that
    an earlier run recorded in ``set_aside`` are not retried.
    """
    tables = Tables(spark, data_dir)
    output = output or new_temp_folder(spark, "pages")
    selected_pages = deduplicate_page_candidates(
        selection.apply(_get_page_candidates(tables)), regenerate=False
    )
    unlisted_pages = exclude_listed_pages(selected_pages, tables["output_files"])
    store = TableStore(spark, output)
    if "set_aside" in store:
        unlisted_pages = unlisted_pages.join(
            store.read("set_aside"), "page_path", "left_anti"
        )
    pages = _publish_pages(
        tables, _exclude_existing_pages(unlisted_pages, output), output, design
    )
    return pages.select(
        "page_path",
        "territory",
        "lang",
        "mode",
        *RESPONDENT_KEY,
        "nif",
        "name",
        "income"
    )


def pilot_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Regenerate only the pages for the territories and languages in ``PILOT_SELECTION``."""
    return selected_report_run(spark, data_dir, output, PILOT_SELECTION)


def selected_report_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: Selection = Selection(),
    design: Design = Design(),
) -> DataFrame:
    """Regenerate pages for the selected territories and languages (all by default), leaving other folders unchanged."""
    tables = Tables(spark, data_dir)
    output = output or new_temp_folder(spark, "pages")
    pages = _publish_pages(
        tables,
        deduplicate_page_candidates(
            selection.apply(_get_page_candidates(tables)), regenerate=True
        ),
        output,
        design,
    )
    return pages.select(
        "page_path",
        "territory",
        "lang",
        "mode",
        "survey_year",
        *RESPONDENT_KEY,
        "nif",
        "name",
        "income"
    )


def named_report_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process every request in ``name_requests``; see ``process_name_requests``."""
    tables = Tables(spark, data_dir)
    return process_name_requests(
        tables, tables["name_requests"], output or new_temp_folder(spark, "pages")
    )


def process_name_requests(
    tables: Tables,
    requests: DataFrame,
    output: str,
    selection: Selection = Selection(),
    design: Design = Design(),
) -> DataFrame:
    """Resolve each requested name within its sheet and generate the selected pages for all matching respondents.

    A page is flagged ``written`` if the request sets ``regenerate`` or the page is not in the listing, and
    ``to_export`` if its tax id is the one the name resolved to. Only ``regenerate`` requests overwrite a file, and the
    latest takes precedence. Unresolved requests are saved to the ``review`` table with their candidate names.
    """
    resolutions = resolve_requests(
        requests.dropDuplicates(["request_id"]), get_sheet_candidates(tables)
    )
    return _process_resolved_requests(tables, resolutions, output, selection, design)


def process_single_name_request(
    tables: Tables,
    name: str,
    output: str,
    pick: str | None = None,
    regenerate: bool = False,
    selection: Selection = Selection(),
    design: Design = Design(),
) -> DataFrame:
    """Process one name request across all sheets. Names are ranked globally, so ``pick`` identifies a single name.

    A name that appears in several sheets resolves to the most recently landed sheet.
    """
    order_cols = ["landed_at", "sheet_id", "col_no"]
    candidates = get_sheet_candidates(tables).join(
        tables["landed_sheets"].select("sheet_id", "landed_at"), "sheet_id"
    )
    latest_by_name = checkpoint_to_shared_folder(
        with_running_totals(
            deduplicate_by_key(candidates, ["name"], order_cols), [], order_cols
        )
    )
    placeholder_sheet_id = lit(0).cast("long")
    request = tables.spark.range(1).select(
        col("id").alias("request_id"),
        placeholder_sheet_id.alias("sheet_id"),
        lit(name).alias("typed_name"),
        lit(pick).cast("string").alias("pick"),
        lit(regenerate).alias("regenerate"),
        localtimestamp().alias("requested_at"),
    )
    global_candidates = latest_by_name.select(
        placeholder_sheet_id.alias("sheet_id"),
        "name",
        col("position").alias("col_no"),
        "nif",
    )
    resolution = resolve_requests(request, global_candidates).drop("sheet_id")
    return _process_resolved_requests(
        tables,
        resolution.join(latest_by_name.select("name", "sheet_id"), "name", "left"),
        output,
        selection,
        design,
    )


def _process_resolved_requests(
    tables: Tables,
    resolved_requests: DataFrame,
    output: str,
    selection: Selection,
    design: Design,
) -> DataFrame:
    resolutions, candidates_by_name = run_concurrently(
        tables.spark,
        lambda: checkpoint_to_shared_folder(resolved_requests),
        lambda: checkpoint_to_shared_folder(
            _aggregate_candidates_by_name(tables, selection)
        ),
    )
    regenerate = col("regenerate")
    request_cols = ["request_id", "sheet_id", "regenerate", "requested_at"]
    matched_candidates = resolutions.withColumnRenamed("nif", "resolved_nif").join(
        candidates_by_name, ["sheet_id", "name"]
    )
    listed_pages = listed_paths(tables["output_files"]).withColumn("listed", lit(True))
    requested_pages = checkpoint_to_shared_folder(
        salted_join(
            matched_candidates.fillna({"regenerate": False}),
            listed_pages,
            ["page_path"],
            spread_by="request_id",
        )
        .withColumn(
            "claim", when(regenerate, col("last_claim")).otherwise(col("first_claim"))
        )
        .withColumn("written", regenerate | col("listed").isNull())
        .withColumn("to_export", col("claim.nif").eqNullSafe(col("resolved_nif")))
        .select(*request_cols, "page_path", "name", "claim.*", "written", "to_export")
    )
    pages_to_write = deduplicate_by_key(
        requested_pages.filter(col("written")),
        ["page_path"],
        ["regenerate", "requested_at", "request_id"],
    )
    _publish_pages(
        tables,
        _exclude_existing_pages(pages_to_write, output, unless=regenerate),
        output,
        design,
    )
    save_table(build_review_list(resolutions), output, "review")
    return requested_pages.select(
        "request_id",
        "page_path",
        "lang",
        "col_no",
        "nif",
        "name",
        "written",
        "to_export",
    )


def _get_page_candidates(tables: Tables) -> DataFrame:
    respondents = valid_respondents(tables, [INCOME], typed=True)
    return build_page_candidates(
        respondents.withColumn("income", number(INCOME)).drop("answers")
    )


def _aggregate_candidates_by_name(tables: Tables, selection: Selection) -> DataFrame:
    """Return the first and last candidate per sheet, name and path, so duplicates do not fan out the request join."""
    candidate = struct("col_no", "nif", "territory", "lang", "mode", "survey_year")
    grouped_candidates = selection.apply(
        build_page_candidates(valid_respondents(tables))
    ).groupBy("sheet_id", "name", "page_path")
    return grouped_candidates.agg(
        F.min(candidate).alias("first_claim"), F.max(candidate).alias("last_claim")
    )


def _exclude_existing_pages(
    pages: DataFrame, output: str, unless: Column | bool = False
) -> DataFrame:
    path = col("page_path")
    return exclude_existing_files(
        pages, output, when(is_writable(path) & ~lit(unless), path)
    )


def _publish_pages(
    tables: Tables, pages: DataFrame, output: str, design: Design
) -> DataFrame:
    """Checkpoint the selected pages, load the full answers for only their respondents, then render and write them."""
    pages = checkpoint_to_shared_folder(pages)
    page_metadata = pages.select(
        "page_path", *RESPONDENT_KEY, "territory", "lang", "mode", "survey_year", "name"
    )
    pages_with_answers = with_answers(
        page_metadata, tables, REPORT_PROPERTIES, typed=True
    )
    store, rejected_pages = TableStore(tables.spark, output), unwritable_pages(pages)
    if "set_aside" in store:
        rejected_pages = rejected_pages.join(
            store.read("set_aside"), "page_path", "left_anti"
        )
    run_concurrently(
        tables.spark,
        lambda: write_page_files(
            render_reports(pages_with_answers, tables, design), output
        ),
        lambda: store.append("set_aside", rejected_pages),
    )
    store.commit()
    return pages
