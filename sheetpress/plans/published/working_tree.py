"""Working tree audits: pending exports, stale pages, path collisions and consent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, struct, when

from sheetpress.functions.answers import answer, yes_no
from sheetpress.functions.paths import file_stem, build_storage_path
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.listing import (
    FILE_FORMATS,
    WORKING_TREE,
    get_latest_page_files,
    parse_page_listings,
)
from sheetpress.operators.pages import (
    Selection,
    build_page_candidates,
    explode_languages,
    deduplicate_page_candidates,
)
from sheetpress.operators.respondents import ARRIVAL_ORDER, valid_respondents
from sheetpress.sources.store import save_table
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import CONSENT


def export_worklist(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    selection: Selection = Selection(),
    nif: str | None = None,
    regenerate: bool = False,
) -> DataFrame:
    """Save an exporter worklist of pages missing an image or PDF, partitioned by territory and language.

    ``selection`` and ``nif`` filter the list. With ``regenerate``, every page is marked for export in both formats.
    """
    files = parse_page_listings(Tables(spark, data_dir)["output_files"]).filter(
        col("root") == WORKING_TREE
    )
    files = selection.apply(files)
    if nif is not None:
        files = files.filter(col("stem") == file_stem(lit(nif)))
    report_key = [col(column) for column in ("territory", "lang", "stem")]
    reports = files.groupBy(*report_key).agg(
        *(
            bool_or(col("file_format") == fmt).alias(f"has_{fmt}")
            for fmt in FILE_FORMATS
        )
    )
    worklist = reports.filter(col("has_html")).select(
        build_storage_path("html", *report_key).alias("file_path"),
        *report_key,
        *(
            build_storage_path(fmt, *report_key).alias(f"{fmt}_path")
            for fmt in ("png", "pdf")
        ),
        *(
            (~col(f"has_{fmt}") | regenerate).alias(f"needs_{fmt}")
            for fmt in ("png", "pdf")
        ),
    )
    worklist = worklist.filter(col("needs_png") | col("needs_pdf"))
    return save_table(worklist, output, "export_worklist", ["territory", "lang"])


def stale_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the working tree with the archive: each page is missing, orphan, empty, stale or fresh."""
    tables = Tables(spark, data_dir)
    expected = (
        explode_languages(valid_respondents(tables))
        .groupBy("page_path")
        .agg(F.max("arrived_at").alias("landed_at"))
    )
    status = (
        when(col("modified_at").isNull(), "missing")
        .when(col("landed_at").isNull(), "orphan")
        .when(col("size_bytes") == 0, "empty")
        .when(col("modified_at") < col("landed_at"), "stale")
        .otherwise("fresh")
    )
    joined = expected.join(_stored_pages(tables), "page_path", "full")
    return joined.select(
        "page_path", status.alias("status"), "landed_at", "modified_at"
    )


def path_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page paths shared by multiple respondents in the same year.

    The earliest respondent takes precedence by default, and the latest when regenerating.
    """
    candidates_by_path = build_page_candidates(
        valid_respondents(Tables(spark, data_dir))
    ).groupBy("survey_year", "page_path")
    arrivals = {
        "first": F.min(struct(*ARRIVAL_ORDER)),
        "last": F.max(struct(*ARRIVAL_ORDER)),
    }
    return candidates_by_path.agg(
        count("*").alias("claims"),
        count_distinct("nif").alias("tax_ids"),
        count_distinct("name").alias("names"),
        when(F.min("mode") == F.max("mode"), 1)
        .otherwise(2)
        .cast("long")
        .alias("modes"),
        *(
            arrival[column].alias(f"{prefix}_{column}")
            for prefix, arrival in arrivals.items()
            for column in RESPONDENT_KEY
        ),
    ).filter(col("claims") > 1)


def unconsented_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pages whose latest respondent refused consent to publish.

    Runs generate pages regardless of consent, so these must be excluded before the working tree is published.
    """
    tables = Tables(spark, data_dir)
    respondents = valid_respondents(tables, [CONSENT]).withColumn(
        "consents", yes_no(answer(CONSENT))
    )
    unconsented = deduplicate_page_candidates(
        build_page_candidates(respondents.drop("answers")), regenerate=True
    ).filter(~col("consents"))
    stored = unconsented.join(_stored_pages(tables), "page_path")
    return stored.select("page_path", *RESPONDENT_KEY, "nif", "name", "modified_at")


def _stored_pages(tables: Tables) -> DataFrame:
    stored = get_latest_page_files(
        tables["output_files"].filter(col("file_path").startswith("html/"))
    )
    return stored.select(
        col("file_path").alias("page_path"), "size_bytes", "modified_at"
    )
