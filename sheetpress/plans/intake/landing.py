"""Ingest sheets as cells, and convert cells to typed answers and respondent records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    map_values,
    posexplode_outer,
    size,
    when,
)

from sheetpress.functions.answers import answer_values
from sheetpress.functions.paths import is_sheet, page_path
from sheetpress.operators.answers import RESPONDENT_KEY, get_latest_typed_answers
from sheetpress.operators.lookups import with_territory_attributes
from sheetpress.operators.respondents import (
    build_archive_records,
    get_archive_respondents,
    build_full_records,
    with_known_territory,
)
from sheetpress.operators.sheets import parse_sheets, unpivot_sheets
from sheetpress.sources.inbox import decoded, list_inbox, read_inbox
from sheetpress.sources.store import TableStore, save_table
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import CATALOG_LANGUAGES, TERRITORY_ATTRIBUTES
from sheetpress.workspace import checkpoint_to_shared_folder, run_concurrently


def ingest_sheets(spark: SparkSession, inbox: str, output: str) -> DataFrame:
    """Append the cells of the inbox sheets to the ``cells`` table and return that table.

    Unreadable sheets go to ``quarantine`` with a reason. Loading is incremental: ``loaded_files`` tracks every
    processed sheet, so a rerun on the same folder reads only new ones.
    """
    store = TableStore(spark, output)
    pending_files = list_inbox(spark, inbox)
    if "loaded_files" in store:
        pending_files = pending_files.join(
            store.read("loaded_files"), "file_id", "left_anti"
        )
    append_sheets(decoded(read_inbox(pending_files, inbox)), store)
    store.commit()
    return store.read("cells")


def append_sheets(uploads: DataFrame, store: TableStore) -> None:
    """Append the uploads that are sheets to ``cells``, ``quarantine`` and ``loaded_files`` without committing."""
    sheets = checkpoint_to_shared_folder(
        parse_sheets(uploads.filter(is_sheet(col("file_name")))).drop("file_text")
    )
    parse_errors = sheets.select("file_id", "file_name", col("problem").alias("reason"))
    run_concurrently(
        store.spark,
        lambda: store.append("cells", unpivot_sheets(sheets)),
        lambda: store.append("quarantine", parse_errors.dropna(subset="reason")),
        lambda: store.append(
            "loaded_files", sheets.select("file_id", "file_name", "uploaded_at")
        ),
    )


def typed_answers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every archived answer with its parsed number, flag or reason code."""
    tables = Tables(spark, data_dir)
    answers = get_latest_typed_answers(
        tables["sheet_cells"], tables["property_registry"]
    )
    return save_table(answers.drop("note_key"), output, "typed_answers")


def store_records(tables: Tables, output: str) -> DataFrame:
    """Store one full record per archived respondent, enriched with its territory's logos and contacts.

    Respondents with an unknown territory go to ``rejects``. Returns the ``records`` table without ``answers``.
    """
    store = TableStore(tables.spark, output)
    territories = tables["territories"]
    enriched = with_territory_attributes(
        build_full_records(tables["sheet_cells"]), territories
    )
    records = enriched.select(
        *RESPONDENT_KEY,
        "territory",
        "nif",
        "name",
        *TERRITORY_ATTRIBUTES,
        size("answers").cast("long").alias("properties"),
        size(array_compact(map_values("answers")["answer"]))
        .cast("long")
        .alias("answered"),
        answer_values().alias("answers"),
    )
    rejects = with_known_territory(build_archive_records(tables), territories).filter(
        ~col("known_territory")
    )
    rejects = rejects.select(
        *RESPONDENT_KEY,
        lit("unknown_territory").alias("reason"),
        "territory",
        "nif",
        "name",
    )
    run_concurrently(
        tables.spark,
        lambda: store.replace("records", records),
        lambda: store.replace("rejects", rejects),
    )
    store.commit()
    return store.read("records").drop("answers")


def sheet_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per archived sheet, the respondents that pass each stage of a run and the resulting pages."""
    tables = Tables(spark, data_dir)
    lang = col("lang")
    is_valid = col("rejection").isNull()
    respondent_languages = get_archive_respondents(tables).select(
        "*", posexplode_outer(when(is_valid, col("languages"))).alias("lang_no", "lang")
    )
    is_first_row = coalesce("lang_no", lit(0)) == 0
    counts = respondent_languages.groupBy("sheet_id").agg(
        count_if(is_first_row).alias("respondents"),
        count_if(is_first_row & col("known_territory")).alias("with_territory"),
        count_if(is_first_row & is_valid).alias("valid_respondents"),
        count(lang).alias("wanted_pages"),
        count_if(~lang.isin(*CATALOG_LANGUAGES)).alias("unlabelled_pages"),
        count_distinct(page_path(col("territory"), lang, col("nif"))).alias(
            "written_pages"
        ),
    )
    return (
        tables["landed_sheets"]
        .select("sheet_id")
        .join(counts, "sheet_id", "left")
        .fillna(0)
    )
