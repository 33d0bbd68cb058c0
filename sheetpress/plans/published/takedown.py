"""Takedown of all published files for respondents who have withdrawn consent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, struct

from sheetpress.functions.answers import answer
from sheetpress.functions.paths import file_stem
from sheetpress.functions.text import trimmed
from sheetpress.operators.listing import get_latest_page_files
from sheetpress.operators.respondents import (
    get_archive_respondents,
    get_inbox_respondents,
    filter_valid_respondents,
)
from sheetpress.operators.skew import broadcast_or_salted_join
from sheetpress.sources.store import TableStore, open_store
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import CONSENT
from sheetpress.workspace import checkpoint_to_shared_folder, run_concurrently

# Recognised answers after trimming and lower-casing. Unlike indicator parsing, this also accepts the accented yes.
REFUSAL_VALUE = "no"
CONSENT_VALUES = ("si", "sí")


def consent_takedown_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``take_down`` on the tables in ``data_dir`` and return the files to withdraw."""
    takedowns = take_down(Tables(spark, data_dir), output).read("takedowns")
    return takedowns.select(
        "file_path",
        "root",
        "source",
        "source_id",
        "col_no",
        "refused_at",
        "written_after",
    )


def take_down(tables: Tables, output: str | None = None) -> TableStore:
    """Classify the report store's page files, including history, as public or blocked.

    ``tables`` supplies the archive, ``inbox_files``, ``territories`` and the ``output_files`` listing. Three tables
    are committed together: ``blocked_stems``, including stems with no files; ``takedowns``, partitioned by ``root``,
    where ``written_after`` flags files modified at or after the refusal; and ``public_listing``, with all other page
    files. Page files are never modified, so if a respondent later consents, the next run lists them as public again.
    """
    store = open_store(tables.spark, output)
    files, _ = run_concurrently(
        tables.spark,
        lambda: checkpoint_to_shared_folder(
            get_latest_page_files(tables["output_files"]).drop("page_path", "stamp")
        ),
        lambda: store.replace("blocked_stems", blocked_stems(tables)),
    )
    joined = broadcast_or_salted_join(
        files, store.read("blocked_stems"), ["stem"], spread_by="file_path"
    )
    is_blocked = col("refused_at").isNotNull()
    takedowns = joined.filter(is_blocked).withColumn(
        "written_after", col("modified_at") >= col("refused_at")
    )
    run_concurrently(
        tables.spark,
        lambda: store.replace("takedowns", takedowns, ["root"]),
        lambda: store.replace(
            "public_listing", joined.filter(~is_blocked).select(*files.columns)
        ),
    )
    store.commit()
    return store


def blocked_stems(tables: Tables) -> DataFrame:
    """Return each blocked file ``stem`` with its earliest refusal that is not superseded by a later consent.

    Valid respondents from the archive and inbox are combined across all years, modes and territories. They are
    ordered by arrival time, with the archive first on ties. Answers other than a clear yes or no are ignored.
    """
    consent_answer = lower(trimmed(answer(CONSENT)))

    def extract_choices(source: str, respondents: DataFrame) -> DataFrame:
        # Field order defines the sort order. The tie-break relies on "archive" sorting before "inbox".
        choice = struct(
            col("arrived_at").alias("refused_at"),
            lit(source).alias("source"),
            col("sheet_id").alias("source_id"),
            "col_no",
        )
        return (
            filter_valid_respondents(respondents)
            .filter(consent_answer.isin(REFUSAL_VALUE, *CONSENT_VALUES))
            .select(
                file_stem(col("nif")).alias("stem"),
                choice.alias("choice"),
                (consent_answer == REFUSAL_VALUE).alias("refuses"),
            )
        )

    archived = extract_choices("archive", get_archive_respondents(tables, [CONSENT]))
    choices = checkpoint_to_shared_folder(
        archived.unionByName(
            extract_choices("inbox", get_inbox_respondents(tables, [CONSENT]))
        )
    )
    latest_consents = checkpoint_to_shared_folder(
        choices.filter(~col("refuses"))
        .groupBy("stem")
        .agg(F.max("choice").alias("consent"))
    )
    refusals = broadcast_or_salted_join(
        choices.filter(col("refuses")), latest_consents, ["stem"], spread_by="choice"
    )
    active_refusals = refusals.filter(
        col("consent").isNull() | (col("choice") > col("consent"))
    )
    return (
        active_refusals.groupBy("stem")
        .agg(F.min("choice").alias("first"))
        .select("stem", "first.*")
    )
