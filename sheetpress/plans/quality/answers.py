"""Data quality checks for missing, misparsed, overwritten or changed answers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    map_filter,
    map_zip_with,
    max_by,
    min_by,
    struct,
    when,
)

from sheetpress.functions.answers import answer_values, is_indicator, is_unparsed
from sheetpress.functions.text import trimmed
from sheetpress.operators.answers import (
    RESPONDENT_KEY,
    clean_cells,
    explode_answers,
    with_typed_values,
)
from sheetpress.operators.pruning import flag_possible_duplicates
from sheetpress.operators.respondents import (
    ARRIVAL_ORDER,
    valid_respondents,
    with_answers,
)
from sheetpress.operators.skew import with_running_totals
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import AMOUNT_KINDS
from sheetpress.workspace import checkpoint_to_shared_folder

# A value is frequent if it accounts for at least 1/N of all unparsed answers.
FREQUENCY_THRESHOLD_DIVISOR = 200

_THREE_DIGITS = "[0-9]{3}(?![0-9])"


def answer_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile answers by year, mode and indicator: missing, parsed, coded and unparsed counts, and numeric range."""
    respondents = valid_respondents(Tables(spark, data_dir), is_indicator(), typed=True)
    answers = explode_answers(respondents, "survey_year", "mode").filter(is_indicator())
    return answers.groupBy("survey_year", "mode", "property").agg(
        count("*").alias("asked"),
        count_if(col("answer").isNull()).alias("missing"),
        count("number").alias("numbers"),
        count("flag").alias("flags"),
        count("reason_code").alias("reason_codes"),
        count_if(is_unparsed()).alias("unparsed"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
    )


def misread_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answers that are likely parsed incorrectly, such as ``12.5`` or an accented yes."""
    tables = Tables(spark, data_dir)
    tables = tables.replacing(
        sheet_cells=flag_possible_duplicates(tables["sheet_cells"])
    )
    issue = _classify_issue()
    respondents = valid_respondents(
        tables, col("maybe_repeated") | issue.isNotNull(), typed=True
    )
    answers = explode_answers(respondents, *RESPONDENT_KEY)
    return answers.select(
        *RESPONDENT_KEY, "property", "answer", issue.alias("issue")
    ).dropna(subset="issue")


def frequent_unparsed_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that account for at least 0.5% of all unparsed answers, with exact counts."""
    tables = Tables(spark, data_dir)
    cells = with_typed_values(
        clean_cells(flag_possible_duplicates(tables["sheet_cells"])),
        tables["property_registry"],
    )
    cells = cells.withColumn("answer", when(is_unparsed(), col("answer")))
    candidates = cells.filter(
        is_indicator() & (col("maybe_repeated") | col("answer").isNotNull())
    )
    answers = candidates.groupBy(*RESPONDENT_KEY, "property").agg(
        max_by("answer", "row_no").alias("answer")
    )
    counts = checkpoint_to_shared_folder(
        answers.dropna(subset="answer")
        .groupBy("answer")
        .agg(count("*").alias("occurrences"))
    )
    counts = counts.withColumn("total", counts.agg(F.sum("occurrences")).scalar())
    return counts.filter(
        col("occurrences") * FREQUENCY_THRESHOLD_DIVISOR >= col("total")
    )


def overwritten_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers that are silently overwritten or blanked by a later row for the same property."""
    cells = clean_cells(
        flag_possible_duplicates(Tables(spark, data_dir)["sheet_cells"]).filter(
            col("maybe_repeated")
        )
    )
    # Deduplicate with collect_set per respondent so the next groupBy can reuse the partitioning.
    by_respondent = cells.dropna(subset="property").groupBy(*RESPONDENT_KEY)
    deduplicated = by_respondent.agg(
        collect_set(struct("property", "row_no", "answer")).alias("cells")
    )
    answer_stats = (
        deduplicated.select(*RESPONDENT_KEY, inline("cells"))
        .groupBy(*RESPONDENT_KEY, "property")
        .agg(
            count("*").alias("sheet_rows"),
            min_by("answer", "row_no").alias("first_cell"),
            max_by("answer", "row_no").alias("answer"),
            F.max("row_no").alias("last_row_no"),
            (F.min(struct("answer")) != F.max(struct("answer"))).alias("differs"),
        )
    )
    return (
        answer_stats.filter(col("differs"))
        .drop("differs")
        .withColumn("blanked", col("answer").isNull())
    )


def resubmission_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that changed between a respondent's consecutive submissions within a year."""
    tables = Tables(spark, data_dir)
    submissions = valid_respondents(tables).select("survey_year", "nif", *ARRIVAL_ORDER)
    versions = with_running_totals(
        submissions, ["survey_year", "nif"], ARRIVAL_ORDER, carry=RESPONDENT_KEY
    )
    versions = checkpoint_to_shared_folder(versions.filter(col("position_total") > 1))
    version_answers = with_answers(versions, tables, keep=lit(True)).withColumn(
        "texts", answer_values()
    )

    # Emit each submission as the old side of the next version's diff and the new side of its own.
    diff_keys = array("following", when(col("position") > 1, struct(*RESPONDENT_KEY)))
    diff_sides = version_answers.select(
        "survey_year", "nif", "position", "texts", inline(array_compact(diff_keys))
    )
    old_answers = min_by("texts", "position")
    new_answers = max_by("texts", "position")
    answer_pairs = map_zip_with(
        old_answers,
        new_answers,
        lambda _, old, new: struct(old.alias("old_answer"), new.alias("new_answer")),
    )
    diffs = diff_sides.groupBy(*RESPONDENT_KEY, "survey_year", "nif").agg(
        F.max("position").alias("version"),
        map_filter(
            answer_pairs,
            lambda _, pair: ~pair["old_answer"].eqNullSafe(pair["new_answer"]),
        ).alias("changes"),
    )
    changes = diffs.select("*", explode("changes").alias("property", "change"))
    return changes.select(
        *RESPONDENT_KEY, "property", "survey_year", "nif", "version", "change.*"
    )


def _classify_issue() -> Column:
    kind = col("kind")
    text = col("answer")
    has_number = col("number").isNotNull()
    is_boolean_like = (kind == "boolean") & lower(trimmed(text)).isin("si", "sí", "no")
    return (
        when(
            has_number
            & kind.isin(*AMOUNT_KINDS)
            & text.rlike(rf"\.(?!{_THREE_DIGITS})"),
            "decimal_point",
        )
        .when(
            has_number & (kind == "combined") & text.rlike(rf"\.{_THREE_DIGITS}"),
            "thousands_dot",
        )
        .when(col("reason_code").isNotNull() & col("note_key").isNull(), "stray_code")
        .when(is_unparsed(), when(is_boolean_like, "near_flag").otherwise("unparsed"))
    )
