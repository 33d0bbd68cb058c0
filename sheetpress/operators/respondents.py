"""Build one row per respondent from the archive or the inbox.

A respondent row has ``sheet_id`` (the ``file_id`` in the inbox), ``col_no``, ``arrived_at``, ``survey_year``,
``mode``, ``territory``, ``nif``, ``name``, ``languages`` and ``answers``, a map from property to answer.

Callers specify which answers they need, and only those cells are shuffled. ``keep`` is a list of properties or a
predicate on cleaned cells; ``typed`` adds numbers, flags and reason codes. Shuffles are keyed by respondent, so
a very large sheet or territory does not cause skew.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    max_by,
    min_by,
    size,
    struct,
    when,
)

from sheetpress.functions.answers import answer, language_list, territory_code
from sheetpress.functions.expressions import built_once
from sheetpress.functions.paths import file_stem, mode_from_name
from sheetpress.functions.text import null_to_empty
from sheetpress.operators.answers import (
    RESPONDENT_KEY,
    TYPED_VALUE_COLUMNS,
    answer_entry,
    answers_map,
    clean_cells,
    with_typed_values,
)
from sheetpress.operators.pruning import names_one_of, prefilter_by_keys
from sheetpress.operators.sheets import (
    repartition_by_key,
    unpivot_records,
    explode_sheet_records,
)
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import LANGUAGES, MODES, NAME, NIF
from sheetpress.workspace import broadcast_if_small

ARRIVAL_ORDER = ("arrived_at", "sheet_id", "col_no")
IDENTITY_PROPERTIES = (NIF, NAME, LANGUAGES)
_SHEET_COLUMNS = ("arrived_at", "survey_year", "mode")

AnswerFilter = Iterable[str] | Column


def build_archive_records(
    tables: Tables, keep: AnswerFilter = (), typed: bool = False
) -> DataFrame:
    """Build each respondent's territory, identity columns and answers from the archived cells alone."""
    return _assemble_from_archive(
        _get_headings(tables).withColumn("origin", _origin_struct()),
        tables,
        keep,
        typed,
    )


def build_full_records(cells: DataFrame) -> DataFrame:
    """Like ``build_archive_records``, but with all answers. Cells are unfiltered, so one scan also provides the headings."""
    entries = clean_cells(cells).withColumn("entry", answer_entry(["answer"]))
    territory = territory_code(min_by("heading", "row_no")).alias("territory")
    return (
        entries.groupBy(*RESPONDENT_KEY)
        .agg(territory, answers_map())
        .select("*", *_identity_columns())
    )


def get_archive_respondents(
    tables: Tables, keep: AnswerFilter = (), typed: bool = False
) -> DataFrame:
    """Return all archived respondents, with a ``rejection`` reason for those ineligible for a report."""
    # The sheets table grows too large to broadcast, so join it to the narrow headings rather than to full records.
    sheets = tables["landed_sheets"].withColumns(
        {"arrived_at": col("landed_at"), "mode": _sheet_mode()}
    )
    headings = (
        _get_headings(tables)
        .join(sheets, "sheet_id", "left")
        .withColumn("origin", _origin_struct(*_SHEET_COLUMNS))
    )
    return _with_rejection_reason(
        _assemble_from_archive(headings, tables, keep, typed), tables
    )


def get_inbox_respondents(
    tables: Tables,
    keep: AnswerFilter = (),
    typed: bool = False,
    year: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return all respondents in readable inbox sheets, with a ``rejection`` reason for those ineligible for a report.

    Jobs that have materialized their parsed sheets should get ``tasks`` from ``partition_count_for_sheets``.
    """
    is_header = col("row_no") == 0
    records = _filter_by_properties(
        explode_sheet_records(tables["inbox_files"], "uploaded_at"),
        keep,
        also=is_header,
    )
    # Shuffle the headings only with the header row; other records just need the heading count.
    null_headings = array_repeat(lit(None).cast("string"), size("headings"))
    records = records.withColumns(
        {
            "headings": when(is_header, col("headings")).otherwise(null_headings),
            "property": when(~is_header, col("property")),
            "survey_year": lit(year).cast("int"),
        }
    )
    cells = unpivot_records(records, tasks).withColumnsRenamed(
        {"file_id": "sheet_id", "uploaded_at": "arrived_at"}
    )
    cells = cells.withColumn("origin", when(is_header, _origin_struct(*_SHEET_COLUMNS)))
    return _with_rejection_reason(
        _assemble_records(
            _with_answer_entries(cells, tables, keep, typed, also=is_header),
            "strip",
            copies=False,
        ),
        tables,
    )


def filter_valid_respondents(respondents: DataFrame) -> DataFrame:
    """Keep respondents with a known mode and territory, a usable tax id and at least one language."""
    return respondents.filter(col("rejection").isNull()).drop(
        "rejection", "known_territory"
    )


def get_rejected_respondents(respondents: DataFrame) -> DataFrame:
    """Return rejected respondents, with the first failed check as ``reason``."""
    rejected = respondents.filter(col("rejection").isNotNull())
    return rejected.select(
        *RESPONDENT_KEY, col("rejection").alias("reason"), "territory", "nif", "name"
    )


def valid_respondents(
    tables: Tables, keep: AnswerFilter = (), typed: bool = False
) -> DataFrame:
    """Return the archived respondents eligible for a report, including resubmissions."""
    return filter_valid_respondents(get_archive_respondents(tables, keep, typed))


def standing_respondents(
    tables: Tables,
    keep: AnswerFilter = (),
    typed: bool = False,
    **extra_columns: Column
) -> DataFrame:
    """Return the latest valid archived respondent per year and tax id, superseding earlier submissions.

    Rows have ids, ``territory``, ``mode`` and the named ``extra_columns``. These are computed from the full
    respondent row before the deduplication shuffle, so only the columns the caller needs are shuffled again.
    """
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    respondents = valid_respondents(tables, keep, typed).select(
        "survey_year", "nif", *ARRIVAL_ORDER, "territory", "mode", *aliased_columns
    )
    return deduplicate_by_key(respondents, ["survey_year", "nif"])


def with_answers(
    respondents: DataFrame,
    tables: Tables,
    keep: AnswerFilter,
    typed: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join the archived ``answers`` to ``respondents``, which is read twice and should be materialized.

    Jobs that select much of the archive should get ``tasks`` from ``partition_count_for_cells``.
    """
    cells = prefilter_by_keys(
        _filter_by_properties(tables["sheet_cells"], keep), respondents, RESPONDENT_KEY
    )
    # Repartition first: raw cells are smaller than their entries, and a scan task has too many entries to sort in memory.
    cells = repartition_by_key(cells, RESPONDENT_KEY, tasks)
    records = (
        _with_answer_entries(cells, tables, keep, typed)
        .groupBy(*RESPONDENT_KEY)
        .agg(answers_map())
    )
    return respondents.join(records, list(RESPONDENT_KEY))


def filter_sheets(tables: Tables, condition: Column) -> Tables:
    """Restrict the archive to sheets matching ``condition``, which may use ``landed_sheets`` columns and ``mode``."""
    sheets = tables["landed_sheets"].withColumn("mode", _sheet_mode()).filter(condition)
    return tables.replacing(
        landed_sheets=sheets,
        sheet_cells=prefilter_by_keys(tables["sheet_cells"], sheets, ["sheet_id"]),
    )


def deduplicate_by_key(
    df: DataFrame,
    key: list[str],
    order: Iterable[str] = ARRIVAL_ORDER,
    last: bool = True,
) -> DataFrame:
    """Keep the last (or first) row per key. Partial aggregation emits one row per key per task, even for hot keys."""
    payload = struct(*(column for column in df.columns if column not in key))
    selected_row = (max_by if last else min_by)(payload, struct(*order))
    return df.groupBy(*key).agg(selected_row.alias("chosen")).select(*key, "chosen.*")


def with_known_territory(records: DataFrame, territories: DataFrame) -> DataFrame:
    """Add ``known_territory``: whether the code appears in ``territories`` (case-sensitive)."""
    codes = (
        territories.select(col("code").alias("territory"))
        .distinct()
        .withColumn("known_territory", lit(True))
    )
    return records.join(broadcast_if_small(codes), "territory", "left").fillna(
        {"known_territory": False}
    )


def _filter_by_properties(
    df: DataFrame, keep: AnswerFilter, also: Column | bool = False
) -> DataFrame:
    """Filter raw rows by ``keep`` if it is a list of properties."""
    return (
        df
        if isinstance(keep, Column)
        else df.filter(names_one_of(*IDENTITY_PROPERTIES, *keep) | also)
    )


def _with_answer_entries(
    cells: DataFrame,
    tables: Tables,
    keep: AnswerFilter,
    typed: bool,
    also: Column | bool = False,
) -> DataFrame:
    """Add each cell's ``entry``, and filter by ``keep`` if it is a predicate."""
    cells = clean_cells(cells)
    if typed:
        cells = with_typed_values(cells, tables["property_registry"])
    if isinstance(keep, Column):
        cells = cells.filter(keep | col("property").isin(*IDENTITY_PROPERTIES) | also)
    return cells.withColumn(
        "entry", answer_entry(TYPED_VALUE_COLUMNS if typed else ["answer"])
    )


def _get_headings(tables: Tables) -> DataFrame:
    return (
        tables["sheet_cells"]
        .groupBy(*RESPONDENT_KEY, "heading")
        .agg(F.min("row_no").alias("row_no"))
    )


def _assemble_from_archive(
    headings: DataFrame, tables: Tables, keep: AnswerFilter, typed: bool
) -> DataFrame:
    entries = _with_answer_entries(
        _filter_by_properties(tables["sheet_cells"], keep), tables, keep, typed
    ).select(*RESPONDENT_KEY, "entry")
    return _assemble_records(
        headings.select(*RESPONDENT_KEY, "origin").unionByName(
            entries, allowMissingColumns=True
        )
    )


def _assemble_records(
    df: DataFrame, *partition_columns: str, copies: bool = True
) -> DataFrame:
    """Aggregate entries per respondent, taking the ``origin`` of the cell with the lowest ``row_no``."""
    records = df.groupBy(*RESPONDENT_KEY, *partition_columns).agg(
        F.min("origin").alias("origin"), answers_map(copies)
    )
    return records.select(
        *RESPONDENT_KEY, "origin.*", "answers", *_identity_columns()
    ).drop("row_no")


def _with_rejection_reason(records: DataFrame, tables: Tables) -> DataFrame:
    return with_known_territory(records, tables["territories"]).withColumn(
        "rejection", _rejection_reason()
    )


@built_once
def _origin_struct(*of_sheet: str) -> Column:
    return struct(
        "row_no", territory_code(col("heading")).alias("territory"), *of_sheet
    )


@built_once
def _sheet_mode() -> Column:
    return mode_from_name(col("file_name")).alias("mode")


@built_once
def _identity_columns() -> tuple[Column, ...]:
    return (
        answer(NIF).alias("nif"),
        answer(NAME).alias("name"),
        language_list(answer(LANGUAGES)).alias("languages"),
    )


@built_once
def _rejection_reason() -> Column:
    return (
        when(~null_to_empty(col("mode")).isin(*MODES), "bad_mode")
        .when(~col("known_territory"), "unknown_territory")
        .when(null_to_empty(file_stem(col("nif"))) == "", "no_nif")
        .when(size("languages") == 0, "no_language")
    )
