"""Steps that apply each page display rule in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    explode,
    inline,
    map_filter,
    map_from_arrays,
    map_keys,
)

from sheetpress.functions import display
from sheetpress.functions.answers import answer, reason_code
from sheetpress.functions.report_fields import (
    code_notes,
    field_styles,
    income_shares,
    shown_notes,
    shown_values,
)
from sheetpress.functions.text import merge_maps
from sheetpress.operators.lookups import unpivot_catalog, with_territory_attributes
from sheetpress.operators.pages import PAGE_KEY, build_archive_pages, explode_languages
from sheetpress.operators.rendering import layout_sources, with_layout
from sheetpress.operators.respondents import valid_respondents
from sheetpress.plans.reports.layouts import build_layout_pages
from sheetpress.report_design import SECTIONS, Style, get_report_fields
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import (
    CARE_SPACES,
    INCOME_SHARES,
    LABOUR_RULES,
    MODES,
    ORGANISATIONS,
)


def messages_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the message catalog to one row per language and key, with the page count for that language."""
    tables = Tables(spark, data_dir)
    page_counts = (
        explode_languages(valid_respondents(tables))
        .groupBy("lang")
        .agg(count("*").alias("pages"))
    )
    return (
        unpivot_catalog(tables["message_catalog"])
        .join(page_counts, "lang", "left")
        .fillna({"pages": 0})
    )


def page_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's localised first heading, or null if it is not in the catalog (there is no fallback)."""
    key = SECTIONS[ORGANISATIONS][0].heading_keys[0]
    return build_archive_pages(Tables(spark, data_dir)).select(
        *PAGE_KEY, col("messages")[key].alias("heading")
    )


def page_layout_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's layout name: the language-specific variant, falling back to the default for its mode."""
    tables = Tables(spark, data_dir)
    pages = with_layout(
        explode_languages(valid_respondents(tables)), tables["page_layouts"]
    )
    return pages.select(*PAGE_KEY, "layout.layout_name")


def page_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-precedence value for each placeholder in a page's layout, omitting undefined keys."""
    tables = Tables(spark, data_dir)
    pages = with_territory_attributes(build_layout_pages(tables), tables["territories"])
    pages = with_layout(pages, tables["page_layouts"])
    filtered_sources = (
        map_filter(source, lambda key, _: array_contains("layout.keys", key))
        for source in layout_sources()
    )
    sources = {f"source_{rank}": source for rank, source in enumerate(filtered_sources)}
    return pages.withColumns(sources).select(
        *PAGE_KEY, explode(merge_maps(*map(col, sources)))
    )


def shown_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted percentages; in Basque the percent sign precedes the number."""
    return _get_display_values(Tables(spark, data_dir), Style.PERCENT)


def shown_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organisations' displayed headcounts, or null where a note replaces the value."""
    return _get_display_values(
        Tables(spark, data_dir), Style.HEADCOUNT, Style.HEADCOUNT_AS_TYPED
    )


def shown_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that are displayed as entered, provided they are numeric."""
    return _get_display_values(Tables(spark, data_dir), Style.AS_TYPED)


def two_state_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marks for yes/no indicators that display a cross for any answer other than yes."""
    return _get_display_values(Tables(spark, data_dir), Style.YES_OR_NO)


def three_state_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marks for yes/no indicators that stay blank unless the answer is an explicit yes or no."""
    return _get_display_values(Tables(spark, data_dir), Style.YES_NO_OR_BLANK)


def shown_profit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's three profit amounts, all displayed as stars if there was no profit."""
    return _get_display_values(Tables(spark, data_dir), Style.PROFIT)


def reason_code_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the localised note for every reason code that is valid for its property, before any are suppressed."""
    pages = build_archive_pages(
        Tables(spark, data_dir), col("takes_notes"), typed=True, mode=ORGANISATIONS
    )
    notes = pages.select(*PAGE_KEY, "messages", inline(code_notes()))
    return notes.withColumn(
        "note", display.note_text(col("messages"), col("note_key"))
    ).drop("messages")


def care_space_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For organisations with a care spaces reason code, flag whether its note is shown alongside the labour rules note."""
    respondents = valid_respondents(
        Tables(spark, data_dir), [CARE_SPACES, LABOUR_RULES], typed=True
    )
    return respondents.filter(
        (col("mode") == ORGANISATIONS) & reason_code(CARE_SPACES).isNotNull()
    ).select(
        "sheet_id",
        "col_no",
        reason_code(CARE_SPACES).alias("care_code"),
        reason_code(LABOUR_RULES).alias("labour_code"),
        array_contains(shown_notes()["property"], CARE_SPACES).alias("shown"),
    )


def pie_start_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start angle of each respondent's income pie chart."""
    respondents = valid_respondents(Tables(spark, data_dir), INCOME_SHARES, typed=True)
    angle = display.pie_start_angle(col("shares"), col("mode")).alias("start_angle")
    return respondents.withColumn("shares", income_shares()).select(
        "sheet_id", "col_no", angle
    )


def _get_display_values(tables: Tables, *styles: Style) -> DataFrame:
    """Return one row per page and indicator of the given styles, with its ``answer`` and display value (``shown``)."""
    fields_by_mode = {
        mode: {
            prop: style
            for prop, style in get_report_fields(mode).items()
            if style in styles
        }
        for mode in MODES
    }
    pages = build_archive_pages(
        tables, [prop for mode in MODES for prop in fields_by_mode[mode]], typed=True
    )
    display_values = explode(map_from_arrays(map_keys("styles"), shown_values())).alias(
        "property", "shown"
    )
    return (
        pages.withColumn("styles", field_styles(fields_by_mode))
        .select("*", display_values)
        .select(*PAGE_KEY, "property", answer(col("property")).alias("answer"), "shown")
    )
