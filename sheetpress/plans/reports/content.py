"""Report sections as tables, with one or more rows per archived respondent and language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    create_map,
    explode,
    inline,
    lit,
    replace,
    substring_index,
    when,
)

from sheetpress.functions import display
from sheetpress.functions.answers import answer, number
from sheetpress.functions.numbers import format_compact_number, magnitude_scale
from sheetpress.functions.report_fields import (
    field_styles,
    income_shares,
    shown_notes,
    shown_values,
)
from sheetpress.operators.lookups import with_messages, with_territory_attributes
from sheetpress.operators.pages import PAGE_KEY, build_archive_pages
from sheetpress.operators.respondents import filter_sheets, valid_respondents
from sheetpress.report_design import HEADCOUNT_NOTE_KEYS, Style, get_report_fields
from sheetpress.sources.store import save_table
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import (
    ASSESSMENT,
    EXPENSES,
    INCOME,
    INCOME_SHARES,
    LABOUR_RULES,
    LOGO,
    ORGANISATIONS,
    PAY_GAP,
    SELF_EMPLOYED,
    TERRITORY_ATTRIBUTES,
)


def organisation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the 33 indicators on each organisation's pages, formatted for display."""
    return _save_display_fields(
        Tables(spark, data_dir), ORGANISATIONS, output, "organisation_report"
    )


def self_employed_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the 31 indicators on each self-employed person's pages, formatted for display."""
    return _save_display_fields(
        Tables(spark, data_dir), SELF_EMPLOYED, output, "self_employed_report"
    )


def build_display_fields(tables: Tables, mode: str) -> DataFrame:
    """Return one row per page for ``mode``, with a column per indicator holding its display text or chart value.

    Values are formatted once per respondent, using K for thousands. Per-page localisation then only replaces K with
    the translated word and, for Basque, moves the percent sign.
    """
    fields = get_report_fields(mode)
    respondents = valid_respondents(
        filter_sheets(tables, col("mode") == mode), [LOGO, *fields], typed=True
    )
    formatted = respondents.withColumns(
        {
            "styles": field_styles({mode: fields}),
            "lang": lit(""),
            "messages": create_map(lit(display.THOUSAND_WORD), lit("K")),
        }
    ).select(
        "sheet_id",
        "col_no",
        "territory",
        "name",
        "languages",
        answer(LOGO).alias("logo"),
        shown_values().alias("shown"),
        income_shares().alias("shares"),
    )

    columns = []
    for index, (prop, style) in enumerate(fields.items()):
        value = (
            col("shares")[INCOME_SHARES.index(prop)]
            if style is Style.CHART
            else col("shown")[index]
        )
        if style in (Style.PERCENT, Style.GAP):
            number_text = when(
                value != display.NO_VALUE, substring_index(value, "%", 1)
            )
            value = display.percent(number_text, col("lang"))
        if style in (
            Style.PERCENT,
            Style.COUNT,
            Style.HEADCOUNT,
            Style.MONEY,
            Style.PROFIT,
        ):
            value = replace(value, lit("K"), col("thousand_word"))
        columns.append(value.alias(prop.lower()))
    catalog = tables["message_catalog"].filter(col("msg_key") == display.THOUSAND_WORD)
    return (
        with_messages(formatted.withColumn("lang", explode("languages")), catalog)
        .withColumn(
            "thousand_word", coalesce(col("messages")[display.THOUSAND_WORD], lit(""))
        )
        .select("territory", *PAGE_KEY, "name", "logo", *columns)
    )


def compact_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format income and expenses as compact localised amounts in units, thousands or millions."""
    properties = [INCOME, EXPENSES]
    amount = col("amount")
    pages = build_archive_pages(Tables(spark, data_dir), properties, typed=True)
    amounts = pages.withColumn("property", explode(lit(properties))).withColumn(
        "amount", number(col("property"))
    )
    return amounts.select(
        *PAGE_KEY,
        "property",
        "amount",
        magnitude_scale(amount).alias("scale"),
        display.money(
            format_compact_number(amount, col("messages")[display.THOUSAND_WORD])
        ).alias("display"),
    )


def report_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's title, selected by assessment type and split for display."""
    title = display.title(answer(ASSESSMENT), col("messages"), col("survey_year"))
    return (
        build_archive_pages(Tables(spark, data_dir), [ASSESSMENT])
        .withColumn("title", title)
        .select(*PAGE_KEY, "title.*")
    )


def report_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notes explaining why an indicator, headcount or profit split does not apply to an organisation."""
    tables = Tables(spark, data_dir)
    # The registry has one row per question, so collecting is cheap. Literals are pushed down to the cell scan.
    note_properties = (
        tables["property_registry"]
        .filter(array_size("note_codes") > 0)
        .select("property")
        .collect()
    )
    properties = [
        LABOUR_RULES,
        *HEADCOUNT_NOTE_KEYS,
        *(row.property for row in note_properties),
    ]
    pages = build_archive_pages(tables, properties, typed=True, mode=ORGANISATIONS)
    notes = pages.select(*PAGE_KEY, "messages", inline(shown_notes()))
    return notes.withColumn(
        "note", display.note_text(col("messages"), col("note_key"))
    ).drop("messages")


def pay_gap_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organisation's gender pay gap as a number and a sentence stating who earns more."""
    pages = build_archive_pages(
        Tables(spark, data_dir), [PAY_GAP], typed=True, mode=ORGANISATIONS
    )
    statement = display.pay_gap(number(PAY_GAP), col("messages"), col("lang"))
    return pages.withColumn("statement", statement).select(
        *PAGE_KEY, number(PAY_GAP).alias("gap"), "statement.*"
    )


def income_mix_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three slices and start angle of each page's income source pie chart."""
    shares = col("shares")
    pages = build_archive_pages(
        Tables(spark, data_dir), INCOME_SHARES, typed=True
    ).withColumn("shares", income_shares())
    pages = pages.withColumn(
        "start_angle", display.pie_start_angle(shares, col("mode"))
    )
    return pages.select(
        *PAGE_KEY,
        inline(display.income_slices(shares, col("messages"), col("lang"))),
        "start_angle",
    )


def report_footers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's footer: territory logos, contact details and the localised legend."""
    tables = Tables(spark, data_dir)
    pages = with_territory_attributes(
        build_archive_pages(tables, TERRITORY_ATTRIBUTES), tables["territories"]
    )
    logos = array_join(display.footer_logos("logo_1", "logo_2"), " ").alias("logos")
    labelled = pages.withColumn("labels", display.footer_labels(col("messages")))
    return labelled.select(*PAGE_KEY, logos, "web", "email", "labels.*")


def _save_display_fields(
    tables: Tables, mode: str, output: str | None, table_name: str
) -> DataFrame:
    return save_table(
        build_display_fields(tables, mode), output, table_name, ["territory", "lang"]
    ).drop("territory")
