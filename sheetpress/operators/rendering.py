"""Render pages as HTML: the full report, and short pages based on the layouts table."""

import html
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    inline,
    lit,
    map_from_arrays,
    map_from_entries,
    map_keys,
    struct,
    upper,
    when,
)

from sheetpress.functions.answers import answer_values, number
from sheetpress.functions.expressions import constant, expand_struct
from sheetpress.functions.paths import is_writable
from sheetpress.functions.report_fields import field_styles
from sheetpress.functions.report_html import labelled, report_html, report_markup
from sheetpress.functions.text import (
    escape_html,
    fill_placeholders,
    lookup_in_maps,
    split_on_placeholders,
    null_to_empty,
    placeholder_keys,
)
from sheetpress.operators.lookups import with_messages, with_territory_attributes
from sheetpress.report_design import get_report_fields
from sheetpress.sources.files import write_files
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import (
    ASSESSMENT,
    BASQUE,
    CATALOG_LANGUAGES,
    INCOME,
    LOGO,
    MODES,
    TERRITORY_ATTRIBUTES,
)
from sheetpress.workspace import broadcast_if_small

# The properties whose typed answers are required to render a full report.
REPORT_PROPERTIES = (
    ASSESSMENT,
    LOGO,
    *TERRITORY_ATTRIBUTES,
    *(prop for mode in MODES for prop in get_report_fields(mode)),
)


@dataclass(frozen=True)
class Design:
    """Custom layouts and branding for the full report.

    ``layouts`` maps a mode, or a mode and a language such as ``entidades_EUS``, to markup with the placeholders of
    ``report_markup``. A page uses the layout for its language, falling back to the layout for its mode and then to
    the built-in one. ``partner_logo`` is the URL of the image shown after the partner's caption.
    """

    layouts: Mapping[str, str] = field(default_factory=dict)
    partner_logo: str | None = None


def render_reports(
    pages: DataFrame, tables: Tables, design: Design = Design()
) -> DataFrame:
    """Render each page as a full report, replacing ``answers`` with ``layout``, ``income`` and ``html``."""
    languages = sorted(
        {
            "",
            *CATALOG_LANGUAGES,
            *(name.partition("_")[2].lower() for name in design.layouts),
        }
    )
    labels_lang = null_to_empty(when(col("lang").isin(languages), col("lang")))
    enriched = with_territory_attributes(pages, tables["territories"]).withColumn(
        "labels_lang", labels_lang
    )
    return enriched.join(
        broadcast(_build_report_templates(tables, design, languages)),
        ["mode", "labels_lang"],
    ).select(
        *(column for column in pages.columns if column != "answers"),
        "layout",
        number(INCOME).alias("income"),
        report_html().alias("html"),
    )


def with_layout(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add the ``layout`` for each page's mode and language, falling back to its mode; drop pages with neither."""
    markup = col("markup")
    parsed = struct(
        "layout_name",
        split_on_placeholders(markup).alias("pieces"),
        placeholder_keys(markup).alias("keys"),
    )
    variants = layouts.select(
        col("layout_name").alias("variant_name"), parsed.alias("variant")
    )
    defaults = layouts.select(col("layout_name").alias("mode"), parsed.alias("layout"))
    return (
        pages.withColumn("variant_name", concat_ws("_", "mode", upper("lang")))
        .join(broadcast_if_small(variants), "variant_name", "left")
        .join(broadcast_if_small(defaults), "mode", "left")
        .withColumn("layout", coalesce("variant", "layout"))
        .filter(col("layout").isNotNull())
        .drop("variant", "variant_name")
    )


def layout_sources() -> list[Column]:
    """Return the maps of placeholder values, highest precedence first: settings, messages, answers and territory."""
    return [
        create_map(lit("YEAR"), col("survey_year").cast("string")),
        col("messages"),
        answer_values(),
        map_from_arrays(lit(list(TERRITORY_ATTRIBUTES)), array(*TERRITORY_ATTRIBUTES)),
    ]


def render_layouts(pages: DataFrame, tables: Tables) -> DataFrame:
    """Add ``layout_name`` and the rendered ``html`` to pages that already have a ``messages`` column."""
    enriched = with_layout(
        with_territory_attributes(pages, tables["territories"]), tables["page_layouts"]
    )
    sources = {f"source_{rank}": source for rank, source in enumerate(layout_sources())}
    rendered = fill_placeholders(
        col("layout.pieces"),
        col("layout.keys"),
        lambda key: escape_html(lookup_in_maps(key, *map(col, sources))),
    )
    return enriched.withColumns(sources).select(
        *pages.columns, "layout.layout_name", rendered.alias("html")
    )


def write_page_files(pages: DataFrame, output_dir: str) -> int:
    """Write each page's ``html`` to its ``page_path``, skipping ``unwritable_pages``; return the number written."""
    writable = pages.filter(is_writable(col("page_path")))
    return write_files(
        writable.select(col("page_path").alias("path"), col("html").alias("content")),
        output_dir,
    )


def unwritable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages skipped because their path would escape the output directory or exceed file system limits."""
    return pages.filter(~is_writable(col("page_path"))).select(
        "page_path", "sheet_id", "col_no"
    )


def _build_report_templates(
    tables: Tables, design: Design, languages: list[str]
) -> DataFrame:
    """Build one localized template per mode and language. Labels are blank for languages missing from the catalog."""
    logo_url = html.escape(design.partner_logo or "").replace("{", "&#123;")
    logo_tag = f'<img alt="" src="{logo_url}">' if logo_url else ""
    variants = {mode: [] for mode in MODES}
    for mode in MODES:
        for lang in languages:
            name = f"{mode}_{lang.upper()}"
            markup = design.layouts.get(
                name, design.layouts.get(mode, report_markup(mode))
            )
            # The built-in report has a Basque variant, which puts the percent sign first.
            is_variant = name in design.layouts or (
                lang == BASQUE and mode not in design.layouts
            )
            variants[mode].append(
                {
                    "lang": lang,
                    "layout": name if is_variant else mode,
                    "markup": markup.replace("{{setting:partner_logo}}", logo_tag),
                }
            )

    styles = field_styles({mode: get_report_fields(mode) for mode in MODES})
    modes = tables.spark.tvf.explode(lit(list(MODES))).toDF("mode")
    fields = modes.withColumn("property", explode(map_keys(styles)))
    label_keys = map_from_entries(collect_list(struct("property", "label_key"))).alias(
        "label_keys"
    )
    reports = (
        fields.join(tables["property_registry"], "property", "left")
        .groupBy("mode")
        .agg(label_keys)
    )
    variants_by_mode = constant(
        variants,
        "map<string, array<struct<lang: string, layout: string, markup: string>>>",
    )
    reports = reports.select(
        "*", styles.alias("styles"), inline(variants_by_mode[col("mode")])
    )
    return with_messages(reports, tables["message_catalog"]).select(
        "mode",
        col("lang").alias("labels_lang"),
        "layout",
        "styles",
        expand_struct(labelled()),
    )
