"""Publish reports from the inbox using custom layouts.

A layout is a template file such as ``entidades.html``, or ``entidades_EUS.html`` for a specific language. Each
``{{key}}`` placeholder is resolved from the first of these sources that contains the key, even if its value is null:

1. the run settings, such as ``YEAR`` and ``PARTNER_LOGO``;
2. the messages for the page's language, such as ``TXT050``;
3. an ``int`` or ``float`` property in compact number format: ``{{q1203}}`` renders as ``2,5M``, or a star;
4. a text column of a report table: ``{{organisation_report.q1203}}`` renders as ``2,5M€``. The other tables
   are ``self_employed_report``, ``report_titles``, ``pay_gap_statements`` and ``report_footers``;
5. the notes on a property, as in ``{{report_notes.ind118}}``;
6. the respondent's raw answers;
7. the territory's logos and contact details.

Nulls and unknown keys render as empty strings. Values are HTML-escaped and are not expanded recursively.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    explode,
    lit,
    map_contains_key,
    map_from_arrays,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from sheetpress.functions import display
from sheetpress.functions.answers import answer, asked, number
from sheetpress.functions.expressions import constant, expand_struct, isin_large_list
from sheetpress.functions.numbers import format_compact_number
from sheetpress.functions.paths import is_writable
from sheetpress.functions.report_fields import field_styles, shown_notes, shown_values
from sheetpress.functions.text import escape_html, fill_placeholders, placeholder_keys
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.lookups import with_messages, with_territory_attributes
from sheetpress.operators.pages import (
    Selection,
    build_page_candidates,
    deduplicate_page_candidates,
)
from sheetpress.operators.rendering import (
    REPORT_PROPERTIES,
    with_layout,
    write_page_files,
)
from sheetpress.operators.respondents import (
    get_inbox_respondents,
    get_rejected_respondents,
    filter_valid_respondents,
)
from sheetpress.operators.sheets import (
    partition_count_for_sheets,
    rejected_files,
    parse_sheets,
)
from sheetpress.report_design import LEAD_IN_KEYS, SECTIONS, Style, get_report_fields
from sheetpress.sources.files import read_settings
from sheetpress.sources.hadoop import HadoopPath
from sheetpress.sources.inbox import decoded, list_inbox, read_inbox
from sheetpress.sources.standard_registry import STANDARD_PROPERTIES
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import (
    AMOUNT_KINDS,
    ASSESSMENT,
    INCOME_SHARES,
    LOGO,
    MODES,
    ORGANISATIONS,
    PAY_GAP,
    SELF_EMPLOYED,
    TERRITORY_ATTRIBUTES,
)
from sheetpress.workspace import checkpoint_to_shared_folder, run_concurrently

NOTES_PREFIX = "report_notes."
_INDICATOR_PREFIXES = ("organisation_report.", "self_employed_report.")


def publish_in_layouts(
    tables: Tables,
    inbox: str,
    layout_folder: str,
    output: str,
    settings: Mapping[str, str],
    selection: Selection = Selection(),
) -> DataFrame:
    """Write one page per respondent and language under ``output/html``, and return the stored pages.

    Pages are deduplicated by path, keeping the latest respondent to arrive. A page is skipped if there is no layout for
    its language or its mode. The job stores the ``layouts`` used, ``pages`` (partitioned by territory and language),
    and ``rejected_files``, ``rejected_respondents`` and ``rejected_pages`` with rejection reasons. ``tables`` supplies
    ``territories``, ``message_catalog`` and ``property_registry``.
    """
    spark = tables.spark
    if not HadoopPath(spark, layout_folder).exists():
        raise FileNotFoundError(f"There is no layout folder {layout_folder}.")
    layouts = read_settings(spark, layout_folder, ".html").select(
        regexp_replace("path", r"\.html\z", "").alias("layout_name"),
        col("content").cast("string").alias("markup"),
    )
    store = TableStore(spark, output)
    uploads, _ = run_concurrently(
        spark,
        lambda: checkpoint_to_shared_folder(
            parse_sheets(decoded(read_inbox(list_inbox(spark, inbox), inbox))).drop(
                "file_text"
            )
        ),
        lambda: store.replace("layouts", layouts),
    )

    # Layouts are config files, so their keys are few enough to collect. Only the answers they can display are shuffled.
    layouts = store.read("layouts")
    keys = layouts.select(
        explode(placeholder_keys(col("markup"))).alias("property")
    ).distinct()
    kind_by_key = dict(
        keys.join(tables["property_registry"], "property", "left")
        .select("property", "kind")
        .collect()
    )
    amount_keys = [key for key, kind in kind_by_key.items() if kind in AMOUNT_KINDS]
    inbox_respondents = get_inbox_respondents(
        tables.replacing(inbox_files=uploads),
        _get_source_properties(kind_by_key),
        typed=True,
        tasks=partition_count_for_sheets(uploads),
    )
    respondents = checkpoint_to_shared_folder(inbox_respondents)

    candidates = selection.apply(
        build_page_candidates(filter_valid_respondents(respondents).drop("answers"))
    )
    selected_pages = checkpoint_to_shared_folder(
        deduplicate_page_candidates(candidates, regenerate=True)
    )
    pages_with_answers = selected_pages.join(
        respondents.select(*RESPONDENT_KEY, "answers"), list(RESPONDENT_KEY)
    )
    enriched_pages = with_messages(
        with_territory_attributes(pages_with_answers, tables["territories"]),
        tables["message_catalog"],
    )

    messages = col("messages")
    parts = col("parts")
    settings_map = constant(
        {key: str(value) for key, value in settings.items()}, "map<string, string>"
    )
    territory_map = map_from_arrays(
        lit(list(TERRITORY_ATTRIBUTES)), array(*TERRITORY_ATTRIBUTES)
    )

    def resolve_placeholder(key: Column) -> Column:
        notes = F.filter(
            "notes", lambda note: concat(lit(NOTES_PREFIX), note["property"]) == key
        )
        note_texts = transform(
            notes, lambda note: display.note_text(messages, note["note_key"])
        )
        return escape_html(
            when(map_contains_key(settings_map, key), settings_map[key])
            .when(map_contains_key(messages, key), messages[key])
            .when(
                isin_large_list(key, amount_keys),
                display.value_or_star(
                    format_compact_number(number(key), messages[display.THOUSAND_WORD])
                ),
            )
            .when(map_contains_key(parts, key), parts[key])
            .when(key.startswith(NOTES_PREFIX), array_join(note_texts, " "))
            .when(asked(key), answer(key))
            .otherwise(territory_map[key])
        )

    rendered_pages = _with_report_parts(
        with_layout(enriched_pages, layouts), kind_by_key
    ).select(
        "page_path",
        "territory",
        "lang",
        col("sheet_id").alias("file_id"),
        "col_no",
        "layout.layout_name",
        fill_placeholders(
            col("layout.pieces"), col("layout.keys"), resolve_placeholder
        ).alias("html"),
    )
    store.replace("pages", rendered_pages, subfolders=["territory", "lang"])
    pages = store.read("pages")

    reason = when(col("layout_name").isNull(), "no_layout").when(
        ~is_writable(col("page_path")), "bad_path"
    )
    rejected_pages = (
        selected_pages.join(
            pages.select("page_path", "layout_name"), "page_path", "left"
        )
        .select(
            "page_path",
            col("sheet_id").alias("file_id"),
            "col_no",
            reason.alias("reason"),
        )
        .filter(col("reason").isNotNull())
    )
    run_concurrently(
        spark,
        lambda: write_page_files(pages, output),
        lambda: store.replace("rejected_files", rejected_files(uploads)),
        lambda: store.replace(
            "rejected_respondents",
            get_rejected_respondents(respondents).withColumnRenamed(
                "sheet_id", "file_id"
            ),
        ),
        lambda: store.replace("rejected_pages", rejected_pages),
    )
    store.commit()
    return pages.drop("territory")


def _get_source_properties(keys: Collection[str]) -> list[str]:
    """Return the properties whose answers can affect the value of any of the given placeholder keys."""
    note_properties = [
        key.removeprefix(NOTES_PREFIX) for key in keys if key.startswith(NOTES_PREFIX)
    ]
    uses_report_fields = note_properties or any(
        key.startswith(_INDICATOR_PREFIXES) for key in keys
    )
    table_properties = (
        REPORT_PROPERTIES
        if uses_report_fields
        else (ASSESSMENT, PAY_GAP, *TERRITORY_ATTRIBUTES)
    )
    return sorted({*keys, *note_properties, *table_properties})


def _with_report_parts(pages: DataFrame, keys: Collection[str]) -> DataFrame:
    """Add each page's sorted ``notes`` and its ``parts``, a map from ``table.column`` to the display value.

    Only the tables referenced by ``keys`` are computed.
    """
    lang, messages = col("lang"), col("messages")

    def when_referenced(prefixes: str | tuple[str, ...], value: Column) -> Column:
        return when(lit(any(key.startswith(prefixes) for key in keys)), value)

    computed_fields = struct(
        when_referenced(_INDICATOR_PREFIXES, shown_values()).alias("shown"),
        when_referenced(NOTES_PREFIX, sort_array(shown_notes())).alias("notes"),
        when_referenced(
            "report_titles.",
            display.title(answer(ASSESSMENT), messages, col("survey_year")),
        ).alias("title"),
        when_referenced(
            "pay_gap_statements.", display.pay_gap(number(PAY_GAP), messages, lang)
        ).alias("pay_gap"),
        when_referenced("report_footers.", display.footer_labels(messages)).alias(
            "footer"
        ),
    )

    def build_indicator_columns(mode: str) -> dict[str, Column]:
        fields = enumerate(get_report_fields(mode).items())
        text_columns = {
            prop.lower(): col("shown")[index]
            for index, (prop, style) in fields
            if style is not Style.CHART
        }
        return {"name": col("name"), "logo": answer(LOGO), **text_columns}

    titles = {
        name: col("title")[name] for name in ("title_key", "title_lead", "title_rest")
    }
    pay_gap = {
        name: col("pay_gap")[name] for name in ("figure", "sentence_key", "sentence")
    }
    footers = {
        "logos": array_join(display.footer_logos("logo_1", "logo_2"), " "),
        "web": col("web"),
        "email": col("email"),
        **{
            name: col("footer")[name]
            for name in ("promoter_label", "partner_label", "legend_yes", "legend_no")
        },
    }
    parts = {
        f"{table}.{name}": when(col("mode").isin(*modes), value)
        for table, modes, columns in (
            (
                "organisation_report",
                [ORGANISATIONS],
                build_indicator_columns(ORGANISATIONS),
            ),
            (
                "self_employed_report",
                [SELF_EMPLOYED],
                build_indicator_columns(SELF_EMPLOYED),
            ),
            ("report_titles", MODES, titles),
            ("pay_gap_statements", [ORGANISATIONS], pay_gap),
            ("report_footers", MODES, footers),
        )
        for name, value in {"lang": lang, **columns}.items()
        if f"{table}.{name}" in keys
    }
    return (
        pages.withColumn(
            "styles", field_styles({mode: get_report_fields(mode) for mode in MODES})
        )
        .select("*", expand_struct(computed_fields))
        .withColumn(
            "parts",
            map_from_arrays(
                constant(list(parts), "array<string>"), array(*parts.values())
            ),
        )
    )


def build_full_report_layout(mode: str) -> str:
    """Build a starter layout that shows the full report for a mode, using the standard questionnaire's labels."""
    table = "organisation_report" if mode == ORGANISATIONS else "self_employed_report"
    labels = {row["property"]: row["label_key"] for row in STANDARD_PROPERTIES}
    labels |= dict(zip(INCOME_SHARES, display.SLICE_LABELS))

    def format_placeholders(*keys: str | None) -> str:
        return " ".join("{{" + key + "}}" for key in keys if key)

    lines = [
        '<!doctype html>\n<html><head><meta charset="utf-8"><title>{{Nombre}}</title></head><body>',
        '<header><img alt="" src="{{Logo}}"><h1>{{Nombre}}</h1>',
        "<p><b>{{report_titles.title_lead}}</b> {{report_titles.title_rest}} {{YEAR}}</p></header>",
    ]
    for section in SECTIONS[mode]:
        if section.chapter_key:
            lines.append(f"<h2>{format_placeholders(section.chapter_key)}</h2>")
        lines.append(
            f"<section><h3>{format_placeholders(*section.heading_keys)}</h3><table>"
        )
        for prop, style in section.fields.items():
            if prop in LEAD_IN_KEYS:
                lines.append(
                    f'<tr><th colspan="2">{format_placeholders(LEAD_IN_KEYS[prop])}</th></tr>'
                )
            value = (
                f"{format_placeholders(prop)}%"
                if style is Style.CHART
                else format_placeholders(f"{table}.{prop.lower()}")
            )
            notes = format_placeholders(
                NOTES_PREFIX + prop,
                "pay_gap_statements.sentence" if style is Style.GAP else None,
            )
            lines.append(
                f"<tr><th>{format_placeholders(labels[prop])} <small>{notes}</small></th><td>{value}</td></tr>"
            )
        lines.append("</table></section>")
    lines += [
        "<footer><p>{{report_footers.legend_yes}} {{report_footers.legend_no}}</p>",
        '<p>{{report_footers.promoter_label}} <img alt="" src="{{logo_1}}"> <img alt="" src="{{logo_2}}"></p>',
        "<address>{{report_footers.web}}<br>{{report_footers.email}}</address>",
        '<p>{{report_footers.partner_label}} <img alt="" src="{{PARTNER_LOGO}}"></p></footer>',
        "</body></html>\n",
    ]
    return "\n".join(lines)
