"""Lookup tables for territories, messages and the property registry, deduplicated by key to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    when,
)

from sheetpress.functions.answers import answer, asked
from sheetpress.functions.text import null_to_empty, present, trimmed
from sheetpress.vocabulary import CATALOG_LANGUAGES, TERRITORY_ATTRIBUTES
from sheetpress.workspace import broadcast_if_small


def territory_attributes(territories: DataFrame) -> DataFrame:
    """Return one row per ``territory``, keeping the last line for duplicate codes."""
    grouped = territories.filter(col("code").isNotNull()).groupBy(
        col("code").alias("territory")
    )
    return grouped.agg(
        *(
            null_to_empty(present(max_by(name, "line_no"))).alias(name)
            for name in TERRITORY_ATTRIBUTES
        )
    )


def with_territory_attributes(
    respondents: DataFrame, territories: DataFrame
) -> DataFrame:
    """Keep the respondents of known territories and add logos and contacts, which sheet rows may override."""
    overrides = {
        name: when(asked(name), null_to_empty(answer(name))).otherwise(col(name))
        for name in TERRITORY_ATTRIBUTES
    }
    return respondents.join(
        broadcast_if_small(territory_attributes(territories)), "territory"
    ).withColumns(overrides)


def unpivot_catalog(catalog: DataFrame) -> DataFrame:
    """Unpivot the catalog to one row per ``lang`` and ``msg_key``, keeping the last line for duplicate keys."""
    grouped = catalog.filter(present(col("msg_key")).isNotNull()).groupBy("msg_key")
    latest = grouped.agg(
        *(
            max_by(column, "line_no").alias(lang)
            for lang, column in CATALOG_LANGUAGES.items()
        )
    )
    unpivoted = latest.unpivot("msg_key", list(CATALOG_LANGUAGES), "lang", "message")
    return unpivoted.select(
        "lang", "msg_key", trimmed(present(col("message"))).alias("message")
    )


def build_language_bundles(messages: DataFrame) -> DataFrame:
    """Build one ``messages`` map per ``lang``, sorted by key."""
    entries = sort_array(collect_list(struct("msg_key", "message")))
    return messages.groupBy("lang").agg(map_from_entries(entries).alias("messages"))


def with_messages(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each page's ``messages``. Languages missing from the catalog get null, with no fallback language."""
    return pages.join(
        broadcast_if_small(build_language_bundles(unpivot_catalog(catalog))),
        "lang",
        "left",
    )


def shown_properties(registry: DataFrame) -> DataFrame:
    """Explode the registry to one row per property and ``mode`` whose report shows it."""
    return registry.select(
        explode(array_distinct("shown_in")).alias("mode"),
        "property",
        "kind",
        "label_key",
    )
