"""String helpers for missing values, whitespace, HTML escaping and placeholders."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    btrim,
    coalesce,
    concat,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from sheetpress.functions.expressions import isin_large_list

# Sentinel strings that spreadsheets and their exports use for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
_PLACEHOLDER = r"\{\{([^{}]*+)\}\}"


def present(text: Column) -> Column:
    """Return the text, or null if it is a missing-value marker."""
    return when(~isin_large_list(text, MISSING_MARKERS), text)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace. Unlike ``trim``, this also handles tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_and_trim(text: Column, separator: str) -> Column:
    """Split on a punctuation character into trimmed, non-empty tokens. Null input returns an empty array."""
    edge_pattern = rf"[^{separator}\p{{IsWhite_Space}}]"
    return regexp_extract_all(
        null_to_empty(text), lit(f"{edge_pattern}(?:[^{separator}]*{edge_pattern})?"), 0
    )


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any part is null."""
    return concat(*(lit(part) for part in parts))


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def escape_html(text: Column) -> Column:
    """Escape text for use in an HTML element or quoted attribute. Null becomes an empty string."""
    return replace_literals(null_to_empty(text), _HTML_ESCAPES)


def lookup_in_maps(key: Column, *maps: Column) -> Column:
    """Return the value from the first map that contains ``key``, even if that value is null."""
    value = when(map_contains_key(maps[0], key), maps[0][key])
    for fallback in maps[1:]:
        value = value.when(map_contains_key(fallback, key), fallback[key])
    return value


def merge_maps(*maps: Column) -> Column:
    """Merge maps, giving precedence to earlier ones. Null maps are treated as empty."""
    keys = reduce(array_union, (coalesce(map_keys(source), array()) for source in maps))
    return map_from_entries(
        transform(keys, lambda key: struct(key, lookup_in_maps(key, *maps)))
    )


def placeholder_keys(markup: Column) -> Column:
    """Extract the keys of the ``{{key}}`` placeholders, in order."""
    return regexp_extract_all(markup, lit(_PLACEHOLDER), 1)


def split_on_placeholders(markup: Column) -> Column:
    """Return the literal segments before, between and after the placeholders."""
    return split(markup, _PLACEHOLDER)


def fill_placeholders(
    segments: Column, keys: Column, get_value: Callable[[Column], Column]
) -> Column:
    """Insert each key's value between the literal segments. Substitution is not recursive.

    The last segment has no key, so ``get_value`` must return null or an empty string for a null key.
    """
    filled = zip_with(
        segments,
        keys,
        lambda segment, key: concat(segment, null_to_empty(get_value(key))),
    )
    return array_join(filled, "")
