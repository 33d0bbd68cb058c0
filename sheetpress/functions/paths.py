"""Column expressions for file names, page paths, run timestamps and allow-lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    convert_timezone,
    forall,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    size,
    split,
    substring,
    substring_index,
    translate,
    upper,
    when,
)

from sheetpress.functions.text import concat_text, split_and_trim

RUN_STAMP_TIMEZONE = "Europe/Madrid"
_MAX_FILENAME_BYTES = 255


def is_sheet(file_name: Column) -> Column:
    """Check whether the file is in the inbox root and has a lowercase ``.csv`` extension."""
    return file_name.endswith(".csv") & ~file_name.contains("/")


def mode_from_name(file_name: Column) -> Column:
    """Extract the mode between the last space and the ``.csv`` extension, or null if either is missing."""
    last_word = substring_index(file_name, " ", -1)
    return when(
        file_name.endswith(".csv") & file_name.contains(" "),
        left(last_word, length(last_word) - 4),
    )


def file_stem(nif: Column) -> Column:
    """Sanitise a tax ID for use as a file name by removing characters that file systems reject."""
    sanitised = regexp_replace(nif, r'[\x00-\x1f\x7f\\/:*?"<>|]', "")
    return regexp_replace(ltrim(sanitised), r"(?<![ .])[ .]++\z", "")


def build_storage_path(
    file_format: str, territory: Column, lang: Column, stem: Column
) -> Column:
    """Build ``FORMAT/TERRITORY/LANGUAGE/STEM.FORMAT`` without normalising the segments."""
    return concat_text(
        f"{file_format}/", territory, "/", lang, "/", stem, f".{file_format}"
    )


def page_path(territory: Column, lang: Column, nif: Column) -> Column:
    """Build the page path ``html/TERRITORY/LANGUAGE/STEM.html``."""
    return build_storage_path("html", upper(territory), upper(lang), file_stem(nif))


def is_writable(path: Column) -> Column:
    """Check that the page path has four valid file system segments and no directory traversal."""
    segments = split(path, "/")
    return (size(segments) == 4) & forall(
        segments,
        lambda segment: ~segment.isin("", ".", "..")
        & ~segment.contains("\0")
        & (octet_length(segment) <= _MAX_FILENAME_BYTES),
    )


def run_stamp(utc_time: Column) -> Column:
    """Format a UTC timestamp in Madrid time, e.g. ``2025-05-31_08-00-00``.

    Values repeat when daylight saving time ends, so use them only as labels.
    """
    local_time = convert_timezone(lit("UTC"), lit(RUN_STAMP_TIMEZONE), utc_time)
    return translate(substring(local_time.cast("string"), 1, 19), " :", "_-")


def is_allowed(code: Column, allow_list: Column | str | None) -> Column:
    """Check whether the uppercased code equals an entry in the comma-separated list. An empty list allows all codes."""
    entries = split_and_trim(lit(allow_list), ",")
    return (size(entries) == 0) | array_contains(entries, upper(code))
