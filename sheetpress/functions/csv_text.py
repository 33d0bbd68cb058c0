"""CSV parsing and serialisation for transposed sheets.

Spark's CSV reader requires one column per field and provides no row numbers, but a sheet has one field per
respondent and its row order matters. These expressions return arrays instead, so they handle any width. The
patterns use possessive quantifiers, so they match in a single pass without recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    transform,
    when,
    zip_with,
)

from sheetpress.functions.text import concat_text, replace_literals

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
# A quote is special only at the start of a field. An unclosed quote consumes the rest of the text.
_FIELD_IN_TEXT = rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]*+'
_RECORD = rf"(?:\A\ufeff)?+({_LINE_WITHOUT_QUOTES}|{_FIELD_IN_TEXT}(?:,{_FIELD_IN_TEXT})*+)(?:\r?\n|\z)"
_FIELD_AFTER_COMMA = rf',(?:"({_INSIDE_QUOTES})"|(?!"))([^,]*+)'


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, dropping line endings, empty lines and a leading byte order mark."""
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def has_closed_quotes(record: Column) -> Column:
    """Check that the record does not end inside a quoted field."""
    return concat_text(",", record).rlike(rf"\A(?:{_FIELD_AFTER_COMMA})++\z")


def field_count(record: Column) -> Column:
    """Count the fields in a record without splitting it."""
    comma_count = octet_length(record) - octet_length(
        replace_literals(record, {",": ""})
    )
    quote_aware_count = regexp_count(concat_text(",", record), lit(_FIELD_AFTER_COMMA))
    return when(record.contains('"'), quote_aware_count).otherwise(comma_count + 1)


def field_at(record: Column, index: int) -> Column:
    """Extract and unquote the field at a zero-based index without splitting the record; empty if out of range."""
    pattern = rf"\A(?:{_FIELD_AFTER_COMMA}){{{index}}}+{_FIELD_AFTER_COMMA}"
    quoted, plain = (
        regexp_extract(concat_text(",", record), pattern, group) for group in (3, 4)
    )
    return _unquote_field(quoted, plain)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    pattern = lit(_FIELD_AFTER_COMMA)
    quoted, plain = (
        regexp_extract_all(concat_text(",", record), pattern, group) for group in (1, 2)
    )
    return when(
        record.contains('"'), zip_with(quoted, plain, _unquote_field)
    ).otherwise(split(record, ","))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes so that joining them with commas reproduces the record."""
    prefixed_fields = regexp_extract_all(
        concat_text(",", record), lit(_FIELD_AFTER_COMMA), 0
    )
    return transform(prefixed_fields, lambda field: substr(field, lit(2)))


def to_csv_field(text: Column) -> Column:
    """Format text as a CSV field, quoting it only when necessary."""
    return when(
        text.rlike('[,"\r\n]'),
        concat_text('"', replace_literals(text, {'"': '""'}), '"'),
    ).otherwise(text)


def to_csv_text(records: Column) -> Column:
    """Join records into CSV text, with a byte order mark and CRLF so ``split_records`` reads them back unambiguously."""
    return concat_text("\ufeff", array_join(records, "\r\n"), "\r\n")


def _unquote_field(quoted: Column, plain: Column) -> Column:
    return concat(replace_literals(quoted, {'""': '"'}), plain)
