"""Strict RFC 4180 CSV formatting and parsing, which Spark's built-in CSV options do not fully support."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    ifnull,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def format_csv_field(value: Column) -> Column:
    """Format a CSV field with minimal quoting. Timestamps keep fractional seconds; null becomes an empty string."""
    text = ifnull(value.cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def split_csv_record(record: Column) -> Column:
    """Split a record into fields, keeping quotes, or return null if malformed. Most records take a plain-split fast path."""
    is_plain = ~(record.contains('"') | record.contains("\r") | record.contains("\n"))
    extracted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(is_plain, split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), extracted_fields
    )


def unquote_field(field: Column) -> Column:
    """Return the unquoted, unescaped value of a field, or null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
