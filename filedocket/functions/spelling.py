"""Normalize spelling variants of a name to a canonical form."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, rtrim, trim, when


def base_district(name: Column) -> Column:
    """Strip the numeric suffix from a district name. All-digit names are left unchanged."""
    stripped = rtrim(name, lit("0123456789"))
    return when(stripped != "", stripped).otherwise(name)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text so that variants in case or padding compare equal."""
    return lower(trim(text))
