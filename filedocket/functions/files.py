"""Predicates that classify listing rows and store notifications by type and district."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from filedocket.rules import DATA_TYPES, DELETE, MARKER, PUT, Rules


def has_type(*file_types: str) -> Column:
    """Whether the file type exactly matches one of ``file_types``; null if the file type is null."""
    return col("file_type").isin(*file_types)


def is_data_file() -> Column:
    """Whether the file contains records to be loaded."""
    return has_type(*DATA_TYPES)


def is_marker() -> Column:
    """Whether the file is a completion marker for its district's earlier data files."""
    return has_type(MARKER)


def is_relevant() -> Column:
    """Whether the file is a data file or a marker, the only types used in file selection."""
    return has_type(*DATA_TYPES, MARKER)


def has_district_and_time() -> Column:
    """Whether the district and timestamp, both required to order files, are non-null."""
    return isnotnull("district") & isnotnull("last_modified")


def is_eligible_district(rules: Rules) -> Column:
    """Whether the file's district is non-null and not excluded from loading."""
    return isnotnull("district") & ~col("district").isin(list(rules.excluded_districts))


def is_put() -> Column:
    """Whether the notification is a put event (a file was created or overwritten)."""
    return col("event_kind") == PUT


def is_put_or_delete() -> Column:
    """Whether the notification is a put or delete event."""
    return col("event_kind").isin(PUT, DELETE)
