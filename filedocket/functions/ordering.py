"""Sort orders for comparing files.

An order is a list of expressions that all use the default sort: ascending, nulls first. Unlike
``desc()`` and similar modifiers, such a list can be packed into a single comparable struct, so the
same order works for sorting, aggregation and row-to-row comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bitwise_not, col, isnull, struct

from filedocket.functions.times import interval_since_epoch

Order = Sequence[Column]


def ascending(*col_names: str) -> list[Column]:
    """Sort by each column ascending, nulls last. Strings compare by code point."""
    return [
        expr for col_name in col_names for expr in (isnull(col_name), col(col_name))
    ]


def latest_first(col_name: str) -> Column:
    """Sort by a timestamp column descending, nulls first."""
    return -interval_since_epoch(col(col_name))


def largest_first(col_name: str) -> Column:
    """Sort by an integer column descending, nulls first. Unlike negation, bitwise NOT cannot overflow."""
    return bitwise_not(col_name)


def final_upload_first() -> list[Column]:
    """Break timestamp ties: the largest upload is treated as final, and a null size counts as largest."""
    return [largest_first("file_size"), *ascending("file_key", "file_name")]


def newest_first() -> list[Column]:
    """Sort a district's files of one type by load priority, newest first."""
    return [latest_first("last_modified"), *final_upload_first()]


def oldest_first() -> list[Column]:
    """Sort a district's files of all types by upload time, oldest first."""
    return [*ascending("last_modified"), *final_upload_first(), *ascending("file_type")]


def work_list_order() -> list[Column]:
    """Sort a work list so that each district's files are contiguous."""
    return ascending("district", "file_key", "last_modified", "file_size", "file_name")


def time_and_key() -> Column:
    """Return a struct that sorts by modification time, then by file key with null keys last."""
    return struct("last_modified", isnull("file_key").alias("lacks_key"), "file_key")


def sort_key(order: Order) -> Column:
    """Pack sort expressions into a single struct whose minimum is the first row in that order."""
    return struct(*[expr.alias(f"part_{i}") for i, expr in enumerate(order)])
