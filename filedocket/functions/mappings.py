"""Column expressions built from small Python mappings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    create_map,
    lit,
    try_element_at,
    when,
)


def translate(value: Column, mapping: Mapping) -> Column:
    """Look up ``value`` in a small literal map, returning null if the key is missing."""
    entries = [lit(item) for entry in mapping.items() for item in entry]
    return try_element_at(create_map(*entries), value)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
