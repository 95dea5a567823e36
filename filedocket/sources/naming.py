"""Map the logical table and column names used by jobs to their physical names in a warehouse."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from filedocket.schemas import INPUT_TABLE_SCHEMAS

TABLES_SETTING = "spark.filedocket.tables"
COLUMNS_SETTING = "spark.filedocket.columns"


@dataclass(frozen=True)
class Naming:
    """Table and column name overrides. Unmapped names are used as is.

    Attributes:
        tables: Table overrides, such as ``{"archive_listing": "archive.files"}``.
        columns: Column overrides, such as ``{"listing.file_key": "KEY"}`` for all tables whose name ends in
            ``listing``, or ``{"review_grade_ledger.file_key": "path"}`` for a single table. The more
            specific entry takes precedence.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        valid_columns = {
            f"{suffix}.{column}"
            for table, schema in INPUT_TABLE_SCHEMAS.items()
            for suffix in _table_name_suffixes(table)
            for column in schema.names
        }
        if unknown := (self.tables.keys() - INPUT_TABLE_SCHEMAS.keys()) | (
            self.columns.keys() - valid_columns
        ):
            raise ValueError(f"no job reads {', '.join(sorted(unknown))}")

    @classmethod
    def of_session(
        cls,
        spark: SparkSession,
        tables: Iterable[str] = (),
        columns: Iterable[str] = (),
    ) -> "Naming":
        """Merge the comma-separated ``logical=physical`` pairs in the session config with the given pairs."""
        return cls(
            _parse_key_value_pairs(
                [*spark.conf.get(TABLES_SETTING, "").split(","), *tables]
            ),
            _parse_key_value_pairs(
                [*spark.conf.get(COLUMNS_SETTING, "").split(","), *columns]
            ),
        )

    def table(self, name: str) -> str:
        """Return the physical name of a table."""
        return self.tables.get(name, name)

    def column(self, table: str, name: str) -> str:
        """Return the physical name of a table's column."""
        overrides = (
            self.columns.get(f"{suffix}.{name}")
            for suffix in _table_name_suffixes(table)
        )
        return next(filter(None, overrides), name)


def _table_name_suffixes(table: str) -> list[str]:
    parts = table.split("_")
    return ["_".join(parts[start:]) for start in range(len(parts))]


def _parse_key_value_pairs(entries: Iterable[str]) -> dict[str, str]:
    pairs = {}
    for entry in filter(str.strip, entries):
        logical_name, _, physical_name = map(str.strip, entry.partition("="))
        if not physical_name:
            raise ValueError(f"expected NAME=STORED_NAME, got {entry!r}")
        pairs[logical_name] = physical_name
    return pairs
