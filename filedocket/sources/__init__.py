"""Data sources for listings, ledgers and storage events."""

from pyspark.sql import SparkSession

from filedocket.sources.naming import Naming
from filedocket.sources.overlay import OverlaySource
from filedocket.sources.tables import CatalogSource, ParquetSource, Source
from filedocket.sources.warehouse import WarehouseSource

__all__ = [
    "CatalogSource",
    "Location",
    "Naming",
    "OverlaySource",
    "ParquetSource",
    "Source",
    "WarehouseSource",
    "open_source",
]

Location = str | Source


def open_source(
    spark: SparkSession,
    location: Location,
    naming: Naming | None = None,
    *,
    connections: int | None = None
) -> Source:
    """Open a directory of Parquet tables, a ``catalog:<database>``, or a ``jdbc:`` URL."""
    if isinstance(location, Source):
        return location
    location = str(location)
    if location.startswith("jdbc:"):
        return WarehouseSource(spark, location, naming, connections=connections)
    if location.startswith("catalog:"):
        return CatalogSource(spark, location.removeprefix("catalog:"), naming)
    return ParquetSource(spark, location, naming)
