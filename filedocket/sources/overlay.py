"""Use the output tables of earlier jobs as input to downstream jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from filedocket.sinks.table import Table, read_table
from filedocket.sources.naming import Naming
from filedocket.sources.tables import Source


class OverlaySource(Source):
    """Read a table from ``<folder>/<name>`` if a job has written it there, falling back to ``base``.

    Jobs never write to their input, so the overlay is how later runs pick up a newly built listing,
    recorded keys, or an updated baseline.
    """

    def __init__(self, base: Source, folder: str) -> None:
        super().__init__(base.spark, Naming())
        self.base = base
        self.folder = folder.rstrip("/")

    def open_table(self, name: str) -> DataFrame:
        return (
            read_table(self.spark, f"{self.folder}/{name}")
            if self._is_stored(name)
            else self.base.open_table(name)
        )

    def _read(self, name: str, schema: StructType, *, exact: bool = False) -> DataFrame:
        # Job outputs use logical column names, regardless of the base source's name mapping.
        source = super() if self._is_stored(name) else self.base
        return source._read(name, schema, exact=exact)

    def _is_stored(self, name: str) -> bool:
        return Table(self.spark, f"{self.folder}/{name}").exists()
