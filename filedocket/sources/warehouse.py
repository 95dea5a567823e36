"""Read listings and ledgers from a remote SQL warehouse over parallel JDBC connections."""

import math
from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType, StructType, TimestampNTZType

from filedocket.sources.naming import Naming
from filedocket.sources.tables import Source

# Session config under this prefix is passed as JDBC options, which keeps secrets off the command line.
JDBC_OPTION_PREFIX = "spark.filedocket.jdbc."
CONNECTIONS_SETTING = "spark.filedocket.connections"
ROW_HASH_SETTING = "spark.filedocket.rowHash"

_TIMESTAMP_COLUMNS = ("last_modified", "loaded_at", "event_time")


class WarehouseSource(Source):
    """Read tables or views over JDBC.

    Each table is split by date range into about ``connections`` partitions of similar size. A day that
    exceeds the target partition size is further bucketed by row hash, as are rows with a null timestamp
    and tables without a timestamp column. Spark pushes column pruning and simple filters down to the
    warehouse, so a job that needs only a ledger's keys fetches nothing else.

    Args:
        connections: Target number of partitions. Defaults to ``spark.filedocket.connections``, or 8 if unset.
        row_hash: The warehouse's integer hash expression, such as ``HASH({columns})``. Defaults to
            ``spark.filedocket.rowHash``. SQL has no portable hash function, so the fallback distinguishes
            rows only by string lengths, integer values and time of day.
        options: JDBC options such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        naming: Naming | None = None,
        *,
        connections: int | None = None,
        row_hash: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark, naming)
        conf = spark.conf.getAll
        session_options = {
            name.removeprefix(JDBC_OPTION_PREFIX): value
            for name, value in conf.items()
            if name.startswith(JDBC_OPTION_PREFIX)
        }
        self._url = url
        self._connections = (
            int(conf.get(CONNECTIONS_SETTING, 8))
            if connections is None
            else connections
        )
        self._row_hash = row_hash or conf.get(ROW_HASH_SETTING)
        self._options = {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            **session_options,
            **(options or {}),
        }
        if self._connections < 1:
            raise ValueError(f"connections must be at least 1, got {self._connections}")

    def open_table(self, name: str) -> DataFrame:
        table = self.naming.table(name)
        schema = self._fetch(table).schema
        timestamp_names = {
            self.naming.column(name, column).lower() for column in _TIMESTAMP_COLUMNS
        }
        timestamp_col = next(
            (
                _quote_identifier(column)
                for column in schema.names
                if column.lower() in timestamp_names
            ),
            None,
        )
        if timestamp_col is None:
            buckets_by_range = {"1 = 1": self._connections}
        else:
            buckets_by_range = build_date_range_predicates(
                timestamp_col,
                self._rows_per_day(table, timestamp_col),
                self._connections,
            )
        columns = ", ".join(map(_quote_identifier, schema.names))
        row_hash = (self._row_hash or _build_portable_hash_sql(schema)).replace(
            "{columns}", columns
        )
        predicates = [
            (
                f"({range_predicate}) AND {{fn ABS({{fn MOD(COALESCE({row_hash}, 0), {num_buckets})}})}} = {bucket}"
                if num_buckets > 1
                else range_predicate
            )
            for range_predicate, num_buckets in buckets_by_range.items()
            for bucket in range(num_buckets)
        ]
        return self._fetch(table, predicates)

    def _rows_per_day(self, table: str, timestamp_col: str) -> dict[date | None, int]:
        days_query = f"SELECT CAST({timestamp_col} AS DATE) AS upload_day FROM {table}"
        count_query = f"SELECT upload_day, COUNT(*) AS day_rows FROM ({days_query}) dated GROUP BY upload_day"
        return {
            day: int(row_count)
            for day, row_count in self._fetch(f"({count_query}) counted").collect()
        }

    def _fetch(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self._url, table, predicates=predicates, properties=self._options
        )


def build_date_range_predicates(
    timestamp_col: str, rows_per_day: Mapping[date | None, int], num_partitions: int
) -> dict[str, int]:
    """Return mutually exclusive SQL predicates that cover all rows, each mapped to its number of hash buckets.

    Uploads are concentrated in a few weeks of the year, so equal-width date ranges would be skewed.
    """
    target_size = max(1, sum(rows_per_day.values()) / num_partitions)
    null_count = rows_per_day.get(None, 0)
    lower_bounds, bucket_counts, current_size = (
        [None],
        [1],
        0 if null_count > target_size else null_count,
    )
    for day in sorted(rows_per_day.keys() - {None}):
        is_skewed = rows_per_day[day] > target_size
        if current_size >= target_size or (is_skewed and current_size):
            lower_bounds, bucket_counts, current_size = (
                [*lower_bounds, day],
                [*bucket_counts, 1],
                max(0, current_size - target_size),
            )
        bucket_counts[-1] = math.ceil(rows_per_day[day] / target_size)
        current_size = target_size if is_skewed else current_size + rows_per_day[day]

    def build_range_predicate(start: date | None, end: date | None) -> str:
        bounds = [
            f"{timestamp_col} {op} {{ts '{day} 00:00:00'}}"
            for op, day in ((">=", start), ("<", end))
            if day
        ]
        return " AND ".join(bounds) or f"{timestamp_col} IS NOT NULL"

    predicates = [
        build_range_predicate(start, end)
        for start, end in pairwise([*lower_bounds, None])
    ]
    if null_count > target_size:
        return dict(zip(predicates, bucket_counts)) | {
            f"{timestamp_col} IS NULL": math.ceil(null_count / target_size)
        }
    return dict(
        zip(
            [f"{timestamp_col} IS NULL OR {predicates[0]}", *predicates[1:]],
            bucket_counts,
        )
    )


def _build_portable_hash_sql(schema: StructType) -> str:
    terms = []
    for field in schema:
        column = _quote_identifier(field.name)
        if isinstance(field.dataType, StringType):
            terms.append(f"{{fn LENGTH({column})}}")
        elif isinstance(field.dataType, IntegralType):
            terms.append(f"{{fn MOD({column}, 9973)}}")
        elif isinstance(field.dataType, TimestampNTZType):
            terms.append(
                f"61 * {{fn MINUTE({column})}} + CAST({{fn SECOND({column})}} AS INTEGER)"
            )
    return " + ".join(f"COALESCE({term}, 0)" for term in terms) or "0"


def _quote_identifier(name: str) -> str:
    return '"{}"'.format(name.replace('"', '""'))
