"""Test helpers for writing small input tables and comparing results against DuckDB reference queries."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filedocket.operators.slices import MIN_SLICE_ROWS_CONF
from filedocket.rules import FEEDS
from filedocket.schemas import (
    EVENTS_SCHEMA,
    EXPORT_LINES_SCHEMA,
    INVENTORY_SCHEMA,
    LEDGER_SCHEMA,
    LISTING_SCHEMA,
)
from filedocket.sinks.folder import Folder
from filedocket.statements import render_statement

TABLE_SCHEMAS = {
    **{f"{feed}_listing": LISTING_SCHEMA for feed in FEEDS},
    **{
        f"{feed}_{ledger}_ledger": LEDGER_SCHEMA
        for feed in FEEDS
        for ledger in ("student", "grade")
    },
    "archive_baseline": LISTING_SCHEMA,
    "archive_events": EVENTS_SCHEMA,
    "listing_export": EXPORT_LINES_SCHEMA,
    "store_inventory": INVENTORY_SCHEMA,
}

# Force small tables to use the same query plans as large ones: shuffled, salted and sliced.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_CONF: "1",
}


def create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a separate session with ``settings`` applied over Spark's defaults, without the recommended settings."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def make_listing_row(
    key: str | None,
    district: str | None,
    file_type: str,
    time: str | None,
    size: int | None = 10,
) -> tuple:
    """Build a listing row with a file name derived from its key."""
    return district, file_type, f"{key}.csv", parse_timestamp(time), key, size


def load(
    key: str | None,
    time: str | None = "2023-06-01",
    row_count: int = 1,
    passed: bool = True,
) -> tuple:
    """Build a ledger row."""
    return key, parse_timestamp(time), row_count, passed


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each input table in ``data_dir``. Omitted tables get an empty file."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(tables.get(name, []), schema), part_path)
    return str(data_dir)


def run_duckdb_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in table.to_pylist()
    )


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    """Assert that the rows match, with a small tolerance for floats because they depend on summation order."""

    def sort_rows(rows: Counter) -> list[tuple]:
        return sorted(
            rows.elements(),
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    def with_float_tolerance(row: tuple) -> tuple:
        return tuple(
            pytest.approx(value, rel=1e-11) if isinstance(value, float) else value
            for value in row
        )

    assert sort_rows(actual - expected) == [
        with_float_tolerance(row) for row in sort_rows(expected - actual)
    ]


def column(df: DataFrame, name: str) -> list:
    """Return a column's values, sorted with nulls last."""
    return sorted(
        df.select(name).toArrow()[name].to_pylist(),
        key=lambda value: (value is None, value),
    )


def assert_matches_statement(df: DataFrame, statement_name: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_duckdb_sql(data_dir, render_statement(statement_name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_row_multiset(actual), to_row_multiset(expected))


def read_outbox_messages(outbox: Path) -> list[dict]:
    """Read the messages from every JSON file in an outbox, as a downstream loader would."""
    return [
        json.loads(line)
        for path in sorted(outbox.rglob("*.json"))
        for line in path.read_bytes().splitlines()
    ]


def get_task_metrics(spark: SparkSession) -> Counter:
    """Return the cumulative number of rows ``read`` from files and ``shuffled`` across all tasks."""
    executor = (
        spark.sparkContext._jvm.org.apache.spark.executor.Executor.executorSourceLocalModeOnly()
    )
    metrics = {"read": "recordsRead", "shuffled": "shuffleRecordsWritten"}
    return Counter(
        {
            name: executor.metricRegistry().counter(metric).getCount()
            for name, metric in metrics.items()
        }
    )


def measure_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return the resulting increase in :func:`get_task_metrics`."""
    before = get_task_metrics(spark)
    action()
    return get_task_metrics(spark) - before


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_at_commit(number: int, *, just_after: bool = False) -> Iterator[None]:
    """Allow ``number`` commits, then raise :class:`Stopped` before the next one, or after it if ``just_after`` is set."""
    commit_counter = count()

    def inject_failure(commit: Callable) -> Callable:
        def commit_or_fail(directory: Folder, staging_path: str, name: str) -> None:
            commit_index = next(commit_counter)
            if commit_index < number or (commit_index == number and just_after):
                commit(directory, staging_path, name)
            if commit_index >= number:
                raise Stopped

        return commit_or_fail

    with patch.multiple(
        Folder,
        install=inject_failure(Folder.install),
        move_over=inject_failure(Folder.move_over),
    ):
        yield
