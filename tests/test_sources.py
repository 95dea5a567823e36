"""Tests for reading tables from Parquet directories, catalogs, JDBC warehouses and object stores."""

import os
import uuid
from datetime import timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from filedocket import SchemaError, read_table
from filedocket.plans.listings.inventories import (
    build_listing_from_store,
    list_store,
    list_store_inventory,
)
from filedocket.plans.selection.changed import changed_files
from filedocket.plans.selection.pending import all_pending_files, pending_files
from filedocket.rules import FEEDS, MARKER, STUDENT
from filedocket.schemas import EXPORT_HEADERS, LISTING_SCHEMA
from filedocket.sources import Naming, ParquetSource, WarehouseSource, open_source
from filedocket.streaming.selection import stream_confirmed_files
from tests.support import (
    create_arrow_table,
    assert_matches_statement,
    parse_timestamp,
    column,
    create_df,
    to_row_multiset,
    create_session,
    make_listing_row,
    write_tables,
)

IMPORT_TABLES = ("import_listing", "import_student_ledger", "import_grade_ledger")
LISTING_ROW = make_listing_row("k", "north", STUDENT, "2023-01-01")
VALID_TABLE = create_arrow_table([LISTING_ROW], LISTING_SCHEMA)


def write_tables_with_override(
    input_dir: Path, table_name: str, table: pa.Table
) -> str:
    write_tables(input_dir)
    pq.write_table(table, input_dir / f"{table_name}.parquet" / "part-0.parquet")
    return str(input_dir)


def test_columns_are_resolved_by_name_regardless_of_order_and_case(spark, tmp_path):
    reordered_table = VALID_TABLE.append_column("owner", [["someone"]]).select(
        list(reversed(range(7)))
    )
    uppercase_table = reordered_table.rename_columns(
        [name.upper() for name in reordered_table.column_names]
    )
    listing_df = ParquetSource(
        spark, write_tables_with_override(tmp_path, "review_listing", uppercase_table)
    ).listing("REVIEW")
    assert (listing_df.columns, to_row_multiset(listing_df)) == (
        LISTING_SCHEMA.names,
        {LISTING_ROW: 1},
    )


@pytest.mark.parametrize(
    ("job", "name", "table", "complaint"),
    [
        (
            pending_files,
            "import_listing",
            VALID_TABLE.drop_columns("file_size"),
            "file_size is missing",
        ),
        (
            pending_files,
            "import_grade_ledger",
            pa.table({"key": ["k"]}),
            "file_key is missing",
        ),
        (
            changed_files,
            "archive_baseline",
            VALID_TABLE.drop_columns("district"),
            "district is missing",
        ),
        (
            stream_confirmed_files,
            "import_listing",
            VALID_TABLE.drop_columns("file_name"),
            "file_name is missing",
        ),
    ],
)
def test_schema_error_names_table_and_missing_column(
    spark, tmp_path, job, name, table, complaint
):
    with pytest.raises(SchemaError, match=f"{name}: column {complaint}"):
        job(spark, write_tables_with_override(tmp_path, name, table))


def test_reads_tables_from_catalog(spark, awkward_dir):
    for table_name in IMPORT_TABLES:
        ParquetSource(spark, awkward_dir).open_table(
            table_name
        ).createOrReplaceGlobalTempView(table_name)
    assert_matches_statement(
        pending_files(spark, "catalog:global_temp"), "pending_files", awkward_dir
    )


def test_session_config_resolves_same_named_views_across_schemas(spark, awkward_dir):
    views = {
        "listing": "files",
        "student_ledger": "qa_students",
        "grade_ledger": "qa_grades",
    }
    uppercase_aliases = ", ".join(
        f"{name} AS {header}"
        for name, header in sorted(zip(LISTING_SCHEMA.names, EXPORT_HEADERS))
    )
    for feed in FEEDS:
        spark.sql(f"CREATE DATABASE {feed}_area")
        for name, view in views.items():
            select_list = uppercase_aliases if name == "listing" else "file_key AS key"
            parquet_table = f"parquet.`{awkward_dir}/{feed}_{name}.parquet`"
            spark.sql(
                f"CREATE VIEW {feed}_area.{view} AS SELECT {select_list} FROM {parquet_table}"
            )
    table_mappings = [
        f"{feed}_{name}={feed}_area.{view}"
        for feed in FEEDS
        for name, view in views.items()
    ]
    settings = {
        "spark.filedocket.tables": ", ".join(table_mappings),
        "spark.filedocket.columns": "listing.file_key=KEY, listing.file_size=SIZE, ledger.file_key=key",
    }
    pending_df = all_pending_files(create_session(spark, settings), "catalog:")
    assert_matches_statement(pending_df, "all_pending_files", awkward_dir)


@pytest.mark.parametrize(
    ("feed", "tables", "columns", "complaint"),
    [
        ("nope", [], [], "unknown feed"),
        ("import", ["import_listing=absent"], [], "no table or view absent"),
        (
            "import",
            ["import_listing=some_files"],
            ["listing.file_key=KEY"],
            "some_files: column KEY is missing",
        ),
        ("import", ["imports_listing=some_files"], [], "no job reads imports_listing"),
        ("import", [], ["ledger.file_size=SIZE"], "no job reads ledger.file_size"),
        ("import", ["import_listing"], [], "expected NAME=STORED_NAME"),
    ],
)
def test_rejects_unknown_feed_and_invalid_mappings(
    spark, feed, tables, columns, complaint
):
    create_df(spark, [LISTING_ROW], LISTING_SCHEMA).createOrReplaceTempView(
        "some_files"
    )
    with pytest.raises(ValueError, match=complaint):
        source = open_source(
            spark, "catalog:", Naming.of_session(spark, tables, columns)
        )
        all_pending_files(spark, source, feeds=[feed])


@pytest.fixture(scope="module")
def warehouse_url(spark, awkward_dir) -> str:
    """Expose the import feed as views in Spark's bundled in-memory Derby database and return its JDBC URL."""
    java = spark.sparkContext._jvm.java
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    for table_name in IMPORT_TABLES:
        df = ParquetSource(spark, awkward_dir).open_table(table_name)
        df.write.jdbc(url, f"stored_{table_name}")
        select_exprs = [
            (
                f'CAST("{field}" AS VARCHAR(1000)) AS {field}'
                if dtype == "string"
                else f'"{field}" AS {field}'
            )
            for field, dtype in df.dtypes
        ]
        connection.createStatement().execute(
            f"CREATE VIEW {table_name} AS SELECT {', '.join(select_exprs)} FROM stored_{table_name}"
        )
    connection.close()
    return url


def test_reads_tables_from_warehouse(spark, warehouse_url, awkward_dir):
    assert_matches_statement(
        pending_files(spark, warehouse_url), "pending_files", awkward_dir
    )


def test_warehouse_read_returns_all_rows_in_balanced_partitions(
    spark, warehouse_url, awkward_dir
):
    source = WarehouseSource(
        spark,
        warehouse_url,
        Naming({"review_listing": "import_listing"}),
        connections=4,
    )
    listing_df = source.listing("review")
    assert to_row_multiset(listing_df) == to_row_multiset(
        ParquetSource(spark, awkward_dir).listing("import")
    )
    partition_sizes = [
        row["count"]
        for row in listing_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 4
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("hot_time", ["2023-02-01 08:00:00", None, "no such column"])
def test_warehouse_read_balances_partitions_with_skewed_null_or_missing_timestamps(
    spark, warehouse_url, hot_time
):
    has_timestamp_column = hot_time != "no such column"
    rows = [
        make_listing_row(
            "k" * (i % 11),
            "hub",
            STUDENT,
            hot_time if has_timestamp_column else None,
            i - 50,
        )
        for i in range(300)
    ]
    rows += [
        make_listing_row(None, None, STUDENT, f"2023-0{1 + i % 3}-0{2 + i % 7}", None)
        for i in range(100)
    ]
    table_name = f"skewed_{uuid.uuid4().hex}"
    expected_df = create_df(spark, rows, LISTING_SCHEMA).drop(
        *[] if has_timestamp_column else ["last_modified"]
    )
    expected_df.write.jdbc(warehouse_url, table_name)
    actual_df = WarehouseSource(spark, warehouse_url, connections=8).open_table(
        table_name
    )
    assert to_row_multiset(actual_df) == to_row_multiset(expected_df)
    assert max(
        row["count"]
        for row in actual_df.groupBy(spark_partition_id()).count().collect()
    ) < 0.4 * len(rows)


def test_inventory_keeps_latest_record_per_valid_key_and_quarantines_invalid_keys(
    spark, tmp_path, output
):
    old_timestamp = parse_timestamp("2023-01-01")
    new_timestamp = parse_timestamp("2023-01-02")
    object_versions = [
        ("north/student//../_a", size, timestamp)
        for size, timestamp in [
            (9, old_timestamp),
            (9, None),
            (None, new_timestamp),
            (0, new_timestamp),
        ]
    ]
    edge_case_keys = [
        "",
        "north/a",
        "/north/student/a",
        "north//a",
        "north\\student\\a",
        "north/student/",
        "/",
        " / / ",
    ]
    entries = [
        (entry_id, *entry)
        for entry_id, entry in enumerate(
            [(key, None, None) for key in edge_case_keys] + object_versions
        )
    ]
    input_dir = write_tables(tmp_path, store_inventory=entries)
    for _ in range(2):
        assert to_row_multiset(
            list_store_inventory(spark, input_dir, output=output)
        ) == {
            ("north", STUDENT, "_a", new_timestamp, "north/student//../_a", 0): 1,
            (" ", " ", " ", None, " / / ", None): 1,
        }
        assert column(read_table(spark, f"{output}/quarantine"), "entry_id") == [
            0,
            1,
            2,
            3,
            4,
        ]


def test_store_listing_deduplicates_keys_and_preserves_timestamp_and_size(
    spark, tmp_path
):
    latest_row = make_listing_row(
        "north/1/a", "north", MARKER, "2023-01-02 00:00:00.5", 2**40 + 1
    )
    overwritten_row = make_listing_row("north/1/a", "north", STUDENT, "2023-01-01")
    null_key_row = make_listing_row(None, "north", MARKER, None)
    listing_rows = [latest_row, latest_row, overwritten_row, null_key_row]
    input_dir = write_tables(
        tmp_path,
        archive_listing=[*listing_rows, (None, None, None, None, "south/2/b", None)],
    )
    assert to_row_multiset(build_listing_from_store(spark, input_dir)) == {
        latest_row: 1,
        ("south", None, "b", None, "south/2/b", None): 1,
    }


def test_list_store_includes_empty_hidden_and_special_character_objects(
    spark, tmp_path
):
    last_modified = parse_timestamp("2023-03-12 02:30:00.25")
    expected = [
        ("north", STUDENT, "a.csv", last_modified, "north/student/a.csv", 3),
        (
            "north",
            STUDENT,
            'a, "b"\n📄 100%',
            last_modified,
            'north/student/2023/term=2/a, "b"\n📄 100%',
            5000,
        ),
        ("north", MARKER, "_done", last_modified, "north/legacy_transcript/_done", 0),
        ("south [1]*", None, ".hidden", last_modified, "south [1]*/.hidden", 1),
        (None, None, "stray", last_modified, "stray", 2),
    ]
    (tmp_path / "store" / "east" / "empty").mkdir(parents=True)
    for *_, key, size in expected:
        path = tmp_path / "store" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(size))
        os.utime(path, (0, last_modified.replace(tzinfo=timezone.utc).timestamp()))
    assert to_row_multiset(list_store(spark, str(tmp_path / "store"))) == dict.fromkeys(
        expected, 1
    )


def test_list_store_raises_for_missing_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_store(spark, str(tmp_path / "misspelt"))
