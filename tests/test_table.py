"""Tables commit atomically and delete only the files they wrote themselves."""

import json
from collections import Counter
from pathlib import Path
from random import Random
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.types import IntegerType, StringType

from filedocket.schemas import nullable_schema
from filedocket.sinks.folder import Folder
from filedocket.sinks.table import KeyedTable, Table
from tests.support import (
    Stopped,
    column,
    create_df,
    to_row_multiset,
    create_session,
    stopping_at_commit,
    measure_task_metrics,
)

NAME_VALUE_SCHEMA = nullable_schema(name=StringType(), value=IntegerType())


def list_version_prefixes(path: str) -> set[str]:
    return {entry.name.split("-")[0] for entry in Path(path).glob("v*")}


def test_unwritten_table_reads_empty_with_schema_and_raises_without(spark, output):
    assert Table(spark, output, NAME_VALUE_SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, output).read()


def test_interrupted_write_preserves_existing_rows(spark, output):
    Table(spark, output).replace(spark.range(3))
    with stopping_at_commit(0), pytest.raises(Stopped):
        Table(spark, output).replace(spark.range(10, 12))
    assert column(Table(spark, output).read(), "id") == [0, 1, 2]
    assert column(Table(spark, output).replace(spark.range(10, 12)).read(), "id") == [
        10,
        11,
    ]


def test_versioned_write_is_idempotent_and_previous_version_stays_readable(
    spark, output
):
    table = Table(spark, output).append(spark.range(1), version=0)
    for _ in range(2):
        table.append(spark.range(5, 6), version=1)
    assert column(table.read(), "id") == [0, 5]
    assert column(table.read(before=1), "id") == [0]
    for out_of_order_version in (0, 3):
        with pytest.raises(RuntimeError, match="progress lost"):
            table.append(spark.range(1), version=out_of_order_version)


def test_stale_directories_are_deleted_only_by_the_run_that_wrote_them(spark, output):
    Table(spark, output).replace(spark.range(1))
    (Path(output) / "notes.txt").write_text("kept")
    reopened_table = Table(spark, output)
    for row_count in range(2, 6):
        reopened_table.replace(spark.range(row_count))
    assert list_version_prefixes(output) == {"v0", "v4"}
    assert [Path(path).name[:3] for path in reopened_table.unused_folders()] == ["v0-"]
    assert (Path(output) / "notes.txt").read_text() == "kept"


def test_replace_with_identical_rows_adds_no_data_directory(spark, output):
    rows = [("a", None), (None, 1), ("a", None)]
    for permutation in (rows, rows[::-1], rows[1:] + rows[:1]):
        Table(spark, output).replace(create_df(spark, permutation, NAME_VALUE_SCHEMA))
    assert list_version_prefixes(output) == {"v0"}
    for changed_rows in (
        [("a", None), (None, 1), (None, 1)],
        [("a", None), ("1", None), (None, 1)],
    ):
        assert to_row_multiset(
            Table(spark, output)
            .replace(create_df(spark, changed_rows, NAME_VALUE_SCHEMA))
            .read()
        ) == Counter(changed_rows)


@pytest.mark.parametrize(("length", "rows_compared"), [(100, 200), (99, 0), (0, 0)])
def test_duplicate_write_check_scans_each_copy_once_and_is_skipped_if_row_counts_differ(
    spark, output, length, rows_compared
):
    Table(spark, output).replace(spark.range(100))
    assert (
        measure_task_metrics(
            spark, lambda: Table(spark, output).replace(spark.range(length))
        )["read"]
        == length + rows_compared
    )
    assert column(Table(spark, output).read(), "id") == list(range(length))


def test_expect_repeat_detects_duplicate_write_without_reading_new_copy(spark, output):
    Table(spark, output).replace(spark.range(100))
    assert (
        measure_task_metrics(
            spark,
            lambda: Table(spark, output).replace(spark.range(100), expect_repeat=True),
        )["read"]
        == 200
    )
    assert list_version_prefixes(output) == {"v0"}


def test_expect_repeat_still_writes_changed_rows(spark, output):
    row_a, null_row = ("a", None), (None, None)
    for rows in (
        [row_a, row_a, null_row],
        [row_a, null_row, null_row],
        [null_row],
        [],
        [],
    ):
        table = Table(spark, output).replace(
            create_df(spark, rows, NAME_VALUE_SCHEMA), expect_repeat=True
        )
        assert to_row_multiset(table.read()) == Counter(rows)


def test_duplicate_write_is_detected_without_row_count_metadata(spark, output):
    Table(spark, output).replace(spark.range(3))
    (version_file,) = Path(output).glob("_versions/*.json")
    metadata = json.loads(version_file.read_text())
    metadata.pop("row_count", None)
    version_file.write_text(json.dumps(metadata))
    Table(spark, output).replace(spark.range(3))
    assert list_version_prefixes(output) == {"v0"}


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("'a', string(null)", "string(null), 'a'"),
        ("'a', string(null)", "'a', ''"),
        ("'ab', 'c'", "'a', 'bc'"),
        (
            "1, timestamp_ntz'2023-01-01'",
            "1, timestamp_ntz'2023-01-01 00:00:00.000001'",
        ),
        ("1, array('a', null)", "1, array(null, 'a')"),
        ("1, double('0.0')", "1, double('-0.0')"),
    ],
)
@pytest.mark.parametrize("expect_repeat", [False, True])
def test_nearly_identical_rows_are_not_treated_as_duplicate_write(
    spark, output, first, second, expect_repeat
):
    for values in (first, second, second):
        df = spark.sql(f"SELECT {values}").toDF("one", "odd.`name")
        Table(spark, output).replace(df, expect_repeat=expect_repeat)
    assert list_version_prefixes(output) == {"v0", "v1"}


def test_only_changed_partition_gets_new_directory_and_old_one_is_reported_unused(
    spark, output
):
    def replace_and_list_partition_dirs(
        rows: list[tuple], partitions: str
    ) -> list[str]:
        Table(spark, output).replace_partitions(
            create_df(spark, rows, NAME_VALUE_SCHEMA), "name", partitions
        )
        return sorted(
            f"{path.parent.name[:2]}/{path.name}"
            for path in Path(output).glob("v*/part=*")
        )

    assert replace_and_list_partition_dirs([("a", 1), ("b", 2)], "ab") == [
        "v0/part=a",
        "v0/part=b",
    ]
    assert replace_and_list_partition_dirs([("a", 1)], "a") == [
        "v0/part=a",
        "v0/part=b",
    ]
    assert replace_and_list_partition_dirs([("a", 1), ("b", 3)], "ab") == [
        "v0/part=a",
        "v0/part=b",
        "v2/part=b",
    ]
    (unused_dir,) = map(Path, Table(spark, output).unused_folders())
    assert (unused_dir.parent.name[:2], unused_dir.name) == ("v0", "part=b")


def test_replace_partitions_overwrites_only_specified_partitions(spark, output):
    table = Table(spark, output).replace_partitions(
        create_df(spark, [("a", 1), ("b", 2), ("c", 3)], NAME_VALUE_SCHEMA),
        "name",
        "abc",
    )
    table.replace_partitions(
        create_df(spark, [("a", 9)], NAME_VALUE_SCHEMA), "name", "ab"
    )
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_partitions(
            create_df(spark, [("c", 0)], NAME_VALUE_SCHEMA), "name", "a"
        )
    assert set(to_row_multiset(table.read())) == {("a", 9), ("c", 3)}


def test_keyed_table_matches_dict_across_upserts_deletes_and_compaction(spark, output):
    table = KeyedTable(spark, output, NAME_VALUE_SCHEMA, ["name"], max_layers=3)
    rng = Random(2)
    expected = {}
    for step in range(6):
        names = rng.sample([None, *"abcde"], 4)
        updates = {name: rng.choice([None, 1, 2]) for name in names[:3]}
        if step % 2:
            existing_df = table.read(
                among=create_df(spark, [(name,) for name in names], "name string")
            )
            table.rewrite(
                existing_df, create_df(spark, updates.items(), NAME_VALUE_SCHEMA)
            )
            expected.pop(names[3], None)
        else:
            table.upsert(create_df(spark, updates.items(), NAME_VALUE_SCHEMA))
        expected |= updates
        assert to_row_multiset(table.read()) == dict.fromkeys(expected.items(), 1)
    assert list_version_prefixes(output) == {"v3", "v4", "v5"}


def test_compaction_merges_small_layers_without_rewriting_large_layer(spark, output):
    table = KeyedTable(spark, output, NAME_VALUE_SCHEMA, ["name"], max_layers=3)
    table.upsert(
        create_df(spark, [(str(i), i) for i in range(20_000)], NAME_VALUE_SCHEMA)
    )
    (large_layer,) = Table(spark, output).contents().folders
    for i in range(6):
        table.rewrite(
            create_df(spark, [(str(i), i)], NAME_VALUE_SCHEMA),
            create_df(spark, [], NAME_VALUE_SCHEMA),
        )
        layers = Table(spark, output).contents().folders
        assert layers[0] == large_layer and len(layers) <= 3
    assert column(table.read(), "value") == list(range(6, 20_000))


@pytest.mark.parametrize(
    ("count", "most_read"), [(0, 0), (1, 1024), (30, 20_000), (2000, 300_000)]
)
def test_small_key_lookup_avoids_full_scan(spark, output, count, most_read):
    spark = create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"})
    table = KeyedTable(spark, output, NAME_VALUE_SCHEMA, ["name"])
    table.upsert(
        spark.range(0, 100_000, 1, 1).selectExpr(
            "string(nullif(id, 0)) AS name", "int(id) AS value"
        )
    )
    keys_df = create_df(
        spark, [(str(i) if i else None,) for i in range(count)], "name string"
    )
    values = []
    assert (
        measure_task_metrics(
            spark, lambda: values.extend(column(table.read(among=keys_df), "value"))
        )["read"]
        <= most_read + count
    )
    assert values == list(range(count))


def test_managed_directory_does_not_delete_or_overwrite_preexisting_files(
    spark, tmp_path
):
    (tmp_path / "found").write_text("kept")
    directory = Folder(spark, str(tmp_path))
    directory.discard("found")
    with pytest.raises(FileExistsError):
        directory.create_text("found", "new")
    assert (directory.names("."), directory.read_text("found")) == (["found"], "kept")


def test_move_over_replaces_file_when_plain_rename_fails(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    directory = Folder(spark, str(tmp_path))
    with patch.object(directory, "_files", SimpleNamespace(rename=lambda *_: False)):
        directory.move_over("new", "old")
    assert (directory.names("."), directory.read_text("old")) == (["old"], "new")
