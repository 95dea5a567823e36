"""Scalability tests: column pruning, predicate pushdown, scan and shuffle volume, join strategies, and data skew."""

import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, when

from filedocket.operators.keyed import lookup
from filedocket.operators.running import number_rows
from filedocket.plans.evidence.outcomes import file_dispositions
from filedocket.plans.evidence.pairs import marker_confirmed_files, marker_interval_join
from filedocket.plans.listings.snapshots import advance_baseline
from filedocket.plans.selection.changed import (
    changed_files,
    changed_files_strict,
    snapshot_diff,
)
from filedocket.plans.selection.pending import (
    build_feed_manifest,
    pending_files,
    pending_merged_districts,
)
from filedocket.plans.selection.publishing import publish_changes_and_advance
from filedocket.rules import MARKER, STUDENT
from filedocket.session import get_shared_dir
from filedocket.sources import ParquetSource
from tests.support import (
    LARGE_SCALE_SETTINGS,
    create_df,
    load,
    to_row_multiset,
    create_session,
    make_listing_row,
    measure_task_metrics,
    write_tables,
)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def many_tasks(spark) -> SparkSession:
    return create_session(
        spark,
        LARGE_SCALE_SETTINGS
        | {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    )


def test_selection_pushes_down_filters_and_reads_full_schema_only_once(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        build_feed_manifest(ParquetSource(spark, sample_dir("sf0.001")), "import"),
        capsys,
    )
    column_counts = sorted(
        len(columns.split(","))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    )
    assert column_counts == [1, 1, 3, 6]
    assert len(re.findall(r"PushedFilters: .*In\(file_type", plan)) == 2


def test_snapshot_diff_pushes_file_type_filter_down_to_both_scans(
    spark, awkward_dir, capsys
):
    assert (
        len(
            re.findall(
                r"PushedFilters: .*In\(file_type",
                get_query_plan(snapshot_diff(spark, awkward_dir), capsys),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "job",
    [
        pending_merged_districts,
        changed_files_strict,
        marker_confirmed_files,
        marker_interval_join,
    ],
)
def test_marker_joins_avoid_cartesian_products_single_partitions_and_python_udfs(
    spark, sample_dir, capsys, job
):
    plan = get_query_plan(job(spark, sample_dir("sf0.001")), capsys)
    assert "Scan parquet" in plan
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)


class RowCountingSource(ParquetSource):
    """Parquet source that counts the rows read from each table across all stages of a job."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        super().__init__(spark, input_dir)
        self.rows_taken = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def open_table(self, name: str) -> DataFrame:
        df = super().open_table(name)
        row_accumulator = self.rows_taken[name]

        def count_rows(batches):
            for batch in batches:
                row_accumulator.add(len(batch))
                yield batch

        return df.mapInArrow(count_rows, df.schema)

    def scans_of(self, name: str) -> float:
        return self.rows_taken[name].value / super().open_table(name).count()


@pytest.mark.parametrize(
    ("job", "table", "most_scans"),
    [
        (marker_interval_join, "archive_listing", 3),
        (marker_confirmed_files, "archive_listing", 3),
        (file_dispositions, "archive_listing", 3),
        (changed_files, "archive_listing", 1),
        (changed_files, "archive_baseline", 1),
        (publish_changes_and_advance, "archive_baseline", 1),
    ],
)
def test_large_table_plans_stay_within_scan_limit(
    spark, awkward_dir, job, table, most_scans
):
    source = RowCountingSource(create_session(spark, LARGE_SCALE_SETTINGS), awkward_dir)
    job(source.spark, source).toArrow()
    assert 1 <= source.scans_of(table) <= most_scans


def test_ledger_is_shuffled_once(spark, tmp_path):
    listing_rows = [
        make_listing_row("k", "north", STUDENT, "2023-01-01"),
        make_listing_row("m", "north", MARKER, "2023-01-02"),
    ]
    input_dir = write_tables(
        tmp_path,
        import_listing=listing_rows,
        import_grade_ledger=[load(str(key)) for key in range(5000)],
    )
    # The only selected file counts as a hot key, so salting adds a few hundred replicated ledger keys to the shuffle.
    assert (
        5000
        <= measure_task_metrics(
            spark,
            lambda: pending_files(
                create_session(spark, LARGE_SCALE_SETTINGS), input_dir
            ),
        )["shuffled"]
        < 6000
    )


def test_baseline_merge_joins_only_changed_keys(spark, tmp_path):
    baseline_rows = [
        make_listing_row(str(key), "north", STUDENT, "2023-01-01")
        for key in range(5000)
    ]
    listing_rows = [
        make_listing_row("0", "north", STUDENT, "2023-01-02"),
        *baseline_rows[1:],
    ]
    input_dir = write_tables(
        tmp_path, archive_listing=listing_rows, archive_baseline=baseline_rows
    )
    # Both tables are shuffled for the diff, then each key is shuffled once more to check whether it changed.
    assert (
        measure_task_metrics(
            spark,
            lambda: advance_baseline(
                create_session(spark, LARGE_SCALE_SETTINGS), input_dir
            ),
        )["shuffled"]
        < 15_100
    )


def test_each_run_in_cycle_reads_each_stored_table_once(spark, tmp_path):
    listing_rows = [
        make_listing_row(str(key), "north", STUDENT, "2023-01-01")
        for key in range(1000)
    ]
    input_dir = write_tables(
        tmp_path, archive_listing=listing_rows, archive_baseline=listing_rows
    )
    # Each run reads the listing, its snapshot and the baseline. The second run also reads the previous snapshot.
    assert (
        measure_task_metrics(
            spark, lambda: publish_changes_and_advance(spark, input_dir)
        )["read"]
        < 7100
    )


def test_number_rows_distributes_single_group_across_partitions(many_tasks):
    df = many_tasks.range(50_000).withColumn("sender", lit("hot"))
    numbered_df = number_rows(df, ["sender"], [col("id")], "place", start=0)
    assert numbered_df.filter("place != id").isEmpty()
    assert max_partition_fraction(numbered_df) < 0.2


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_balances_partitions_with_skewed_join_key(many_tasks, hot_key):
    join_key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    skewed_df = many_tasks.range(0, 60_000, 1, 32).select(join_key.alias("key"))
    lookup_df = many_tasks.range(60_000).select(
        col("id").alias("key"), col("id").alias("value")
    )
    assert max_partition_fraction(lookup(skewed_df, lookup_df, ["key"])) < 0.1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, how):
    spark = create_session(spark, LARGE_SCALE_SETTINGS)
    keys = [1] * 40 + [None] * 40 + [2] * 40 + list(range(3, 20))
    values_by_key = {1: "one", None: "none", 3: "three", 99: ""}
    left_dfs = [
        create_df(spark, [(key,) for key in keys[offset::2]], "key bigint")
        for offset in range(2)
    ]
    joined_df = lookup(
        left_dfs[0].union(left_dfs[1]),
        create_df(spark, values_by_key.items(), "key int, value string"),
        ["key"],
        how,
    )
    expected = {
        "left": [(key, values_by_key.get(key)) for key in keys],
        "inner": [(key, values_by_key[key]) for key in keys if key in values_by_key],
        "left_semi": [(key,) for key in keys if key in values_by_key],
        "left_anti": [(key,) for key in keys if key not in values_by_key],
    }
    assert to_row_multiset(joined_df) == Counter(expected[how])


@pytest.mark.parametrize("setting", ["hdfs:///shared", None])
def test_cluster_requires_shared_checkpoint_dir(setting):
    checkpoint_dirs = []
    fake_context = SimpleNamespace(
        master="yarn",
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    fake_session = SimpleNamespace(
        sparkContext=fake_context, conf={"spark.checkpoint.dir": setting}
    )
    if setting:
        assert get_shared_dir(fake_session) == setting
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_dir(fake_session)
