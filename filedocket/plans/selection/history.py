"""Backfill historical manifests and maintain a table of the currently selected files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    ifnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
)

from filedocket.functions.files import (
    is_data_file,
    has_district_and_time,
    is_eligible_district,
)
from filedocket.functions.times import month_index_to_date, month_index, month_start
from filedocket.operators.keyed import lookup
from filedocket.operators.markers import build_marker_calendar, with_month_gap
from filedocket.operators.selection import newest_per_type, select_latest_confirmed
from filedocket.rules import DEFAULT_RULES, Rules
from filedocket.schemas import SELECTED_FILE_COLUMNS, LISTING_SCHEMA, LISTING_COLUMNS
from filedocket.session import checkpoint, resolve_output_dir
from filedocket.sinks.table import KeyedTable, Table
from filedocket.sources import Location, open_source

_SELECTION_KEY = ["district", "file_type"]


def backfill_manifests(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "import",
    month: date | None = None,
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the manifest as of the end of each month that has an upload.

    The table ``output`` is partitioned by ``run_month``. If ``month`` is given (as any date in that
    month), only its partition is overwritten.
    """
    source = open_source(spark, location)
    listing = source.listing(feed)
    run_months = [month.replace(day=1)] if month else _collect_upload_months(listing)
    manifests = build_monthly_manifests(
        listing, source.loads(feed, ["loaded_at"]), run_months, rules
    )
    table = Table(spark, resolve_output_dir(spark, output, "backfill"))
    return table.replace_partitions(
        manifests.hint("rebalance", "run_month"), "run_month", run_months
    ).read()


def build_monthly_manifests(
    listing: DataFrame,
    loads: DataFrame,
    run_months: Sequence[date],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the files pending at the end of each month in ``run_months``, computed in a single pass.

    A file confirmed in a later month is always newer, so each month's top-ranked confirmed file stays
    selected until the next month with a confirmed file. It is pending for that interval, or until its
    key is recorded in a ledger. A load with a null timestamp is treated as preceding every month.
    """
    eligible_listing = listing.filter(is_eligible_district(rules))
    selection_intervals = (
        with_month_gap(
            eligible_listing.filter(is_data_file() & has_district_and_time()),
            build_marker_calendar(eligible_listing),
        )
        .filter(col("month_gap") <= rules.horizon_months)
        .withColumn(
            "wins_from",
            month_index_to_date(month_index("last_modified") + col("month_gap")),
        )
        .transform(newest_per_type, ["district", "wins_from"])
        .withColumn(
            "beaten_from",
            lead("wins_from").over(
                Window.partitionBy(*_SELECTION_KEY).orderBy("wins_from")
            ),
        )
    )
    first_loads = loads.groupBy("file_key").agg(
        F.min(ifnull(month_index("loaded_at"), lit(0))).alias("load_month")
    )
    pending_until = least("beaten_from", month_index_to_date(col("load_month")))
    months = lit([month.isoformat() for month in run_months]).cast("array<date>")
    pending_months = F.filter(
        months,
        lambda month: (month >= col("wins_from"))
        & (isnull("ends") | (month < col("ends"))),
    )
    return (
        lookup(selection_intervals, first_loads, ["file_key"], costly=True)
        .withColumn("ends", pending_until)
        .select(explode(pending_months).alias("run_month"), *SELECTED_FILE_COLUMNS)
    )


def merge_winner_table(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    rules: Rules = DEFAULT_RULES,
    output: str | None = None,
) -> DataFrame:
    """Merge each district's latest confirmed files from the listing into a stored table.

    If the table does not exist, it is seeded with the baseline's latest confirmed files. Returns one row
    per district and file type with the merge ``outcome``: inserted, updated, deleted or unchanged.
    """
    source = open_source(spark, location)
    table = KeyedTable(
        spark,
        resolve_output_dir(spark, output, "winners"),
        LISTING_SCHEMA,
        _SELECTION_KEY,
    )
    new_df = checkpoint(
        select_latest_confirmed(source.listing(feed), rules.horizon_months)
    )
    if not table.exists():
        table.upsert(
            select_latest_confirmed(source.baseline(feed), rules.horizon_months)
        )
    old_df = table.read()
    table.rewrite(old_df, new_df)

    def pack_as_struct(df: DataFrame, col_name: str) -> DataFrame:
        return df.select(*_SELECTION_KEY, struct(*LISTING_COLUMNS).alias(col_name))

    outcome = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(col("old").eqNullSafe(col("new")), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_as_struct(new_df, "new")
        .join(pack_as_struct(old_df, "old"), _SELECTION_KEY, "full")
        .select(coalesce("new", "old").alias("winner"), outcome.alias("outcome"))
        .select("winner.*", "outcome")
    )


def _collect_upload_months(listing: DataFrame) -> list[date]:
    """Collect the distinct upload months to the driver (at most 12 rows per year, regardless of listing size)."""
    months = (
        listing.select(month_start("last_modified").alias("month")).dropna().distinct()
    )
    return sorted(row.month for row in months.collect())
