"""Approximate queries backed by mergeable sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from filedocket.functions.files import is_data_file, has_district_and_time
from filedocket.functions.times import interval_to_seconds, month_start
from filedocket.operators.bloom import (
    probe_bloom_filter,
    build_bloom_filter,
    optimal_num_words,
)
from filedocket.operators.keyed import union_by_name
from filedocket.operators.markers import FEED_DISTRICT_KEY, with_next_marker
from filedocket.session import resolve_output_dir
from filedocket.sinks.table import Table
from filedocket.sources import Location, open_source

# 2^14 HyperLogLog registers take 16 KB and give a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's rank error is at most the number of values divided by this.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch of this size has a count error below 0.03% of the total row count.
_MAX_TRACKED_DISTRICTS = 10_000


def approx_distinct_counts(
    spark: SparkSession, location: Location, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct file and district counts per feed and month, per feed, and overall.

    Two bounded-size HyperLogLog sketches per feed and month are written to the table at ``output``, and
    all estimates are computed from them. In total rows, the rolled-up columns are null.
    """
    count_columns = {"files": "file_key", "districts": "district"}
    # Hash the values first, because the sketch ignores empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _REGISTER_BITS).alias(
            name
        )
        for name, column in count_columns.items()
    ]
    timestamped_rows = (
        open_source(spark, location).all_listings().filter(isnotnull("last_modified"))
    )
    monthly_sketches = timestamped_rows.groupBy(
        "feed", month_start("last_modified").alias("upload_month")
    ).agg(*sketches)
    stored_sketches = (
        Table(spark, resolve_output_dir(spark, output, "sketches"))
        .replace(monthly_sketches)
        .read()
    )

    estimates = [
        hll_sketch_estimate(hll_union_agg(name, True)).alias(f"approx_{name}")
        for name in count_columns
    ]
    return union_by_name(
        stored_sketches.groupBy(*group_cols).agg(*estimates)
        for group_cols in (["feed", "upload_month"], ["feed"], [])
    )


def approx_marker_lag(spark: SparkSession, location: Location) -> DataFrame:
    """Estimate percentiles of the lag in seconds from a data file to its next marker, with no horizon limit.

    These show whether the horizon and the alert deadline suit each feed and type. ``files`` is an exact count.
    """
    listings = open_source(spark, location).all_listings()
    files = listings.filter(is_data_file() & has_district_and_time()).distinct()
    lag_seconds = interval_to_seconds(col("marker_at") - col("last_modified"))
    return (
        with_next_marker(files, listings, FEED_DISTRICT_KEY)
        .filter(isnotnull("marker_at"))
        .groupBy("feed", "file_type")
        .agg(
            count("*").alias("files"),
            percentile_approx(
                lag_seconds, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("lags"),
        )
        .withColumns(
            {name: col("lags")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("lags")
    )


def approx_heavy_districts(
    spark: SparkSession, location: Location, *, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters, the districts with at least ``share`` of a feed's rows, in bounded memory.

    The threshold is set 10% below ``share`` so that sketch error cannot cause false negatives.
    """
    if not 0.003 <= share <= 1:
        raise ValueError(
            f"share must be between 0.003 and 1 for the sketch to resolve it, got {share}"
        )
    threshold = 0.9 * share
    top_districts = call_function(
        "approx_top_k",
        col("district"),
        lit(math.ceil(1 / threshold)),
        lit(_MAX_TRACKED_DISTRICTS),
    )
    return (
        open_source(spark, location)
        .all_listings()
        .filter(isnotnull("district"))
        .groupBy("feed")
        .agg(count("*").alias("feed_rows"), top_districts.alias("frequent"))
        .select(
            "feed", "feed_rows", inline("frequent").alias("district", "approx_rows")
        )
        .filter(col("approx_rows") >= threshold * col("feed_rows"))
        .drop("feed_rows")
    )


def approx_ledger_filter(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    output: str | None = None,
) -> DataFrame:
    """Check the keys of listed data files against a Bloom filter built from the feed's ledgers.

    ``maybe_loaded`` has no false negatives and a false positive rate well under 1%. The filter takes a
    few bytes per key and is written to the table at ``output``; the flag is computed from it alone.
    """
    source = open_source(spark, location)
    listed_keys = (
        source.listing(feed)
        .filter(is_data_file())
        .select("file_key")
        .dropna()
        .distinct()
    )
    loaded_keys = source.loaded_keys(feed)
    num_words = optimal_num_words(loaded_keys.count())
    filter_table = Table(spark, resolve_output_dir(spark, output, "ledger-filter"))
    filter_table.replace(
        build_bloom_filter(loaded_keys.dropna(), "file_key", num_words),
        notes={"words": num_words},
    )
    return flag_maybe_loaded(listed_keys, filter_table)


def flag_maybe_loaded(files: DataFrame, filter_table: Table) -> DataFrame:
    """Add ``maybe_loaded`` to ``files``, using a Bloom filter written by :func:`approx_ledger_filter`."""
    return probe_bloom_filter(
        files,
        "file_key",
        filter_table.read(),
        filter_table.contents().notes["words"],
        "maybe_loaded",
    )
