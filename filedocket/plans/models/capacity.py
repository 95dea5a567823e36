"""Estimate upcoming loader workload for capacity planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    dayofyear,
    exp,
    explode,
    isnotnull,
    isnull,
    lit,
    log,
    regr_intercept,
    regr_slope,
    sequence,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from filedocket.functions.files import is_data_file
from filedocket.functions.times import day_start
from filedocket.operators.keyed import union_by_name
from filedocket.rules import DATA_TYPES
from filedocket.schemas import create_literal_df
from filedocket.session import checkpoint
from filedocket.sources import Location, open_source

# Pseudocount of files that shrinks the forecast factors toward 1 when history is sparse.
_PRIOR_FILES = 20
# A day's seasonal factor sums over a window of each radius, so nearby days get double weight.
_SEASONAL_RADIUS_DAYS = (3, 7)


def row_count_model(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Predict the row count of each unloaded data file from its size.

    Fits a log-log least squares regression of row count on file size for each file type, using past
    loads. ``predicted_rows`` is null for a type with fewer than two distinct sizes in its training data.
    """
    source = open_source(spark, location)
    nonempty_files = source.listing(feed).filter(
        is_data_file() & isnotnull("file_key") & (col("file_size") > 0)
    )
    file_sizes = nonempty_files.groupBy("file_type", "file_key").agg(
        F.max("file_size").alias("file_size")
    )
    loads = source.loads(feed, ["rows_loaded"])
    record_counts = loads.groupBy("file_key").agg(
        zeroifnull(F.max("rows_loaded")).alias("records")
    )
    files = checkpoint(file_sizes.join(record_counts, "file_key", "left"))
    log_size = log("file_size")
    log_records = log("records")
    coefficients = (
        files.filter(col("records") > 0)
        .groupBy("file_type")
        .agg(
            regr_intercept(log_records, log_size).alias("intercept"),
            regr_slope(log_records, log_size).alias("slope"),
            (F.min("file_size") < F.max("file_size")).alias("sizes_vary"),
        )
        .filter("sizes_vary")
    )
    predicted_rows = exp(col("intercept") + col("slope") * log_size)
    # The coefficients have one row per file type, so they are safe to broadcast.
    return (
        files.filter(isnull("records"))
        .join(broadcast(coefficients), "file_type", "left")
        .select(
            "file_type", "file_key", "file_size", predicted_rows.alias("predicted_rows")
        )
    )


def upload_forecast(
    spark: SparkSession, location: Location, *, feed: str = "archive", year: int = 2024
) -> DataFrame:
    """Forecast the number of data files of each type uploaded on each day of ``year``.

    The forecast is the previous year's daily mean, multiplied by a weekday factor and a seasonal factor.
    Both factors are estimated from all days before ``year``, starting at the type's first upload.
    """
    cutoff = date(year, 1, 1)
    last_day = date(year, 12, 31)
    last_modified = col("last_modified")
    day = col("day")
    # After this aggregation, each type has one row per calendar day regardless of file volume.
    daily_counts = checkpoint(
        open_source(spark, location)
        .listing(feed)
        .filter(is_data_file() & (last_modified < day_start(cutoff)))
        .distinct()
        .groupBy("file_type", to_date(last_modified).alias("day"))
        .agg(count("*").alias("files"))
    )
    date_spine = (
        union_by_name(
            [
                daily_counts,
                create_literal_df(
                    spark,
                    [(file_type, cutoff) for file_type in DATA_TYPES],
                    "file_type string, day date",
                ),
            ]
        )
        .groupBy("file_type")
        .agg(F.min(day).alias("first_day"))
        .select("file_type", explode(sequence("first_day", lit(last_day))).alias("day"))
    )
    filled_counts = (
        union_by_name([daily_counts, date_spine])
        .groupBy("file_type", "day")
        .agg(zeroifnull(F.sum("files")).alias("files"))
    )

    type_window = Window.partitionBy("file_type")
    is_observed = (day >= F.min(when(col("files") > 0, day)).over(type_window)) & (
        F.year(day) < year
    )
    weekday_windows = [Window.partitionBy("file_type", weekday(day))]
    seasonal_windows = [
        type_window.orderBy(dayofyear(day)).rangeBetween(-radius, radius)
        for radius in _SEASONAL_RADIUS_DAYS
    ]
    previous_year_mean = avg(when(F.year(day) == year - 1, col("files"))).over(
        type_window
    )
    return (
        filled_counts.withColumn("files", when(is_observed, col("files")))
        .withColumn("mean", when(isnotnull("files"), avg("files").over(type_window)))
        .withColumn(
            "weekday_factor", _observed_to_expected_ratio(col("mean"), weekday_windows)
        )
        .withColumn(
            "season_factor",
            _observed_to_expected_ratio(
                col("mean") * col("weekday_factor"), seasonal_windows
            ),
        )
        .withColumn(
            "expected_files",
            zeroifnull(previous_year_mean)
            * col("weekday_factor")
            * col("season_factor"),
        )
        .filter(F.year(day) == year)
        .select("file_type", day.alias("forecast_date"), "expected_files")
    )


def _observed_to_expected_ratio(expected: Column, windows: list[WindowSpec]) -> Column:
    """Return the smoothed ratio of observed to ``expected`` file counts over ``windows``."""

    def sum_with_prior(value: Column) -> Column:
        return sum(
            (zeroifnull(F.sum(value).over(window)) for window in windows),
            lit(_PRIOR_FILES),
        )

    return sum_with_prior(col("files")) / sum_with_prior(expected)
