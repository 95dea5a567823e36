"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    expr,
    hour,
    lit,
    make_dt_interval,
    pmod,
    to_date,
    trunc,
    year,
)


def month_index(timestamp: Column | str) -> Column:
    """Return the sequential calendar month index, where January of year 0 is 0."""
    return year(timestamp) * 12 + F.month(timestamp) - 1


def count_month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two timestamps, e.g. seven from 31 January to 1 August.

    Spark's built-in month differences count whole elapsed months and would return six.
    """
    return month_index(end) - month_index(start)


def month_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its month, as a date."""
    return trunc(to_date(timestamp), "month")


def month_index_to_date(month: Column) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return add_months(expr("DATE '2000-01-01'"), month - 2000 * 12)


def day_start(day: date) -> Column:
    """Return midnight at the start of ``day``."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def is_night(timestamp: Column | str) -> Column:
    """Whether ``timestamp`` is before 06:00, when all uploads are automated."""
    return hour(timestamp) < 6


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the exact interval from the Unix epoch to ``timestamp``."""
    return timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to fractional seconds."""
    return interval.cast("decimal(18, 6)").cast("double")


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of ``duration`` that contains ``timestamp``."""
    epoch_micros = (
        interval_since_epoch(timestamp).cast("decimal(18, 6)") * 1_000_000
    ).cast("long")
    duration_micros = lit(duration // timedelta(microseconds=1))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, duration_micros), duration_micros
    )
