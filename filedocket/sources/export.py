"""Parse the lines of a CSV export into listing rows and flag invalid lines with an error status.

Spark's CSV reader tolerates malformed quoting and accepts many timestamp and number formats. A
misparsed key or timestamp would select the wrong file, so lines are validated against RFC 4180 instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get, isnotnull, isnull, when

from filedocket.functions.csv_records import split_csv_record, unquote_field
from filedocket.schemas import EXPORT_HEADERS, LISTING_COLUMNS

STATUS_OK = "ok"
ERROR_STATUSES = ("bad_record", "bad_time", "bad_size")

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
_SIZE_PATTERN = r"\A[0-9]++\z"


def parse_export(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``status`` and the listing columns, which are null unless the status is ok.

    The status is the first match among blank, header, bad_record, bad_time, bad_size and ok.
    Whitespace is not trimmed, and empty fields, quoted or not, become null.
    """
    line = col("line_text")
    string_columns = {
        name: unquote_field(get("_fields", index))
        for index, name in enumerate(LISTING_COLUMNS)
    }
    typed_columns = {
        "_time": _try_cast_strict("last_modified", _TIMESTAMP_PATTERN, "timestamp_ntz"),
        "_size": _try_cast_strict("file_size", _SIZE_PATTERN, "bigint"),
    }
    status = (
        when(line == "", "blank")
        .when(line == ",".join(EXPORT_HEADERS), "header")
        .when(~array_size("_fields").eqNullSafe(len(LISTING_COLUMNS)), "bad_record")
        .when(isnotnull("last_modified") & isnull("_time"), "bad_time")
        .when(isnotnull("file_size") & isnull("_size"), "bad_size")
        .otherwise(STATUS_OK)
    )
    return (
        lines_df.withColumn("_fields", split_csv_record(line))
        .withColumns(string_columns)
        .withColumns(typed_columns)
        .withColumn("status", status)
        .withColumns({"last_modified": col("_time"), "file_size": col("_size")})
        .select(
            *lines_df.columns,
            "status",
            *[
                when(col("status") == STATUS_OK, col(name)).alias(name)
                for name in LISTING_COLUMNS
            ],
        )
    )


def _try_cast_strict(column_name: str, pattern: str, data_type: str) -> Column:
    """Cast a string column to ``data_type``, returning null unless it matches ``pattern`` and is in range."""
    return when(col(column_name).rlike(pattern), col(column_name).try_cast(data_type))
