"""Select the files to load, given a listing and the keys of the files already loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, ifnull, isnull, lit

from filedocket.functions.files import (
    is_data_file,
    has_district_and_time,
    is_eligible_district,
)
from filedocket.functions.ordering import Order, newest_first
from filedocket.functions.times import month_index
from filedocket.operators.keyed import first_per_group, lookup
from filedocket.operators.markers import (
    DISTRICT_KEY,
    build_marker_calendar,
    newest_confirmed_months,
)
from filedocket.operators.sizing import materialize_for_join
from filedocket.rules import DEFAULT_RULES, Rules
from filedocket.schemas import SELECTED_FILE_COLUMNS


def newest_per_type(
    files: DataFrame, by: Sequence[str] = DISTRICT_KEY, tie_break: Order = ()
) -> DataFrame:
    """Return the latest file per sender and type, preferring the final one when timestamps tie."""
    return first_per_group(files, [*by, "file_type"], [*newest_first(), *tie_break])


def select_latest_confirmed(
    listing: DataFrame,
    horizon_months: int,
    by: Sequence[str] = DISTRICT_KEY,
    tie_break: Order = (),
) -> DataFrame:
    """Return the latest marker-confirmed data file per sender and type.

    A first pass over three narrow columns finds the month that contains each such file. Only that
    month's files are then compared in full.
    """
    latest_months = materialize_for_join(
        newest_confirmed_months(build_marker_calendar(listing, by), horizon_months, by)
    )
    files = listing.filter(is_data_file() & has_district_and_time())
    candidates = (
        files.withColumn("month", month_index("last_modified"))
        .transform(lookup, latest_months, [*by, "file_type", "month"], "inner")
        .filter(col("last_modified") < col("confirmed_before"))
        .select(*listing.columns)
    )
    return newest_per_type(candidates, by, tie_break)


def exclude_loaded(
    files: DataFrame, loaded_keys: DataFrame, *, costly: bool = False
) -> DataFrame:
    """Drop already loaded files with a null-safe anti join on all (string) columns of ``loaded_keys``."""
    return _join_loaded_keys(files, loaded_keys, "left_anti", costly)


def flag_loaded(
    files: DataFrame, loaded_keys: DataFrame, *, costly: bool = False
) -> DataFrame:
    """Add ``loaded``, which is true for the files that :func:`exclude_loaded` would drop."""
    return _join_loaded_keys(files, loaded_keys, "left", costly).fillna(
        {"loaded": False}
    )


def select_pending(
    listing: DataFrame,
    loaded_keys: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: Sequence[str] = DISTRICT_KEY,
    tie_break: Order = (),
) -> DataFrame:
    """Return the eligible districts' latest confirmed files that have not been loaded yet.

    The ledger is checked last on purpose: if the latest confirmed file is already loaded, an older
    file must not be selected instead.
    """
    latest_files = select_latest_confirmed(
        listing.filter(is_eligible_district(rules)), rules.horizon_months, by, tie_break
    )
    return exclude_loaded(latest_files, loaded_keys, costly=True)


def to_manifest(files: DataFrame, feed: str) -> DataFrame:
    """Select the columns that a loader needs and add the feed name as ``bucket_type``."""
    return files.select(*SELECTED_FILE_COLUMNS, lit(feed).alias("bucket_type"))


def _join_loaded_keys(
    files: DataFrame, loaded_keys: DataFrame, how: str, costly: bool
) -> DataFrame:
    # Encoding the join keys without nulls lets deduplication and the join share one partitioning and one shuffle.
    join_keys = {}
    for name in loaded_keys.columns:
        join_keys |= {
            f"_text_of_{name}": ifnull(name, lit("")),
            f"_lacks_{name}": isnull(name),
        }
    loaded_flags = (
        loaded_keys.withColumns(join_keys)
        .select(*join_keys)
        .withColumn("loaded", lit(True))
    )
    return lookup(
        files.withColumns(join_keys),
        loaded_flags,
        list(join_keys),
        how,
        costly=costly,
        distinct=True,
    ).drop(*join_keys)
