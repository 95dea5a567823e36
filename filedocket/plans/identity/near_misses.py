"""Find loads whose ledger key matches a listed key only after normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from filedocket.functions.spelling import normalize_text
from filedocket.operators.changes import compare_rows
from filedocket.operators.keyed import lookup
from filedocket.session import checkpoint
from filedocket.sources import Location, open_source


def near_miss_keys(spark: SparkSession, location: Location) -> DataFrame:
    """Match unloaded listed keys to unlisted ledger keys, ignoring case and leading or trailing spaces.

    A matched file has most likely been loaded already and would be loaded again. If several ledger
    keys match, ``ledger_key`` is the lowest.
    """
    source = open_source(spark, location)
    compared_keys = compare_rows(
        source.all_listings().select("feed", "file_key").dropna(),
        source.all_loaded_keys().dropna(),
    )
    unmatched = checkpoint(
        compared_keys.filter("in_new != in_old").withColumn(
            "tidy_key", normalize_text(col("file_key"))
        )
    )
    ledger_only_keys = (
        unmatched.filter("in_old")
        .groupBy("feed", "tidy_key")
        .agg(F.min("file_key").alias("ledger_key"))
    )
    matched = lookup(
        unmatched.filter("in_new"), ledger_only_keys, ["feed", "tidy_key"], "inner"
    )
    return matched.select("feed", "file_key", "ledger_key")
