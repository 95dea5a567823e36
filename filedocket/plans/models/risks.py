"""Predict the probability that a new upload fails QA or receives its marker on time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    isnotnull,
    lit,
    to_date,
    weekday,
    when,
)

from filedocket.functions.files import has_type, is_data_file, has_district_and_time
from filedocket.functions.times import is_night, day_start
from filedocket.operators.keyed import lookup
from filedocket.operators.markers import with_timely_marker_flag
from filedocket.operators.sizing import materialize_for_join
from filedocket.plans.models.odds import DistrictOdds, indicator
from filedocket.rules import STUDENT
from filedocket.session import checkpoint, resolve_output_dir
from filedocket.sinks.table import Table
from filedocket.sources import Location, open_source

DEFAULT_CUTOFF = date(2024, 1, 1)


def qa_failure_model(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    cutoff: date = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Predict the QA failure probability of each data file first uploaded on or after ``cutoff``.

    The model is trained on the QA results of loads before ``cutoff``, using district failure rates and
    features that suggest an incomplete file. It is saved to the table ``output`` and reloaded for scoring.
    """
    source = open_source(spark, location)
    features_df = checkpoint(_build_file_features(source.listing(feed)))
    labels_df = (
        source.loads(feed, ["loaded_at", "qa_passed"])
        .filter((col("loaded_at") < day_start(cutoff)) & isnotnull("qa_passed"))
        .groupBy("file_key")
        .agg(bool_or(~col("qa_passed")).alias("failed"))
    )
    feature_cols = [
        name
        for name in features_df.columns
        if name not in ("file_key", "district", "first_at")
    ]
    model_table = Table(spark, resolve_output_dir(spark, output, "qa-model"))
    DistrictOdds.fit(
        features_df.join(labels_df, "file_key"), feature_cols, "failed"
    ).save(model_table)

    new_files = features_df.filter(col("first_at") >= day_start(cutoff))
    return (
        DistrictOdds.load(model_table)
        .score(new_files, "failure_risk")
        .select("file_key", "failure_risk")
    )


def _build_file_features(listing: DataFrame) -> DataFrame:
    """Return the district, first upload time, and incomplete-file indicators for each data file key."""
    files = listing.filter(is_data_file() & isnotnull("file_key"))
    avg_sizes = files.groupBy("district", "file_type").agg(
        avg("file_size").alias("usual_size")
    )
    size = col("file_size")
    avg_size = when(isnotnull("district"), col("usual_size"))
    features = {
        "smallish": size < 0.8 * avg_size,
        "small": size < 0.6 * avg_size,
        "tiny": size < 0.3 * avg_size,
        "size_unknown": size.isNull(),
        "named_as_draft": col("file_name").rlike("(?i)draft|wip"),
        "sent_at_night": is_night("last_modified"),
    }
    return (
        lookup(files, materialize_for_join(avg_sizes), ["district", "file_type"])
        .select(
            "file_key",
            "district",
            "last_modified",
            *[indicator(condition).alias(name) for name, condition in features.items()],
        )
        .groupBy("file_key")
        .agg(
            F.min("district").alias("district"),
            F.min("last_modified").alias("first_at"),
            indicator(F.min("last_modified") < F.max("last_modified")).alias(
                "rewritten"
            ),
            *[F.max(name).alias(name) for name in features],
        )
    )


def marker_arrival_model(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    cutoff: date = DEFAULT_CUTOFF,
    wait_hours: int = 168,
) -> DataFrame:
    """Predict the probability that each upload on or after ``cutoff`` gets a marker within ``wait_hours``.

    An upload is the set of data files sharing a district and timestamp. The model is trained on rows before
    ``cutoff``, and scoring needs only the model and the upload itself, so uploads can be scored on arrival.
    """
    max_wait = timedelta(hours=wait_hours)
    listing = open_source(spark, location).listing(feed)
    modified_at = col("last_modified")
    features = {
        "sent_at_night": is_night(modified_at),
        "sent_at_weekend": weekday(modified_at) >= 5,
        "dated_by_day_only": modified_at == to_date(modified_at).cast("timestamp_ntz"),
        "has_student_file": bool_or(has_type(STUDENT)),
    }
    uploads = (
        listing.filter(is_data_file() & has_district_and_time())
        .groupBy("district", "last_modified")
        .agg(
            *[indicator(condition).alias(name) for name, condition in features.items()]
        )
    )
    # Exclude uploads whose wait window extends past the cutoff, since their labels are not yet known.
    training_uploads = uploads.filter(modified_at + lit(max_wait) < day_start(cutoff))
    examples = with_timely_marker_flag(
        training_uploads, listing.filter(modified_at < day_start(cutoff)), max_wait
    )
    model = DistrictOdds.fit(examples, list(features), "answered")
    predictions = model.score(
        uploads.filter(modified_at >= day_start(cutoff)), "marker_chance"
    )
    return predictions.select("district", "last_modified", "marker_chance")
