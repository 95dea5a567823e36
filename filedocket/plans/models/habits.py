"""Cluster senders by upload behavior."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, stddev_pop, when

from filedocket.functions.files import is_marker, has_district_and_time
from filedocket.functions.times import is_night
from filedocket.session import checkpoint, run_concurrently
from filedocket.sources import Location, open_source

BEHAVIOR_FEATURES = ("marker_share", "night_share", "twin_share")

# About one in ten initializations converges to a poor local optimum, so keep the best of several runs.
_SEEDS = (1, 2, 3)


def district_habit_clusters(
    spark: SparkSession,
    location: Location,
    *,
    feed: str = "archive",
    clusters: int = 3,
    min_files: int = 10
) -> DataFrame:
    """Cluster districts with at least ``min_files`` files by upload behavior, using k-means.

    The features are the fractions of a district's files that are markers, that arrive before 06:00, and
    that duplicate another file's type and timestamp. Automated senders upload at night, and careless ones
    leave drafts and omit markers. Each feature is scaled to unit standard deviation.
    """
    district_features = checkpoint(
        compute_district_features(open_source(spark, location).listing(feed), min_files)
    )
    # The computed stddev of a constant feature may not be exactly 0, so compare its min and max instead.
    stddevs = district_features.agg(
        *[
            when(F.min(name) < F.max(name), stddev_pop(name))
            for name in BEHAVIOR_FEATURES
        ]
    ).first()
    scaled_features = [
        col(name) / stddev
        for name, stddev in zip(BEHAVIOR_FEATURES, stddevs, strict=True)
        if stddev
    ]
    if not scaled_features:
        return district_features.withColumn("cluster_id", lit(0))

    training_data = district_features.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Only the row solver handles fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster_id"
        )
        for seed in _SEEDS
    ]
    models = run_concurrently(
        spark, *[partial(estimator.fit, training_data) for estimator in estimators]
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_data)
        .drop("features")
    )


def compute_district_features(listing: DataFrame, min_files: int) -> DataFrame:
    """Compute upload behavior features for each district with at least ``min_files`` distinct, timestamped rows."""
    counts_by_timestamp = (
        listing.filter(has_district_and_time())
        .distinct()
        .groupBy("district", "file_type", "last_modified")
        .count()
    )
    file_count = F.sum("count")
    return (
        counts_by_timestamp.groupBy("district")
        .agg(
            (F.sum(when(is_marker(), col("count")).otherwise(0)) / file_count).alias(
                "marker_share"
            ),
            (
                F.sum(when(is_night("last_modified"), col("count")).otherwise(0))
                / file_count
            ).alias("night_share"),
            (1 - count("*") / file_count).alias("twin_share"),
            file_count.alias("files"),
        )
        .filter(col("files") >= min_files)
        .drop("files")
    )
