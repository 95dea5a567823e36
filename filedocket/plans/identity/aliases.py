"""Find district names that are aliases of the same sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from filedocket.functions.files import is_data_file
from filedocket.functions.spelling import base_district
from filedocket.operators.graphs import connected_components, link_matching_nodes
from filedocket.operators.keyed import lookup
from filedocket.sources import Location, open_source

# Data files that match on all of these columns are treated as the same file.
_FILE_MATCH_COLUMNS = ["file_type", "file_name", "last_modified", "file_size"]


def district_alias_groups(
    spark: SparkSession, location: Location, *, feed: str = "archive"
) -> DataFrame:
    """Group district names that differ only by an integer suffix, or that sent the same file.

    Matching is transitive, so a group may contain names that do not match directly. Each group is
    named after its lowest member. Empty files are excluded from matching.
    """
    listing = open_source(spark, location).listing(feed)
    districts = listing.select("district").dropna().distinct()
    files = (
        listing.filter(is_data_file() & (col("file_size") > 0))
        .select("district", *_FILE_MATCH_COLUMNS)
        .dropna()
    )
    name_edges = link_matching_nodes(
        districts.withColumn("base", base_district(col("district"))),
        "district",
        ["base"],
    )
    file_edges = link_matching_nodes(files, "district", _FILE_MATCH_COLUMNS)

    members = connected_components(name_edges.unionByName(file_edges)).toDF(
        "district", "group_name"
    )
    group_sizes = members.groupBy("group_name").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        districts.join(members, "district", "left")
        .withColumn("group_name", coalesce("group_name", "district"))
        .transform(lookup, group_sizes, ["group_name"], costly=True)
        .fillna({"group_size": 1})
    )
