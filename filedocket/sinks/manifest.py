"""Read and write the CSV manifest, the single file that tells a feed's loaders what to load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    sort_array,
    struct,
    when,
)

from filedocket.functions.csv_records import (
    format_csv_field,
    split_csv_record,
    unquote_field,
)
from filedocket.functions.files import has_type
from filedocket.operators.keyed import union_by_name
from filedocket.operators.running import with_running_aggregates, total
from filedocket.rules import DATA_TYPES
from filedocket.schemas import (
    MANIFEST_SCHEMA,
    MANIFEST_COLUMNS,
    MANIFEST_HEADERS,
    create_literal_df,
)
from filedocket.session import checkpoint_with_counts, materialize
from filedocket.sinks.folder import Folder

MANIFEST_FILE = "files_to_process.csv"

_HEADER_BY_COLUMN = dict(zip(MANIFEST_COLUMNS, MANIFEST_HEADERS, strict=True))


def write_manifest(manifest: DataFrame, path: str) -> dict[str, int]:
    """Write a manifest with a header row to the directory ``path``, sorted by district and file type.

    The executors sort and format the records into ordered part files, which are concatenated natively if the
    file system supports it. Otherwise a single task writes all records to one file. The result is renamed
    into place, so readers always see a complete manifest, either the previous one or the new one.

    Returns the number of records written for each data type.
    """
    spark = manifest.sparkSession
    columns = [name for name in MANIFEST_COLUMNS if name in manifest.columns]
    header_df = create_literal_df(
        spark, [(",".join(map(_HEADER_BY_COLUMN.get, columns)),)], "line string"
    )
    line = concat_ws(",", *[format_csv_field(col(name)) for name in columns]).alias(
        "line"
    )
    lines_df, record_counts = checkpoint_with_counts(
        union_by_name(
            [
                header_df,
                manifest.select(
                    line, "district", "file_type", lit(True).alias("is_record")
                ),
            ]
        )
        .orderBy("is_record", asc_nulls_last("district"), "file_type")
        .select("line", "file_type", monotonically_increasing_id().alias("place")),
        {name: has_type(name) for name in DATA_TYPES},
    )
    out_dir = Folder(spark, path)
    if not out_dir.can_concatenate():
        lines_df = lines_df.coalesce(1).sortWithinPartitions("place")
    with out_dir.staging() as staging:
        writer = lines_df.select("line").write.option("maxRecordsPerFile", 0)
        writer.text(out_dir.path_of(staging), compression="none", lineSep="\n")
        parts = sorted(
            (name for name in out_dir.names(staging) if name.startswith("part-")),
            key=_parse_partition_id,
        )
        if len(parts) > 1:
            out_dir.concatenate(
                [f"{staging}/{name}" for name in parts], f"{staging}/joined"
            )
            parts = ["joined"]
        out_dir.move_over(f"{staging}/{parts[0]}", MANIFEST_FILE)
    return record_counts


def read_manifest(
    spark: SparkSession, path: str, columns: Sequence[str] = MANIFEST_COLUMNS
) -> DataFrame:
    """Read the manifest in the directory ``path``, adding a 1-based ``record_no`` in file order.

    CSV does not distinguish empty strings from nulls, so both are read as null. The job fails if the
    header does not match ``columns`` or a record is malformed.
    """
    fits_one_task = (
        Folder(spark, path).size_of(MANIFEST_FILE)
        <= spark._jconf.filesMaxPartitionBytes()
    )
    read_csv = _read_csv_unsplit if fits_one_task else _read_csv_in_splits
    df = read_csv(
        spark, f"{path}/{MANIFEST_FILE}", [_HEADER_BY_COLUMN[name] for name in columns]
    ).toDF("record_no", *columns)
    return df.withColumns(
        {name: col(name).cast(MANIFEST_SCHEMA[name].dataType) for name in columns}
    )


def _read_csv_unsplit(
    spark: SparkSession, file: str, headings: Sequence[str]
) -> DataFrame:
    records_df = spark.read.csv(
        file,
        schema=", ".join(f"{header} string" for header in headings),
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep="\n",
        escape='"',
        charToEscapeQuoteEscaping='"',
        mode="FAILFAST",
    )
    # A multiLine CSV file is read as a single split, so these IDs are consecutive.
    return records_df.select(monotonically_increasing_id() + 1, "*")


def _read_csv_in_splits(
    spark: SparkSession, file: str, headings: Sequence[str]
) -> DataFrame:
    """Parse the CSV in parallel from text lines. A line ends a record if the cumulative quote count is even."""
    quote_count = regexp_count("value", lit('"'))
    lines_df = spark.read.text(file, lineSep="\n").select(
        "value",
        lit(0).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
    )
    window = ["file"], [col("split"), col("place")]
    lines_df = with_running_aggregates(
        materialize(lines_df), *window, before={"earlier_quotes": total(quote_count)}
    )
    ends_record = 1 - (col("earlier_quotes") + quote_count) % 2
    records_df = (
        with_running_aggregates(
            materialize(lines_df), *window, before={"record_no": total(ends_record)}
        )
        .groupBy("record_no")
        .agg(
            array_join(
                sort_array(collect_list(struct("split", "place", "value")))["value"],
                "\n",
            )
        )
        .toDF("record_no", "text")
    )
    is_header = col("record_no") == 0
    fields = split_csv_record(col("text"))
    parse_error = raise_error(concat(lit("not part of this manifest: "), "text"))
    validated_fields = when(
        ~is_header & (array_size(fields) == len(headings)), fields
    ).otherwise(parse_error)
    return (
        records_df.filter(~is_header | (col("text") != ",".join(headings)))
        .withColumn("fields", validated_fields)
        .select(
            "record_no",
            *[unquote_field(get("fields", index)) for index in range(len(headings))],
        )
    )


def _parse_partition_id(part_name: str) -> int:
    return int(part_name.split("-")[1])
