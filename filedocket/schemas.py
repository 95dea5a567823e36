"""Input table schemas and schema validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from filedocket.rules import FEEDS, LEDGER_BY_TYPE


class SchemaError(ValueError):
    """Raised when an input table does not match the expected schema."""


def nullable_schema(**columns: DataType) -> StructType:
    """Build a schema whose columns are all nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTING_SCHEMA = nullable_schema(
    district=StringType(),
    file_type=StringType(),
    file_name=StringType(),
    last_modified=TimestampNTZType(),
    file_key=StringType(),
    file_size=LongType(),
)
LEDGER_SCHEMA = nullable_schema(
    file_key=StringType(),
    loaded_at=TimestampNTZType(),
    rows_loaded=LongType(),
    qa_passed=BooleanType(),
)
EVENTS_SCHEMA = nullable_schema(
    event_id=LongType(),
    event_time=TimestampNTZType(),
    queued_at=TimestampNTZType(),
    event_kind=StringType(),
    district=StringType(),
    file_type=StringType(),
    file_name=StringType(),
    file_key=StringType(),
    file_size=LongType(),
    copied_from=StringType(),
)
KEYS_SCHEMA = nullable_schema(file_key=StringType())
EXPORT_LINES_SCHEMA = nullable_schema(line_id=LongType(), line_text=StringType())
INVENTORY_SCHEMA = nullable_schema(
    entry_id=LongType(),
    file_key=StringType(),
    file_size=LongType(),
    last_modified=TimestampNTZType(),
)

INPUT_TABLE_SCHEMAS = {
    **{
        f"{feed}_{name}": LISTING_SCHEMA
        for feed in FEEDS
        for name in ("listing", "baseline")
    },
    **{
        f"{feed}_{name}_ledger": LEDGER_SCHEMA
        for feed in FEEDS
        for name in LEDGER_BY_TYPE.values()
    },
    **{f"{feed}_events": EVENTS_SCHEMA for feed in FEEDS},
    "listing_export": EXPORT_LINES_SCHEMA,
    "store_inventory": INVENTORY_SCHEMA,
}

LISTING_COLUMNS = tuple(LISTING_SCHEMA.fieldNames())

# Columns passed to a loader for each selected file; a manifest adds the feed as bucket_type.
SELECTED_FILE_COLUMNS = (
    "district",
    "file_name",
    "file_type",
    "last_modified",
    "file_key",
)
SELECTED_FILE_SCHEMA = StructType(
    [LISTING_SCHEMA[name] for name in SELECTED_FILE_COLUMNS]
)
MANIFEST_SCHEMA = StructType(list(SELECTED_FILE_SCHEMA)).add(
    "bucket_type", StringType()
)
MANIFEST_COLUMNS = tuple(MANIFEST_SCHEMA.fieldNames())

# Column headers for the text formats that loaders read.
MANIFEST_HEADERS = (
    "DISTRICT",
    "FILE_NAME",
    "FILE_TYPE",
    "LAST_MODIFIED",
    "KEY",
    "bucket_type",
)
EXPORT_HEADERS = ("DISTRICT", "FILE_TYPE", "FILE_NAME", "LAST_MODIFIED", "KEY", "SIZE")


def select_schema_columns(
    df: DataFrame,
    schema: StructType,
    table_name: str,
    source_names: Mapping[str, str],
    *,
    exact: bool = False,
) -> DataFrame:
    """Select and type-check the columns of ``schema``, matching their ``source_names`` case-insensitively.

    Columns are never cast. In particular, timezone-aware timestamps are rejected, because their calendar
    month would depend on the session time zone. With ``exact``, extra columns are rejected as well.
    """
    actual_fields = {field.name.lower(): field for field in df.schema}
    errors, columns = [], []
    for target in schema:
        name = source_names[target.name]
        field = actual_fields.get(name.lower())
        if field is None:
            errors.append(f"column {name} is missing")
        elif field.dataType != target.dataType:
            errors.append(
                f"column {name} is {field.dataType.simpleString()}, not {target.dataType.simpleString()}"
            )
        else:
            # A redundant alias would prevent Spark from reusing a shuffle across two uses of the table.
            quoted = "`{}`".format(field.name.replace("`", "``"))
            columns.append(
                target.name
                if field.name == target.name
                else col(quoted).alias(target.name)
            )
    if exact:
        expected_names = {name.lower() for name in source_names.values()}
        errors += [
            f"column {name} is unexpected"
            for name in actual_fields
            if name not in expected_names
        ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.select(*columns)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers that ``createDataFrame`` needs.

    With no rows, the optimizer knows the result is empty and prunes it from any plan that uses it.
    """
    row_type = (
        schema.toNullable()
        if isinstance(schema, StructType)
        else StructType.fromDDL(schema)
    )
    structs = array(*[struct(*map(lit, row)).cast(row_type) for row in rows]).cast(
        ArrayType(row_type)
    )
    df = spark.range(0, 1, 1, 1).select(inline(structs))
    return df if rows else df.limit(0)
