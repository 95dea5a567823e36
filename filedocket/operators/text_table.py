"""Render each batch as the aligned text table that is sent to loaders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    ifnull,
    length,
    lit,
    lpad,
    replace,
    rpad,
    size,
    split,
    when,
)
from pyspark.sql.types import TimestampNTZType

from filedocket.operators.batching import aggregate_batches

NULL_CELL = "None"
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def render_text_tables(
    batched_files: DataFrame, headers: Mapping[str, str]
) -> DataFrame:
    """Aggregate the output of ``cut_batches`` to one row per batch, with ``file_count`` and ``payload``.

    ``headers`` maps each column to render to its label. The payload has a header line and then one
    line per file. Cells are right-aligned to the widest in their column and separated by one space.
    """
    batch_window = Window.partitionBy("batch_name")

    def format_cell(name: str) -> Column:
        is_timestamp = batched_files.schema[name].dataType == TimestampNTZType()
        return ifnull(
            (
                _format_time_cell(col(name), batch_window)
                if is_timestamp
                else _format_text_cell(col(name))
            ),
            lit(NULL_CELL),
        )

    def format_line(cells: Mapping[str, Column]) -> Column:
        return concat_ws(
            " ",
            *[lpad(text, col(f"_{name}_width"), " ") for name, text in cells.items()],
        )

    widths = {
        f"_{name}_width": greatest(
            F.max(length(name)).over(batch_window), lit(len(header))
        )
        for name, header in headers.items()
    }
    formatted = batched_files.withColumns(
        {name: format_cell(name) for name in headers}
    ).withColumns(widths)
    header_line = when(
        col("slot") == 0,
        format_line({name: lit(header) for name, header in headers.items()}),
    )
    text = concat_ws(
        "\n", header_line, format_line({name: col(name) for name in headers})
    )
    return (
        aggregate_batches(formatted, text, "lines")
        .withColumns(
            {"file_count": size("lines"), "payload": array_join("lines", "\n")}
        )
        .drop("lines")
    )


def _format_text_cell(value: Column) -> Column:
    text = value.cast("string")
    for character, escape_sequence in ESCAPES.items():
        text = replace(text, lit(character), lit(escape_sequence))
    return text


def _format_time_cell(timestamp: Column, batch_window: WindowSpec) -> Column:
    """Format a timestamp with the fewest fractional digits (0, 3 or 6) that are lossless for its whole batch."""
    parts = split(timestamp.cast("string"), r"\.")
    seconds = get(parts, 0)
    fraction = ifnull(get(parts, 1), lit(""))
    precision = (ceil(F.max(length(fraction)).over(batch_window) / 3) * 3).cast("int")
    return when(precision == 0, seconds).otherwise(
        concat(seconds, lit("."), rpad(fraction, precision, "0"))
    )
