"""Split data files into named batches for dispatch to loaders.

Each data type has a work list, called a dataset. Its batches are named ``<dataset>_<index>``, with
a zero-based index.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    concat_ws,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from filedocket.functions.files import has_type
from filedocket.functions.mappings import translate
from filedocket.functions.ordering import Order
from filedocket.operators.running import number_rows
from filedocket.rules import DATASET_BY_TYPE, DATASETS
from filedocket.session import checkpoint_with_counts

ALL_DATASETS = "all"


def selected_datasets(selector: str) -> list[str]:
    """Return the datasets whose names occur in ``selector``, or every dataset if it contains ``all``."""
    return [name for name in DATASETS if ALL_DATASETS in selector or name in selector]


def build_work_lists(files: DataFrame, selector: str = ALL_DATASETS) -> DataFrame:
    """Filter to the data files of the selected datasets and add a ``dataset`` column."""
    datasets = selected_datasets(selector)
    file_types = [
        file_type for file_type, name in DATASET_BY_TYPE.items() if name in datasets
    ]
    is_selected = has_type(*file_types) if file_types else lit(False)
    return files.filter(is_selected).withColumn(
        "dataset", translate(col("file_type"), DATASET_BY_TYPE)
    )


def get_dataset_keys(listing: DataFrame) -> DataFrame:
    """Return the ``dataset`` and ``file_key`` of each data file with a non-null key, keeping duplicates."""
    return (
        build_work_lists(listing)
        .filter(isnotnull("file_key"))
        .select("dataset", "file_key")
    )


def count_by_dataset(work_lists: DataFrame) -> dict[str, int]:
    """Count the rows of each dataset."""
    counts = [count_if(col("dataset") == name).alias(name) for name in DATASETS]
    return work_lists.agg(*counts).first().asDict()


def checkpoint_work_lists(work_lists: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint work lists and compute their :func:`count_by_dataset` in the same pass."""
    return checkpoint_with_counts(
        work_lists, {name: col("dataset") == name for name in DATASETS}
    )


def batches_needed(file_count: Column, batch_size: int) -> Column:
    """Return the number of batches needed for ``file_count`` files."""
    return _int_div(file_count + (batch_size - 1), lit(batch_size))


def cut_batches(
    work_lists: DataFrame, order: Order, batch_size: int, first_index: Column | int = 0
) -> DataFrame:
    """Split each ordered work list into consecutive batches of ``batch_size``. Only the last may be smaller.

    Adds ``list_pos``, ``batch_index``, ``batch_name`` and ``slot``, the position within the batch.
    """
    position = col("list_pos")
    return (
        number_rows(work_lists, ["dataset"], order, "list_pos", start=0)
        .withColumn("slot", (position % batch_size).cast("int"))
        .transform(
            _with_batch_columns, _int_div(position, lit(batch_size)) + first_index
        )
    )


def assign_balanced_batches(
    work_lists: DataFrame, weight: Column, tie_break: Order, batch_size: int
) -> DataFrame:
    """Distribute each work list over the minimum number of batches, in snake order by descending weight.

    Each round assigns one file per batch, and no file outweighs any file from the previous round.
    The total weights of two batches of a list therefore differ by at most its largest file weight.
    Adds ``batch_index`` and ``batch_name``.
    """
    num_batches = batches_needed(
        translate(col("dataset"), count_by_dataset(work_lists)), batch_size
    )
    round_index = _int_div(col("_rank"), num_batches)
    offset = col("_rank") % num_batches
    return (
        number_rows(work_lists, ["dataset"], [-weight, *tie_break], "_rank", start=0)
        .transform(
            _with_batch_columns,
            when(round_index % 2 == 0, offset).otherwise(num_batches - 1 - offset),
        )
        .drop("_rank")
    )


def aggregate_batches(
    batched_df: DataFrame, item: Column, output_col: str
) -> DataFrame:
    """Aggregate the output of :func:`cut_batches` to one row per batch, with its items in array ``output_col``."""
    slots = sort_array(collect_list(struct("slot", item.alias("item"))))
    return batched_df.groupBy("dataset", "batch_index", "batch_name").agg(
        slots["item"].alias(output_col)
    )


def message_number(dataset_counts: dict[str, int], batch_size: int) -> Column:
    """Number the batches of all datasets from 0 in dispatch order, given the result of :func:`count_by_dataset`."""
    dataset_offsets, message_count = {}, 0
    for name in DATASETS:
        dataset_offsets[name] = message_count
        message_count += -(-dataset_counts[name] // batch_size)
    return translate(col("dataset"), dataset_offsets) + col("batch_index")


def _with_batch_columns(files: DataFrame, index: Column) -> DataFrame:
    return files.withColumns(
        {"batch_index": index, "batch_name": concat_ws("_", "dataset", index)}
    )


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
