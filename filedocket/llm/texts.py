"""Vectorised word splitting and hashing for batches of texts within a Spark task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, ifnull, lit, make_valid_utf8

# Texts are processed in chunks of about this size to bound the memory used by a task's temporary arrays.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

Kernel = Callable[[pa.Array], pa.Array]


def byte_class(members: Iterable[int], *, invert: bool = False) -> bytes:
    """Build a translation table that maps ``members`` to 1 and other bytes to 0, or the reverse if ``invert``."""
    members = set(members)
    return bytes((value in members) != invert for value in range(256))


NOT_WHITE_SPACE = byte_class(WHITE_SPACE, invert=True)
STARTS_CODE_POINT = byte_class(range(0x80, 0xC0), invert=True)


def map_chunks(
    values: Column, make_kernel: Callable[[], Kernel], result_type: str
) -> Column:
    """Apply an Arrow array kernel, chunk by chunk, to a string or binary column that contains no nulls.

    Each task creates its own kernel, so a kernel can cache state across chunks.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for start, end in chunk_bounds(batch):
                yield kernel(batch[start:end])
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)(values)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few chunks, unless the session already sets a size.

    Several copies of each batch are held outside the executor's heap, and Spark's default limit is 64 MB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 * CHUNK_BYTES))


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(ifnull(col("text").cast("string"), lit("")))


def chunk_bounds(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Split an array into ``(start, end)`` index ranges, each of at most ``chunk_bytes`` plus its first value."""
    chunk_ids = (
        np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64) // chunk_bytes
    )
    return pairwise([*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(values)])


def make_struct_array(**fields: Iterable) -> pa.StructArray:
    """Build a struct array from named columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_combine(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer into a new hash."""
    return mix64(hashes + values.astype(np.uint64) * _HASH_MULTIPLIER)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first row and each row that differs from the previous one in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_in_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges in a :class:`TextBuffer`, with the number of spans per text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBuffer:
    """Texts concatenated into one UTF-8 buffer, with a newline before and after each."""

    def __init__(self, texts: pa.Array) -> None:
        # Pad the end so that an eight-byte read from any text offset stays in bounds.
        self.raw = b"\n".join(
            [b"", *texts.cast(pa.large_binary()).to_pylist(), b"\n" * 8]
        )
        self.bounds = counts_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def mask(self, class_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a :func:`byte_class`."""
        return np.frombuffer(self.raw.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count each text's bytes that belong to a byte class, which must not include newline."""
        return np.add.reduceat(self.mask(class_table), self.bounds[:-1], dtype=np.int64)

    def spans(self, class_table: bytes = NOT_WHITE_SPACE) -> Spans:
        """Find the maximal runs of bytes in a byte class, which must not include newline. Defaults to words."""
        in_class = self.mask(class_table)
        edges = np.flatnonzero(in_class[1:] != in_class[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return Spans(starts, ends, np.diff(np.searchsorted(starts, self.bounds)))

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Read ``lengths`` bytes (at most eight) from each offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each full span by summing position-dependent hashes of its eight-byte blocks."""
        lengths = spans.ends - spans.starts
        hashes = hash_combine(mix64(self.leading_bytes(spans.starts, lengths)), lengths)
        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, extra_block_counts)
        block_offsets = 8 * (positions_in_runs(extra_block_counts) + 1)
        blocks = self.leading_bytes(
            spans.starts[span_indices] + block_offsets,
            lengths[span_indices] - block_offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            hash_combine(mix64(blocks), -block_offsets),
            counts_to_offsets(extra_block_counts)[:-1],
        )
        return hashes


def window_hashes(
    hashes: np.ndarray, words: Spans, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of every sliding window of ``width`` words in each text.

    A text with at least one word but fewer than ``width`` produces a single window.
    """
    padded_indices = np.arange(len(hashes)) + (width - 1) * words.owners()
    padded = np.zeros(len(hashes) + (width - 1) * len(words.counts), np.uint64)
    padded[padded_indices] = hashes
    length = len(padded) - (width - 1)
    windows = np.zeros(length, np.uint64)
    for shift in range(width):
        windows = windows * _HASH_MULTIPLIER + padded[shift : shift + length]
    window_counts = np.maximum(words.counts - (width - 1), words.counts > 0)
    window_starts = np.repeat(
        counts_to_offsets(words.counts)[:-1], window_counts
    ) + positions_in_runs(window_counts)
    return mix64(windows[padded_indices[window_starts]]), window_starts
