"""Count in how many documents each word shingle occurs, and give each document its shared ones.

Most shingles occur once, and there are as many as there are words, so they travel in packed
parcels. A *chunk* of documents sends each of its distinct shingles once, with its own count,
to the *bucket* for that range of hashes. The bucket adds up the counts and answers for the shingles
that occur twice or more. Chunks and buckets are bounded in size, however large the corpus is.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from filedocket.llm.documents import ROW_KEY, row_key
from filedocket.llm.texts import (
    TextBuffer,
    chunk_bounds,
    counts_to_offsets,
    is_run_start,
    make_struct_array,
    text_or_empty,
    window_hashes,
)

# The bytes of text in a chunk, which are also the bytes of text for which there is one bucket. Within these
# bounds they grow with the root of the corpus, so that a parcel keeps the shingles of about ``_PARCEL_BYTES``.
CHUNK_BYTES = 4 << 20
MAX_CHUNK_BYTES = 32 << 20
_PACKET_BYTES = 256

_ENTRY_DTYPE = np.dtype([("shingle", "<u8"), ("holder", "<u4"), ("documents", "<u4")])
_MEMBER_FIELDS = [
    ("doc_id", pa.int64()),
    ("text_hash", pa.int64()),
    ("n_shingles", pa.int64()),
]
_PACKET_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        ("chunk", pa.int64()),
        ("entries", pa.binary()),
        ("members", pa.list_(pa.struct(_MEMBER_FIELDS))),
    ]
)
_RESULT_SCHEMA = pa.schema([*_MEMBER_FIELDS, ("shared", pa.list_(pa.int64()))])


def find_shared_shingles(
    docs: DataFrame, width: int, least_percent: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each row's ``ROW_KEY``, its ``n_shingles``, and the hashes of those that another row has too.

    These are ``shared``, from the rarest to the most frequent and then by hash. They are left out
    unless they make up ``least_percent`` of the row's shingles.
    """
    texts = docs.select(*row_key(), text_or_empty().alias("text"))
    all_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    chunk_bytes = max(
        chunk_bytes, min(math.isqrt(all_bytes * _PACKET_BYTES), MAX_CHUNK_BYTES)
    )
    buckets = all_bytes // chunk_bytes + 1
    parcel = from_arrow_schema(_PACKET_SCHEMA)
    return (
        # The sort makes a task that is run again form the same chunks.
        texts.sortWithinPartitions(*ROW_KEY)
        .mapInArrow(partial(_emit_packets, width, buckets, chunk_bytes), parcel)
        .groupBy("bucket")
        .applyInArrow(_count_shared_shingles, parcel)
        .groupBy("chunk")
        .applyInArrow(
            lambda parcels: _assign_shingles_to_documents(least_percent, parcels),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )


def _emit_packets(
    width: int, buckets: int, chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Make each chunk's parcels: one per bucket, and one to itself.

    A shingle goes to its bucket with its first holder. The chunk's parcel to itself has the further
    holders and the documents' keys. It passes through a bucket of its own, with a negative number.
    """
    for chunk, rows in enumerate(
        _rechunk_batches(batches, chunk_bytes),
        start=TaskContext.get().partitionId() << 32,
    ):
        postings = _build_postings(rows["text"], width)
        is_first = is_run_start(postings["shingle"])
        distinct = postings[is_first]
        distinct["documents"] = np.diff(np.flatnonzero(is_first), append=len(postings))
        bound_for, lengths = np.unique(
            (distinct["shingle"] >> 32) * buckets >> 32, return_counts=True
        )
        yield _make_packet_batch(
            bound_for.astype(np.int64),
            np.full(len(lengths), chunk),
            _pack_entries(distinct, lengths),
        )

        sizes = np.bincount(postings["holder"], minlength=len(rows))
        members = make_struct_array(
            doc_id=rows["doc_id"], text_hash=rows["text_hash"], n_shingles=sizes
        )
        further = _pack_entries(
            postings[~is_first], np.array([len(postings) - len(distinct)])
        )
        yield _make_packet_batch(
            [-1 - chunk],
            [chunk],
            further,
            pa.ListArray.from_arrays([0, len(rows)], members),
        )


def _rechunk_batches(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup batches of any size into chunks."""
    held, held_bytes = [], 0
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], chunk_bytes // 8 + 1):
            held.append(batch[start:end])
            held_bytes += held[-1].nbytes
            if held_bytes >= chunk_bytes:
                yield pa.concat_batches(held)
                held, held_bytes = [], 0
    if held:
        yield pa.concat_batches(held)


def _count_shared_shingles(parcels: pa.Table) -> pa.Table:
    """Send back to each chunk those of its entries whose shingle is shared, with the count over all chunks."""
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    entries, lengths = _unpack_entries(parcels["entries"])
    _, kinds = np.unique(entries["shingle"], return_inverse=True)
    entries["documents"] = np.minimum(
        np.bincount(kinds, entries["documents"]), 2**32 - 1
    )[kinds]
    shared = entries["documents"] > 1
    senders, lengths = np.unique(
        np.repeat(np.arange(len(parcels)), lengths)[shared], return_counts=True
    )
    addresses = [parcels[name].to_numpy()[senders] for name in ("bucket", "chunk")]
    return pa.table(
        _make_packet_batch(*addresses, _pack_entries(entries[shared], lengths))
    )


def _assign_shingles_to_documents(least_percent: int, parcels: pa.Table) -> pa.Table:
    """Deal the answers to a chunk out to its documents."""
    own = parcels.filter(pc.field("bucket") < 0)
    members = own["members"].combine_chunks().flatten()
    answered, _ = _unpack_entries(
        parcels.filter(pc.field("bucket") >= 0).sort_by("bucket")["entries"]
    )
    further, _ = _unpack_entries(own["entries"])
    further["documents"] = answered["documents"][
        np.searchsorted(answered["shingle"], further["shingle"])
    ]
    postings = np.concatenate([answered, further])

    lengths = np.bincount(postings["holder"], minlength=len(members))
    lengths[100 * lengths < least_percent * members.field("n_shingles").to_numpy()] = 0
    postings = postings[lengths[postings["holder"]] > 0]
    shingles = postings["shingle"][
        np.lexsort([postings[name] for name in ("shingle", "documents", "holder")])
    ]
    shared = pa.ListArray.from_arrays(
        counts_to_offsets(lengths).astype(np.int32), shingles.view(np.int64)
    )
    return pa.table([*members.flatten(), shared], schema=_RESULT_SCHEMA)


def _build_postings(chunk: pa.Array, width: int) -> np.ndarray:
    """One entry for each distinct shingle of each text, sorted by shingle."""
    texts = TextBuffer(pc.ascii_lower(chunk))
    words = texts.spans()
    shingles, first_words = window_hashes(texts.hashes(words), words, width)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    holders = words.owners()[first_words[order]]
    distinct = is_run_start(shingles, holders)
    postings = np.zeros(np.count_nonzero(distinct), _ENTRY_DTYPE)
    postings["shingle"], postings["holder"] = shingles[distinct], holders[distinct]
    return postings


def _make_packet_batch(
    buckets: np.ndarray, chunks: np.ndarray, entries: pa.Array, members: pa.Array = None
) -> pa.RecordBatch:
    members = (
        pa.nulls(len(entries), _PACKET_SCHEMA.field("members").type)
        if members is None
        else members
    )
    return pa.record_batch([buckets, chunks, entries, members], schema=_PACKET_SCHEMA)


def _byte_shuffle_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each byte of an entry, where all entries have it in packed form.

    A parcel holds the first byte of all its entries, then the second, and so on. Bytes that rarely
    change thus lie together, which lets the shuffle's compression halve the parcel.
    """
    strides = np.repeat(lengths, lengths)
    places = np.arange(len(strides)) + (_ENTRY_DTYPE.itemsize - 1) * np.repeat(
        counts_to_offsets(lengths)[:-1], lengths
    )
    for _ in range(_ENTRY_DTYPE.itemsize):
        yield places
        places = places + strides


def _pack_entries(entries: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Turn consecutive runs of entries into one binary value each."""
    packed = np.empty(entries.nbytes, np.uint8)
    for places, values in zip(
        _byte_shuffle_indices(lengths),
        entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T,
    ):
        packed[places] = values
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths * _ENTRY_DTYPE.itemsize)),
        pa.py_buffer(packed),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _unpack_entries(values: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all values, and how many each value has."""
    lengths = pc.binary_length(values).to_numpy() // _ENTRY_DTYPE.itemsize
    packed = np.frombuffer(b"".join(values.to_numpy()), np.uint8)
    return (
        np.column_stack([packed[places] for places in _byte_shuffle_indices(lengths)])
        .view(_ENTRY_DTYPE)
        .ravel(),
        lengths,
    )
