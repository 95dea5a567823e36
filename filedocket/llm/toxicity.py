"""Detect toxic documents and their offending sentences, using only document-level labels.

Each document is a bag of sentences, and a sentence's features are its words and their stems. Spark
counts features over a bounded sample and selects those associated with toxicity. A noisy-OR model over
these features is fitted to the document labels, then scores all documents in one pass without a shuffle.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, desc, log

from filedocket.llm.documents import sample_labelled_documents
from filedocket.llm.noisy_or import Bags, NoisyOr, fit_noisy_or
from filedocket.llm.texts import (
    STARTS_CODE_POINT,
    TextBuffer,
    byte_class,
    chunk_bounds,
    hash_combine,
    map_chunks,
    counts_to_offsets,
    mix64,
    is_run_start,
    make_struct_array,
    text_or_empty,
)
from filedocket.session import materialize, scratch_scope

THRESHOLD = 0.7

# Word prefixes of these byte lengths are also features, so the model generalizes to other forms of a word.
STEM_LENGTHS = (4, 5, 6, 7)

_WORD_BYTE = byte_class(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)
_SENTENCE_END = byte_class(b".!?\n")
_PREFILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected features, and a noisy-OR model with weights in the same order."""

    features: np.ndarray
    noisy_or: NoisyOr


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, the third of all ids reserved for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Fit a model for ``label`` (1 is toxic) on the distinct texts of at most ``max_examples`` labelled documents.

    Only occurrences of the top ``max_features`` features are collected to the driver. Unless the sample
    has both toxic and clean examples, no features are selected and the model predicts nothing as toxic.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_documents(docs, labels, label, max_examples)
        sample = materialize(
            sample.groupBy("text").agg(
                F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
            )
        )
        features = _select_features(sample, max_features)
        if not len(features):
            return ToxicityModel(features, NoisyOr(np.zeros(0), -np.inf))
        hits = map_chunks(
            col("text"),
            lambda: partial(_extract_feature_hits, features),
            "array<array<int>>",
        ).alias("hits")
        examples = sample.select("doc_id", "label", hits).toArrow().sort_by("doc_id")
    fitted = fit_noisy_or(
        _to_bags(examples["hits"].combine_chunks()),
        examples["label"].to_numpy(),
        len(features),
    )
    is_active = fitted.weights > 0
    return ToxicityModel(
        features[is_active], replace(fitted, weights=fitted.weights[is_active])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, ``predicted`` and ``offending`` sentences.

    ``score`` is the probability that the document is toxic, and ``predicted`` is 1 at or above ``threshold``.
    ``offending`` holds the ``start``, exclusive ``end`` (in code points) and ``score`` of each sentence
    scoring above 0.5. Null or empty text gets the minimum score, as does text of any length that contains
    none of the model's features. Each row is scored independently on its full text, even if ids are
    null or duplicated. Empty input gives empty output, and extra columns are ignored.
    """
    scored_df = docs.select("doc_id", _score_column(model).alias("judged"))
    predicted = (col("judged.score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", "judged.score", predicted, "judged.offending")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_score_column(model)["score"] < threshold)


class Sentences:
    """The lowercased words of a chunk of texts, each mapped to a chunk-wide sentence index."""

    def __init__(self, chunk: pa.Array) -> None:
        # Each step replaces code points one-to-one, so positions still refer to the original texts.
        normalized = pc.replace_substring_regex(pc.utf8_lower(chunk), "[。！？…]", ".")
        self.texts = TextBuffer(
            pc.replace_substring_regex(normalized, r"[^\x00-\x7F\pL\pN\pM]", " ")
        )
        self.words = self.texts.spans(_WORD_BYTE)
        is_sentence_start = np.zeros(len(self.words.starts) + 1, bool)
        is_sentence_start[
            np.searchsorted(
                self.words.starts, np.flatnonzero(self.texts.mask(_SENTENCE_END))
            )
        ] = True
        self.word_offsets = np.flatnonzero(is_sentence_start)
        self.of_word = np.cumsum(is_sentence_start[:-1]) - 1
        self.owners = self.words.owners()[self.word_offsets[:-1]]

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and sentence index of every word and stem."""
        hashes = [self.texts.hashes(self.words)]
        sentence_ids = [self.of_word]
        for length in STEM_LENGTHS:
            longer_words = np.flatnonzero(self.words.ends - self.words.starts > length)
            hashes.append(
                mix64(self.texts.leading_bytes(self.words.starts[longer_words], length))
            )
            sentence_ids.append(self.of_word[longer_words])
        return np.concatenate(hashes).view(np.int64), np.concatenate(sentence_ids)

    def bags(self, vocabulary: np.ndarray) -> tuple[Bags, np.ndarray]:
        """Return the texts as bags of ``vocabulary`` features, and the indices of the sentences with a match."""
        hashes, sentence_ids = self.features()
        prefilter = np.zeros(_PREFILTER_SIZE, bool)
        prefilter[vocabulary & (_PREFILTER_SIZE - 1)] = True
        hits = np.flatnonzero(prefilter[hashes & (_PREFILTER_SIZE - 1)])
        hits = hits[np.isin(hashes[hits], vocabulary)]
        unique_pairs = np.unique(
            sentence_ids[hits] * len(vocabulary)
            + np.searchsorted(vocabulary, hashes[hits])
        )
        sentence_ids, features = np.divmod(unique_pairs, len(vocabulary))
        matched_ids, instances = np.unique(sentence_ids, return_inverse=True)
        return (
            Bags(features, instances, self.owners[matched_ids], len(self.texts)),
            matched_ids,
        )

    def locate(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sentence's span from first to last word, as code point offsets within its own text."""
        continuation_bytes = np.flatnonzero(~self.texts.mask(STARTS_CODE_POINT))
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_bytes, offsets)
            for offsets in (
                self.texts.bounds[self.owners[sentence_ids]],
                self.words.starts[self.word_offsets[sentence_ids]],
                self.words.ends[self.word_offsets[sentence_ids + 1] - 1],
            )
        )
        return starts - text_starts, ends - text_starts


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Select the most discriminative features among those that occur in at least two toxic examples."""
    class_counts = dict(sample.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return np.zeros(0, np.int64)
    toxic_rate = col("toxic") / class_counts[1]
    clean_rate = (col("clean") + 0.5) / (class_counts[0] + 0.5)
    top_features = (
        sample.mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((col("toxic") >= 2) & (toxic_rate > 3 * clean_rate))
        .orderBy(desc(toxic_rate * log(toxic_rate / clean_rate)), "feature")
        .limit(max_features)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield, per chunk, each feature's document frequency in the toxic and the clean examples."""
    for batch in batches:
        for start, end in chunk_bounds(batch["text"]):
            sentences = Sentences(batch["text"][start:end])
            hashes, sentence_ids = sentences.features()
            doc_indices = sentences.owners[sentence_ids]
            pair_hashes = hash_combine(hashes.view(np.uint64), doc_indices)
            order = np.argsort(pair_hashes)
            unique_indices = order[is_run_start(pair_hashes[order])]
            features, inverse, doc_counts = np.unique(
                hashes[unique_indices], return_inverse=True, return_counts=True
            )
            is_toxic = (
                batch["label"][start:end].to_numpy()[doc_indices[unique_indices]] == 1
            )
            toxic_counts = np.bincount(inverse[is_toxic], minlength=len(features))
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": toxic_counts,
                    "clean": doc_counts - toxic_counts,
                }
            )


def _group_by_parent(
    values: pa.Array, parents: np.ndarray, num_parents: int
) -> pa.ListArray:
    """Group ``values`` into one list per parent. The values must already be sorted by parent."""
    return pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(parents, minlength=num_parents)).astype(np.int32),
        values,
    )


def _extract_feature_hits(features: np.ndarray, chunk: pa.Array) -> pa.Array:
    """Return each text's matched feature indices by sentence, omitting sentences without a match."""
    bags, matched_ids = Sentences(chunk).bags(features)
    by_sentence = _group_by_parent(
        pa.array(bags.hit_feature, pa.int32()), bags.hit_instance, len(matched_ids)
    )
    return _group_by_parent(by_sentence, bags.instance_bag, len(chunk))


def _to_bags(by_document: pa.ListArray) -> Bags:
    by_sentence = by_document.flatten()
    return Bags(
        hit_feature=by_sentence.flatten().to_numpy(),
        hit_instance=pc.list_parent_indices(by_sentence).to_numpy(),
        instance_bag=pc.list_parent_indices(by_document).to_numpy(),
        count=len(by_document),
    )


def _score_chunk(model: ToxicityModel, chunk: pa.Array) -> pa.Array:
    sentences = Sentences(chunk)
    bags, matched_ids = sentences.bags(model.features)
    sentence_scores, doc_scores = model.noisy_or.scores(bags)
    is_toxic = sentence_scores > 0.5
    starts, ends = sentences.locate(matched_ids[is_toxic])
    offending = make_struct_array(
        start=starts, end=ends, score=sentence_scores[is_toxic]
    )
    return make_struct_array(
        score=doc_scores,
        offending=_group_by_parent(offending, bags.instance_bag[is_toxic], len(chunk)),
    )


def _score_column(model: ToxicityModel) -> Column:
    result_type = (
        "score double, offending array<struct<start: long, end: long, score: double>>"
    )
    return map_chunks(
        text_or_empty(), lambda: partial(_score_chunk, model), result_type
    )
