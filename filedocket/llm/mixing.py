"""Mix sources to target weights using Pareto order sampling.

A source whose target is 1.4 times its size contributes one full copy of every document, plus a sample
with a fixed word budget for the remaining 0.4. Each document gets an inclusion probability and a
deterministic random number, and is ranked by the odds of that number divided by its inclusion odds
(Rosén, "On sampling with probability proportional to size", 1997). Documents are selected in rank order
up to the cutoff closest to the budget, so each source is within half a document of its target.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from filedocket.functions.ordering import ascending
from filedocket.llm.documents import pack_rows
from filedocket.llm.texts import TextBuffer, map_chunks, text_or_empty
from filedocket.operators.keyed import lookup
from filedocket.operators.running import number_rows, with_running_aggregates, total
from filedocket.session import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightsFn = Callable[[DataFrame], DataFrame]


def cyclic_weights(*weights: float) -> WeightsFn:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources.withColumn("list", lit(0)),
            ["list"],
            ascending("source"),
            "place",
            start=0,
        )
        weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def named_weights(
    weights: Mapping[str | None, float], *, default: float = 0.0
) -> WeightsFn:
    """Assign weights by source name. Unlisted sources get ``default``, so they are excluded unless it is set."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The total budget is ``share`` times the corpus word count, split across sources by ``weights``. Each
    target is capped at ``most_copies`` times the source's size, and the excess is redistributed by weight.
    Within a source, the probability of an extra copy is proportional to ``preference`` applied to the
    document's size, flattened if it would exceed 1. The default slightly favors whole documents over fragments.
    """

    weights: WeightsFn = cyclic_weights(5, 2, 1)
    share: float = 1.5
    most_copies: int = 2
    preference: Callable[[Column], Column] = log1p
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many copies of each row the mix includes.

    Returns ``doc_id``, ``size`` (word count), the source's ``source_size`` and ``target``, ``taken`` (words
    contributed), ``source``, ``copies``, and the ``inclusion`` probability of the extra copy. A null source
    is treated as a regular source. Texts with no words, including nulls, are never sampled. Rows with the
    same id, source and text tie in rank and are sampled together. The result depends only on the rows and
    the seed, not on row order or partitioning. Texts are never truncated, whatever their length. Empty
    input produces empty output, and extra columns are ignored.
    """
    sized_docs = materialize(docs.select("doc_id", *_sampling_columns(config)))
    allocated = _allocate_copies(
        sized_docs, _build_source_plans(sized_docs, config), config
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return allocated.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "inclusion",
    )


def mix_sources(docs: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Return the mixed dataset, with each row unchanged and repeated once per copy assigned by :func:`plan_mix`."""
    plans = _build_source_plans(
        materialize(docs.select(*_sampling_columns(config))), config
    )
    allocated = _allocate_copies(
        pack_rows(docs, *_sampling_columns(config)), plans, config
    )
    return allocated.select(inline(array_repeat("row", col("copies").cast("int"))))


def _sampling_columns(config: MixConfig) -> Sequence[Column]:
    """Return the ``source`` and ``size`` columns, and ``lot``, a deterministic uniform draw from (0, 1)."""
    size = map_chunks(text_or_empty(), lambda: _count_words, "long")
    random_draw = (
        shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", text_or_empty()), 12)
        + 0.5
    ) / 2**52
    return [col("source"), size.alias("size"), random_draw.alias("lot")]


def _count_words(chunk: pa.Array) -> pa.Array:
    return pa.array(TextBuffer(chunk).spans().counts)


def _build_source_plans(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with the parameters and rank cutoff needed to sample each document independently."""
    targets = materialize(_compute_source_targets(sized_docs, config))
    ranks = materialize(
        lookup(
            sized_docs.filter(col("size") > 0),
            targets.filter(col("sample_size") > 0),
            ["source"],
            "inner",
        )
        .groupBy("source", "sample_size", _sampling_rank(config).alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    rank_cutoffs = (
        with_running_aggregates(
            ranks, ["source"], [col("rank")], before={"ahead": total(col("size"))}
        )
        .filter(col("ahead") + col("size") / 2 <= col("sample_size"))
        .groupBy("source")
        .agg(F.max("rank").alias("last_rank"))
    )
    return materialize(lookup(targets, rank_cutoffs, ["source"]))


def _compute_source_targets(sized_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` and split it into ``whole`` copies and a remaining ``sample_size``.

    A document with the source's ``mean`` preference is sampled at the source's ``rate``. The probability
    varies linearly with preference by ``slope``, which leaves the expected word count unchanged.
    """
    preference = config.preference(col("size"))
    # Sum as decimals because a floating-point sum would depend on row order.
    weighted_sum = F.sum((preference * col("size")).cast("decimal(28, 6)")).cast(
        "double"
    )
    source_stats = sized_docs.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        try_divide(weighted_sum, F.sum("size")).alias("mean"),
        F.max(preference).alias("highest"),
    )
    sources = materialize(config.weights(materialize(source_stats)))
    cap = col("source_size").cast("double") * config.most_copies
    target = when(
        col("weight") > 0,
        least(cap, col("weight") * _solve_words_per_weight(sources, cap, config)),
    ).otherwise(0)
    copies = zeroifnull(try_divide(target, "source_size"))
    rate = copies - floor(copies)
    max_above_mean = greatest(col("highest") - col("mean"), lit(0))
    return sources.select(
        "source",
        "source_size",
        "mean",
        target.alias("target"),
        floor(copies).alias("whole"),
        (rate * col("source_size")).alias("sample_size"),
        rate.alias("rate"),
        zeroifnull(
            least(try_divide(rate, "mean"), try_divide(1 - rate, max_above_mean))
        ).alias("slope"),
    )


def _solve_words_per_weight(
    sources: DataFrame, cap: Column, config: MixConfig
) -> float:
    """Solve for the words per unit of weight by water-filling, iterating until no more sources reach their cap."""
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        has_weight = col("weight") > 0
        is_capped = has_weight & (col("weight") * words_per_weight >= cap)
        remaining_budget = config.share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_estimate, n_capped = sources.agg(
            try_divide(
                remaining_budget, F.sum(when(has_weight & ~is_capped, col("weight")))
            ),
            count_if(is_capped),
        ).first()
        if next_estimate is None or n_capped <= prev_n_capped:
            return words_per_weight
        words_per_weight = next_estimate
        prev_n_capped = n_capped


def _inclusion_probability(config: MixConfig) -> Column:
    probability = col("rate") + col("slope") * (
        config.preference(col("size")) - col("mean")
    )
    return when(
        col("size") > 0, greatest(lit(0.0), least(lit(1.0), probability))
    ).otherwise(0.0)


def _sampling_rank(config: MixConfig) -> Column:
    """Return the odds of the random draw over the odds of inclusion: 0 at probability 1, infinite at probability 0."""
    inclusion = _inclusion_probability(config)
    random_draw = col("lot")
    return ifnull(
        try_divide(random_draw * (1 - inclusion), (1 - random_draw) * inclusion),
        lit(float("inf")),
    )


def _allocate_copies(
    sized_docs: DataFrame, plans: DataFrame, config: MixConfig
) -> DataFrame:
    extra_copy = when(_sampling_rank(config) <= col("last_rank"), 1).otherwise(0)
    copies = when(col("size") > 0, col("whole") + extra_copy).otherwise(0)
    return lookup(sized_docs, plans, ["source"]).withColumns(
        {"copies": copies, "inclusion": _inclusion_probability(config)}
    )
