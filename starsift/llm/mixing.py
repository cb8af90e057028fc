"""Temperature-based sampling of data sources.

A source with fraction p of all tokens gets a weight proportional to p ** exponent: 1 preserves the
natural distribution and 0 makes it uniform. Each source fills its share of the token budget by
iterating over its documents for as many epochs as needed, in blocks that are reshuffled every
epoch. A document is therefore never repeated until all others from its source have been sampled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from starsift.operators.balance import skew_join
from starsift.operators.ranking import with_exclusive_prefix_sum
from starsift.sources.scratch import materialize

DOCUMENTS_PER_BLOCK = 512
# Default target entropy, interpolated between the natural (0) and uniform (1) distributions.
DEFAULT_FLATTENING = 0.75
BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, epoch limit and token budget for a mixture.

    The largest exponent whose weights reach ``entropy_bits`` is chosen, then increased as needed so
    that no source exceeds ``max_epochs``. An infinite entropy therefore selects the most uniform
    mixture within that limit. ``budget`` is in tokens and defaults to the corpus size.
    """

    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget: int | None = None


def compute_source_weights(
    doc_sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Compute ``source_tokens``, ``weight``, ``quota`` and ``exponent`` for each ``source``.

    Null is treated as its own source. Sources with no tokens are excluded. Only distinct token
    totals are collected to the driver, which is at most sqrt(2T) rows for T tokens.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum(_token_count()).alias("source_tokens")
    )
    sources = materialize(totals.filter(col("source_tokens") > 0), "sources")
    size_histogram = sorted(sources.groupBy("source_tokens").count().collect()) or [
        (1, 1)
    ]
    source_sizes, source_counts = np.array(size_histogram, np.float64).T
    budget = (
        sum(size * count for size, count in size_histogram)
        if target.budget is None
        else target.budget
    )
    exponent = (
        1.0
        if sources.isEmpty()
        else choose_exponent(source_sizes, source_counts, budget, target)
    )
    weight = F.pow("source_tokens", lit(exponent)) / float(
        source_counts @ source_sizes**exponent
    )
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"weight": weight, "quota": quota, "exponent": lit(exponent)}
    )


def choose_exponent(
    source_sizes: np.ndarray, source_counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Choose the exponent, given ``source_counts[i]`` sources of ``source_sizes[i]`` tokens."""

    def compute_weights(exponent: float) -> np.ndarray:
        return source_sizes**exponent / (source_counts @ source_sizes**exponent)

    def compute_entropy(exponent: float) -> float:
        return -source_counts @ (
            compute_weights(exponent) * np.log2(compute_weights(exponent))
        )

    def compute_max_epochs(exponent: float) -> float:
        return (budget * compute_weights(exponent) / source_sizes).max()

    if budget > target.max_epochs * (source_counts @ source_sizes):
        raise ValueError(
            f"{budget} tokens take more than {target.max_epochs} passes over the corpus"
        )
    target_entropy = target.entropy_bits
    if target_entropy is None:
        target_entropy = compute_entropy(1) + DEFAULT_FLATTENING * (
            compute_entropy(0) - compute_entropy(1)
        )
    return max(
        _find_min_exponent(lambda exponent: compute_entropy(exponent) < target_entropy),
        _find_min_exponent(
            lambda exponent: compute_max_epochs(exponent) <= target.max_epochs
        ),
    )


def sample_mixture(
    doc_sizes: DataFrame,
    target: MixTarget = MixTarget(),
    seed: int = 0,
    block_size: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Sample from rows of ``doc_id``, ``source`` and ``n_tokens``, returning one row per sample.

    ``epoch`` is the number of times the document was previously sampled. Sorting by ``position``
    (0 to 1) interleaves the sources in proportion to their ``weight`` throughout the mixture.
    Documents are not split, so a source may miss its quota by up to half a document. Rows with the
    same ID and source, including nulls, are sampled as one document. Null or negative token counts
    are treated as zero.
    """
    token_counts = doc_sizes.select(
        "doc_id", "source", _token_count().alias("n_tokens")
    )
    documents = materialize(
        token_counts.groupBy("doc_id", "source").agg(
            F.sum("n_tokens").alias("n_tokens")
        ),
        "sizes",
    )
    block_count = documents.count() // block_size + 1
    block_id = pmod(xxhash64(lit(seed), "doc_id"), lit(block_count))
    docs_with_block = documents.withColumns({"key": _source_key(), "block": block_id})
    weights = (
        compute_source_weights(documents, target)
        .withColumn("key", _source_key())
        .drop("source")
    )

    block_window = Window.partitionBy("key", "block", "epoch").orderBy(
        xxhash64(lit(seed), "epoch", "doc_id"), "doc_id"
    )
    midpoint_offset = (
        col("spent") + F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    )
    return (
        docs_with_block.join(
            _schedule_blocks(docs_with_block, weights, seed), ["key", "block"]
        )
        .withColumn("position", midpoint_offset / col("quota"))
        .filter(col("position") <= 1)
        .select(
            "doc_id", "source", "n_tokens", "epoch", "position", "weight", "exponent"
        )
    )


def join_sampled_documents(documents: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each document row once per occurrence in ``samples``, with its columns unchanged."""
    sample_keys = samples.select("doc_id", "source")
    keyed_docs = documents.select("doc_id", "source", struct("*").alias("row"))
    join_condition = [
        keyed_docs[name].eqNullSafe(sample_keys[name]) for name in sample_keys.columns
    ]
    return keyed_docs.join(sample_keys, join_condition).select("row.*")


def _schedule_blocks(
    docs_with_block: DataFrame, weights: DataFrame, seed: int
) -> DataFrame:
    """Return each epoch's blocks that start within their source's quota, with token offsets."""
    blocks = docs_with_block.groupBy("key", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    last_epoch = call_function("div", col("quota") - 1, col("source_tokens")).cast(
        "int"
    )
    sources_with_quota = weights.filter(col("quota") > 0)
    epoch_blocks = skew_join(
        materialize(blocks, "blocks"), sources_with_quota, "key"
    ).withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    sort_keys = ["key", "epoch", xxhash64(lit(seed), "key", "epoch", "block"), "block"]
    block_offsets = with_exclusive_prefix_sum(
        epoch_blocks, sort_keys, "block_tokens", "before"
    )
    source_offsets = materialize(
        block_offsets.groupBy("key").agg(F.min("before").alias("origin")), "origins"
    )
    return (
        skew_join(block_offsets, source_offsets, "key")
        .withColumn("spent", col("before") - col("origin"))
        .filter(col("spent") <= col("quota"))
        .select("key", "block", "epoch", "spent", "quota", "weight", "exponent")
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the smallest exponent satisfying ``predicate``. Return 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _token_count() -> Column:
    return greatest(col("n_tokens").cast("long"), lit(0))


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))
