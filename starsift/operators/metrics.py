"""Evaluation metrics: area under the ROC curve (AUC) and root mean squared error (RMSE).

The AUC functions take rows of ``score``, ``positives`` and ``negatives``, where the last two count
the examples of each class with that score. Scores need not be unique.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, when, width_bucket

from starsift.functions.numbers import ratio
from starsift.operators.ranking import with_exclusive_prefix_sum
from starsift.sources.scratch import materialize


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the RMSE aggregate over rows where both values are non-null; null if none are."""
    return sqrt(avg(F.pow(actual - predicted, 2)))


def class_indicators(is_positive: Column) -> list[Column]:
    """Return the 0/1 indicator columns ``positives`` and ``negatives`` for a single example."""
    return [
        is_positive.cast("bigint").alias("positives"),
        (~is_positive).cast("bigint").alias("negatives"),
    ]


def exact_auc(scores: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute AUC as the fraction of concordant (positive, negative) pairs, counting ties as half.

    A running total over the distinct scores counts the negatives scored below each positive, which
    avoids materializing the pairs. ``auc`` is null if either class is absent.
    """
    score_counts = scores.groupBy(*group_by, "score").agg(*_class_totals())
    cumulative = with_exclusive_prefix_sum(
        score_counts, [*group_by, "score"], "negatives", "negatives_before"
    )
    return cumulative.groupBy(*group_by).agg(
        *_class_totals(), _auc_column().alias("auc")
    )


def binned_auc(
    scores: DataFrame,
    group_by: Sequence[str],
    score_range: tuple[float, float],
    num_bins: int = 4096,
    tolerance: float = 0.005,
) -> DataFrame:
    """Approximate AUC within ``tolerance`` using per-group histograms instead of a global sort.

    Only pairs with different scores in the same bin can be miscounted, each by 0.5, which bounds
    the error. Falls back to ``exact_auc`` if that bound exceeds the tolerance in any group.
    """
    min_score, max_score = score_range
    score_bin = width_bucket("score", lit(min_score), lit(max_score), num_bins).alias(
        "bin"
    )
    is_mixed = (F.min("score") != F.max("score")).alias("is_mixed")
    pair_count = _multiply_without_overflow(col("positives"), col("negatives"))
    histogram = scores.groupBy(*group_by, score_bin).agg(
        *_class_totals(), is_mixed, F.sum(pair_count).alias("known_ties")
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*group_by).orderBy("bin")
    )
    ambiguous_pairs = when(col("is_mixed"), pair_count - col("known_ties")).otherwise(0)
    error_bound = ratio(F.sum(ambiguous_pairs), _doubled_concordance())
    estimates = materialize(
        histogram.withColumn(
            "negatives_before", cumulative_negatives - col("negatives")
        )
        .groupBy(*group_by)
        .agg(
            *_class_totals(),
            _auc_column().alias("auc"),
            error_bound.alias("error_bound")
        ),
        "binned-auc",
    )
    if estimates.filter(col("error_bound") > tolerance).isEmpty():
        return estimates.drop("error_bound")
    return exact_auc(scores, group_by)


def _class_totals() -> list[Column]:
    return [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("positives", "negatives")
    ]


def _multiply_without_overflow(left: Column, right: Column) -> Column:
    """Multiply as decimals, since pair counts overflow 64 bits at a few billion examples."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def _doubled_concordance() -> Column:
    """Return twice the total pair count, since a concordant pair scores 2 and a tie scores 1."""
    return _multiply_without_overflow(F.sum("positives"), 2 * F.sum("negatives"))


def _auc_column() -> Column:
    """Return the AUC aggregate, subtracting any running total carried over from earlier groups."""
    negatives_before = col("negatives_before")
    concordance = F.sum(
        _multiply_without_overflow(
            col("positives"), 2 * negatives_before + col("negatives")
        )
    )
    return ratio(
        concordance
        - _multiply_without_overflow(F.sum("positives"), 2 * F.min(negatives_before)),
        _doubled_concordance(),
    )
