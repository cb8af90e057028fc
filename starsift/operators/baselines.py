"""Mean-rating baselines for evaluating the classifier and the recommender."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
)

from starsift.functions.numbers import exact_sum, mean
from starsift.functions.sampling import is_held_out
from starsift.functions.stars import is_positive


def product_mean_scores(ratings: DataFrame) -> DataFrame:
    """Return each product's mean training rating as ``score``, with held-out counts per class."""
    held_out = col("held_out")
    return (
        _pivot_by_split(ratings)
        .groupBy("product_id")
        .agg(
            _training_mean().alias("score"),
            count_if(is_positive(held_out)).alias("positives"),
            count_if(~is_positive(held_out)).alias("negatives"),
        )
        .filter(col("score").isNotNull() & (col("positives") + col("negatives") > 0))
    )


def mean_predictor_errors(ratings: DataFrame) -> DataFrame:
    """Compute the hold-out RMSE of predicting the global, user or product training mean.

    A group's MSE is the variance of its held-out ratings plus the squared difference between its
    held-out and training means. This evaluates all three baselines in a single scan, without
    joining the means back to the ratings.
    """
    predictor = (
        when(grouping("user_id") == 0, "user_mean")
        .when(grouping("product_id") == 0, "product_mean")
        .otherwise("global_mean")
    )
    bias = avg("held_out") - _training_mean()
    group_errors = (
        _pivot_by_split(ratings)
        .groupingSets([[], ["user_id"], ["product_id"]], "user_id", "product_id")
        .agg(
            predictor.alias("predictor"),
            count("held_out").alias("rows"),
            (var_pop("held_out") + bias * bias).alias("error"),
        )
        .filter(col("error").isNotNull())
    )

    def aggregate_metrics(predictor_name: str) -> Column:
        row_count = when(col("predictor") == predictor_name, col("rows"))
        return struct(
            lit(predictor_name).alias("predictor"),
            coalesce(F.sum(row_count), lit(0)).alias("scored_rows"),
            sqrt(F.sum(col("error") * row_count) / F.sum(row_count)).alias("rmse"),
        )

    metrics = array(
        *map(aggregate_metrics, ("global_mean", "user_mean", "product_mean"))
    )
    return group_errors.agg(metrics.alias("results")).select(inline("results"))


def _pivot_by_split(ratings: DataFrame) -> DataFrame:
    """Copy each rating into the ``training`` or ``held_out`` column according to its split."""
    flagged = ratings.withColumn("is_held_out", is_held_out(col("review_id")))
    return flagged.withColumns(
        {
            "training": when(~col("is_held_out"), col("overall")),
            "held_out": when(col("is_held_out"), col("overall")),
        }
    )


def _training_mean() -> Column:
    return mean(exact_sum(col("training")), count("training"))
