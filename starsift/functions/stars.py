"""Sentiment thresholds and mergeable statistics for star ratings.

Rating stats consist of the five ``RATING_STATS_COLUMNS``. Reports pre-aggregate reviews by product
before any join, so a heavily reviewed product is shuffled as a single row, and then merge the stats
by brand, category or community.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least, lit, when

from starsift.functions.numbers import (
    exact_sum,
    finite_or_null,
    mean,
    merged_sum,
    ratio,
    rounded_ratio,
)

MIN_RATING = 1.0
NEUTRAL_RATING = 3.0
MAX_RATING = 5.0

RATING_STATS_COLUMNS = (
    "review_count",
    "rating_count",
    "rating_sum",
    "positive_count",
    "negative_count",
)


def is_positive(stars: Column) -> Column:
    """Return true above three stars. Text jobs use binary labels, so three stars is negative."""
    return stars > NEUTRAL_RATING


def clamped(stars: Column) -> Column:
    """Clamp a predicted rating to the valid rating range."""
    return when(
        stars.isNotNull(), least(greatest(stars, lit(MIN_RATING)), lit(MAX_RATING))
    )


def aggregate_rating_stats() -> list[Column]:
    """Return aggregate expressions that compute rating stats from reviews.

    Only finite values count as ratings, and three stars is neither positive nor negative.
    """
    stars = finite_or_null(col("overall"))
    return [
        count("*").alias("review_count"),
        count(stars).alias("rating_count"),
        exact_sum(col("overall")).alias("rating_sum"),
        count_if(is_positive(stars)).alias("positive_count"),
        count_if(stars < NEUTRAL_RATING).alias("negative_count"),
    ]


def merge_rating_stats() -> list[Column]:
    """Return aggregate expressions that merge partial rating stats."""
    agg_funcs = dict.fromkeys(RATING_STATS_COLUMNS, F.sum) | {"rating_sum": merged_sum}
    return [agg_func(col(name)).alias(name) for name, agg_func in agg_funcs.items()]


def mean_rating(digits: int | None = None) -> Column:
    """Return the mean from rating stats, rounded if ``digits`` is given; null with no ratings."""
    return mean(col("rating_sum"), col("rating_count"), digits)


def negative_ratio(digits: int | None = None) -> Column:
    """Return the fraction of ratings below three stars, or null if there are no ratings."""
    return _divide_by_rating_count(col("negative_count"), digits)


def positive_percent(digits: int | None = None) -> Column:
    """Return the percentage of ratings above three stars, or null if there are no ratings."""
    return _divide_by_rating_count(100 * col("positive_count"), digits)


def _divide_by_rating_count(numerator: Column, digits: int | None) -> Column:
    rating_count = col("rating_count")
    return (
        ratio(numerator, rating_count)
        if digits is None
        else rounded_ratio(numerator, rating_count, digits)
    )
