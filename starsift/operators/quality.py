"""Data quality checks for parse failures during ingestion and integrity issues in stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, trim, when

from starsift.functions import stars
from starsift.functions.numbers import parse_price, try_parse_votes, remove_commas
from starsift.operators.merging import REVIEW_KEY


def count_parse_outcomes(raw_reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count prices and votes that are missing, parsed, rejected due to commas or unparseable."""
    value = col("value")
    missing = when(value.isNull() | (trim(value) == ""), "missing")
    vote_outcome = missing.when(try_parse_votes(value).isNotNull(), "parsed")
    price_outcome = missing.when(parse_price(value).isNotNull(), "parsed").when(
        parse_price(remove_commas(value)).isNotNull(), "has_commas"
    )

    def classify_values(
        raw_df: DataFrame, field_name: str, outcome: Column
    ) -> DataFrame:
        values = raw_df.select(
            lit(field_name).alias("field_name"), col(field_name).alias("value")
        )
        return values.withColumn("outcome", outcome.otherwise("unreadable"))

    return (
        classify_values(raw_products, "price", price_outcome)
        .unionByName(classify_values(raw_reviews, "vote", vote_outcome))
        .groupBy("field_name", "outcome")
        .agg(count("*").alias("row_count"), F.min(value).alias("example"))
    )


def count_integrity_violations(
    reviews: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Count ``violations`` for nine integrity checks. Cross-table checks use per-key row counts."""
    review_count = col("written")
    dimension_count = col("listed")
    is_valid_rating = coalesce(
        col("overall").between(stars.MIN_RATING, stars.MAX_RATING), lit(False)
    )
    key_counts = reviews.dropna(subset=REVIEW_KEY).groupBy(*REVIEW_KEY).count()
    checks = [
        _sum_violations(
            reviews,
            missing_key=col("user_id").isNull() | col("product_id").isNull(),
            bad_rating=~is_valid_rating,
        ),
        _sum_violations(key_counts, repeated_review=col("count") - 1),
        _sum_violations(
            _row_counts(reviews, products, "product_id"),
            unknown_product=when(dimension_count == 0, review_count),
            repeated_product=when(dimension_count > 0, dimension_count - 1),
            unreviewed_product=review_count == 0,
            join_inflation=when(
                dimension_count > 0, review_count * (dimension_count - 1)
            ),
        ),
        _sum_violations(
            _row_counts(reviews, users, "user_id"),
            unknown_user=when(dimension_count == 0, review_count),
            several_names=dimension_count > 1,
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def _row_counts(reviews: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Count reviews (``written``) and dimension rows (``listed``) per key in either table."""
    is_review = col("is_review")
    return (
        reviews.select(key, lit(True).alias("is_review"))
        .union(dimension.select(key, lit(False)))
        .filter(col(key).isNotNull())
        .groupBy(key)
        .agg(count_if(is_review).alias("written"), count_if(~is_review).alias("listed"))
    )


def _sum_violations(df: DataFrame, **checks: Column) -> DataFrame:
    totals = [
        coalesce(F.sum(violations.cast("bigint")), lit(0)).alias(name)
        for name, violations in checks.items()
    ]
    return df.agg(*totals).unpivot([], list(checks), "check_name", "violations")
