"""KPIs for brands, categories, products and users.

Each review counts as one sale of every listing of its product. To avoid join fan-out, reviews are
pre-aggregated by product and each listing is weighted by its product's review count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    desc_nulls_last,
    lit,
    sort_array,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from starsift.functions import stars
from starsift.functions.numbers import (
    total_as_double,
    exact_sum,
    is_finite,
    mean,
    ratio,
)
from starsift.functions.sampling import SAMPLE_FRACTION, SAMPLE_SEED, is_sampled
from starsift.operators.balance import skew_join, many_to_many_join
from starsift.operators.catalogue import get_first_listings, has_brand, title_or_unknown
from starsift.operators.ranking import (
    with_row_numbers,
    top_n,
    top_n_per_group,
    with_rank,
)
from starsift.operators.reviews import filter_rated

# A category or brand is reported on only if it has more reviews than this.
CATEGORY_REVIEW_THRESHOLD = 100
BRAND_REVIEW_THRESHOLD = 20

# The theta sketch is exact up to 2^13 distinct users, with a standard error of 1.1% above that.
SKETCH_BITS = 13


def compute_listing_sales(
    reviews: DataFrame, products: DataFrame, *periods: Column
) -> DataFrame:
    """Join each reviewed product's rating stats to its listings, optionally by period."""
    product_stats = reviews.groupBy("product_id", *periods).agg(
        *stars.aggregate_rating_stats()
    )
    listings = products.select("listing_id", "product_id", "brand", "main_cat", "price")
    return skew_join(listings, product_stats, "product_id")


def enrich_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Join reviews to their product's listings, returning one row per (review, listing) pair."""
    facts = reviews.select(
        "review_id", "product_id", "user_id", "overall", "helpful_votes"
    )
    listings = products.select("listing_id", "product_id", "brand", "main_cat", "price")
    return many_to_many_join(facts, listings, "product_id").select(
        "review_id", "listing_id", *facts.columns[1:], *listings.columns[2:]
    )


def get_top_brands(sales: DataFrame, count: int = 50) -> DataFrame:
    """Return the top brands by estimated revenue from ``compute_listing_sales`` output."""
    priced_sales = F.sum(when(is_finite(col("price")), col("review_count")))
    totals = (
        sales.filter(has_brand())
        .groupBy("brand")
        .agg(
            *stars.merge_rating_stats(),
            _sum_revenue().alias("revenue"),
            priced_sales.alias("priced_sales"),
        )
    )
    brands = totals.select(
        "brand",
        col("review_count").alias("sales_volume"),
        mean(col("revenue"), col("priced_sales"), 2).alias("avg_price"),
        total_as_double(col("revenue"), 2).alias("estimated_revenue"),
        stars.mean_rating(2).alias("avg_rating"),
    )
    return top_n(brands, count, [desc_nulls_last("estimated_revenue"), "brand"])


def get_best_rated_brands(
    sales: DataFrame, count: int = 5, review_threshold: int = BRAND_REVIEW_THRESHOLD
) -> DataFrame:
    """Return top-rated brands above the review threshold from ``compute_listing_sales`` output."""
    totals = sales.filter(has_brand()).groupBy("brand").agg(*stars.merge_rating_stats())
    brands = totals.filter(col("rating_count") > review_threshold).select(
        "brand",
        col("rating_count").alias("review_count"),
        stars.mean_rating(2).alias("rating"),
        stars.positive_percent(1).alias("positive_percent"),
    )
    return top_n(brands, count, [desc("rating"), "brand"])


def aggregate_by_category(sales: DataFrame) -> DataFrame:
    """Aggregate rating stats by category; null and the empty string are separate categories."""
    return sales.groupBy("main_cat").agg(*stars.merge_rating_stats())


def compute_category_ratings(category_stats: DataFrame) -> DataFrame:
    """Compute rating metrics for each rated category in ``aggregate_by_category`` output."""
    return category_stats.filter(col("rating_count") > 0).select(
        "main_cat",
        col("rating_count").alias("total_reviews"),
        stars.mean_rating(2).alias("avg_rating"),
        stars.negative_ratio(4).alias("negative_ratio"),
    )


def rank_category_issues(
    sales: DataFrame, review_threshold: int = CATEGORY_REVIEW_THRESHOLD
) -> DataFrame:
    """Rank categories above the review threshold by negative review ratio, highest first."""
    categories = compute_category_ratings(aggregate_by_category(sales))
    eligible = categories.filter(col("total_reviews") > review_threshold)
    return with_rank(eligible, [desc("negative_ratio"), asc_nulls_last("main_cat")])


def aggregate_by_user(reviews: DataFrame) -> DataFrame:
    """Compute review count, helpful votes and mean rating per user; null ids form one group."""
    totals = reviews.groupBy("user_id").agg(
        *_user_activity_aggregates(), *stars.aggregate_rating_stats()
    )
    return totals.select(
        "user_id",
        "reviews_count",
        "total_helpful_votes",
        stars.mean_rating(2).alias("avg_score"),
    )


def get_top_users(user_stats: DataFrame, count: int = 100) -> DataFrame:
    """Return the top users by helpful votes from ``aggregate_by_user`` output."""
    return top_n(
        user_stats, count, [desc("total_helpful_votes"), asc_nulls_last("user_id")]
    )


def build_user_profiles(reviews: DataFrame, users: DataFrame) -> DataFrame:
    """Build one profile per reviewer with all their names, activity and review date range."""
    activity = (
        reviews.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *_user_activity_aggregates(),
            *stars.aggregate_rating_stats(),
            count_distinct("product_id").alias("product_count"),
            F.min("review_date").alias("first_review"),
            F.max("review_date").alias("last_review"),
        )
    )
    names = users.groupBy("user_id").agg(collect_list("reviewer_name").alias("names"))
    return activity.join(names, "user_id", "left").select(
        "user_id",
        coalesce(sort_array("names"), array()).alias("names"),
        "reviews_count",
        "product_count",
        "total_helpful_votes",
        stars.mean_rating().alias("avg_score"),
        "first_review",
        "last_review",
    )


def compute_deduplicated_brand_revenue(
    reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute brand sales over first listings only, alongside raw totals over all listings."""
    columns = ("listing_id", "brand", "price")
    all_listings = products.select("product_id", *columns).withColumn(
        "is_raw", lit(True)
    )
    first_listings = get_first_listings(products, *columns).withColumn(
        "is_raw", lit(False)
    )
    product_stats = reviews.groupBy("product_id").agg(*stars.aggregate_rating_stats())
    sales = skew_join(
        all_listings.unionByName(first_listings).filter(has_brand()),
        product_stats,
        "product_id",
    )
    raw_volume = when(col("is_raw"), col("review_count"))
    deduplicated_volume = when(~col("is_raw"), col("review_count"))
    return sales.groupBy("brand").agg(
        coalesce(F.sum(deduplicated_volume), lit(0)).alias("sales_volume"),
        total_as_double(_sum_revenue(deduplicated_volume), 2).alias(
            "estimated_revenue"
        ),
        F.sum(raw_volume).alias("raw_volume"),
        total_as_double(_sum_revenue(raw_volume), 2).alias("raw_revenue"),
    )


def category_top_brands(sales: DataFrame, count: int = 5) -> DataFrame:
    """Return each category's top brands by revenue, with their share of its branded revenue."""
    brands = (
        sales.filter(has_brand())
        .groupBy("main_cat", "brand")
        .agg(
            F.sum("review_count").alias("sales_volume"),
            total_as_double(_sum_revenue(), 2).alias("revenue"),
        )
    )
    top_brands = top_n_per_group(
        brands, ["main_cat"], count, [desc_nulls_last("revenue"), "brand"]
    )
    category_totals = brands.groupBy(col("main_cat").alias("category")).agg(
        total_as_double(exact_sum(col("revenue"))).alias("category_revenue")
    )
    return top_brands.join(
        category_totals, col("main_cat").eqNullSafe(col("category"))
    ).select(
        "main_cat",
        "place",
        "brand",
        "sales_volume",
        col("revenue").alias("estimated_revenue"),
        ratio(col("revenue"), col("category_revenue")).alias("revenue_share"),
    )


def compute_monthly_category_ratings(
    reviews: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly category ratings by review date (event time, not ingestion time)."""
    dated_reviews = filter_rated(reviews).filter(col("review_date").isNotNull())
    sales = compute_listing_sales(
        dated_reviews, products, trunc("review_date", "month").alias("review_month")
    )
    monthly_stats = sales.groupBy("main_cat", "review_month").agg(
        *stars.merge_rating_stats()
    )
    return monthly_stats.select(
        "main_cat",
        "review_month",
        col("rating_count").alias("total_reviews"),
        stars.mean_rating().alias("avg_rating"),
        stars.negative_ratio().alias("negative_ratio"),
    )


def build_product_scorecard(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute metrics for every reviewed product, listed or not, ranked by review count."""
    product_stats = (
        reviews.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            *stars.aggregate_rating_stats(),
            F.sum("helpful_votes").alias("helpful_votes"),
        )
    )
    scorecard = product_stats.join(
        get_first_listings(products, "title"), "product_id", "left"
    ).select(
        "product_id",
        title_or_unknown().alias("title"),
        "review_count",
        stars.mean_rating().alias("avg_rating"),
        stars.negative_ratio().alias("negative_ratio"),
        "helpful_votes",
    )
    ranked = with_row_numbers(scorecard, [desc("review_count"), "product_id"], "place")
    return ranked.select("place", *scorecard.columns)


def estimate_brand_reach(
    reviews: DataFrame, products: DataFrame, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Compute each brand's exact sales volume and approximate distinct reviewer count.

    Theta sketches of reviewers are built per product and merged per brand. A sketch retains the
    smallest hashes, so its estimate is unaffected by input order or duplicates.
    """
    # Hash the id first because the sketch ignores empty strings.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    sketches = reviews.groupBy("product_id").agg(
        F.count("*").alias("review_count"),
        theta_sketch_agg(user_hash, sketch_bits).alias("authors"),
    )
    listing_counts = products.filter(has_brand()).groupBy("product_id", "brand").count()
    return (
        skew_join(listing_counts, sketches, "product_id")
        .groupBy("brand")
        .agg(
            F.sum(col("count") * col("review_count")).alias("sales_volume"),
            theta_sketch_estimate(theta_union_agg("authors", sketch_bits)).alias(
                "reviewer_estimate"
            ),
        )
    )


def estimate_category_ratings(
    reviews: DataFrame,
    products: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Estimate category ratings from a deterministic sample, using each product's first listing."""
    sample = filter_rated(reviews).filter(is_sampled(col("review_id"), fraction, seed))
    product_stats = sample.groupBy("product_id").agg(*stars.aggregate_rating_stats())
    sales = product_stats.join(get_first_listings(products, "main_cat"), "product_id")
    return aggregate_by_category(sales).select(
        "main_cat",
        col("rating_count").alias("sample_size"),
        F.round(col("rating_count") / fraction).cast("bigint").alias("total_estimate"),
        stars.mean_rating().alias("avg_rating"),
        stars.negative_ratio().alias("negative_ratio"),
    )


def _sum_revenue(sales_volume: Column | None = None) -> Column:
    return exact_sum(
        col("price"), col("review_count") if sales_volume is None else sales_volume
    )


def _user_activity_aggregates() -> list[Column]:
    return [
        F.count("product_id").alias("reviews_count"),
        F.sum("helpful_votes").alias("total_helpful_votes"),
    ]
