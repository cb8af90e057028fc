"""Dashboard CSV feeds and other reports on brands, categories, products and users."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.operators import kpis
from starsift.operators.catalogue import has_brand
from starsift.operators.reviews import filter_rated
from starsift.sessions import run_concurrently
from starsift.sources.feeds import write_feed
from starsift.sources.scratch import materialize, output_folder
from starsift.sources.tables import Tables, read_table, resolve_users_table, write_table

# Each feed's source columns for the summary's subject, volume, measure and avg_rating.
FEED_SUMMARIES = {
    "top_brands": ("brand", "sales_volume", "estimated_revenue", "avg_rating"),
    "category_issues": ("main_cat", "total_reviews", "negative_ratio", "avg_rating"),
    "top_users": ("user_id", "reviews_count", "total_helpful_votes", "avg_score"),
}

BRAND_REVIEWS_VIEW = "brand_reviews"


def dashboard_export(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the top_brands, category_issues and top_users feeds and return their combined summary."""
    output = output_folder(spark, output, "dashboard_export")
    reviews, products = _read_reviews_and_products(spark, tables)
    sales = materialize(kpis.compute_listing_sales(reviews, products), "sales")
    feeds = run_concurrently(
        spark,
        lambda: write_feed(kpis.get_top_brands(sales), f"{output}/top_brands"),
        lambda: write_feed(
            kpis.rank_category_issues(sales), f"{output}/category_issues"
        ),
        lambda: top_users(spark, tables, output),
    )
    return reduce(DataFrame.unionByName, map(_summarise_feed, FEED_SUMMARIES, feeds))


def top_brands(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the feed of the top 50 brands by revenue, counting each review as a sale."""
    report = kpis.get_top_brands(_read_listing_sales(spark, tables))
    return write_feed(
        report, f"{output_folder(spark, output, 'top_brands')}/top_brands"
    )


def category_issues(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the feed that ranks categories by their share of ratings below three stars."""
    report = kpis.rank_category_issues(_read_listing_sales(spark, tables))
    return write_feed(
        report, f"{output_folder(spark, output, 'category_issues')}/category_issues"
    )


def top_users(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the feed of the top 100 users by helpful votes received."""
    report = kpis.get_top_users(
        kpis.aggregate_by_user(read_table(spark, tables, "reviews"))
    )
    return write_feed(report, f"{output_folder(spark, output, 'top_users')}/top_users")


def enriched_reviews(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Write the reviews joined with brand, category and price, for ad hoc reporting."""
    enriched = kpis.enrich_reviews(*_read_reviews_and_products(spark, tables))
    output = output_folder(spark, output, "enriched_reviews")
    return write_table(enriched, output, "enriched_reviews")


def best_rated_brands(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the five best-rated brands and register rated, branded reviews as the brand_reviews view.

    The result matches grouping the view by brand, but is computed without evaluating the view.
    """
    reviews, products = _read_reviews_and_products(spark, tables)
    branded = kpis.enrich_reviews(filter_rated(reviews), products.filter(has_brand()))
    branded.createOrReplaceTempView(BRAND_REVIEWS_VIEW)
    return kpis.get_best_rated_brands(kpis.compute_listing_sales(reviews, products))


def brand_revenue_deduplicated(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute each brand's revenue with and without deduplicating product listings."""
    return kpis.compute_deduplicated_brand_revenue(
        *_read_reviews_and_products(spark, tables)
    )


def category_top_brands(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the top five brands per category, with their share of its revenue."""
    return kpis.category_top_brands(_read_listing_sales(spark, tables))


def monthly_category_ratings(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute review volume, mean rating and negative review ratio by category and month."""
    return kpis.compute_monthly_category_ratings(
        *_read_reviews_and_products(spark, tables)
    )


def product_scorecard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Rank reviewed products by popularity, with rating, negative review and helpful vote metrics."""
    return kpis.build_product_scorecard(*_read_reviews_and_products(spark, tables))


def reviewer_profiles(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile each reviewer: names used, reviews, products, votes, mean rating and active period."""
    users = read_table(spark, tables, resolve_users_table(spark, tables))
    return kpis.build_user_profiles(read_table(spark, tables, "reviews"), users)


def approx_brand_reach(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate each brand's distinct reviewer count, using a few kilobytes per brand."""
    return kpis.estimate_brand_reach(*_read_reviews_and_products(spark, tables))


def sampled_category_issues(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the category report from a deterministic 5% sample of the reviews."""
    return kpis.estimate_category_ratings(*_read_reviews_and_products(spark, tables))


def _read_reviews_and_products(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, "reviews"), read_table(spark, tables, "products")


def _read_listing_sales(spark: SparkSession, tables: Tables) -> DataFrame:
    return kpis.compute_listing_sales(*_read_reviews_and_products(spark, tables))


def _summarise_feed(name: str, feed: DataFrame) -> DataFrame:
    subject_col, volume_col, measure_col, rating_col = FEED_SUMMARIES[name]
    return feed.select(
        lit(name).alias("report"),
        "place",
        col(subject_col).alias("subject"),
        col(volume_col).alias("volume"),
        col(measure_col).cast("double").alias("measure"),
        col(rating_col).alias("avg_rating"),
    )
