"""Jobs that load raw deliveries into reviews, products and users, end to end or step by step."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from starsift.functions import sampling
from starsift.functions.numbers import total_as_double, exact_sum
from starsift.operators import cleaning
from starsift.operators.balance import repartition_if_small
from starsift.sessions import run_concurrently
from starsift.sources.deliveries import read_delivery
from starsift.sources.scratch import materialize, output_folder
from starsift.sources.tables import (
    Tables,
    as_store,
    read_table,
    get_output_store,
    resolve_users_table,
    write_table,
)

log = logging.getLogger(__name__)


def load_star_schema(
    spark: SparkSession,
    tables: Tables,
    reviews: str,
    products: str,
    fraction: float = 1.0,
) -> DataFrame:
    """Clean two JSON Lines deliveries and load the reviews, products and users tables.

    Each input may use the raw table schema or the dump's keys, or be the output of a conversion.
    Both are read and validated before any table is overwritten.
    """
    raw_reviews, raw_products = run_concurrently(
        spark,
        lambda: read_delivery(spark, reviews, "reviews"),
        lambda: read_delivery(spark, products, "products"),
    )
    store_star_schema(raw_reviews, raw_products, tables, fraction)
    return star_schema_summary(spark, tables)


def store_star_schema(
    raw_reviews: DataFrame,
    raw_products: DataFrame,
    tables: Tables,
    fraction: float = 1.0,
) -> None:
    """Overwrite the reviews, products and users tables, keeping only reviewed products.

    If ``fraction`` is below 1, reviews are sampled first, and users and products are limited to
    that sample. Each record's ``line_no`` becomes its ``review_id`` or ``listing_id``.
    """
    raw_reviews = raw_reviews.withColumnRenamed("line_no", "review_id")
    raw_products = raw_products.withColumnRenamed("line_no", "listing_id")
    if fraction != 1:
        sampled = raw_reviews.filter(sampling.is_sampled(col("review_id"), fraction))
        raw_reviews = materialize(sampled, "sample")

    def write_reviews_and_products() -> None:
        reviews = write_table(
            cleaning.build_review_facts(raw_reviews), tables, "reviews"
        )
        reviewed = cleaning.filter_reviewed_products(
            raw_products, reviews.select("product_id")
        )
        products = write_table(
            cleaning.clean_product_records(reviewed), tables, "products"
        )
        log.info("Loaded %d reviews and %d products", reviews.count(), products.count())

    run_concurrently(
        raw_reviews.sparkSession,
        write_reviews_and_products,
        lambda: write_table(
            cleaning.extract_user_names(raw_reviews).distinct(), tables, "users"
        ),
    )


def star_schema_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return control totals for the three stored tables: rows, distinct IDs, votes and prices."""

    def compute_totals(
        name: str, user_count: Column, product_count: Column, total: Column
    ) -> DataFrame:
        resolved_name = resolve_users_table(spark, tables) if name == "users" else name
        return read_table(spark, tables, resolved_name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            user_count.cast("bigint").alias("user_count"),
            product_count.cast("bigint").alias("product_count"),
            total.cast("double").alias("total"),
        )

    user_count = count_distinct("user_id")
    product_count = count_distinct("product_id")
    total_votes = coalesce(F.sum("helpful_votes"), lit(0))
    total_price = coalesce(total_as_double(exact_sum(col("price"))), lit(0))
    null_col = lit(None)
    return (
        compute_totals("reviews", user_count, product_count, total_votes)
        .unionByName(compute_totals("products", null_col, product_count, total_price))
        .unionByName(compute_totals("users", user_count, null_col, null_col))
    )


def clean_reviews(spark: SparkSession, tables: Tables) -> DataFrame:
    """Convert raw reviews to facts with plain text, numeric votes, dates and standard key names."""
    return cleaning.build_review_facts(
        repartition_if_small(read_table(spark, tables, "raw_reviews"))
    )


def clean_products(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse raw catalogue records into numeric prices, plain text and lists of similar products."""
    raw_products = read_table(spark, tables, "raw_products").drop("also_view")
    return cleaning.clean_product_records(repartition_if_small(raw_products))


def reviewer_dimension(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the distinct names of each user in the raw reviews."""
    return cleaning.extract_user_names(
        read_table(spark, tables, "raw_reviews")
    ).distinct()


def reviewed_products(spark: SparkSession, tables: Tables) -> DataFrame:
    """Filter the raw catalogue to products referenced by the raw reviews."""
    products = read_table(spark, tables, "raw_products").select(
        "line_no", "asin", "title", "brand"
    )
    reviewed_ids = read_table(spark, tables, "raw_reviews").select("asin")
    return cleaning.filter_reviewed_products(products, reviewed_ids).withColumnRenamed(
        "asin", "product_id"
    )


def similar_item_links(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract product-to-product links from the comparison markup in raw catalogue records."""
    return cleaning.extract_similar_item_links(
        read_table(spark, tables, "raw_products")
    )


def sample_reviews(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    fraction: float = sampling.SAMPLE_FRACTION,
    seed: int = sampling.SAMPLE_SEED,
) -> DataFrame:
    """Write a reproducible sample of the raw reviews, with the matching users and products.

    Raw reviews have no key and may be exact duplicates, so rows are sampled by their position in
    the Parquet file. Other formats expose no row index, so their samples are reproducible only if
    the input splits stay the same.
    """
    output_store = get_output_store(
        spark, output_folder(spark, output, "sample_reviews"), tables
    )
    raw_reviews = read_table(spark, tables, "raw_reviews")
    if as_store(tables).format == "parquet":
        row_key = struct(
            "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
        )
        sampled = raw_reviews.filter(sampling.is_sampled(row_key, fraction, seed))
    else:
        sampled = raw_reviews.sample(fraction, seed)
    saved_sample = write_table(sampled, output_store, "raw_reviews")
    raw_products = read_table(spark, tables, "raw_products")
    reviewed = cleaning.filter_reviewed_products(
        raw_products, saved_sample.select("asin")
    )
    run_concurrently(
        spark,
        lambda: write_table(
            cleaning.extract_user_names(saved_sample).distinct(),
            output_store,
            "reviewers",
        ),
        lambda: write_table(reviewed, output_store, "raw_products"),
    )
    return saved_sample.select(
        "reviewer_id", "asin", "overall", "unix_review_time", "review_text"
    )


def split_reviews(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each review's bucket and train/test split assignment."""
    bucket = sampling.split_bucket(col("review_id")).alias("bucket")
    split_name = when(sampling.is_held_out(col("review_id")), "test").otherwise("train")
    buckets = read_table(spark, tables, "reviews").select("review_id", bucket)
    return buckets.withColumn("split_name", split_name)
