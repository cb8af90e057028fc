"""Clean raw data into analytics tables. Columns not named here pass through unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit

from starsift.functions import markup
from starsift.functions.numbers import parse_price, parse_votes, utc_date
from starsift.operators.balance import skew_join


def build_review_facts(raw_reviews: DataFrame) -> DataFrame:
    """Build one fact row per raw review: plain text, numeric votes, a date and standard key names."""
    return (
        raw_reviews.withColumns(
            {
                "review_text": markup.plain_review(col("review_text")),
                "vote": parse_votes(col("vote")),
                "review_date": utc_date(col("unix_review_time")),
            }
        )
        .withColumnsRenamed(
            {"reviewer_id": "user_id", "asin": "product_id", "vote": "helpful_votes"}
        )
        .drop("reviewer_name", "review_time")
    )


def extract_user_names(raw_reviews: DataFrame) -> DataFrame:
    """Select the id and name of each review's author, leaving the raw values unchanged."""
    return raw_reviews.select(col("reviewer_id").alias("user_id"), "reviewer_name")


def clean_product_records(raw_products: DataFrame) -> DataFrame:
    """Clean each raw product: parse the price, strip markup and extract similar product ids."""
    return raw_products.withColumns(
        {
            "title": markup.plain_title(col("title")),
            "main_cat": markup.clean_category(col("main_cat")),
            "price": parse_price(col("price")),
            "sales_rank": markup.clean_sales_rank(col("sales_rank")),
            "tech1": markup.without_tags(col("tech1")),
            "tech2": markup.without_tags(col("tech2")),
            "description": markup.plain_paragraphs(col("description")),
            "similar_item": markup.extract_product_ids(col("similar_item")),
        }
    ).withColumnRenamed("asin", "product_id")


def filter_reviewed_products(
    raw_products: DataFrame, reviewed_ids: DataFrame
) -> DataFrame:
    """Keep products whose ``asin`` is in ``reviewed_ids``, a single column that may have duplicates."""
    reviewed_products = skew_join(
        raw_products, reviewed_ids.toDF("asin").distinct(), "asin", "left_semi"
    )
    return reviewed_products.select(*raw_products.columns)


def extract_similar_item_links(raw_products: DataFrame) -> DataFrame:
    """Count similar-item mentions per product pair and flag targets that are in the catalogue."""
    records = raw_products.filter(col("asin").isNotNull())
    links = (
        records.select(
            col("asin").alias("product_id"),
            explode(markup.extract_product_ids(col("similar_item"))).alias(
                "similar_id"
            ),
        )
        .groupBy("product_id", "similar_id")
        .agg(count("*").alias("mentions"))
    )
    catalogue_ids = records.select(
        col("asin").alias("similar_id"), lit(True).alias("in_catalog")
    )
    flagged_links = skew_join(links, catalogue_ids.distinct(), "similar_id", "left")
    return flagged_links.select(
        *links.columns, col("in_catalog").isNotNull().alias("in_catalog")
    )
