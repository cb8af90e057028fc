"""Helpers for the product catalogue, where a product may have multiple listings.

When a single value per product is needed, it is taken from the product's first listing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

UNKNOWN_PRODUCT = "Unknown Product"

DESCRIPTIVE_COLUMNS = ("title", "brand", "main_cat", "price")


def has_brand() -> Column:
    """Match rows whose brand is neither null nor empty. Whitespace-only values count as a brand."""
    return col("brand") != ""


def title_or_unknown() -> Column:
    return coalesce("title", lit(UNKNOWN_PRODUCT))


def get_first_listings(products: DataFrame, *columns: str) -> DataFrame:
    """Return one row per product with ``columns`` from its lowest ``listing_id``, even if null."""
    return (
        products.groupBy("product_id")
        .agg(_first(*columns))
        .select("product_id", "first.*")
    )


def deduplicate(products: DataFrame) -> DataFrame:
    """Keep each product's first listing, adding a ``copies`` count and a ``conflicting`` flag."""
    attributes = struct(*DESCRIPTIVE_COLUMNS)
    return (
        products.groupBy("product_id")
        .agg(
            _first("listing_id", *DESCRIPTIVE_COLUMNS),
            count("*").alias("copies"),
            (F.min(attributes) != F.max(attributes)).alias("conflicting"),
        )
        .select("product_id", "first.*", "copies", "conflicting")
    )


def _first(*columns: str) -> Column:
    return min_by(struct(*columns), "listing_id").alias("first")
