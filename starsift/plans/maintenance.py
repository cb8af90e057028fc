"""Table maintenance jobs: merging new deliveries and running data quality checks.

A merge never modifies stored files. It publishes a new table version in ``output``, so an
interrupted merge leaves the previous version active. If ``output`` is the source tables' folder,
all later jobs and merges read the new version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from starsift.operators import catalogue, merging, quality
from starsift.operators.balance import repartition_if_small
from starsift.plans.dashboard import dashboard_export
from starsift.sessions import run_concurrently
from starsift.sources.scratch import materialize, output_folder
from starsift.sources.tables import (
    Tables,
    has_table,
    publish_table,
    publish_tables,
    read_table,
    resolve_users_table,
    write_table,
)


def apply_delivery(
    spark: SparkSession,
    tables: Tables,
    delivery: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Merge a delivery into reviews, products and users atomically, then refresh the dashboard.

    Raw tables are read from the ``delivery`` folder, which defaults to ``tables``. ``output``
    becomes a store that any analysis can read, with the feeds in <output>/dashboard. Returns the
    feed rows, plus the total and inserted row counts for each merged table.
    """
    output, delivery = (
        output_folder(spark, output, "apply_delivery"),
        delivery or tables,
    )
    users_table = resolve_users_table(spark, tables)
    reviews, products = run_concurrently(
        spark,
        lambda: merged_reviews(spark, tables, delivery, output),
        lambda: merged_products(spark, tables, delivery, output),
    )
    users = merging.merge_users(
        read_table(spark, tables, users_table),
        read_table(spark, delivery, "raw_reviews"),
    )
    if has_table(spark, tables, "stop_words") and not has_table(
        spark, output, "stop_words"
    ):
        publish_table(read_table(spark, tables, "stop_words"), output, "stop_words")
    publish_tables(
        spark, output, {"reviews": reviews, "products": products, users_table: users}
    )

    report = dashboard_export(spark, output, f"{output}/dashboard")
    table_by_subject = {
        "reviews": "reviews",
        "products": "products",
        "reviewers": users_table,
    }
    for position, (subject, table_name) in enumerate(table_by_subject.items(), 1):
        counts = read_table(spark, output, table_name, "origin string").agg(
            lit("store").alias("report"),
            lit(position).alias("place"),
            lit(subject).alias("subject"),
            count("*").alias("volume"),
            count_if(~col("origin").isin("stored", "updated"))
            .cast("double")
            .alias("measure"),
        )
        report = report.unionByName(counts, allowMissingColumns=True)
    return report


def upsert_products(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Upsert a product delivery into the stored catalogue, quarantining records without an ID."""
    output = output_folder(spark, output, "upsert_products")
    published = publish_table(
        merged_products(spark, tables, tables, output), output, "products"
    )
    return published.select(
        "product_id", "brand", "main_cat", "price", "also_buy", "origin"
    )


def upsert_reviews(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Upsert new and edited reviews, quarantining records with an incomplete key."""
    output = output_folder(spark, output, "upsert_reviews")
    published = publish_table(
        merged_reviews(spark, tables, tables, output), output, "reviews"
    )
    return published.select(
        "review_id", *merging.REVIEW_KEY, "overall", "helpful_votes", "origin"
    )


def merge_reviewers(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Merge a review delivery's users and names into the users table without adding duplicates."""
    output = output_folder(spark, output, "merge_reviewers")
    users_table = resolve_users_table(spark, tables)
    raw_reviews = read_table(spark, tables, "raw_reviews")
    merged = merging.merge_users(read_table(spark, tables, users_table), raw_reviews)
    return publish_table(merged, output, users_table)


def dedupe_products(spark: SparkSession, tables: Tables) -> DataFrame:
    """Deduplicate the catalogue, keeping each product's first listing, to prevent join fan-out."""
    return catalogue.deduplicate(read_table(spark, tables, "products"))


def parse_loss_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count parse successes and failures for raw prices and votes."""
    raw_reviews = read_table(spark, tables, "raw_reviews")
    return quality.count_parse_outcomes(
        raw_reviews, read_table(spark, tables, "raw_products")
    )


def store_integrity_check(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count missing keys, invalid ratings, orphans, duplicates and join fan-out in the store."""
    table_names = ("reviews", "products", resolve_users_table(spark, tables))
    return quality.count_integrity_violations(
        *[read_table(spark, tables, name) for name in table_names]
    )


def merged_products(
    spark: SparkSession, store: Tables, delivery: Tables, output: str
) -> DataFrame:
    """Return the catalogue merged with the delivery, and write the rejected_products table."""
    raw_products = read_table(spark, delivery, "raw_products")
    merged, _ = run_concurrently(
        spark,
        lambda: merging.merge_products(
            read_table(spark, store, "products"), raw_products
        ),
        lambda: write_table(
            raw_products.filter(col("asin").isNull()), output, "rejected_products"
        ),
    )
    return merged


def merged_reviews(
    spark: SparkSession, store: Tables, delivery: Tables, output: str
) -> DataFrame:
    """Return the stored reviews merged with the delivery, and write the rejected_reviews table."""
    raw_reviews = read_table(spark, delivery, "raw_reviews")
    deduplicated, _ = run_concurrently(
        spark,
        lambda: materialize(
            merging.deduplicate_reviews(repartition_if_small(raw_reviews)),
            "winning-reviews",
        ),
        lambda: write_table(
            raw_reviews.filter(~merging.has_review_key()), output, "rejected_reviews"
        ),
    )
    return merging.merge_reviews(read_table(spark, store, "reviews"), deduplicated)
