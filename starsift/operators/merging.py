"""Idempotent upserts of incoming batches into stored tables.

Every result has an ``origin`` column that records the merge action for each row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, nanvl, struct, when

from starsift.operators import cleaning
from starsift.operators.balance import skew_join
from starsift.operators.catalogue import get_first_listings
from starsift.operators.ranking import with_row_numbers
from starsift.sources.scratch import materialize

REVIEW_KEY = ["user_id", "product_id", "unix_review_time"]
RAW_REVIEW_KEY = ["reviewer_id", "asin", "unix_review_time"]


def has_review_key() -> Column:
    """Return whether a raw review's user, product and timestamp are all non-null."""
    has_user, has_product, has_time = (col(name).isNotNull() for name in RAW_REVIEW_KEY)
    return has_user & has_product & has_time


def get_latest_records(raw_products: DataFrame) -> DataFrame:
    """Return each product's latest record by ``line_no``, cleaned, with its ``version_count``."""
    latest = max_by(struct(*raw_products.drop("asin").columns), "line_no").alias(
        "latest"
    )
    records = (
        raw_products.filter(col("asin").isNotNull())
        .groupBy("asin")
        .agg(latest, count("*").alias("version_count"))
    )
    return cleaning.clean_product_records(
        records.select("asin", "latest.*", "version_count")
    )


def merge_products(products: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Upsert products, keeping each one's latest incoming record or else its first stored listing.

    Updates overwrite the whole record except ``listing_id``. Inserts get sequential ids starting
    after the current maximum.
    """
    value_columns = products.drop("listing_id", "product_id", "origin").columns
    latest = get_latest_records(raw_products).to(
        products.select("product_id", *value_columns).schema
    )
    incoming = materialize(latest, "latest-records")
    changes = incoming.select("product_id", struct(*value_columns).alias("change"))
    existing_rows = (
        get_first_listings(products, "listing_id", *value_columns)
        .join(changes, "product_id", "left")
        .select(
            "listing_id",
            "product_id",
            *map(_apply_column_update, value_columns),
            _origin_column(),
        )
    )
    new_rows = incoming.join(
        products.select("product_id").distinct(), "product_id", "left_anti"
    )
    return existing_rows.unionByName(
        _prepare_inserts(new_rows, ["product_id"], products, "listing_id")
    )


def deduplicate_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Keep one cleaned review per complete key, preferring most helpful votes, then highest rating.

    The remaining columns break ties, so the result does not depend on input order.
    """
    facts = cleaning.build_review_facts(raw_reviews.filter(has_review_key()))
    facts = facts.withColumn("overall", nanvl("overall", lit(None)))
    sort_columns = ["helpful_votes", "overall"]
    best_review = F.max(
        struct(*sort_columns, *facts.drop(*REVIEW_KEY, *sort_columns).columns)
    ).alias("winner")
    return facts.groupBy(*REVIEW_KEY).agg(best_review).select(*REVIEW_KEY, "winner.*")


def merge_reviews(reviews: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``deduplicate_reviews`` output, updating every stored row with a matching key.

    Inserts get sequential ids after the maximum ``review_id``, ordered by time, user and product.
    Stored rows keep any columns missing from the batch. Small batches are merged without shuffling
    the stored table.
    """
    value_columns = incoming.drop(*REVIEW_KEY).columns
    changes = incoming.select(*REVIEW_KEY, struct(*value_columns).alias("change"))
    stored = reviews.drop("origin")
    existing_rows = skew_join(stored, changes, REVIEW_KEY, "left").select(
        *[
            _apply_column_update(name) if name in value_columns else name
            for name in stored.columns
        ],
        _origin_column(),
    )
    stored_keys = stored.select("review_id", *REVIEW_KEY)
    matched = skew_join(
        stored_keys, incoming.select(*REVIEW_KEY), REVIEW_KEY, "left_semi"
    )
    new_rows = incoming.join(
        matched.select(*REVIEW_KEY).distinct(), REVIEW_KEY, "left_anti"
    )
    inserts = _prepare_inserts(
        new_rows, ["unix_review_time", "user_id", "product_id"], stored, "review_id"
    )
    return existing_rows.unionByName(inserts, allowMissingColumns=True)


def merge_users(users: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Merge stored and incoming users into distinct (id, name) pairs, using null-safe equality."""
    stored = users.select("user_id", "reviewer_name", lit(True).alias("is_stored"))
    incoming = cleaning.extract_user_names(raw_reviews).withColumn(
        "is_stored", lit(False)
    )
    pairs = (
        stored.unionByName(incoming)
        .groupBy("user_id", "reviewer_name")
        .agg(F.max("is_stored").alias("is_stored"))
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = struct("user_id").alias("user")
    known_users = users.select(join_key, lit(True).alias("is_known")).distinct()
    origin = (
        when(col("is_stored"), "stored")
        .when(col("is_known"), "new_name")
        .otherwise("new_user")
    )
    joined = skew_join(pairs.select("*", join_key), known_users, "user", "left")
    return joined.select("user_id", "reviewer_name", origin.alias("origin"))


def _prepare_inserts(
    new_rows: DataFrame, order_by: list[str], stored: DataFrame, id_column: str
) -> DataFrame:
    max_id = stored.agg(F.max(id_column)).first()[0] or 0
    return with_row_numbers(new_rows, order_by, id_column, max_id + 1).withColumn(
        "origin", lit("inserted")
    )


def _apply_column_update(name: str) -> Column:
    change = col("change")
    return when(change.isNull(), col(name)).otherwise(change[name]).alias(name)


def _origin_column() -> Column:
    return when(col("change").isNull(), "stored").otherwise("updated").alias("origin")
