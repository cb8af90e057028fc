"""Streaming jobs that ingest incoming dump files and raw records into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.records import as_string, get_field
from starsift.operators import cleaning, conversion, merging
from starsift.sources import dumps
from starsift.sources.scratch import output_folder
from starsift.sources.tables import Tables, read_table, get_output_store
from starsift.streaming.runner import (
    TriggerConfig,
    create_file_sink,
    read_table_stream,
    read_text_stream,
    upsert_aggregates,
    run,
)


def stream_dump_ingest(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    dump: str | None = None,
) -> DataFrame:
    """Convert incoming review dump lines, committing valid and quarantined records atomically.

    Reads the review_lines table or, if ``dump`` is set, the text files in that folder. Lines read
    from text files have no line numbers.
    """
    output = output_folder(spark, output, "stream_dump_ingest")
    if dump:
        lines = read_text_stream(spark, dump, pace)
    else:
        lines = read_table_stream(spark, tables, "review_lines", pace, share_out=True)
    converted = dumps.format_output_lines(conversion.convert_lines(lines))
    folder = dumps.converted_folder(output, "reviews")
    run(
        spark,
        output,
        pace,
        converted=create_file_sink(converted, folder, "text").partitionBy("part"),
    )
    record = col("record")
    return dumps.read_converted(spark, folder).select(
        "line_no",
        (col("part") == dumps.RECORDS).alias("is_good"),
        as_string(get_field(record, "reviewerID")).alias("reviewer_id"),
        as_string(get_field(record, "asin")).alias("asin"),
        as_string(get_field(record, "reviewText")).alias("review_text"),
    )


def stream_clean_reviews(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append cleaned reviews to the reviews table and new user names to the users table."""
    store = get_output_store(
        spark, output_folder(spark, output, "stream_clean_reviews"), tables
    )
    raw_reviews = read_table_stream(
        spark, tables, "raw_reviews", pace, share_out=True, id_column="review_id"
    )
    review_facts = cleaning.build_review_facts(raw_reviews)
    user_names = cleaning.extract_user_names(
        read_table_stream(spark, tables, "raw_reviews", pace)
    )
    run(
        spark,
        store.location,
        pace,
        reviews=create_file_sink(review_facts, store.path("reviews")),
        users=create_file_sink(user_names.dropDuplicates(), store.path("users")),
    )
    return read_table(spark, store, "reviews", review_facts.schema).select(
        "user_id",
        "product_id",
        "overall",
        "review_text",
        "helpful_votes",
        "review_date",
    )


def stream_dedupe_reviews(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append reviews to the raw_reviews table, dropping duplicates however late they arrive."""
    store = get_output_store(
        spark, output_folder(spark, output, "stream_dedupe_reviews"), tables
    )
    keyed_reviews = read_table_stream(spark, tables, "raw_reviews", pace).filter(
        merging.has_review_key()
    )
    deduplicated = keyed_reviews.dropDuplicates(merging.RAW_REVIEW_KEY)
    run(
        spark,
        store.location,
        pace,
        raw_reviews=create_file_sink(deduplicated, store.path("raw_reviews")),
    )
    stored_reviews = read_table(spark, store, "raw_reviews")
    return stored_reviews.select(*merging.RAW_REVIEW_KEY, "overall", "review_text")


def stream_product_upsert(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each product's latest record (highest line_no) into the products table."""
    output = output_folder(spark, output, "stream_product_upsert")
    latest = merging.get_latest_records(
        read_table_stream(spark, tables, "raw_products", pace)
    )
    listings = latest.withColumn("listing_id", col("line_no"))
    products = upsert_aggregates(listings, ["product_id"], output, "products", pace)
    return products.select(
        "product_id", "line_no", "brand", "main_cat", "price", "version_count"
    )
