"""Jobs that convert and profile the raw review and catalogue dumps.

Lines are read from the ``review_lines`` and ``product_lines`` tables or, when a ``dump`` path is
given, from plain or gzipped text files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from starsift.functions import records
from starsift.operators import conversion
from starsift.operators.balance import repartition_if_small
from starsift.sources import dumps
from starsift.sources.scratch import output_folder
from starsift.sources.tables import Tables, read_table

LINE_TABLES = {"reviews": "review_lines", "products": "product_lines"}


def convert_dump(
    spark: SparkSession, tables: Tables, name: str, output: str, dump: str | None = None
) -> str:
    """Convert the named dump to JSON lines, quarantine invalid lines and return the output folder."""
    lines = (
        dumps.read_lines(spark, dump)
        if dump
        else read_table(spark, tables, LINE_TABLES[name])
    )
    folder = dumps.converted_folder(output, name)
    dumps.write_converted(conversion.convert_lines(repartition_if_small(lines)), folder)
    return folder


def convert_review_dump(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    dump: str | None = None,
) -> DataFrame:
    """Convert the review dump to JSON lines and return the main fields of the output records."""
    output = output_folder(spark, output, "convert_review_dump")
    return _extract_main_fields(
        dumps.read_records(spark, convert_dump(spark, tables, "reviews", output, dump)),
        reviewer_id=("reviewerID", records.as_string),
        asin=("asin", records.as_string),
        review_text=("reviewText", records.as_string),
        vote=("vote", records.as_string),
        overall=("overall", records.as_number),
        unix_review_time=("unixReviewTime", records.as_integer),
        verified=("verified", records.as_boolean),
    )


def convert_product_dump(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    dump: str | None = None,
) -> DataFrame:
    """Convert the catalogue dump to JSON lines and return the main fields of the output records."""
    output = output_folder(spark, output, "convert_product_dump")
    return _extract_main_fields(
        dumps.read_records(
            spark, convert_dump(spark, tables, "products", output, dump)
        ),
        asin=("asin", records.as_string),
        title=("title", records.as_string),
        brand=("brand", records.as_string),
        main_cat=("main_cat", records.as_string),
        price=("price", records.as_string),
        also_buy=("also_buy", records.as_strings),
        description=("description", records.as_strings),
    )


def dump_quarantine(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the rejected lines of both dumps with the reason: blank, not_object or malformed."""
    rejected = _convert_both_dumps(spark, tables).filter(col("reason").isNotNull())
    return rejected.select("dump_name", "line_no", "reason", "line_text")


def dump_field_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count the keys and value types of both dumps, to expose type drift and misspelled keys."""
    return conversion.profile_fields(_convert_both_dumps(spark, tables), "dump_name")


def _convert_both_dumps(spark: SparkSession, tables: Tables) -> DataFrame:
    reviews, products = (
        read_table(spark, tables, table).withColumn("dump_name", lit(name))
        for name, table in LINE_TABLES.items()
    )
    return conversion.convert_lines(repartition_if_small(reviews.unionByName(products)))


def _extract_main_fields(converted: DataFrame, **columns: tuple) -> DataFrame:
    """Select each record's key count and the given fields, with null for values of the wrong type."""
    record = col("record")
    return converted.select(
        "line_no",
        size(records.fields_as_map(record)).alias("key_count"),
        *[
            as_type(records.get_field(record, key)).alias(name)
            for name, (key, as_type) in columns.items()
        ],
    )
