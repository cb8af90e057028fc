"""Parse dump lines into records and map the records to the raw table schemas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    from_json,
    is_variant_null,
    lit,
    map_entries,
    map_filter,
    nullif,
    replace,
    struct,
    transform,
    when,
)

from starsift.functions.literals import (
    MALFORMED,
    is_json_object,
    normalize_literal_column,
)
from starsift.functions.numbers import finite_or_null, try_parse_number
from starsift.functions.records import (
    as_boolean,
    as_json,
    as_number,
    as_string,
    as_strings,
    get_field,
    fields_as_map,
    infer_value_type,
)

# The keys in each dump that map to a dedicated column.
REVIEW_KEYS = """
    reviewerID asin reviewerName overall reviewText summary verified style vote unixReviewTime
    reviewTime
""".split()
PRODUCT_KEYS = """
    asin title brand main_cat price rank tech1 tech2 description similar_item also_buy also_view
""".split()


def convert_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text``, adding either a JSON ``record`` or a rejection ``reason``.

    A record that exceeds the limits of Spark's JSON reader (nesting depth, or string, key or number
    length) could not be read back, so it is marked as malformed and quarantined intact.
    """
    line = col("line_text")
    parsed = lines.withColumn(
        "other", normalize_literal_column(when(~is_json_object(line), line))
    )
    # Valid JSON only allows line breaks between tokens, so replacing them with spaces is safe.
    single_line_json = replace(replace(line, lit("\r"), lit(" ")), lit("\n"), lit(" "))
    wrapped_json = concat(lit('{"record":'), "other.record", lit("}"))
    is_unreadable = (
        wrapped_json.isNotNull()
        & from_json(wrapped_json, "record variant")["record"].isNull()
    )
    parsed = parsed.withColumn(
        "reason", coalesce("other.reason", when(is_unreadable, MALFORMED))
    )
    record = when(col("reason").isNull(), coalesce("other.record", single_line_json))
    return parsed.select(*lines.columns, record.alias("record"), "reason")


def profile_fields(converted: DataFrame, *group_keys: str) -> DataFrame:
    """Count valid lines per top-level key and value type, with the first line number of each."""
    entries = explode(fields_as_map(from_json("record", "variant"))).alias(
        "field_name", "value"
    )
    value_text = from_json("record", "map<string, string>")[col("field_name")]
    return (
        converted.select(*group_keys, "line_no", "record", entries)
        .groupBy(
            *group_keys,
            "field_name",
            infer_value_type(col("value"), value_text).alias("value_kind"),
        )
        .agg(count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
    )


def raw_reviews(records: DataFrame) -> DataFrame:
    """Map review records to the raw schema. Numbers may arrive as strings, and votes as numbers."""
    style = struct(
        _get_string("style", "Color:").alias("color"),
        _get_string("style", "Size:").alias("size"),
    )
    return records.select(
        "line_no",
        _get_string("reviewerID").alias("reviewer_id"),
        _get_string("asin").alias("asin"),
        _get_string("reviewerName").alias("reviewer_name"),
        _get_number("overall").alias("overall"),
        _get_string("reviewText").alias("review_text"),
        _get_string("summary").alias("summary"),
        as_boolean(_get_field("verified")).alias("verified"),
        when(fields_as_map(_get_field("style")).isNotNull(), style).alias("style"),
        _get_numeric_string("vote").alias("vote"),
        _get_number("unixReviewTime").try_cast("bigint").alias("unix_review_time"),
        _get_string("reviewTime").alias("review_time"),
        other_fields(col("record"), REVIEW_KEYS),
    )


def raw_products(records: DataFrame) -> DataFrame:
    """Map catalogue records to the raw schema.

    A price may be a number, a description a single string, and the sales rank a list.
    """
    paragraph = _get_string("description")
    description = when(paragraph.isNotNull(), array(paragraph))
    return records.select(
        "line_no",
        *[
            _get_string(key).alias(key)
            for key in ("asin", "title", "brand", "main_cat")
        ],
        _get_numeric_string("price").alias("price"),
        _get_field("rank").cast("string").alias("sales_rank"),
        *[_get_string(key).alias(key) for key in ("tech1", "tech2")],
        description.otherwise(as_strings(_get_field("description"))).alias(
            "description"
        ),
        _get_string("similar_item").alias("similar_item"),
        *[as_strings(_get_field(key)).alias(key) for key in ("also_buy", "also_view")],
        other_fields(col("record"), PRODUCT_KEYS),
    )


def other_fields(record: Column, known_keys: list[str]) -> Column:
    """Collect fields without a dedicated column into a JSON object, or null if there are none."""

    def serialize_entry(entry: Column) -> Column:
        return concat_ws(
            ":", as_json(entry["key"].cast("variant")), as_json(entry["value"])
        )

    unmapped_fields = map_filter(
        fields_as_map(record), lambda key, _: ~key.isin(*known_keys)
    )
    json_members = array_join(
        transform(map_entries(unmapped_fields), serialize_entry), ","
    )
    return concat(lit("{"), nullif(json_members, lit("")), lit("}")).alias(
        "other_fields"
    )


def explode_other_fields(df: DataFrame, *keys: Column) -> DataFrame:
    """Explode ``other_fields`` to one row per non-null field, as JSON and, for strings, as text."""
    entries = explode(fields_as_map(from_json("other_fields", "variant"))).alias(
        "field_name", "value"
    )
    value = col("value")
    return (
        df.select(*keys, entries)
        .filter(value.isNotNull() & ~is_variant_null(value))
        .withColumns({"text_value": as_string(value), "value_json": as_json(value)})
        .drop("value")
    )


def _get_field(*keys: str) -> Column:
    return get_field(col("record"), *keys)


def _get_string(*keys: str) -> Column:
    return as_string(_get_field(*keys))


def _get_number(key: str) -> Column:
    return finite_or_null(
        coalesce(as_number(_get_field(key)), try_parse_number(_get_string(key)))
    )


def _get_numeric_string(key: str) -> Column:
    """Return a string field unchanged, or format a numeric field without scientific notation."""
    number = as_number(_get_field(key))
    return coalesce(
        _get_string(key), when(number.isNotNull(), format_string("%.20f", number))
    )
