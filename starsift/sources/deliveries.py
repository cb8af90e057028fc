"""Read JSON Lines deliveries of reviews or catalogue records in any of three layouts.

A line may follow the declared raw table schema, the dump format, or the converted dump format.
Unrecognised keys are preserved in ``other_fields``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    from_json,
    lit,
    map_keys,
    size,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructType

from starsift.operators import conversion
from starsift.sources import dumps, files, schemas

DECLARED = "declared"
DUMP = "dump"
CONVERTED = "converted"
# A line may also match both DECLARED and DUMP, match no layout, or not be a JSON object.
PLAIN = "declared or dump"
UNKNOWN = "unknown"
BROKEN = "broken"
# These keys also occur in other layouts, so they cannot identify a line's layout.
COMMON_KEYS = frozenset("asin line_no overall style summary verified vote".split())

DELIVERY_KINDS = {
    "reviews": (schemas.RAW_REVIEWS, conversion.REVIEW_KEYS, conversion.raw_reviews),
    "products": (
        schemas.RAW_PRODUCTS,
        conversion.PRODUCT_KEYS,
        conversion.raw_products,
    ),
}


def read_delivery(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Read raw ``reviews`` or ``products``, parsing them once into a materialized table.

    Existing ``line_no`` values are preserved. Missing ones are derived from the record's position
    in the files, offset from the minimum bigint to avoid collisions. The first line with an
    unambiguous layout determines the expected layout. Raises an error if any line has a different
    or unknown layout, or is not a JSON object, since it would load as an empty record.
    """
    schema_ddl, _, to_raw_table = DELIVERY_KINDS[kind]
    schema = StructType.fromDDL(schema_ddl)
    lines = _read_non_blank_lines(spark, location, kind)
    # Bind the keys to a lambda argument so they are parsed only once, even within a filter.
    layout_col = transform(array(_keys()), partial(_detect_layout, kind))[0].alias(
        "layout"
    )
    first_match = (
        lines.select(layout_col)
        .filter(col("layout").isin(DECLARED, DUMP, CONVERTED))
        .first()
    )
    layout = first_match.layout if first_match else DECLARED
    materialize_parsed = partial(_materialize_records, lines, location, kind, layout)

    if layout == CONVERTED:
        parsed = from_json("value", "line_no bigint, record variant")
    elif layout == DUMP:
        parsed = struct(from_json("value", "variant").alias("record"))
    else:
        return materialize_parsed(
            from_json("value", schema), _extract_undeclared_fields(schema)
        )
    return to_raw_table(materialize_parsed(parsed))


def _read_non_blank_lines(spark: SparkSession, location: str, kind: str) -> DataFrame:
    """Read non-blank lines. The location may also be the root output folder of a conversion."""
    if files.exists(spark, dumps.converted_folder(location, kind)):
        location = dumps.converted_folder(location, kind)
    lines = spark.read.text(location).filter(trim("value") != "")
    return (
        lines.filter(col("part") == dumps.RECORDS) if "part" in lines.columns else lines
    )


def _keys() -> Column:
    """Return a line's top-level keys, or null if it is not a JSON object. Allows unquoted NaN."""
    return map_keys(from_json("value", "map<string, string>"))


def _detect_layout(kind: str, keys: Column) -> Column:
    """Detect a line's layout from its keys.

    Records may omit null fields and add custom ones. Extra keys therefore make the layout unknown
    only if the line has no identifying key, or if it has no ``asin`` and they outnumber the known
    keys.
    """
    schema_ddl, dump_keys, _ = DELIVERY_KINDS[kind]
    declared_fields = set(StructType.fromDDL(schema_ddl).names)
    dump_fields = set(dump_keys)

    def count_in(names: set[str]) -> Column:
        return size(array_intersect(keys, lit(sorted(names))))

    def count_not_in(names: set[str]) -> Column:
        return size(array_except(keys, lit(sorted(names))))

    known_fields = declared_fields | dump_fields
    return (
        when(keys.isNull(), BROKEN)
        .when(
            array_contains(keys, "record") & (count_not_in({"line_no", "record"}) == 0),
            CONVERTED,
        )
        .when(
            (count_in(known_fields - COMMON_KEYS) == 0)
            & (count_not_in(known_fields) > 0),
            UNKNOWN,
        )
        .when(
            ~array_contains(keys, "asin")
            & (count_not_in(known_fields) > count_in(known_fields)),
            UNKNOWN,
        )
        .when(
            count_in(declared_fields - dump_fields)
            > count_in(dump_fields - declared_fields),
            DECLARED,
        )
        .when(count_in(dump_fields - declared_fields) > 0, DUMP)
        .otherwise(PLAIN)
    )


def _extract_undeclared_fields(schema: StructType) -> Column:
    has_other_fields = size(array_except("keys", lit(schema.names))) > 0
    other_fields = conversion.other_fields(from_json("value", "variant"), schema.names)
    return when(has_other_fields, other_fields).alias("other_fields")


def _materialize_records(
    lines: DataFrame,
    location: str,
    kind: str,
    layout: str,
    parsed: Column,
    *more: Column,
) -> DataFrame:
    has_asin = when(size("keys") > 0, array_contains("keys", "asin"))
    validation_cols = {
        "layout": _detect_layout(kind, col("keys")),
        "has_asin": has_asin,
    }
    annotated = lines.withColumn("keys", _keys()).withColumns(validation_cols)
    materialized = dumps.with_line_numbers(
        annotated, "place", parsed.alias("parsed"), *validation_cols, *more
    )
    _validate_layout(materialized, location, kind, layout)
    records = materialized.select(
        "parsed.*", *materialized.drop("parsed", *validation_cols).columns
    )
    source_line_no = col("line_no") if "line_no" in records.columns else lit(None)
    line_no = coalesce(source_line_no, col("place") + lit(-(2**63)))
    return records.select(
        line_no.alias("line_no"), *records.drop("place", "line_no").columns
    )


def _validate_layout(df: DataFrame, location: str, kind: str, layout: str) -> None:
    matches_layout = col("layout").isin(
        [layout] if layout == CONVERTED else [layout, PLAIN]
    )
    first_mismatch, has_asin = df.agg(
        F.min(when(~matches_layout, struct("place", "layout"))), bool_or("has_asin")
    ).first()
    if first_mismatch:
        record_label = f"Record {first_mismatch.place} of {location}"
        if first_mismatch.layout == BROKEN:
            raise ValueError(f"{record_label} is no JSON object; convert it first")
        raise ValueError(
            f"{record_label} has the layout '{first_mismatch.layout}', not that of {layout} {kind}"
        )
    if has_asin is False and layout != CONVERTED:
        raise ValueError(
            f"{location} holds no {kind}: none of its records has the key asin"
        )
