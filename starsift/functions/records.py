"""Extract typed values from dump records, which are stored as variants to tolerate schema drift.

Keys are case-sensitive. Each ``as_`` function returns null for a missing value or a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)


def get_field(record: Column, *keys: str) -> Column:
    """Return the value at the given key path as a variant."""
    return try_variant_get(
        record, "$" + "".join(f'["{key}"]' for key in keys), "variant"
    )


def fields_as_map(record: Column) -> Column:
    """Return the record's top-level fields as a map."""
    return record.try_cast("map<string, variant>")


def as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast("double"))


def as_boolean(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_strings(value: Column) -> Column:
    """Cast to a string array if the value is an array containing only strings and nulls."""
    is_string_array = schema_of_variant(value).isin("ARRAY<STRING>", "ARRAY<VOID>")
    return when(is_string_array, value.try_cast("array<string>"))


def as_json(value: Column) -> Column:
    """Serialize any value to JSON, removing the quotes Spark adds around NaN and infinity."""
    json_text = coalesce(to_json(value), lit("null"))
    return when(
        schema_of_variant(value) == "DOUBLE", btrim(json_text, lit('"'))
    ).otherwise(json_text)


def infer_value_type(value: Column, raw_text: Column) -> Column:
    """Classify a value as string, integer, float, boolean, null, list or object.

    Variants don't distinguish integers wider than 64 bits from floats, so ``raw_text`` is checked
    for numbers of that magnitude only.
    """
    type_name = schema_of_variant(value)
    return (
        when(type_name == "STRING", "string")
        .when(type_name == "BIGINT", "integer")
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
        .when(type_name.startswith("ARRAY"), "list")
        .when(type_name.startswith("OBJECT"), "object")
        .when(F.abs(value.try_cast("double")) < 2.0**63, "float")
        .when(raw_text.rlike(r"\A-?[0-9]+\z"), "integer")
        .otherwise("float")
    )
