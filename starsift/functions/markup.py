"""Extract plain text from HTML fragments in reviews and catalogue records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
)

# Matches a tag, or captures the remaining text after an unclosed "<" to avoid rescanning it.
TAG_OR_UNCLOSED_TAG = r"<[^>]++>|(<[^>]++)"

# Supported HTML entities in decoding order. With this order, "&amp;lt;" decodes to "<".
ENTITIES = {"&nbsp;": " ", "&amp;": "&", "&quot;": '"', "&lt;": "<", "&gt;": ">"}

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
COLLAPSIBLE_WHITESPACE = r"\s(?:\s+|(?<! ))"

# Product ID format used in comparison tables.
PRODUCT_ID = r"B0[0-9A-Z]{8}"

# Leftover list syntax around sales ranks.
SALES_RANK_PUNCTUATION = '[]">'


def without_tags(text: Column) -> Column:
    return regexp_replace(text, TAG_OR_UNCLOSED_TAG, "$1")


def decode_entities(text: Column, *entities: str) -> Column:
    """Decode the given HTML entities in order, with one pass per entity."""
    for entity in entities:
        text = replace(text, lit(entity), lit(ENTITIES[entity]))
    return text


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, COLLAPSIBLE_WHITESPACE, " "))


def strip_html(text: Column, *entities: str) -> Column:
    """Replace tags with spaces, decode the given entities, then normalize whitespace."""
    return normalize_whitespace(
        decode_entities(regexp_replace(text, TAG_OR_UNCLOSED_TAG, "$1 "), *entities)
    )


def plain_review(text: Column) -> Column:
    return strip_html(text, *ENTITIES)


def plain_title(text: Column) -> Column:
    return strip_html(text, "&nbsp;", "&amp;", "&quot;")


def plain_paragraphs(paragraphs: Column) -> Column:
    return transform(paragraphs, lambda paragraph: strip_html(paragraph, "&nbsp;"))


def clean_category(text: Column) -> Column:
    return decode_entities(text, "&amp;")


def clean_sales_rank(text: Column) -> Column:
    return translate(text, SALES_RANK_PUNCTUATION, "")


def extract_product_ids(markup: Column) -> Column:
    """Extract all product IDs in order of appearance, including duplicates."""
    return regexp_extract_all(markup, lit(PRODUCT_ID), 0)
