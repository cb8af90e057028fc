"""Explicit table schemas, so that jobs do not have to scan data for schema inference."""

STYLE = "struct<color: string, size: string>"

DUMP_LINES = "line_no bigint, line_text string"

RAW_REVIEWS = f"""
    reviewer_id string, asin string, reviewer_name string, overall double, review_text string,
    summary string, verified boolean, style {STYLE}, vote string, unix_review_time bigint,
    review_time string
"""

RAW_PRODUCTS = """
    line_no bigint, asin string, title string, brand string, main_cat string, price string,
    sales_rank string, tech1 string, tech2 string, description array<string>, similar_item string,
    also_buy array<string>, also_view array<string>
"""

# other_fields is a JSON object containing any source fields not in the declared schema.
REVIEWS = f"""
    review_id bigint, user_id string, product_id string, overall double, review_text string,
    summary string, verified boolean, style {STYLE}, helpful_votes int, unix_review_time bigint,
    review_date date, other_fields string
"""

PRODUCTS = """
    listing_id bigint, product_id string, title string, brand string, main_cat string, price double,
    sales_rank string, tech1 string, tech2 string, description array<string>,
    similar_item array<string>, also_buy array<string>, also_view array<string>, other_fields string
"""

USERS = "user_id string, reviewer_name string"

STOP_WORDS = "word string, list_name string"

EMBEDDINGS = "vec_id bigint, embedding array<float>"

FACTORS = "id_kind string, entity_id string, rating_count bigint, factors array<float>"

SCHEMAS_BY_TABLE = {
    "review_lines": DUMP_LINES,
    "product_lines": DUMP_LINES,
    "raw_reviews": RAW_REVIEWS,
    "raw_products": RAW_PRODUCTS,
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "reviewers": USERS,
    "users": USERS,
    "stop_words": STOP_WORDS,
    "embeddings": EMBEDDINGS,
    "user_factors": FACTORS,
    "product_factors": FACTORS,
}
