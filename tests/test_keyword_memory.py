"""Tests for per-task memory usage in the pros and cons jobs. All reviews are synthetic."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from starsift.functions.words import joined_words
from starsift.operators import keywords
from starsift.plans import text
from starsift.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    frame,
    add_sequential_ids,
    get_executed_plan,
    as_tuples,
    write_tables,
)
from tests.test_against_sql import check

REVIEW_SCHEMA = "product_id string, overall double, review_text string"
WORD_RULES = keywords.TokenizerConfig(joined_words, ["this"])

# Covers null IDs, ratings and text, duplicates, and reviews with no tokens, with more products than tasks.
EDGE_CASE_REVIEWS = [
    *[("radio", 5.0, "sound sound crisp knob")] * 3,
    ("radio", 1.0, "sound hiss"),
    ("radio", None, "unrated"),
    (None, 5.0, "lost parcel"),
    (None, 2.0, "lost"),
    ("", 4.0, "nameless"),
    ("silent", 4.0, None),
    ("mute", 1.0, ""),
    ("mute", 5.0, "? this"),
    *[(f"cable{n}", 5.0, "long plug" + " firm" * (n % 3)) for n in range(40)],
    *[(f"cable{n}", 2.0, "plug" + " loose" * (n % 4)) for n in range(20, 60)],
]


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Force the large-input plan by simulating two cores and a zero-byte text threshold."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(keywords, "MAX_SPREAD_BYTES_PER_CORE", 0)


def count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(plan):
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture(scope="module")
def wordy_shop(tmp_path_factory):
    """Write one positive and one negative review for each of 300 products, all with the same 20 words."""
    review_text = " ".join(f"word{letter}" for letter in "abcdefghijklmnopqrst")
    reviews = [
        {"product_id": f"radio{n}", "overall": rating, "review_text": review_text}
        for n in range(300)
        for rating in (1.0, 5.0)
    ]
    return write_tables(
        tmp_path_factory.mktemp("wordy"),
        reviews=add_sequential_ids("review_id", reviews),
    )


def test_word_counts_are_materialized_per_brand_not_per_product(
    spark, tmp_path, monkeypatch
):
    product_keys = [{"product_id": f"radio{n}"} for n in range(30)]
    positive_review = {"overall": 5.0, "review_text": "crisp sound"}
    tables = write_tables(
        tmp_path,
        reviews=add_sequential_ids(
            "review_id", [row | positive_review for row in product_keys]
        ),
        products=add_sequential_ids(
            "listing_id", [row | {"brand": "Acme"} for row in product_keys]
        ),
    )
    materialized = {}
    monkeypatch.setattr(
        keywords,
        "materialize",
        lambda df, name: materialized.setdefault(name, materialize(df, name)),
    )
    assert as_tuples(text.brand_pros_cons(spark, tables)) == [
        ("Acme", 30, ["crisp", "sound"], [])
    ]
    counts_df = materialized["product-words"].select("word", "occurrences")
    assert_same_rows(
        counts_df, [(keywords.REVIEW_SENTINEL, 30), ("crisp", 30), ("sound", 30)]
    )


def test_merging_single_brand_products_preserves_brand_results(unbroadcast):
    listings = [
        *[(f"cable{n}", f"Maker{n % 5}") for n in range(55)],
        *[
            ("radio", brand)
            for brand in ("Maker0", "Maker0", "Maker1", "Twin", "twin", "", None)
        ],
        ("adapter without reviews", "Maker2"),
        ("cable3", "Maker3"),
        ("cable4", None),
        ("cable55", ""),
        ("cable56", None),
        ("silent", " "),
        ("mute", " "),
        ("", "Maker4"),
        (None, "Maker3"),
    ]
    reviews_df = frame(unbroadcast, EDGE_CASE_REVIEWS, REVIEW_SCHEMA)
    products_df = frame(unbroadcast, listings, "product_id string, brand string")
    merged_df = keywords.merge_single_brand_products(reviews_df, products_df)
    actual_df, expected_df = (
        keywords.compute_brand_pros_and_cons(
            occurrences_df, products_df, keep=2, pool_size=3
        )
        for occurrences_df in (
            keywords.extract_product_word_occurrences(
                merged_df, WORD_RULES, gather=True
            ),
            keywords.extract_product_word_occurrences(reviews_df, WORD_RULES),
        )
    )
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("products", [500, 4000])
def test_repartitioning_scales_with_text_size_and_splits_hot_key(
    spark, monkeypatch, products
):
    monkeypatch.setattr(keywords, "TEXT_BYTES_PER_TASK", 100 * len("crisp sound"))
    row_id = col("id")
    reviews_df = spark.range(0, 2 * products, 1, 4).select(
        when(row_id % 2 == 0, "bestseller")
        .otherwise(row_id.cast("string"))
        .alias("product_id"),
        lit(5.0).alias("overall"),
        lit("crisp sound").alias("review_text"),
    )
    occurrences_df = keywords.extract_product_word_occurrences(
        reviews_df, WORD_RULES, gather=True
    )
    assignments_df = occurrences_df.select(
        "product_id", spark_partition_id().alias("task")
    ).distinct()
    assert (
        max(
            product_count
            for _, product_count in as_tuples(assignments_df.groupBy("task").count())
        )
        < 150
    )
    assert assignments_df.filter(col("product_id") != "bestseller").count() == products
    assert assignments_df.filter(col("product_id") == "bestseller").count() > 1


def test_small_input_is_not_repartitioned(spark, wordy_shop, monkeypatch):
    monkeypatch.setattr(keywords, "MAX_SPREAD_BYTES_PER_CORE", 1 << 20)
    assert "REPARTITION" not in get_executed_plan(
        text.product_context_words(spark, wordy_shop)
    )


def test_context_words_shuffle_reviews_instead_of_tokens(unbroadcast, wordy_shop):
    assert (
        600
        < count_shuffled_rows(text.product_context_words(unbroadcast, wordy_shop))
        < 1200
    )


@pytest.mark.parametrize("tables", ["shop", "odd_shop", "empty_shop"])
def test_repartitioned_context_words_match_reference_sql(unbroadcast, request, tables):
    check(unbroadcast, request.getfixturevalue(tables), "product_context_words")


def test_repartitioning_preserves_context_words(unbroadcast):
    reviews_df = frame(unbroadcast, EDGE_CASE_REVIEWS, REVIEW_SCHEMA)
    actual, expected = (
        as_tuples(
            keywords.find_context_words(
                keywords.extract_product_word_occurrences(
                    reviews_df, WORD_RULES, repartition
                ),
                "product_id",
            )
        )
        for repartition in (True, False)
    )
    assert (None, "lost", 1, 1, 1, 1) in actual
    assert_same_rows(actual, expected)


def test_pros_and_cons_shuffle_reviews_instead_of_tokens(unbroadcast, wordy_shop):
    assert (
        600
        < count_shuffled_rows(text.all_products_pros_cons(unbroadcast, wordy_shop))
        < 1200
    )


@pytest.mark.parametrize("tables", ["shop", "odd_shop", "empty_shop"])
@pytest.mark.parametrize("job", ["all_products_pros_cons", "brand_pros_cons"])
def test_repartitioned_pros_and_cons_match_reference_sql(
    unbroadcast, request, tables, job
):
    check(unbroadcast, request.getfixturevalue(tables), job)


def test_repartitioning_preserves_pros_and_cons(unbroadcast):
    reviews_df = frame(unbroadcast, EDGE_CASE_REVIEWS, REVIEW_SCHEMA)
    actual, expected = (
        as_tuples(
            keywords.compute_pros_and_cons(
                occurrences_df, "product_id", keep=2, pool_size=2
            )
        )
        for occurrences_df in (
            keywords.extract_product_word_occurrences(
                reviews_df, WORD_RULES, repartition
            )
            for repartition in (True, False)
        )
    )
    assert (None, 1, 1, ["parcel"], []) in actual
    assert ("mute", 1, 1, [], []) in actual
    assert_same_rows(actual, expected)
