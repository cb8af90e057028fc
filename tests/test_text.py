import re
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, floor, lit, sqrt, when

from starsift.functions.words import joined_words
from starsift.operators import keywords, terms
from starsift.plans import text
from starsift.sources.stop_words import read_stop_words
from tests.support import (
    assert_same_rows,
    frame,
    as_tuples,
    stop_words,
    read_table_records,
)


def assert_within_error_bounds(estimates, counts):
    total = counts.total()
    for word, estimate, total_words in estimates:
        assert total_words == total
        assert counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.0005 * total
    frequent = {word for word, count in counts.items() if count >= 0.002 * total}
    assert frequent <= {word for word, *_ in estimates}


def test_pros_and_cons_exclude_only_top_words_of_opposite_sentiment(spark):
    reviews = frame(
        spark,
        [
            ("radio", 5.0, "sound sound crisp crisp knob zesty"),
            ("radio", 3.0, "SOUND sound awful awful hiss knob bad"),
            ("cable", 4.0, "this well-made"),
            ("mute", 1.0, "?"),
        ],
        "product_id string, overall double, review_text string",
    )
    occurrences = keywords.extract_product_word_occurrences(
        reviews, keywords.TokenizerConfig(joined_words, ["this"])
    )
    assert_same_rows(
        keywords.compute_pros_and_cons(occurrences, "product_id", keep=10, pool_size=3),
        [
            ("radio", 1, 1, ["crisp", "knob"], ["awful", "hiss"]),
            ("cable", 1, 0, ["wellmade"], []),
            ("mute", 0, 1, [], []),
        ],
    )
    context_words = keywords.find_context_words(occurrences, "product_id", pool_size=3)
    assert as_tuples(context_words) == [("radio", "sound", 2, 2, 2, 2)]


def test_capped_vocabulary_keeps_top_words_meeting_min_document_frequency(spark):
    documents = [(["once"] * 9 + ["b", "c"],), (["b", "c", "d", "d"],), (["d"],), ([],)]
    actual = terms.vocabulary(frame(spark, documents, "words array<string>"), [], 2, 2)
    assert sorted(as_tuples(actual.drop("idf"))) == [(0, "d", 3, 2), (1, "b", 2, 2)]


@pytest.mark.parametrize("tables", ["shop", "odd_shop", "empty_shop"])
def test_frequent_words(spark, request, tables):
    tables = request.getfixturevalue(tables)
    stop_list = stop_words(tables, "english")
    texts = [
        review["review_text"] or "" for review in read_table_records(tables, "reviews")
    ]
    words = re.findall("[a-z]{4,}", " ".join(texts).lower())
    counts = Counter(word for word in words if word not in stop_list)
    assert_within_error_bounds(
        as_tuples(text.approx_frequent_words(spark, tables)), counts
    )


def test_frequent_words_when_most_partitions_have_no_sketch(unbroadcast):
    documents = unbroadcast.range(0, 5, 1, 2).select(array(lit("word")).alias("words"))
    assert as_tuples(terms.estimate_frequent_words(documents)) == [("word", 5, 5)]


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    word = when(row_id % 2 == 0, row_id).otherwise(-floor(sqrt(row_id % 150_001)))
    documents = spark.range(0, 400_000, 1, 4).select(
        array(word.cast("string")).alias("words")
    )
    counts = Counter(words[0] for (words,) in as_tuples(documents))
    estimates = as_tuples(terms.estimate_frequent_words(documents))
    assert estimates
    assert_within_error_bounds(estimates, counts)


def test_falls_back_to_default_stop_words_when_table_is_missing(spark, shop, tmp_path):
    for name in ("english", "sentiment", "keywords", "deep_dive"):
        defaults = read_stop_words(spark, str(tmp_path), name)
        assert set(defaults) == stop_words(shop, name) - {"zorvamart"}
