import datetime
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.functions import markup, numbers, sampling, stars, vectors, words
from tests.support import frame, as_tuples


def apply_column_function(spark, function, values, column_type="string"):
    input_df = frame(spark, [(value,) for value in values], f"value {column_type}")
    return [result for (result,) in as_tuples(input_df.select(function(col("value"))))]


def assert_function_outputs(spark, function, cases, column_type="string"):
    assert apply_column_function(spark, function, cases, column_type) == list(
        cases.values()
    )


def test_review_cleaning_strips_tags_then_decodes_entities_in_order(spark):
    cases = {
        "<b>Good</b>&nbsp;&nbsp;phone &amp; case": "Good phone & case",
        "a &amp;lt;b&amp;gt; c": "a <b> c",
        "&lt;i&gt;x&lt;/i&gt;": "<i>x</i>",
        "5 < 6 and 7 > 3": "5 3",
        "say &quot;hi&quot;\n\t there ": 'say "hi" there',
        "&#39;q&#39; &amp;nbsp;": "&#39;q&#39; &nbsp;",
        "one\ttab\u00a0kept": "one tab\u00a0kept",
        "<br/>": "",
        None: None,
    }
    assert_function_outputs(spark, markup.plain_review, cases)


def test_tag_stripping_preserves_unclosed_brackets_in_linear_time(spark):
    brackets = "<" * 1_000_000
    assert_function_outputs(
        spark, markup.without_tags, {f"<b>a</b><> {brackets}": f"a<> {brackets}"}
    )
    assert_function_outputs(
        spark, markup.plain_review, {f"<b>a</b>{brackets}": f"a {brackets}"}
    )


def test_titles_and_paragraphs_decode_fewer_entities(spark):
    text = "<p>A&nbsp;&amp; &quot;B&quot; &lt;</p>"
    assert_function_outputs(spark, markup.plain_title, {text: 'A & "B" &lt;'})
    paragraphs = apply_column_function(
        spark, markup.plain_paragraphs, [[text, None]], "array<string>"
    )
    assert paragraphs == [["A &amp; &quot;B&quot; &lt;", None]]


def test_parse_price_returns_null_for_unsupported_formats(spark):
    valid_cases = {"$19.99": 19.99, "7": 7.0, " 8 ": 8.0, "$$3": 3.0}
    invalid_cases = dict.fromkeys(
        ["", "$1,299.99", "$5.00 - $9.00", "7d", "1e3", "NaN", None]
    )
    assert_function_outputs(spark, numbers.parse_price, valid_cases | invalid_cases)


def test_parse_votes_returns_zero_for_invalid_input(spark):
    valid_cases = {
        "3": 3,
        "1,234": 1234,
        "2.7": 2,
        "-2.7": -2,
        " 7 ": 7,
        "2147483647": 2**31 - 1,
    }
    invalid_cases = dict.fromkeys(["", "n/a", "2147483648", None], 0)
    assert_function_outputs(spark, numbers.parse_votes, valid_cases | invalid_cases)


def test_utc_date_ignores_session_time_zone(unbroadcast):
    cases = {
        0: datetime.date(1970, 1, 1),
        -1: datetime.date(1969, 12, 31),
        1388534399: datetime.date(2013, 12, 31),
        1388534400: datetime.date(2014, 1, 1),
        2**62: None,
    }
    assert_function_outputs(unbroadcast, numbers.utc_date, cases, "bigint")


def test_sums_and_means_match_decimal_arithmetic(spark):
    rng = random.Random(1)
    groups = {
        group: [
            Decimal(rng.randrange(-4000, 9000)) / 200 for _ in range(rng.randint(1, 4))
        ]
        for group in range(500)
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    total = numbers.exact_sum(col("value"))
    input_df = frame(
        spark, [*rows, (0, math.nan), (1, math.inf)], "group int, value double"
    )
    count = F.count(numbers.finite_or_null(col("value")))
    for group, actual_sum, actual_mean in as_tuples(
        input_df.groupBy("group").agg(
            numbers.total_as_double(total), numbers.mean(total, count, 2)
        )
    ):
        expected_sum = sum(groups[group])
        assert actual_sum == float(expected_sum)
        assert actual_mean == float(
            (expected_sum / len(groups[group])).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_tokenizers_split_on_or_strip_non_letters(spark):
    text = "Don't buy  well-made 4K TV, café!"
    assert_function_outputs(
        spark,
        words.spaced_words,
        {text: "don t buy well made k tv caf".split(), "?": []},
    )
    assert_function_outputs(
        spark,
        words.joined_words,
        {text: "dont buy wellmade k tv caf".split(), "a\tb": ["ab"]},
    )


def test_stop_word_removal_preserves_duplicate_tokens(spark):
    def tokenize_without_stop_words(text):
        return words.remove_words(words.spaced_words(text), ["the"])

    assert_function_outputs(
        spark, tokenize_without_stop_words, {"The bass the BASS": ["bass", "bass"]}
    )


def test_ratings_are_clamped_to_valid_range(spark):
    assert_function_outputs(
        spark, stars.clamped, {-2.0: 1.0, 3.25: 3.25, 5.5: 5.0, None: None}, "double"
    )


def test_valid_vectors_are_complete_finite_and_nonzero(spark):
    invalid_vectors = [
        [0.0, -0.0],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [],
        None,
    ]
    inputs = [[0.0, -1.0], [2.0, 0.0], *invalid_vectors]
    actual = apply_column_function(
        spark, lambda vector: vectors.is_valid_vector(vector, 2), inputs, "array<float>"
    )
    assert list(map(bool, actual)) == [True, True] + [False] * len(invalid_vectors)


def test_sampling_is_deterministic_by_key_and_seed(spark):
    def sample_keys(fraction, seed=42, partitions=1):
        keys_df = spark.range(0, 20_000, 1, partitions)
        return set(
            as_tuples(keys_df.filter(sampling.is_sampled(col("id"), fraction, seed)))
        )

    sample = sample_keys(0.05)
    assert 880 < len(sample) < 1120
    assert sample == sample_keys(0.05, partitions=7)
    assert sample < sample_keys(0.1)
    assert len(sample & sample_keys(0.05, seed=43)) < 100
    with pytest.raises(ValueError):
        sampling.is_sampled(col("id"), 1.5)
