import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, RegexTokenizer, StopWordsRemover
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starsift.operators import metrics
from starsift.operators.classifier import SentimentClassifier
from starsift.operators.reviews import filter_for_sentiment
from starsift.plans import sentiment, text
from starsift.sources.models import load_model
from starsift.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    frame,
    is_finite,
    is_held_out,
    as_dicts,
    as_tuples,
    sql,
    stop_words,
    read_table_records,
    write_tables,
)

SCORE_SCHEMA = "team string, score double, positives bigint, negatives bigint"


def compute_pairwise_auc(examples):
    positive = np.array([score for score, label in examples if label])
    negative = np.array([score for score, label in examples if not label])
    if len(positive) and len(negative):
        return float(np.sign(positive[:, None] - negative).mean() + 1) / 2
    return None


def extract_unique_words(review):
    return set(re.findall("[a-z]+", review["review_text"].lower()))


@pytest.fixture(scope="module")
def results(sample_results):
    return sample_results(
        "sentiment_model_quality", "sentiment_drivers", "brand_intelligence"
    )


@pytest.fixture(scope="module")
def analysis(spark, shop, tmp_path_factory):
    output = tmp_path_factory.mktemp("sentiment")
    return as_dicts(sentiment.sentiment_analysis(spark, shop, str(output))), output


@pytest.fixture(scope="module")
def training_and_hold_out(shop):
    valid_filter = (
        "product_id IS NOT NULL AND isfinite(overall) AND length(review_text) > 5"
    )
    splits = [], []
    for review in as_dicts(sql(shop, f"FROM reviews WHERE {valid_filter}")):
        splits[is_held_out(review["review_id"])].append(review)
    return splits


def test_scores_all_holdout_reviews_with_expected_auc(analysis, training_and_hold_out):
    scored, _ = analysis
    _, holdout = training_and_hold_out
    assert_same_rows(
        [(row["review_id"], row["product_id"], row["label"]) for row in scored],
        [
            (row["review_id"], row["product_id"], int(row["overall"] > 3))
            for row in holdout
        ],
    )
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in scored)
    assert (
        0.8
        <= compute_pairwise_auc([(row["probability"], row["label"]) for row in scored])
        <= 0.97
    )


def test_model_quality_metrics(results, shop, analysis, training_and_hold_out):
    (scored, output), (training, _) = analysis, training_and_hold_out
    stop_list = stop_words(shop, "english", "sentiment")
    doc_freqs = Counter(
        word for review in training for word in extract_unique_words(review) - stop_list
    )
    positives = sum(row["label"] for row in scored)
    accuracy = sum(row["label"] == row["prediction"] for row in scored) / len(scored)
    expected = (
        len(training),
        len(scored),
        positives,
        sum(count >= 10 for count in doc_freqs.values()),
        compute_pairwise_auc([(row["probability"], row["label"]) for row in scored]),
        accuracy,
    )
    assert accuracy > max(positives, len(scored) - positives) / len(scored)
    assert_same_rows(sql(output, "FROM quality"), [expected])
    assert_same_rows(results["sentiment_model_quality"], [expected], 1e-5)


def test_top_sentiment_drivers_match_label_polarity(
    results, analysis, training_and_hold_out
):
    training, _ = training_and_hold_out
    top_words = as_tuples(results["sentiment_drivers"])
    assert_same_rows(sql(analysis[1], "FROM sentiment_drivers"), top_words, 1e-6)
    base_rate = np.mean([review["overall"] > 3 for review in training])
    for direction, sign in {"positive": 1, "negative": -1}.items():
        _, ranks, words, weights = zip(
            *sorted(row for row in top_words if row[0] == direction)
        )
        assert ranks == tuple(range(1, 11))
        assert all(sign * a >= sign * b > 0 for a, b in itertools.pairwise(weights))
        positive_rates = [
            np.mean(
                [r["overall"] > 3 for r in training if w in extract_unique_words(r)]
            )
            for w in words
        ]
        assert sum(sign * (rate - base_rate) > 0 for rate in positive_rates) >= 8


def test_brand_and_product_reports_are_consistent_with_predictions(
    spark, shop, results, analysis
):
    output = analysis[1]
    brands_query = f"""
        SELECT row_number() OVER (ORDER BY rating DESC, brand) AS place, *
        FROM (
            SELECT brand, count(*), round(avg(overall)::DECIMAL(20, 10), 2)::DOUBLE AS rating,
                   round(avg(100 * prediction)::DECIMAL(20, 10), 1)::DOUBLE
            FROM '{output}/predictions.parquet/*.parquet' JOIN products USING (product_id)
            WHERE brand <> '' GROUP BY brand HAVING count(*) > 20
        )
        QUALIFY place <= 5
    """
    assert_same_rows(sql(output, "FROM brand_intelligence"), sql(shop, brands_query))
    assert_same_rows(results["brand_intelligence"], sql(shop, brands_query))
    assert_same_rows(
        sql(output, "FROM product_deep_dive"), text.product_deep_dive(spark, shop)
    )


def test_new_reviews_are_scored_with_saved_model(spark, shop, tmp_path):
    scored = sentiment.score_new_reviews(spark, shop, str(tmp_path))
    columns = "reviewer_id, asin, unix_review_time, overall"
    reviews_with_text = sql(
        shop, f"SELECT {columns} FROM raw_reviews WHERE review_text IS NOT NULL"
    )
    assert_same_rows(scored.drop("probability", "prediction"), reviews_with_text)
    rated = [row for row in as_dicts(scored) if is_finite(row["overall"])]
    assert (
        compute_pairwise_auc(
            [(row["probability"], row["overall"] > 3) for row in rated]
        )
        >= 0.78
    )

    saved_model = load_model(spark, f"{tmp_path}/model", SentimentClassifier.load)
    raw_reviews = read_table(spark, shop, "raw_reviews")
    assert_same_rows(sentiment.score_delivery(saved_model, raw_reviews), scored)


def test_classifier_matches_reference_spark_ml_pipeline(spark, odd_shop):
    session = spark.newSession()
    reviews = filter_for_sentiment(read_table(session, odd_shop, "reviews"))
    labelled = reviews.withColumn("label", (col("overall") > 3).cast("double"))
    stages = [
        RegexTokenizer(inputCol="review_text", outputCol="tokens", pattern="[^a-z]+"),
        StopWordsRemover(inputCol="tokens", outputCol="terms", stopWords=["the"]),
        CountVectorizer(inputCol="terms", outputCol="frequencies", minDF=10),
        IDF(inputCol="frequencies", outputCol="features"),
        LogisticRegression(maxIter=10, regParam=0.01),
    ]
    expected = Pipeline(stages=stages).fit(labelled).transform(labelled).collect()
    scored = SentimentClassifier.train(reviews, ["the"]).score(reviews)
    assert_same_rows(
        scored.select("review_id", "probability"),
        [(row.review_id, float(row.probability[1])) for row in expected],
        1e-6,
    )


def test_holdout_reviews_do_not_leak_into_training(spark, odd_shop, tmp_path):
    reviews = [
        (
            {**review, "overall": 1.0, "review_text": "superb leak"}
            if is_held_out(review["review_id"])
            else review
        )
        for review in read_table_records(odd_shop, "reviews")
    ]
    modified_tables = write_tables(
        tmp_path, reviews=reviews, stop_words=read_table_records(odd_shop, "stop_words")
    )
    assert_same_rows(
        sentiment.sentiment_drivers(spark, modified_tables),
        sentiment.sentiment_drivers(spark, odd_shop),
    )


def test_trains_on_single_class_and_empty_vocabulary_after_observation(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    reviews = frame(
        spark, [(5.0, "lovely"), (4.0, "crisp")], "overall double, review_text string"
    )
    scored = SentimentClassifier.train(reviews).score(reviews)
    assert as_tuples(scored.select("probability", "prediction")) == [(1.0, 1)] * 2


def test_exact_and_binned_auc_match_pairwise_auc(unbroadcast):
    rng = random.Random(3)
    rows = [
        (group, rng.randrange(40) / scale, rng.randrange(4), rng.randrange(3))
        for group, scale in [("wide", 40), (None, 40), ("crowded into one bin", 1e9)]
        * 100
    ] + [("one class", 0.5, 3, 0)]
    examples_by_group = defaultdict(list)
    for group, score, positives, negatives in rows:
        examples_by_group[group] += [(score, True)] * positives + [
            (score, False)
        ] * negatives
    expected = [
        (group, compute_pairwise_auc(examples))
        for group, examples in examples_by_group.items()
    ]

    scores = frame(unbroadcast, rows, SCORE_SCHEMA)
    assert_same_rows(
        metrics.exact_auc(scores, ["team"]).select("team", "auc"), expected
    )
    binned = metrics.binned_auc(scores, ["team"], (0.0, 1.0))
    assert_same_rows(binned.select("team", "auc"), expected, 0.005)


@pytest.mark.parametrize("tables", ["shop", "odd_shop"])
def test_category_auc(spark, request, tables):
    tables = request.getfixturevalue(tables)
    holdout_query = """
        WITH ratings AS (
            SELECT *,
                   ('0x' || left(md5(review_id || ':1234'), 8))::BIGINT % 10000 >= 8000 AS held_out
            FROM reviews WHERE product_id IS NOT NULL AND isfinite(overall)
        )
        SELECT (SELECT first(main_cat ORDER BY listing_id) FROM products
                WHERE products.product_id = ratings.product_id),
               avg(overall) FILTER (NOT held_out) OVER (PARTITION BY product_id) AS score,
               overall > 3
        FROM ratings QUALIFY held_out AND score IS NOT NULL
    """
    examples_by_category = defaultdict(list)
    for category, *example in as_tuples(sql(tables, holdout_query)):
        examples_by_category[category].append(example)
    expected = []
    for category, examples in examples_by_category.items():
        positives = sum(label for _, label in examples)
        expected.append(
            (
                category,
                positives,
                len(examples) - positives,
                compute_pairwise_auc(examples),
            )
        )
    assert_same_rows(sentiment.approx_category_auc(spark, tables), expected, 0.005)


def test_sql_view_has_row_per_review_and_listing_and_matches_brand_report(
    spark, shop, tmp_path, sample_results
):
    results = sample_results("sentiment_analysis", "brand_intelligence")
    sentiment.sentiment_sql_view(spark, shop, str(tmp_path))
    listings = defaultdict(list)
    for row in read_table_records(shop, "products"):
        listings[row["product_id"]].append((row["listing_id"], row["title"]))
    expected = [
        (row["review_id"], *listing, row["probability"])
        for row in as_dicts(results["sentiment_analysis"])
        for listing in listings[row["product_id"]]
    ]
    actual = spark.sql(
        "SELECT review_id, listing_id, title, probability FROM sentiment_data"
    )
    assert_same_rows(actual, expected, 1e-6)
    assert_same_rows(
        sql(tmp_path, "FROM brand_intelligence"), results["brand_intelligence"]
    )
