"""Jobs that train, evaluate and apply the sentiment classifier."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from starsift.functions import stars
from starsift.functions.markup import plain_review
from starsift.operators import baselines, metrics
from starsift.operators.balance import skew_join, repartition_if_small
from starsift.operators.catalogue import get_first_listings
from starsift.operators.classifier import (
    SentimentClassifier,
    rank_brands_by_rating,
    compute_brand_sentiment,
    aggregate_sentiment,
    get_top_weighted_words,
)
from starsift.operators.reviews import filter_for_sentiment, filter_rated, split
from starsift.plans.text import product_deep_dive
from starsift.sessions import run_concurrently
from starsift.sources.models import load_model, save_model
from starsift.sources.scratch import materialize, output_folder
from starsift.sources.stop_words import read_stop_words
from starsift.sources.tables import Tables, read_table, write_table

log = logging.getLogger(__name__)

SENTIMENT_VIEW = "sentiment_data"


def sentiment_analysis(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train the classifier once, score the hold-out set, and write all sentiment reports.

    The output tables are predictions, quality, sentiment_drivers, brand_intelligence and
    product_deep_dive.
    """
    output = output_folder(spark, output, "sentiment_analysis")
    training, held_out = _split_sentiment_reviews(spark, tables)
    classifier, _ = run_concurrently(
        spark,
        lambda: train_classifier(spark, tables, training),
        lambda: write_table(
            product_deep_dive(spark, tables), output, "product_deep_dive"
        ),
    )
    scored = write_table(_predict_held_out(classifier, held_out), output, "predictions")
    products = read_table(spark, tables, "products")
    weights = classifier.word_weights(spark)
    quality, *_ = run_concurrently(
        spark,
        lambda: write_table(
            _evaluate_model(classifier, scored), output, "quality"
        ).first(),
        lambda: write_table(
            get_top_weighted_words(weights), output, "sentiment_drivers"
        ),
        lambda: write_table(
            compute_brand_sentiment(scored, products), output, "brand_intelligence"
        ),
    )
    log.info(
        "Area under the ROC curve of %d held-out reviews: %s",
        quality.test_rows,
        quality.auc,
    )
    return scored.drop("overall")


def sentiment_model_quality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Evaluate how well the classifier separates positive and negative held-out reviews."""
    training, held_out = _split_sentiment_reviews(spark, tables)
    classifier = train_classifier(spark, tables, training)
    scored = materialize(_predict_held_out(classifier, held_out), "predictions")
    return _evaluate_model(classifier, scored)


def sentiment_drivers(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the ten most positive and ten most negative words by classifier weight."""
    training, _ = _split_sentiment_reviews(spark, tables)
    return get_top_weighted_words(
        train_classifier(spark, tables, training).word_weights(spark)
    )


def brand_intelligence(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compare ratings and predicted sentiment for the five top-rated brands in the hold-out set."""
    training, held_out = _split_sentiment_reviews(spark, tables)
    scored = _predict_held_out(train_classifier(spark, tables, training), held_out)
    return compute_brand_sentiment(scored, read_table(spark, tables, "products"))


def sentiment_sql_view(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Register hold-out predictions, with brand and title, as the sentiment_data temporary view.

    The view has one row per review and listing. It is backed by a materialized table, so queries
    do not retrain the model. The brand_intelligence table is computed from the view.
    """
    output = output_folder(spark, output, "sentiment_sql_view")
    training, held_out = _split_sentiment_reviews(spark, tables)
    classifier = train_classifier(spark, tables, training)
    scored = materialize(_predict_held_out(classifier, held_out), "predictions")
    listing_cols = ["listing_id", "product_id", "brand", "title"]
    listings = read_table(spark, tables, "products").select(*listing_cols)
    joined = skew_join(scored, listings, "product_id").select(
        "review_id", *listing_cols, "overall", "label", "probability", "prediction"
    )
    write_table(joined, output, SENTIMENT_VIEW).createOrReplaceTempView(SENTIMENT_VIEW)
    view = spark.table(SENTIMENT_VIEW)
    write_table(
        rank_brands_by_rating(aggregate_sentiment(view, "brand")),
        output,
        "brand_intelligence",
    )
    return view


def score_new_reviews(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train on all stored reviews, save the model, then reload it to score a new delivery."""
    output = output_folder(spark, output, "score_new_reviews")
    save_model(spark, train_classifier(spark, tables), f"{output}/model")
    classifier = load_model(spark, f"{output}/model", SentimentClassifier.load)
    scored = score_delivery(classifier, read_table(spark, tables, "raw_reviews"))
    return write_table(scored, output, "scored_reviews")


def exact_auc(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the exact hold-out AUC of a baseline that scores reviews by mean product rating."""
    ratings = filter_rated(read_table(spark, tables, "reviews"))
    return metrics.exact_auc(baselines.product_mean_scores(ratings))


def approx_category_auc(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the product-mean baseline's hold-out AUC per category, to within 0.005.

    Products missing from the catalogue are grouped under the null category.
    """
    scores = baselines.product_mean_scores(
        filter_rated(read_table(spark, tables, "reviews"))
    )
    categories = get_first_listings(read_table(spark, tables, "products"), "main_cat")
    auc_by_category = metrics.binned_auc(
        scores.join(categories, "product_id", "left"),
        ["main_cat"],
        (stars.MIN_RATING, stars.MAX_RATING),
    )
    return auc_by_category.withColumnRenamed("auc", "auc_estimate")


def train_classifier(
    spark: SparkSession, tables: Tables, training: DataFrame | None = None
) -> SentimentClassifier:
    """Train the classifier on ``training``, or on all eligible stored reviews if it is omitted."""
    if training is None:
        training = filter_for_sentiment(read_table(spark, tables, "reviews"))
    stop_words = read_stop_words(spark, tables, "english", "sentiment")
    return SentimentClassifier.train(training, stop_words)


def score_delivery(
    classifier: SentimentClassifier, raw_reviews: DataFrame
) -> DataFrame:
    """Score batch or streaming raw reviews with non-null text, using only their cleaned text."""
    text = col("review_text")
    with_text = raw_reviews.filter(text.isNotNull())
    reviews = repartition_if_small(
        with_text.select("reviewer_id", "asin", "unix_review_time", "overall", text)
    )
    scored = classifier.score(reviews.withColumn("review_text", plain_review(text)))
    return scored.drop("review_text")


def _split_sentiment_reviews(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, DataFrame]:
    return split(filter_for_sentiment(read_table(spark, tables, "reviews")))


def _predict_held_out(
    classifier: SentimentClassifier, held_out: DataFrame
) -> DataFrame:
    label = stars.is_positive(col("overall")).cast("int").alias("label")
    scored = classifier.score(repartition_if_small(held_out))
    return scored.select(
        "review_id", "product_id", "overall", label, "probability", "prediction"
    )


def _evaluate_model(classifier: SentimentClassifier, scored: DataFrame) -> DataFrame:
    is_correct = (col("label") == col("prediction")).cast("int")
    scores = scored.select(
        col("probability").alias("score"), *metrics.class_indicators(col("label") == 1)
    )
    auc_stats, accuracy = run_concurrently(
        scored.sparkSession,
        lambda: metrics.exact_auc(scores),
        lambda: scored.agg(avg(is_correct)).first()[0],
    )
    return auc_stats.select(
        lit(classifier.review_count).cast("bigint").alias("train_rows"),
        (col("positives") + col("negatives")).alias("test_rows"),
        col("positives").alias("test_positives"),
        lit(len(classifier.vocabulary)).alias("vocabulary_size"),
        "auc",
        lit(accuracy).cast("double").alias("accuracy"),
    )
