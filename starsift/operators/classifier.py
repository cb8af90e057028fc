"""The sentiment classifier: logistic regression on the TF-IDF weights of a review's words."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, exp, lit, unwrap_udt

from starsift.functions import stars
from starsift.functions.numbers import rounded_ratio
from starsift.functions.vectors import total
from starsift.functions.words import spaced_words
from starsift.operators import terms
from starsift.operators.balance import skew_join, repartition_if_small
from starsift.operators.catalogue import has_brand
from starsift.operators.kpis import BRAND_REVIEW_THRESHOLD
from starsift.operators.ranking import top_n
from starsift.sources import files
from starsift.sources.scratch import materialize

ITERATIONS = 10
L2_PENALTY = 0.01


@dataclass(frozen=True)
class SentimentClassifier:
    """Predicts from a review's text whether its rating is above three stars.

    The model stores one IDF and one weight per vocabulary word, regardless of training set size.
    The fitted Spark ML model is discarded: it references its session, which is not always
    serializable for tasks.
    """

    vocabulary: Sequence[str]
    idf: Sequence[float]
    weights: Sequence[float]
    intercept: float
    review_count: int

    @classmethod
    def train(
        cls,
        reviews: DataFrame,
        stop_words: Collection[str] = (),
        vocabulary_size: int = terms.VOCABULARY_SIZE,
        min_reviews: int = terms.MIN_DOCUMENTS,
        iterations: int = ITERATIONS,
        l2_penalty: float = L2_PENALTY,
    ) -> "SentimentClassifier":
        """Fit the vocabulary, IDF and weights on reviews with ``review_text`` and ``overall``.

        An empty training set yields a model that assigns probability 0.5 to every text.
        """
        documents = repartition_if_small(
            reviews.select("overall", "review_text")
        ).select(
            stars.is_positive(col("overall")).cast("double").alias("label"),
            spaced_words(col("review_text")).alias("words"),
        )
        vocabulary = terms.vocabulary(
            documents, stop_words, vocabulary_size, min_reviews
        )
        term_rows = sorted(vocabulary.collect())
        words = [term.word for term in term_rows]
        idf = [term.idf for term in term_rows]

        # Materialize because the estimator reads its input twice and tokenization dominates the cost.
        featurized = _add_weighted_features(documents, words, idf).select(
            "label", "features"
        )
        training_data = materialize(featurized, "examples")
        review_count = training_data.count()
        if not review_count:
            return cls([], [], [], 0.0, 0)
        estimator = LogisticRegression(
            family="binomial", maxIter=iterations, regParam=l2_penalty
        )
        model = estimator.fit(training_data)
        weights = model.coefficients.toArray()[: len(words)].tolist()
        return cls(words, idf, weights, model.intercept, review_count)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SentimentClassifier":
        return cls(**json.loads(files.read_text(spark, f"{folder}/classifier.json")))

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_text(spark, f"{folder}/classifier.json", json.dumps(asdict(self)))

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add the ``probability`` that ``review_text`` is positive, and a 0 or 1 ``prediction``."""
        words = spaced_words(coalesce("review_text", lit("")))
        term_weights = [idf * weight for idf, weight in zip(self.idf, self.weights)]
        featurized = _add_weighted_features(
            reviews.withColumn("words", words), self.vocabulary, term_weights
        )
        log_odds = self.intercept + total(unwrap_udt("features")["values"])
        scored = featurized.select(
            *reviews.columns, (1 / (1 + exp(-log_odds))).alias("probability")
        )
        return scored.withColumn("prediction", (col("probability") > 0.5).cast("int"))

    def word_weights(self, spark: SparkSession) -> DataFrame:
        """Return each vocabulary word with its coefficient."""
        schema = pa.schema({"word": pa.string(), "weight": pa.float64()})
        return spark.createDataFrame(
            pa.table([self.vocabulary, self.weights], schema=schema)
        )


def get_top_weighted_words(word_weights: DataFrame, count: int = 10) -> DataFrame:
    """Return the words with the highest and lowest weights, labelled by ``direction``."""
    positive = top_n(word_weights, count, [desc("weight"), "word"])
    negative = top_n(word_weights, count, [asc("weight"), "word"])
    return positive.select(lit("positive").alias("direction"), "*").union(
        negative.select(lit("negative"), "*")
    )


def aggregate_sentiment(scored: DataFrame, group_key: str) -> DataFrame:
    """Aggregate rating stats per group, with the count of positive predictions as ``prediction``."""
    return scored.groupBy(group_key).agg(
        *stars.aggregate_rating_stats(), F.sum("prediction").alias("prediction")
    )


def compute_brand_sentiment(
    scored: DataFrame,
    products: DataFrame,
    count: int = 5,
    review_threshold: int = BRAND_REVIEW_THRESHOLD,
) -> DataFrame:
    """Apply ``rank_brands_by_rating`` to scored reviews, counting each once per product listing."""
    listings = products.filter(has_brand()).select("listing_id", "product_id", "brand")
    sentiment_stats = skew_join(
        listings, aggregate_sentiment(scored, "product_id"), "product_id"
    )
    return rank_brands_by_rating(sentiment_stats, count, review_threshold)


def rank_brands_by_rating(
    sentiment_stats: DataFrame,
    count: int = 5,
    review_threshold: int = BRAND_REVIEW_THRESHOLD,
) -> DataFrame:
    """Return the top-rated brands in ``aggregate_sentiment`` output, with their percent positive."""
    brands = (
        sentiment_stats.filter(has_brand())
        .groupBy("brand")
        .agg(*stars.merge_rating_stats(), F.sum("prediction").alias("prediction"))
        .filter(col("review_count") > review_threshold)
    )
    percent_positive = rounded_ratio(col("prediction") * 100, col("review_count"), 1)
    report = brands.select(
        "brand",
        "review_count",
        stars.mean_rating(2).alias("rating"),
        percent_positive.alias("sentiment_score"),
    )
    return top_n(report, count, [desc("rating"), "brand"])


def _add_weighted_features(
    documents: DataFrame, words: Sequence[str], weights: Sequence[float]
) -> DataFrame:
    """Add ``features``: a sparse vector of each word's term frequency multiplied by its weight."""
    scaling_vector = Vectors.dense(weights or [0.0])
    scaler = ElementwiseProduct(
        scalingVec=scaling_vector, inputCol="counts", outputCol="features"
    )
    return scaler.transform(terms.build_count_vectorizer(words).transform(documents))
