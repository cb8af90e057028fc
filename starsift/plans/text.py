"""Review text jobs: tokenization, vocabulary, TF-IDF, and pros and cons extraction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size, substring, when

from starsift.functions.words import joined_words, spaced_words, remove_words
from starsift.operators import keywords, terms
from starsift.operators.balance import repartition_if_small
from starsift.operators.catalogue import get_first_listings, title_or_unknown
from starsift.operators.keywords import TokenizerConfig
from starsift.operators.kpis import BRAND_REVIEW_THRESHOLD
from starsift.operators.reviews import filter_for_sentiment, filter_rated_with_text
from starsift.sources.stop_words import read_stop_words
from starsift.sources.tables import Tables, read_table

# Number of pros and cons in the keyword reports and in the shorter printed reports.
NUM_KEYWORDS = 10
NUM_PRINTED_KEYWORDS = 8
PRINTED_TITLE_LENGTH = 60


def tokenize_reviews(spark: SparkSession, tables: Tables) -> DataFrame:
    """Tokenize each review with both tokenizers and add a column without English stop words."""
    stop_words = read_stop_words(spark, tables, "english")
    text = col("review_text")
    reviews = (
        read_table(spark, tables, "reviews")
        .select("review_id", text)
        .filter(text.isNotNull())
    )
    tokens = repartition_if_small(reviews).select(
        "review_id",
        spaced_words(text).alias("spaced_words"),
        joined_words(text).alias("joined_words"),
    )
    return tokens.withColumn(
        "content_words", remove_words(col("spaced_words"), stop_words)
    )


def review_vocabulary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build the sentiment vocabulary over all reviews, with word frequencies and IDF."""
    stop_words = read_stop_words(spark, tables, "english", "sentiment")
    return terms.vocabulary(
        _build_documents(filter_for_sentiment(read_table(spark, tables, "reviews"))),
        stop_words,
    )


def review_tfidf(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute TF-IDF weights, with one row per vocabulary word in each review."""
    stop_words = read_stop_words(spark, tables, "english", "sentiment")
    documents = _build_documents(
        filter_for_sentiment(read_table(spark, tables, "reviews"))
    )
    return terms.tf_idf(documents, "review_id", stop_words)


def approx_frequent_words(spark: SparkSession, tables: Tables) -> DataFrame:
    """Estimate the most frequent review words with a sketch to avoid counting every rare word."""
    documents = _build_documents(
        read_table(spark, tables, "reviews"), TokenizerConfig.min_letters
    )
    return terms.estimate_frequent_words(
        documents, read_stop_words(spark, tables, "english")
    )


def top_words_by_polarity(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the 50 most frequent words for each review polarity, excluding stop words."""
    polarity = when(col("positive"), "positive").otherwise("negative")
    top_words = keywords.build_word_pools(
        _extract_keyword_occurrences(spark, tables), []
    )
    return top_words.select(polarity.alias("polarity"), "place", "word", "occurrences")


def all_products_pros_cons(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract distinctive positive and negative keywords for each reviewed product."""
    return keywords.compute_pros_and_cons(
        _extract_keyword_occurrences(spark, tables, gather=True),
        "product_id",
        NUM_KEYWORDS,
    )


def product_context_words(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find each product's context words: those frequent in both positive and negative reviews."""
    return keywords.find_context_words(
        _extract_keyword_occurrences(spark, tables, gather=True), "product_id"
    )


def product_pros_cons(
    spark: SparkSession, tables: Tables, products: int = 3
) -> DataFrame:
    """Extract distinctive positive and negative keywords for the most reviewed products."""
    reviews = filter_rated_with_text(read_table(spark, tables, "reviews"))
    catalogue = read_table(spark, tables, "products")
    return _summarise_bestsellers(
        reviews, catalogue, products, _load_keyword_config(spark, tables), NUM_KEYWORDS
    )


def product_deep_dive(
    spark: SparkSession, tables: Tables, products: int = 3
) -> DataFrame:
    """Format pros and cons of the most reviewed products, using the classifier's tokenizer."""
    reviews = filter_for_sentiment(read_table(spark, tables, "reviews"))
    catalogue = read_table(spark, tables, "products")
    config = _load_deep_dive_config(spark, tables)
    cons = when(size("cons") == 0, "None").otherwise(array_join("cons", ", "))
    return _summarise_bestsellers(
        reviews, catalogue, products, config, NUM_PRINTED_KEYWORDS
    ).withColumns(
        {
            "title": substring(title_or_unknown(), 1, PRINTED_TITLE_LENGTH),
            "pros": array_join("pros", ", "),
            "cons": cons,
        }
    )


def brand_pros_cons(spark: SparkSession, tables: Tables) -> DataFrame:
    """Extract pros and cons for each brand with more than 20 reviews."""
    reviews = filter_for_sentiment(read_table(spark, tables, "reviews"))
    products = read_table(spark, tables, "products")
    merged = keywords.merge_single_brand_products(reviews, products)
    occurrences = keywords.extract_product_word_occurrences(
        merged, _load_deep_dive_config(spark, tables), gather=True
    )
    return (
        keywords.compute_brand_pros_and_cons(
            occurrences, products, NUM_PRINTED_KEYWORDS
        )
        .select("brand", _review_count(), "pros", "cons")
        .filter(col("review_count") > BRAND_REVIEW_THRESHOLD)
    )


def _build_documents(reviews: DataFrame, min_letters: int = 1) -> DataFrame:
    texts = repartition_if_small(reviews.select("review_id", "review_text"))
    return texts.select(
        "review_id", spaced_words(col("review_text"), min_letters).alias("words")
    )


def _load_keyword_config(spark: SparkSession, tables: Tables) -> TokenizerConfig:
    return TokenizerConfig(
        joined_words, read_stop_words(spark, tables, "english", "keywords")
    )


def _extract_keyword_occurrences(
    spark: SparkSession, tables: Tables, gather: bool = False
) -> DataFrame:
    reviews = filter_rated_with_text(read_table(spark, tables, "reviews"))
    return keywords.extract_product_word_occurrences(
        reviews, _load_keyword_config(spark, tables), gather
    )


def _load_deep_dive_config(spark: SparkSession, tables: Tables) -> TokenizerConfig:
    return TokenizerConfig(
        spaced_words, read_stop_words(spark, tables, "english", "deep_dive")
    )


def _review_count() -> Column:
    return (col("positive_reviews") + col("negative_reviews")).alias("review_count")


def _summarise_bestsellers(
    reviews: DataFrame,
    catalogue: DataFrame,
    count: int,
    config: TokenizerConfig,
    keep: int,
) -> DataFrame:
    is_top_product = col("product_id").isin(
        keywords.get_most_reviewed_ids(reviews, count)
    )
    occurrences = keywords.extract_product_word_occurrences(
        reviews.filter(is_top_product), config
    )
    return (
        keywords.compute_pros_and_cons(occurrences, "product_id", keep)
        .join(
            get_first_listings(catalogue.filter(is_top_product), "title"),
            "product_id",
            "left",
        )
        .select("product_id", "title", _review_count(), "pros", "cons")
    )
