"""Jobs that train word vectors on review text and run vector similarity searches.

Given a ``model`` folder, a job loads the word vectors from it, or trains and saves them there.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from starsift.functions import stars
from starsift.functions.vectors import is_valid_vector
from starsift.functions.words import spaced_words, remove_words
from starsift.operators import neighbours
from starsift.operators.balance import repartition_if_few_files
from starsift.operators.embeddings import WordVectors
from starsift.operators.reviews import filter_for_embeddings
from starsift.sources.models import load_or_train, save_model
from starsift.sources.scratch import materialize, output_folder, shared_root
from starsift.sources.stop_words import read_stop_words
from starsift.sources.tables import Tables, read_table, fingerprint_tables, write_table

# Default terms for synonym search; "zorvamart" is the retailer's name.
SEARCH_TERMS = tuple(
    "battery screen price broken sound zorvamart quality expensive".split()
)

NUM_NEIGHBOURS = 10
INPUT_DIMENSIONS = 64


def word_vectors(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train word vectors on all review text, save the model and write the word_vectors table."""
    output = output_folder(spark, output, "word_vectors")
    vectors = WordVectors.train(_build_sentences(spark, tables))
    save_model(spark, vectors, f"{output}/model")
    return write_table(vectors.table, output, "word_vectors")


def synonym_search(
    spark: SparkSession,
    tables: Tables,
    model: str | None = None,
    terms: Sequence[str] = SEARCH_TERMS,
) -> DataFrame:
    """Return the ten nearest words to each search term, training only if no saved model exists.

    If ``model`` is omitted, the model is cached in the shared folder, and later applications reuse
    it until the reviews or stop words change.
    """
    vectors = _load_or_train_model(
        spark, tables, model or _default_model_folder(spark, tables)
    )
    return vectors.synonyms(terms, NUM_NEIGHBOURS)


def expanded_review_search(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    model: str | None = None,
    terms: Sequence[str] = SEARCH_TERMS,
) -> DataFrame:
    """Search all reviews for each term and its synonyms; return match counts and mean ratings.

    Synonyms come from ``synonym_search``. Matching IDs are written to the search_matches table.
    """
    output = output_folder(spark, output, "expanded_review_search")
    synonyms = {term: [] for term in terms}
    for term, _, word, _ in sorted(
        synonym_search(spark, tables, model, terms).dropna().collect()
    ):
        synonyms[term].append(word)

    def match_term(term: str) -> Column:
        match_struct = struct(
            lit(term).alias("term"), array_contains("words", term).alias("literal")
        )
        return when(arrays_overlap("words", lit([term, *synonyms[term]])), match_struct)

    reviews = read_table(spark, tables, "reviews").select(
        "review_id", "overall", "review_text"
    )
    candidates = (
        repartition_if_few_files(reviews)
        .withColumn("words", spaced_words(col("review_text")))
        .select(inline(array(*map(match_term, synonyms))), "review_id", "overall")
    )
    matches = write_table(candidates.dropna(subset="term"), output, "search_matches")
    term_stats = matches.groupBy("term").agg(
        count_if("literal").alias("literal"), *stars.aggregate_rating_stats()
    )
    query_terms = pa.table(
        {
            "term": list(synonyms),
            "synonyms": pa.array(synonyms.values(), pa.list_(pa.string())),
        }
    )
    return (
        spark.createDataFrame(query_terms)
        .join(term_stats, "term", "left")
        .select(
            "term",
            "synonyms",
            zeroifnull("literal").alias("literal_count"),
            zeroifnull("review_count").alias("match_count"),
            stars.mean_rating().alias("avg_rating"),
        )
    )


def vocabulary_thesaurus(
    spark: SparkSession, tables: Tables, model: str | None = None
) -> DataFrame:
    """Build a search thesaurus of the ten nearest words to each word in the vocabulary."""
    return _load_or_train_model(spark, tables, model).thesaurus(NUM_NEIGHBOURS)


def review_vectors(
    spark: SparkSession, tables: Tables, model: str | None = None
) -> DataFrame:
    """Embed each review as the mean of its word vectors, for search and clustering."""
    sentences = _build_sentences(spark, tables)
    vectors = load_or_train(
        spark, model, WordVectors.load, lambda: WordVectors.train(sentences)
    )
    return vectors.embed(sentences, "review_id")


def nearest_vectors(
    spark: SparkSession, tables: Tables, dimensions: int = INPUT_DIMENSIONS
) -> DataFrame:
    """Find the exact ten nearest neighbours, by cosine, of each vector in the embeddings table."""
    vectors = filter_valid_vectors(read_table(spark, tables, "embeddings"), dimensions)
    return _rename_match_columns(
        neighbours.find_nearest_neighbours(vectors, NUM_NEIGHBOURS)
    )


def approx_nearest_vectors(
    spark: SparkSession, tables: Tables, dimensions: int = INPUT_DIMENSIONS
) -> DataFrame:
    """Find ten approximate nearest neighbours per vector (~90% recall), comparing few pairs."""
    vectors = filter_valid_vectors(read_table(spark, tables, "embeddings"), dimensions)
    return _rename_match_columns(
        neighbours.find_approximate_neighbours(vectors, NUM_NEIGHBOURS)
    )


def filter_valid_vectors(
    embeddings: DataFrame, dimensions: int = INPUT_DIMENSIONS
) -> DataFrame:
    """Return the valid, non-zero embeddings as ``id`` and ``vector`` columns."""
    valid_embeddings = embeddings.filter(is_valid_vector(col("embedding"), dimensions))
    return valid_embeddings.select("vec_id", "embedding").toDF("id", "vector")


def _rename_match_columns(matches: DataFrame) -> DataFrame:
    return matches.toDF("vec_id", "place", "neighbour_id", "similarity")


def _build_sentences(spark: SparkSession, tables: Tables) -> DataFrame:
    stop_words = read_stop_words(spark, tables, "english")
    words = remove_words(spaced_words(col("review_text")), stop_words)
    reviews = repartition_if_few_files(
        filter_for_embeddings(read_table(spark, tables, "reviews"))
    )
    return materialize(reviews.select("review_id", words.alias("words")), "sentences")


def _load_or_train_model(
    spark: SparkSession, tables: Tables, model: str | None
) -> WordVectors:
    return load_or_train(
        spark,
        model,
        WordVectors.load,
        lambda: WordVectors.train(_build_sentences(spark, tables)),
    )


def _default_model_folder(spark: SparkSession, tables: Tables) -> str:
    return f"{shared_root(spark)}/word-models/{fingerprint_tables(spark, tables, 'reviews', 'stop_words')}"
