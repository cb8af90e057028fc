"""Corpus-level term statistics: vocabulary, TF-IDF weights and heavy hitters.

Each document is a row with a ``words`` column holding an array of non-empty strings.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    broadcast,
    call_function,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    first,
    inline,
    lit,
    log,
    posexplode,
    row_number,
    spark_partition_id,
    unwrap_udt,
)

VOCABULARY_SIZE = 10_000
MIN_DOCUMENTS = 10

# Added once per document to count the documents. Words are never empty, so it cannot collide.
DOCUMENT_SENTINEL = ""

# Sketches are merged in two stages, so that no task receives one from every input split.
SKETCH_GROUPS = 512


def vocabulary(
    documents: DataFrame,
    stop_words: Collection[str] = (),
    size: int = VOCABULARY_SIZE,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Return the most frequent words meeting ``min_documents``, with counts and IDF, in one scan."""
    word = col("word")
    is_sentinel = col("word") == DOCUMENT_SENTINEL
    distinct_words = concat(array(lit(DOCUMENT_SENTINEL)), array_distinct("words"))
    counts = (
        documents.select(
            posexplode(array("words", distinct_words)).alias("is_distinct", "words")
        )
        .select("is_distinct", explode("words").alias("word"))
        .groupBy("word")
        .agg(
            count_if(col("is_distinct") == 0).alias("term_count"),
            count_if(col("is_distinct") == 1).alias("doc_count"),
        )
        .filter(
            is_sentinel
            | ((col("doc_count") >= min_documents) & ~word.isin(*stop_words))
        )
    )
    sort_keys = [~is_sentinel, desc("term_count"), word]
    window = Window.orderBy(*sort_keys)
    document_count = first("doc_count").over(window)
    return (
        counts.orderBy(*sort_keys)
        .limit(size + 1)
        .select(
            (row_number().over(window) - 2).alias("word_index"),
            *counts.columns,
            log((document_count + 1) / (col("doc_count") + 1)).alias("idf"),
        )
        .filter(col("word_index") >= 0)
    )


def build_count_vectorizer(words: Sequence[str]) -> CountVectorizerModel:
    """Build a model that maps each row's ``words`` to sparse ``counts`` over the given vocabulary."""
    return CountVectorizerModel.from_vocabulary(
        list(words) or [DOCUMENT_SENTINEL], "words", "counts"
    )


def tf_idf(
    documents: DataFrame,
    key: str,
    stop_words: Collection[str] = (),
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Compute ``tf`` and the TF-IDF ``weight`` of each ``vocabulary`` word in each document.

    The vocabulary, of at most ``size`` words, is broadcast to avoid shuffling the documents.
    """
    terms = vocabulary(documents, stop_words, size).toArrow().sort_by("word_index")
    vectorizer = build_count_vectorizer(terms["word"].to_pylist())
    counts = vectorizer.transform(documents).select(
        key, unwrap_udt("counts").alias("sparse")
    )
    entries = inline(arrays_zip("sparse.indices", "sparse.values")).alias(
        "word_index", "tf"
    )
    return (
        counts.select(key, entries)
        .join(
            broadcast(documents.sparkSession.createDataFrame(terms)),
            "word_index",
            "left",
        )
        .select(
            key, "word", col("tf").cast("int"), (col("tf") * col("idf")).alias("weight")
        )
    )


def estimate_frequent_words(
    documents: DataFrame,
    stop_words: Collection[str] = (),
    min_share: float = 0.0015,
    max_error: float = 0.0004,
) -> DataFrame:
    """Return the words whose estimated share of all occurrences is at least ``min_share``.

    Counts come from a fixed-size frequent-items sketch. The error is bounded by ``max_error``
    times ``total_words``, regardless of the number of rare words.
    """
    max_items_tracked = lit(math.ceil(4 / max_error))
    top_k = lit(math.ceil(1 / (min_share - max_error)))
    words = documents.select(explode_outer("words").alias("word"))
    sketches = (
        words.filter(col("word").isNotNull() & ~col("word").isin(*stop_words))
        .groupBy(spark_partition_id() % SKETCH_GROUPS)
        .agg(
            call_function(
                "approx_top_k_accumulate", col("word"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("words"),
        )
    )
    # Group by a constant: a global aggregate would also merge empty partitions, which fails in Spark.
    merged = sketches.groupBy(lit("corpus")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("words").alias("total_words"),
    )
    estimates = call_function("approx_top_k_estimate", col("sketch"), top_k)
    counts = merged.select(
        inline(estimates).alias("word", "count_estimate"), "total_words"
    )
    return counts.filter(col("count_estimate") >= min_share * col("total_words"))
