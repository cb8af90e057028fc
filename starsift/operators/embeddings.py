"""Skip-gram word embeddings, with synonym lookup and sentence embeddings built on them.

The loss of skip-gram with negative sampling depends on the corpus only through word co-occurrence
counts (Levy and Goldberg, 2014), so the corpus is read once to count those pairs. Each pair's loss
is then approximated to second order around its minimum, which reduces training to a weighted
least-squares factorisation. Counts and vectors stay in DataFrames throughout, so this scales to any
vocabulary size.

Sentences are rows with a key and a ``words`` column containing an array of strings.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starsift.functions.vectors import is_valid_vector, vector_sum
from starsift.operators import neighbours
from starsift.operators.balance import skew_join
from starsift.operators.factorisation import COLUMN, ROW, Factorisation, Loss
from starsift.operators.ranking import with_row_numbers
from starsift.sources import files
from starsift.sources.scratch import materialize

log = logging.getLogger(__name__)

DIMENSIONS = 100
MIN_OCCURRENCES = 50
WINDOW = 5
SEED = 42

NEGATIVE_SAMPLES = 5
# Negative contexts are sampled in proportion to their frequency raised to this power.
CONTEXT_SMOOTHING = 0.75
ITERATIONS = 3
RIDGE = 10.0

# When embedding texts, broadcast the vectors of this many of the most frequent words (40 MB).
MAX_BROADCAST_WORDS = 100_000

VECTOR_SCHEMA = "word string, occurrences bigint, embedding array<float>"

# Inputs to a pair's loss: its co-occurrence count, its word total and its smoothed context total.
PAIR_MEASURES = ("closeness", "word_closeness", "smoothed_uses")
PAIR_INDEX_COLUMNS = ("one", "other")


@dataclass(frozen=True)
class WordVectors:
    """A ``table`` of ``word``, ``occurrences`` and ``embedding``, one row per vocabulary word."""

    table: DataFrame
    dimensions: int

    @classmethod
    def train(
        cls,
        sentences: DataFrame,
        dimensions: int = DIMENSIONS,
        min_occurrences: int = MIN_OCCURRENCES,
        window: int = WINDOW,
        seed: int = SEED,
    ) -> "WordVectors":
        """Train a vector for each word that meets ``min_occurrences``, reproducibly on any cluster.

        As in any skip-gram trainer, a word with no in-vocabulary contexts has no training signal
        and gets a small random vector that is not similar to any other.
        """
        word_counts = (
            sentences.select(explode("words").alias("word")).groupBy("word").count()
        )
        frequent_words = word_counts.filter(col("count") >= min_occurrences).toDF(
            "word", "occurrences"
        )
        vocabulary = with_row_numbers(
            frequent_words, [desc("occurrences"), "word"], "index", start=0
        )
        entries, loss = _build_pairs_and_loss(
            _count_cooccurrences(sentences, vocabulary, window), window
        )
        factorisation = Factorisation(dimensions, ITERATIONS, seed, RIDGE)
        _, word_factors = factorisation.fit(entries, PAIR_MEASURES, loss)

        def generate_noise(dim: Column) -> Column:
            return (xxhash64(lit(seed), "word", dim) / 2.0**64 / dimensions).cast(
                "float"
            )

        random_vector = transform(sequence(lit(1), lit(dimensions)), generate_noise)
        factors = col("factors")
        embedding = when(is_valid_vector(factors, dimensions), factors).otherwise(
            random_vector
        )
        vectors = vocabulary.join(word_factors, "index", "left").select(
            "word", "occurrences", embedding.alias("embedding")
        )
        return cls(materialize(vectors, "word-vectors"), dimensions)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordVectors":
        table = spark.read.schema(VECTOR_SCHEMA).parquet(f"{folder}/vectors")
        return cls(table, int(files.read_text(spark, f"{folder}/dimensions")))

    def save(self, spark: SparkSession, folder: str) -> None:
        self.table.write.parquet(f"{folder}/vectors", mode="overwrite")
        files.write_text(spark, f"{folder}/dimensions", str(self.dimensions))

    def thesaurus(
        self, count: int = 10, terms: Sequence[str] | None = None
    ) -> DataFrame:
        """Find the nearest other words by cosine similarity for vocabulary ``terms`` (default: all)."""
        vectors = self.table.select(
            col("word").alias("id"), col("embedding").alias("vector")
        )
        queries = None if terms is None else vectors.filter(col("id").isin(*terms))
        nearest = neighbours.find_nearest_neighbours(vectors, count, queries)
        return nearest.toDF("term", "place", "word", "similarity")

    def synonyms(self, terms: Sequence[str], count: int = 10) -> DataFrame:
        """Run ``thesaurus``, logging a warning and returning ``place`` 0 for each unknown term."""
        known_rows = (
            self.table.filter(col("word").isin(*terms)).select("word").collect()
        )
        unknown_terms = sorted(set(terms) - {row.word for row in known_rows})
        for term in unknown_terms:
            log.warning("The search term %r is not in the vocabulary", term)
        unknown_table = pa.table({"term": pa.array(unknown_terms, pa.string())})
        unknown_df = self.table.sparkSession.createDataFrame(unknown_table).withColumn(
            "place", lit(0)
        )
        return self.thesaurus(count, terms).unionByName(
            unknown_df, allowMissingColumns=True
        )

    def embed(
        self,
        sentences: DataFrame,
        key: str,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> DataFrame:
        """Compute each sentence's mean word vector, treating out-of-vocabulary words as zero.

        The most frequent words use a broadcast lookup. If the vocabulary has rarer words, only the
        sentences that may contain them are shuffled, and as words rather than vectors.
        """
        vectors = self.table.select("word", "embedding")
        frequent_vectors = vectors.orderBy(desc("occurrences"), "word").limit(
            max_broadcast_words
        )
        broadcast_vectors = sentences.sparkSession.sparkContext.broadcast(
            frequent_vectors.toArrow()
        )

        def with_mean(df: DataFrame) -> DataFrame:
            mean = _mean_vector(col("words"), broadcast_vectors, self.dimensions)
            return df.withColumn("mean", mean).select(*df.columns, "mean.*")

        columns = [key, "word_count", "known_count", "embedding"]
        embedded = with_mean(sentences.select(key, "words"))
        if len(broadcast_vectors.value) < max_broadcast_words:
            return embedded.select(*columns)

        is_complete = size("other_words") == 0
        incomplete = embedded.filter(~is_complete).select(
            key, "words", "word_count", "other_words"
        )
        incomplete = materialize(incomplete, "rare-words")
        unmatched_words = incomplete.select(
            key, "word_count", explode("other_words").alias("word")
        )
        weighted_sum = vector_sum(
            col("embedding"), 1 / col("word_count"), self.dimensions
        )
        rare_word_sums = (
            skew_join(unmatched_words, vectors, "word")
            .groupBy(key)
            .agg(
                F.count("*").cast("int").alias("rare_count"),
                weighted_sum.alias("rare_share"),
            )
        )
        combined_embedding = zip_with(
            "embedding", "rare_share", lambda a, b: (a + b).cast("float")
        )
        completed = with_mean(
            incomplete.select(key, "words").join(rare_word_sums, key, "left")
        ).select(
            key,
            "word_count",
            (col("known_count") + coalesce("rare_count", lit(0))).alias("known_count"),
            coalesce(combined_embedding, "embedding").alias("embedding"),
        )
        return embedded.filter(is_complete).select(*columns).unionByName(completed)


def _mean_vector(
    words: Column, broadcast_vectors: Broadcast, dimensions: int
) -> Column:
    """Average the words' broadcast vectors, treating lookup misses (``other_words``) as zero."""

    def mean_vector(sentences: pa.Array) -> pa.Array:
        table = broadcast_vectors.value
        row_count = len(sentences)
        flat_words = pc.list_flatten(sentences)
        row_indices = pc.list_parent_indices(sentences).to_numpy()
        word_indices = pc.index_in(flat_words, table["word"]).fill_null(-1).to_numpy()
        known_row_indices = row_indices[word_indices >= 0]
        known_word_indices = word_indices[word_indices >= 0]
        word_count = pc.list_value_length(sentences).to_numpy()
        known_count = np.bincount(known_row_indices, minlength=row_count)

        values_by_dim = (
            pc.list_flatten(table["embedding"]).to_numpy().reshape(-1, dimensions).T
        )
        sums = [
            np.bincount(known_row_indices, values.copy()[known_word_indices], row_count)
            for values in values_by_dim
        ]
        means = (sums / np.maximum(word_count, 1)).T.astype(np.float32)
        unmatched_offsets = np.r_[0, word_count - known_count].cumsum()
        return pa.StructArray.from_arrays(
            [
                word_count.astype(np.int32),
                known_count.astype(np.int32),
                pa.ListArray.from_arrays(
                    np.arange(row_count + 1) * dimensions, means.ravel()
                ),
                pa.ListArray.from_arrays(
                    unmatched_offsets, flat_words.filter(word_indices < 0)
                ),
            ],
            ["word_count", "known_count", "embedding", "other_words"],
        )

    return_schema = "word_count int, known_count int, embedding array<float>, other_words array<string>"
    # Mark the UDF as nondeterministic so that filtering on its result does not evaluate it twice.
    return arrow_udf(mean_vector, return_schema).asNondeterministic()(words)


def _count_cooccurrences(
    sentences: DataFrame, vocabulary: DataFrame, window: int
) -> DataFrame:
    """Count co-occurrences for each unordered pair of vocabulary indexes (``one``, ``other``).

    Skip-gram samples its window size at random, so each co-occurrence is weighted by its
    probability of falling inside the window.
    """
    hashes = transform("words", lambda word: xxhash64(word)).alias("hashes")
    right_context = F.slice("hashes", col("place") + 2, window)
    cooccurrences = (
        sentences.select(hashes)
        .select("hashes", posexplode_outer("hashes").alias("place", "one"))
        .select("one", posexplode(right_context).alias("gap", "other"))
        .groupBy(
            least(*PAIR_INDEX_COLUMNS).alias("one"),
            greatest(*PAIR_INDEX_COLUMNS).alias("other"),
        )
        .agg(F.sum(window - col("gap")).alias("closeness"))
    )
    indexed = cooccurrences = materialize(cooccurrences, "word-pairs")
    for side in PAIR_INDEX_COLUMNS:
        index_lookup = vocabulary.select(xxhash64("word"), "index").toDF(
            side, f"{side}_index"
        )
        indexed = skew_join(indexed, index_lookup, side, like=cooccurrences)
    pairs = indexed.select("one_index", "other_index", "closeness").toDF(
        *cooccurrences.columns
    )
    return materialize(pairs, "known-word-pairs")


def _build_pairs_and_loss(pairs: DataFrame, window: int) -> tuple[DataFrame, Loss]:
    """Return word (``column``) by context (``row``) entries with ``PAIR_MEASURES``, and the loss.

    Co-occurrence is symmetric, so each pair is joined and stored once, then read in both directions.
    """

    def smooth_count(total_column: str) -> Column:
        return ceil(F.pow(col(total_column) / window, CONTEXT_SMOOTHING))

    def build_entry(context: str, word: str) -> Column:
        return struct(
            col(context).alias(ROW),
            col(word).alias(COLUMN),
            "closeness",
            col(f"{word}_total").alias("word_closeness"),
            smooth_count(f"{context}_total").alias("smoothed_uses"),
        )

    word_cooccurrences = pairs.select(
        explode(array(*PAIR_INDEX_COLUMNS)).alias("index"), "closeness"
    )
    total = F.sum("closeness").alias("total")
    word_totals = materialize(
        word_cooccurrences.groupBy("index").agg(total), "word-totals"
    )
    all_smoothed = word_totals.agg(F.sum(smooth_count("total"))).first()[0] or 1
    with_totals = pairs
    for side in PAIR_INDEX_COLUMNS:
        with_totals = skew_join(
            with_totals, word_totals.toDF(side, f"{side}_total"), side, like=pairs
        )
    symmetric_entries = array(build_entry("one", "other"), build_entry("other", "one"))
    entries = materialize(with_totals, "pair-measures").select(
        inline(symmetric_entries)
    )
    return entries, partial(
        _compute_pair_loss_terms, window=window, all_smoothed=all_smoothed
    )


def _compute_pair_loss_terms(
    closeness: np.ndarray,
    word_closeness: np.ndarray,
    smoothed_uses: np.ndarray,
    window: int,
    all_smoothed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's loss-minimising dot product and the curvature of the loss at that point.

    The dot product is the pair's pointwise mutual information, using smoothed context frequencies.
    """
    observed = closeness / window
    expected = word_closeness / window * (smoothed_uses / all_smoothed)
    return np.log(observed / expected), 1 / (
        1 / observed + 1 / (NEGATIVE_SAMPLES * expected)
    )
