"""Extract the keywords that distinguish positive reviews from negative ones.

Each group (such as a product or brand) has two pools of most frequent words: one from its positive
reviews and one from the rest. Words in both pools describe the topic; the others are its pros and
cons. One query plan handles any number of groups, and no task holds more of a group than its pools.

Pools are built from word occurrences: rows of a group key, ``positive``, ``word`` and ``occurrences``.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.functions.stars import is_positive
from starsift.operators.balance import (
    MAX_HOT_KEYS,
    MAX_SPREAD_BYTES_PER_CORE,
    skew_join,
    repartition_if_small,
)
from starsift.operators.catalogue import has_brand
from starsift.operators.ranking import top_n_per_group
from starsift.sessions import parallelism
from starsift.sources.scratch import materialize

POOL_SIZE = 50

# Emitted once per review, so a single scan counts both words and reviews.
REVIEW_SENTINEL = ""

# Word counts use many times the memory of their source text, so keep each task's input small.
TEXT_BYTES_PER_TASK = 4 << 20
# Flags the word occurrences of products whose reviews are all colocated in one partition.
COLOCATED_COLUMN = "_gathered"


@dataclass(frozen=True)
class TokenizerConfig:
    """The tokenizer (``spaced_words`` or ``joined_words``), stop words and minimum word length."""

    split: Callable[[Column, int], Column]
    stop_words: Collection[str] = ()
    min_letters: int = 4


def extract_product_word_occurrences(
    reviews: DataFrame, config: TokenizerConfig, gather: bool = False
) -> DataFrame:
    """Tokenize the reviews into word occurrences keyed by ``product_id``, filtered by ``config``.

    Set ``gather`` when counting words for many products. It eagerly measures the review text, then
    repartitions by product into many small partitions, so the counts need no further shuffle. The
    products with the most text are not colocated, as partial aggregation works well for them.
    """
    if not gather:
        return _extract_word_occurrences(
            repartition_if_small(reviews), "product_id", config
        )
    skip_colocation, num_partitions = _plan_partitioning(reviews)
    by_product = reviews.filter(~skip_colocation).repartition(
        num_partitions, "product_id"
    )
    colocated = _extract_word_occurrences(by_product, "product_id", config).withColumn(
        COLOCATED_COLUMN, lit(True)
    )
    non_colocated = _extract_word_occurrences(
        repartition_if_small(reviews.filter(skip_colocation)), "product_id", config
    )
    return colocated.union(non_colocated.withColumn(COLOCATED_COLUMN, lit(False)))


def merge_single_brand_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return the reviews of branded products, merging the products exclusive to each brand into one.

    Merged products take their lowest ``product_id``. Each brand keeps its reviews, but has one
    vocabulary to count instead of one per product. Products with several brands keep their ids.
    """
    only_brand = when(F.min("brand") == F.max("brand"), F.min("brand"))
    branded = (
        products.filter(has_brand())
        .groupBy("product_id")
        .agg(only_brand.alias("brand"))
    )
    brand_min_ids = (
        branded.dropna().groupBy("brand").agg(F.min("product_id").alias("merged_id"))
    )
    id_mapping = skew_join(branded, brand_min_ids, "brand", "left").select(
        "product_id", coalesce("merged_id", "product_id").alias("merged_id")
    )
    merged = skew_join(
        reviews, materialize(id_mapping, "merged-ids"), "product_id"
    ).select(col("merged_id").alias("product_id"), "overall", "review_text")
    return materialize(merged, "merged-reviews")


def compute_brand_pros_and_cons(
    occurrences: DataFrame, products: DataFrame, keep: int, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Run ``compute_pros_and_cons`` per ``brand`` on the word occurrences of its products.

    Words are counted once per product, and pools are built once per distinct product set. The counts
    of a brand's most reviewed product are not copied to the brand in full: a word outside that
    product's pool can enter the brand's pool only if another of the brand's products contains it,
    in which case its count is looked up.
    """
    counts = _report_by_colocation(
        occurrences, "product_id", lambda df: _sum_occurrences(df, ["product_id"])
    )
    counts = materialize(counts, "product-words")
    product_sets, brand_products = _group_brands_by_product_set(counts, products)
    main_products = product_sets.filter(col("brand") == col("range")).select(
        "range", "main"
    )

    minor_products = skew_join(
        brand_products.toDF("range", "product_id"), main_products, "range"
    )
    minor_products = materialize(
        minor_products.filter(col("product_id") != col("main")), "minor-products"
    )
    minor_counts = skew_join(counts, minor_products, "product_id").drop("product_id")
    product_pools = _build_pools_with_sentinel(
        counts, ["product_id"], pool_size
    ).select(
        col("product_id").alias("main"), "positive", "word", lit(0).alias("occurrences")
    )
    candidates = minor_counts.unionByName(
        skew_join(main_products, product_pools, "main")
    )
    main_counts = counts.withColumnsRenamed(
        {"product_id": "main", "occurrences": "in_main"}
    )
    totals = (
        _sum_occurrences(candidates, ["range", "main"])
        .join(main_counts, ["main", "positive", "word"], "left")
        .withColumn("occurrences", col("occurrences") + zeroifnull("in_main"))
    )
    pros_and_cons = compute_pros_and_cons(totals, "range", keep, pool_size)
    return skew_join(
        product_sets.select("brand", "range"), pros_and_cons, "range"
    ).drop("range")


def build_word_pools(
    occurrences: DataFrame, group_cols: Sequence[str], size: int = POOL_SIZE
) -> DataFrame:
    """Return the top words per group and sentiment (``positive``), breaking ties alphabetically."""
    return _build_pools_with_sentinel(
        _sum_occurrences(occurrences, group_cols), group_cols, size
    ).filter(col("place") > 0)


def compute_pros_and_cons(
    occurrences: DataFrame, group_col: str, keep: int, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Return each group's review counts by sentiment and the top ``keep`` words unique to each pool."""
    positive = col("positive")
    is_sentinel = col("place") == 0

    def count_reviews(sentiment: Column) -> Column:
        return F.sum(when(sentiment & is_sentinel, col("occurrences")).otherwise(0))

    def collect_pool(sentiment: Column) -> Column:
        ranked_word = when(sentiment & ~is_sentinel, struct("place", "word"))
        return sort_array(collect_list(ranked_word))["word"]

    def get_distinctive_words(sentiment: Column) -> Column:
        return F.slice(
            array_except(collect_pool(sentiment), collect_pool(~sentiment)), 1, keep
        )

    def build_report(df: DataFrame) -> DataFrame:
        return (
            _build_pools_with_sentinel(
                _sum_occurrences(df, [group_col]), [group_col], pool_size
            )
            .groupBy(group_col)
            .agg(
                count_reviews(positive).alias("positive_reviews"),
                count_reviews(~positive).alias("negative_reviews"),
                get_distinctive_words(positive).alias("pros"),
                get_distinctive_words(~positive).alias("cons"),
            )
        )

    return _report_by_colocation(occurrences, group_col, build_report)


def find_context_words(
    occurrences: DataFrame, group_col: str, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Return the words in both of a group's pools, with their count and rank for each sentiment."""
    positive = col("positive")

    def build_report(df: DataFrame) -> DataFrame:
        return (
            build_word_pools(df, [group_col], pool_size)
            .groupBy(group_col, "word")
            .agg(
                F.max(when(positive, col("occurrences"))).alias("positive_count"),
                F.max(when(~positive, col("occurrences"))).alias("negative_count"),
                F.max(when(positive, col("place"))).alias("positive_place"),
                F.max(when(~positive, col("place"))).alias("negative_place"),
            )
            .dropna(subset=["positive_place", "negative_place"])
        )

    return _report_by_colocation(occurrences, group_col, build_report)


def get_most_reviewed_ids(reviews: DataFrame, count: int) -> list[str]:
    """Collect the ids of the few most reviewed products, for use in a pushed-down filter."""
    counts = reviews.groupBy("product_id").count()
    return [
        row.product_id
        for row in counts.orderBy(desc("count"), "product_id").take(count)
    ]


def _group_brands_by_product_set(
    counts: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each brand's ``main`` product and ``range``, and each brand's reviewed products.

    A ``range`` is a product set, identified by a 128-bit hash and named after its first brand.
    """
    sentinel_rows = counts.filter(col("word") == REVIEW_SENTINEL)
    review_counts = sentinel_rows.groupBy("product_id").agg(
        F.sum("occurrences").alias("reviews")
    )
    brands = products.filter(has_brand()).select("product_id", "brand").distinct()
    brand_products = materialize(
        skew_join(brands, review_counts, "product_id", like=products), "brand-links"
    )
    signature = struct(*(bit_xor(xxhash64(lit(seed), "product_id")) for seed in (0, 1)))
    main_product = F.max(struct("reviews", "product_id"))["product_id"]
    brand_signatures = brand_products.groupBy("brand").agg(
        signature.alias("signature"), main_product.alias("main")
    )
    set_names = brand_signatures.groupBy("signature").agg(F.min("brand").alias("range"))
    product_sets = materialize(
        skew_join(brand_signatures, set_names, "signature").drop("signature"), "ranges"
    )
    return product_sets, brand_products.select("brand", "product_id")


def _plan_partitioning(reviews: DataFrame) -> tuple[Column, int]:
    """Return a predicate for the reviews that skip colocation, and a partition count for the rest."""
    spark = reviews.sparkSession

    def get_num_partitions(text_bytes: int) -> int:
        return max(parallelism(spark), math.ceil(text_bytes / TEXT_BYTES_PER_TASK))

    size = zeroifnull(F.sum(octet_length("review_text"))).alias("size")
    sizes = reviews.rollup("product_id").agg(size).orderBy(desc("size"), "product_id")
    total, *largest = sizes.take(MAX_HOT_KEYS + 1) or [Row(size=0)]
    # Counting a small input takes less memory than a task reserves to run all steps in one stage.
    if total.size <= spark.sparkContext.defaultParallelism * MAX_SPREAD_BYTES_PER_CORE:
        return lit(True), 1
    # With n partitions, only the n largest products can exceed the average partition size.
    largest = largest[: get_num_partitions(total.size)]
    product_id = col("product_id")
    is_large = coalesce(
        product_id.isin([row.product_id for row in largest]), product_id.isNull()
    )
    return is_large, get_num_partitions(total.size - sum(row.size for row in largest))


def _report_by_colocation(
    occurrences: DataFrame,
    group_col: str,
    build_report: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build a per-group report, processing colocated products separately to avoid shuffling them."""
    if group_col != "product_id" or COLOCATED_COLUMN not in occurrences.columns:
        return build_report(occurrences)
    return build_report(occurrences.filter(col(COLOCATED_COLUMN))).union(
        build_report(occurrences.filter(~col(COLOCATED_COLUMN)))
    )


def _extract_word_occurrences(
    reviews: DataFrame, group_col: str, config: TokenizerConfig
) -> DataFrame:
    words = config.split(col("review_text"), config.min_letters)
    stop_words = [word for word in config.stop_words if len(word) >= config.min_letters]
    occurrences = reviews.select(
        group_col,
        is_positive(col("overall")).alias("positive"),
        explode(concat(array(lit(REVIEW_SENTINEL)), words)).alias("word"),
        lit(1).alias("occurrences"),
    )
    return occurrences.filter(~col("word").isin(*stop_words))


def _sum_occurrences(occurrences: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return occurrences.groupBy(*group_cols, "positive", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )


def _build_pools_with_sentinel(
    counts: DataFrame, group_cols: Sequence[str], size: int
) -> DataFrame:
    """Build the word pools, each with ``REVIEW_SENTINEL`` at ``place`` 0 holding the review count."""
    order = [col("word") != REVIEW_SENTINEL, desc("occurrences"), "word"]
    pools = top_n_per_group(counts, [*group_cols, "positive"], size + 1, order)
    return pools.withColumn("place", col("place") - 1)
