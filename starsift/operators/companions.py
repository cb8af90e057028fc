"""Rule-based recommendations from the catalogue's co-purchase lists (``also_buy``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from starsift.functions.numbers import finite_or_null
from starsift.functions.stars import is_positive
from starsift.operators.balance import skew_join
from starsift.operators.ranking import with_row_numbers, top_n_per_group
from starsift.sources.scratch import materialize

# A listing has about 100 co-purchases, so only products with many listings reach this threshold.
LONG_LIST_THRESHOLD = 1_000


def recommend_bought_together(
    reviews: DataFrame,
    products: DataFrame,
    count: int = 5,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """Rank each user's unreviewed products by ``support``: how many liked products list them."""
    is_liked = coalesce(is_positive(finite_or_null(col("overall"))), lit(False))
    valid_reviews = reviews.dropna(subset=["user_id", "product_id"])
    reviewed = valid_reviews.groupBy("user_id", "product_id").agg(
        F.max(is_liked).alias("liked")
    )
    exploded = products.select("product_id", explode("also_buy").alias("companion"))
    copurchases = exploded.dropna().distinct()

    list_sizes = copurchases.groupBy("product_id").agg(F.count("*").alias("size"))
    long_lists = list_sizes.filter(col("size") > long_list)
    if long_lists.isEmpty():
        support = _sum_support(
            _generate_candidate_votes(
                reviewed.filter("liked"), copurchases, like=valid_reviews
            )
        )
    else:
        support = _compute_skew_aware_support(reviewed, copurchases, long_lists, count)
    candidates = support.join(reviewed, ["user_id", "product_id"], "left_anti")
    recommendations = top_n_per_group(
        candidates, ["user_id"], count, [desc("support"), "product_id"]
    )
    return recommendations.select("user_id", "place", "product_id", "support")


def _generate_candidate_votes(
    likes: DataFrame, copurchases: DataFrame, like: DataFrame
) -> DataFrame:
    joined = skew_join(likes, copurchases, "product_id", like=like)
    return joined.select("user_id", "companion", lit(1).alias("support"))


def _sum_support(votes: DataFrame) -> DataFrame:
    candidate = col("companion").alias("product_id")
    return votes.groupBy("user_id", candidate).agg(F.sum("support").alias("support"))


def _compute_skew_aware_support(
    reviewed: DataFrame, copurchases: DataFrame, long_lists: DataFrame, count: int
) -> DataFrame:
    """Compute support for all possible top-N candidates without fanning out a user's longest list.

    A product found only on that list has support 1, so it can only make the top N on the id
    tie-break. Apart from products that are also on other lists, the list can therefore be pruned to
    its first ``count`` entries plus one per reviewed product.
    """
    reviewed = materialize(reviewed, "reviewed")
    long_list_entries = skew_join(copurchases, long_lists, "product_id")
    numbered_entries = with_row_numbers(
        long_list_entries, ["product_id", "companion"], "position"
    )
    list_ranges = numbered_entries.groupBy("product_id", "size").agg(
        F.min("position").alias("first")
    )

    list_range = struct("size", "first", col("product_id").alias("longest"))
    users = materialize(
        skew_join(reviewed, list_ranges, "product_id", "left")
        .groupBy("user_id")
        .agg(
            F.max(when(col("liked"), list_range)).alias("span"),
            F.count("*").alias("reviewed"),
        )
        .select("user_id", "reviewed", "span.*")
        .dropna(),
        "longest-lists",
    )
    last_position = col("first") + least("size", col("reviewed") + count) - 1
    prefix_positions = users.select(
        "user_id", explode(sequence("first", last_position)).alias("position")
    )
    prefix_candidates = skew_join(
        prefix_positions, numbered_entries, "position"
    ).select("user_id", "companion", lit(0))

    longest_lists = users.select("user_id", "longest")
    user_product_keys = ["user_id", "product_id"]
    other_likes = reviewed.filter("liked").join(
        longest_lists.toDF(*user_product_keys), user_product_keys, "left_anti"
    )
    other_votes = _generate_candidate_votes(other_likes, copurchases, like=reviewed)
    candidates = materialize(
        _sum_support(other_votes.union(prefix_candidates)), "contenders"
    )

    entry_keys = ["longest", "product_id"]
    long_list_votes = numbered_entries.select("product_id", "companion", lit(1)).toDF(
        *entry_keys, "vote"
    )
    with_longest_list = skew_join(candidates, longest_lists, "user_id", "left")
    with_votes = skew_join(with_longest_list, long_list_votes, entry_keys, "left")
    return with_votes.select(
        *user_product_keys, (col("support") + zeroifnull("vote")).alias("support")
    )
