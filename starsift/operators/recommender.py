"""Product recommendations based on matrix factorisation of the ratings.

Ratings DataFrames have the columns ``review_id``, ``user_id``, ``product_id`` and ``overall``.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from starsift.functions import stars
from starsift.functions.vectors import dot
from starsift.operators import neighbours
from starsift.operators.balance import skew_join
from starsift.operators.factorisation import (
    COLUMN,
    MIN_ENTRIES_PER_SHARE,
    ROW,
    Factorisation,
)
from starsift.operators.ranking import with_row_numbers
from starsift.sessions import run_concurrently
from starsift.sources.scratch import materialize
from starsift.sources.tables import read_table, write_table

USER = "user"
PRODUCT = "product"

RANK = 10
ITERATIONS = 10
REGULARISATION = 0.1
SEED = 1234


def index_ids(ratings: DataFrame) -> DataFrame:
    """Index users and products from 0 by descending rating count. The mapping stays distributed."""
    ids = ratings.select(col("user_id").alias(USER), col("product_id").alias(PRODUCT))
    counts = (
        ids.unpivot([], [PRODUCT, USER], "id_kind", "entity_id")
        .groupBy("id_kind", "entity_id")
        .agg(F.count("*").alias("rating_count"))
    )
    is_user = col("id_kind") == USER
    indexed = with_row_numbers(
        counts, [is_user, desc("rating_count"), "entity_id"], "id_index", start=0
    )
    offset = when(is_user, indexed.filter(~is_user).count()).otherwise(0)
    return indexed.withColumn("id_index", col("id_index") - offset)


@dataclass(frozen=True)
class RatingModel:
    """Latent factor model stored as ``id_kind``, ``entity_id``, ``rating_count`` and ``factors``.

    The dot product of a user's and a product's factors is the predicted rating.
    """

    table: DataFrame

    @classmethod
    def train(
        cls,
        ratings: DataFrame,
        rank: int = RANK,
        iterations: int = ITERATIONS,
        regularisation: float = REGULARISATION,
        seed: int = SEED,
        min_ratings_per_share: int = MIN_ENTRIES_PER_SHARE,
    ) -> "RatingModel":
        """Fit the model on all ratings using alternating least squares (ALS)."""
        ids = index_ids(ratings)
        entries = ratings
        for kind, index_col in ((USER, ROW), (PRODUCT, COLUMN)):
            index = _filter_by_kind(ids, kind, "id_index").withColumnRenamed(
                "id_index", index_col
            )
            entries = skew_join(entries, index, f"{kind}_id", like=ratings)
        value = col("overall").alias("value")
        weight = lit(1.0).alias("weight")
        users, products = Factorisation(
            rank,
            iterations,
            seed,
            ridge_per_weight=regularisation,
            lean=1.0,
            min_entries_per_share=min_ratings_per_share,
        ).fit(
            materialize(
                entries.select("review_id", ROW, COLUMN, value, weight), "ratings"
            )
        )

        fitted = users.select(lit(USER), "*").union(products.select(lit(PRODUCT), "*"))
        factors = ids.join(
            fitted.toDF("id_kind", "id_index", "factors"), ["id_kind", "id_index"]
        )
        return cls(materialize(factors.drop("id_index"), "factors"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RatingModel":
        users, products = (
            read_table(spark, folder, f"{kind}_factors") for kind in (USER, PRODUCT)
        )
        return cls(users.unionByName(products))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the user_factors and product_factors tables."""

        def write_factors(kind: str) -> None:
            write_table(
                self.table.filter(col("id_kind") == kind), folder, f"{kind}_factors"
            )

        run_concurrently(
            spark, partial(write_factors, USER), partial(write_factors, PRODUCT)
        )

    def factors(self, kind: str) -> DataFrame:
        """Return ``rating_count`` and ``factors`` for each ``user_id`` or ``product_id``."""
        return _filter_by_kind(self.table, kind, "rating_count", "factors")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add an unclamped ``prediction``, dropping rows whose user or product has no factors."""
        joined = pairs
        for kind in (USER, PRODUCT):
            factors = self._vectors(kind).toDF(f"{kind}_id", f"{kind}_factors")
            joined = skew_join(joined, factors, f"{kind}_id", like=pairs)
        prediction = dot(col("user_factors"), col("product_factors"))
        return joined.select(*pairs.columns, prediction.alias("prediction"))

    def recommend(
        self,
        count: int = 5,
        users: DataFrame | None = None,
        seen: DataFrame | None = None,
    ) -> DataFrame:
        """Return the top products for ``users`` (default: all), excluding ``seen`` user-product pairs."""
        queries = self._vectors(USER)
        if users is not None:
            user_ids = users.select(col("user_id").alias("id")).distinct()
            queries = materialize(
                queries.join(user_ids, "id", "left_semi"), "wanted-users"
            )
        if seen is not None:
            seen = seen.select(
                col("user_id").alias("id"), col("product_id").alias("match_id")
            )
        return recommend_top_products(queries, self._vectors(PRODUCT), count, seen)

    def similar_products(self, count: int = 10) -> DataFrame:
        """Return each product with its nearest neighbours by cosine similarity of their factors."""
        matches = neighbours.find_nearest_neighbours(self._vectors(PRODUCT), count)
        match_lists = matches.groupBy(col("id").alias("product_id")).agg(
            sort_array(collect_list(struct("place", "match_id", "score"))).alias(
                "matches"
            )
        )
        products = self.factors(PRODUCT)
        return products.join(match_lists, "product_id", "left").select(
            *products.columns,
            coalesce("matches.match_id", array()).alias("similar_ids"),
            coalesce("matches.score", array()).alias("similarities"),
        )

    def _vectors(self, kind: str) -> DataFrame:
        return _filter_by_kind(self.table, kind, "factors").toDF("id", "vector")


def recommend_top_products(
    users: DataFrame,
    products: DataFrame,
    count: int = 5,
    excluded_pairs: DataFrame | None = None,
    intercept: float = 0.0,
    scale: float = 1.0,
) -> DataFrame:
    """Return each user's top products by predicted rating, given two (``id``, ``vector``) DataFrames.

    The prediction is ``intercept + scale * dot product``. The rank (``place``) is assigned before
    the prediction is clamped to the star scale as ``rating``.
    """
    if scale <= 0:
        raise ValueError(f"The scale must be positive, not {scale}")
    return neighbours.find_top_dot_products(
        users, products, count, excluded_pairs
    ).select(
        col("id").alias("user_id"),
        "place",
        col("match_id").alias("product_id"),
        stars.clamped(intercept + scale * col("score")).alias("rating"),
    )


def _filter_by_kind(df: DataFrame, kind: str, *columns: str) -> DataFrame:
    filtered = df.filter(col("id_kind") == kind)
    return filtered.select(col("entity_id").alias(f"{kind}_id"), *columns)
