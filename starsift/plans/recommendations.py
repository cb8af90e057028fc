"""Jobs that predict ratings and recommend products.

Given a ``model`` folder, a job loads the latent factors from it, or trains and saves them there.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starsift.functions import stars
from starsift.operators import baselines, companions, recommender
from starsift.operators.balance import skew_join
from starsift.operators.catalogue import get_first_listings
from starsift.operators.metrics import rmse
from starsift.operators.recommender import PRODUCT, USER, RatingModel
from starsift.operators.reviews import filter_rated_with_user, split
from starsift.sessions import run_concurrently
from starsift.sources.models import load_model, load_or_train, save_model
from starsift.sources.scratch import materialize, output_folder
from starsift.sources.tables import Tables, read_table, write_table

log = logging.getLogger(__name__)


def recommend_products(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Train the rating model, log its RMSE, and recommend five products to each hold-out user.

    Results may include products the user has already rated. A product with two listings yields two
    rows, and an unlisted product is dropped. Hold-out metrics are written to the quality table.
    """
    output = output_folder(spark, output, "recommend_products")
    training, held_out = split(_read_ratings(spark, tables))
    model = RatingModel.train(training)
    quality, recommendations = run_concurrently(
        spark,
        lambda: write_table(
            _evaluate_model(model, training, held_out), output, "quality"
        ).first(),
        lambda: materialize(model.recommend(users=held_out), "picks"),
    )
    log.info(
        "Used %d ratings; learned factors of %d products; hold-out RMSE %s",
        quality.train_rows + quality.scored_rows + quality.dropped_rows,
        quality.product_count,
        quality.rmse,
    )
    if quality.scored_rows and quality.rmse >= quality.baseline_rmse:
        log.warning(
            "The model is no better than guessing the mean; ratings may be too sparse"
        )
    listing_cols = ["listing_id", "title", "price"]
    listings = read_table(spark, tables, "products").select("product_id", *listing_cols)
    return (
        skew_join(recommendations, listings, "product_id")
        .select("user_id", "place", "product_id", *listing_cols, "rating")
        .orderBy("user_id", "place", "listing_id")
    )


def recommend_unseen_products(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Train on all ratings and write each user's top five products that they have not yet rated."""
    output = output_folder(spark, output, "recommend_unseen_products")
    ratings = _read_ratings(spark, tables)
    recommendations = materialize(
        _load_or_train_model(ratings, model).recommend(seen=ratings), "picks"
    )
    listings = get_first_listings(
        read_table(spark, tables, "products"), "title", "price"
    )
    enriched = skew_join(recommendations, listings, "product_id", "left").select(
        *recommendations.columns, "title", "price"
    )
    return write_table(enriched, output, "recommendations")


def rating_predictions(spark: SparkSession, tables: Tables) -> DataFrame:
    """Predict every held-out rating whose user and product both occur in the training set."""
    training, held_out = split(_read_ratings(spark, tables))
    return RatingModel.train(training).predict(held_out)


def rating_model_quality(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the model's hold-out RMSE and coverage, along with the global-mean baseline RMSE."""
    training, held_out = split(_read_ratings(spark, tables))
    return _evaluate_model(RatingModel.train(training), training, held_out)


def latent_factors(
    spark: SparkSession, tables: Tables, output: str | None = None
) -> DataFrame:
    """Save the user_factors and product_factors tables to <output>/model for later scoring."""
    output = output_folder(spark, output, "latent_factors")
    training, _ = split(_read_ratings(spark, tables))
    save_model(spark, RatingModel.train(training), f"{output}/model")
    return load_model(spark, f"{output}/model", RatingModel.load).table


def similar_products_by_taste(
    spark: SparkSession, tables: Tables, model: str | None = None
) -> DataFrame:
    """Return each product's ten most similar products by latent factors."""
    return _load_or_train_model(_read_ratings(spark, tables), model).similar_products()


def index_ids(spark: SparkSession, tables: Tables) -> DataFrame:
    """Assign dense integer indexes to users and products, by descending rating count."""
    return recommender.index_ids(_read_ratings(spark, tables))


def baseline_rating_rmse(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return the hold-out RMSE of the global-mean, user-mean and product-mean baselines."""
    return baselines.mean_predictor_errors(_read_ratings(spark, tables))


def also_buy_recommendations(spark: SparkSession, tables: Tables) -> DataFrame:
    """Recommend the products most often co-purchased with those a user liked, without a model."""
    reviews = read_table(spark, tables, "reviews")
    return companions.recommend_bought_together(
        reviews, read_table(spark, tables, "products")
    )


def _read_ratings(spark: SparkSession, tables: Tables) -> DataFrame:
    return filter_rated_with_user(read_table(spark, tables, "reviews"))


def _load_or_train_model(ratings: DataFrame, model: str | None) -> RatingModel:
    spark = ratings.sparkSession
    return load_or_train(
        spark, model, RatingModel.load, lambda: RatingModel.train(ratings)
    )


def _evaluate_model(
    model: RatingModel, training: DataFrame, held_out: DataFrame
) -> DataFrame:
    training_stats, held_out_count, id_counts = run_concurrently(
        training.sparkSession,
        training.agg(*stars.aggregate_rating_stats())
        .withColumn("mean", stars.mean_rating())
        .first,
        held_out.count,
        lambda: dict(model.table.groupBy("id_kind").count().collect()),
    )
    actual = col("overall")
    return model.predict(held_out).agg(
        lit(training_stats.rating_count).cast("bigint").alias("train_rows"),
        lit(id_counts.get(USER, 0)).cast("bigint").alias("user_count"),
        lit(id_counts.get(PRODUCT, 0)).cast("bigint").alias("product_count"),
        count("*").alias("scored_rows"),
        (held_out_count - count("*")).alias("dropped_rows"),
        rmse(actual, col("prediction")).alias("rmse"),
        rmse(actual, lit(training_stats.mean)).alias("baseline_rmse"),
    )
