"""Streaming jobs that incrementally update reports as reviews arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit
from pyspark.sql.types import StructType

from starsift.functions import stars
from starsift.operators import cleaning, kpis
from starsift.operators.classifier import SentimentClassifier
from starsift.operators.reviews import filter_rated
from starsift.plans.sentiment import score_delivery, train_classifier
from starsift.sources.models import load_or_train
from starsift.sources.scratch import output_folder
from starsift.sources.tables import Store, Tables, read_table
from starsift.sources.versions import KeyedTable, Snapshots
from starsift.streaming.runner import (
    TriggerConfig,
    read_table_stream,
    upsert_aggregates,
    run,
)


def stream_category_issues(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish each category's ratings and negative review rate after every micro-batch.

    Best-selling products skew the join key, and a stream cannot be pre-aggregated before the join.
    Each micro-batch is therefore aggregated as in the batch report and added to the previous totals.
    """
    output = output_folder(spark, output, "stream_category_issues")
    reviews = _read_review_stream(spark, tables, pace).select("product_id", "overall")
    null_category = lit(None).cast("string").alias("main_cat")
    schema_template = reviews.groupBy(null_category).agg(
        *stars.aggregate_rating_stats()
    )
    totals_snapshots = _open_snapshots(
        spark,
        output,
        "category_tallies",
        kpis.aggregate_by_category(schema_template).schema,
    )
    report_snapshots = _open_snapshots(
        spark, output, "category_issues", _build_category_report(schema_template).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales = kpis.compute_listing_sales(
            batch_df, read_table(spark, tables, "products")
        )
        previous_totals = totals_snapshots.read(before=batch_id)
        totals = kpis.aggregate_by_category(
            sales.select(*previous_totals.columns).union(previous_totals)
        )
        report_snapshots.publish(
            _build_category_report(totals_snapshots.publish(totals, batch_id)), batch_id
        )

    run(
        spark,
        output,
        pace,
        category_issues=reviews.writeStream.foreachBatch(process_batch),
    )
    return report_snapshots.read()


def stream_top_users(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish the top 100 users by helpful votes after every micro-batch.

    Each micro-batch merges its updated users into the previous ranking. Votes can be negative, so
    the ranking is recomputed from the user_totals table, but only when a ranked user's total drops.
    """
    output = output_folder(spark, output, "stream_top_users")
    totals = kpis.aggregate_by_user(_read_review_stream(spark, tables, pace))
    folder = Store(output).keyed_path("user_totals")
    totals_table = KeyedTable.create(spark, folder, totals.schema, ["user_id"])
    ranking_snapshots = _open_snapshots(
        spark, output, "top_users", kpis.get_top_users(totals).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_users = totals_table.upsert(batch_df, batch_id)
        previous_ranking = ranking_snapshots.read(before=batch_id)
        top_users = previous_ranking.select(
            "user_id", "place", "total_helpful_votes"
        ).toDF("id", "place", "had")
        join_condition = col("user_id").eqNullSafe(col("id"))
        updated_top_users = updated_users.join(
            broadcast(top_users), join_condition
        ).collect()
        if any(user.total_helpful_votes < user.had for user in updated_top_users):
            candidates = totals_table.read()
        else:
            unchanged_top_users = previous_ranking.filter(
                ~col("place").isin([user.place for user in updated_top_users])
            )
            candidates = updated_users.unionByName(unchanged_top_users.drop("place"))
        ranking_snapshots.publish(kpis.get_top_users(candidates), batch_id)

    writer = totals.writeStream.outputMode("update")
    run(spark, output, pace, top_users=writer.foreachBatch(process_batch))
    return ranking_snapshots.read()


def stream_daily_product_ratings(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ratings by product and review date. Late reviews update the date they were written."""
    output = output_folder(spark, output, "stream_daily_product_ratings")
    group_keys = ["product_id", "review_date"]
    dated_reviews = filter_rated(_read_review_stream(spark, tables, pace)).filter(
        col("review_date").isNotNull()
    )
    daily_ratings = (
        dated_reviews.groupBy(*group_keys)
        .agg(*stars.aggregate_rating_stats())
        .select(
            *group_keys,
            "review_count",
            "negative_count",
            stars.mean_rating().alias("avg_rating"),
        )
    )
    return upsert_aggregates(daily_ratings, group_keys, output, "daily_ratings", pace)


def stream_product_sentiment(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming review texts and maintain each product's percentage of positive reviews.

    The classifier is trained on the stored reviews on the first run and loaded on restarts.
    """
    output = output_folder(spark, output, "stream_product_sentiment")
    classifier = load_or_train(
        spark,
        f"{output}/model",
        SentimentClassifier.load,
        lambda: train_classifier(spark, tables),
    )
    raw_reviews = read_table_stream(spark, tables, "raw_reviews", pace, share_out=True)
    product_sentiment = (
        score_delivery(classifier, raw_reviews.filter(col("asin").isNotNull()))
        .groupBy(col("asin").alias("product_id"))
        .agg(
            count("*").alias("review_count"),
            (100 * F.sum("prediction") / count("*")).alias("sentiment_score"),
        )
    )
    return upsert_aggregates(
        product_sentiment, ["product_id"], output, "product_sentiment", pace
    )


def _open_snapshots(
    spark: SparkSession, output: str, name: str, schema: StructType
) -> Snapshots:
    """Open a table with one snapshot per micro-batch. ``read_table`` returns the latest snapshot."""
    return Snapshots(spark, Store(output).versions_path(name), schema)


def _read_review_stream(
    spark: SparkSession, tables: Tables, pace: TriggerConfig
) -> DataFrame:
    return cleaning.build_review_facts(
        read_table_stream(spark, tables, "raw_reviews", pace)
    )


def _build_category_report(category_totals: DataFrame) -> DataFrame:
    is_significant = col("total_reviews") > kpis.CATEGORY_REVIEW_THRESHOLD
    return kpis.compute_category_ratings(category_totals).withColumn(
        "significant", is_significant
    )
