"""Resumable end-to-end pipelines, from the review and product dumps to the final reports.

Rerunning a job with the same ``output`` skips stages that already completed on the same input
files. An incomplete stage is rerun from the start, along with all of its downstream stages.

Input lines come from the review_lines and product_lines tables, or from the ``review_dump`` and
``product_dump`` text files. A ``fraction`` below 1 loads a reproducible sample of the reviews.
"""

import logging
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starsift.operators import conversion
from starsift.plans import ingest
from starsift.plans.dashboard import dashboard_export
from starsift.plans.graph import graph_report
from starsift.plans.load import star_schema_summary, store_star_schema
from starsift.plans.maintenance import merged_products, merged_reviews
from starsift.plans.recommendations import recommend_products
from starsift.plans.semantics import synonym_search, word_vectors
from starsift.plans.sentiment import sentiment_analysis
from starsift.plans.text import product_pros_cons
from starsift.sessions import run_concurrently
from starsift.sources import dumps, files
from starsift.sources.feeds import read_feed
from starsift.sources.scratch import output_folder
from starsift.sources.stop_words import read_stop_word_lists
from starsift.sources.tables import (
    Tables,
    publish_tables,
    read_table,
    fingerprint_tables,
    write_table,
)

log = logging.getLogger(__name__)

TOP_BRANDS_FEED_SCHEMA = """
    place int, brand string, sales_volume bigint, avg_price double, estimated_revenue double,
    avg_rating double
"""

# Maps each model training stage to its evaluation metric and a SQL expression for its baseline.
QUALITY_METRICS = {
    "sentiment": ("auc", "0.5D"),
    "recommendations": ("rmse", "baseline_rmse"),
}


class StageTracker:
    """Track completed pipeline stages, with one marker file per stage next to the outputs.

    A marker records a fingerprint of the stage's inputs: the source files, or a specific run of the
    upstream stage. It is cleared before the stage starts and set only after the stage's last write.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def ensure(self, stage: str, fingerprint: str, task: Callable[[], object]) -> str:
        """Run the stage unless it is up to date, and return its run token for downstream stages."""
        marker_path = f"{self.output}/_progress/{stage}"
        saved_fingerprint, _, token = files.read_marker(
            self.spark, marker_path
        ).partition(" gave ")
        if saved_fingerprint == fingerprint and token:
            log.info("Stage %s has already finished", stage)
            return token
        files.write_text(self.spark, marker_path, "")
        task()
        token = uuid.uuid4().hex
        files.write_text(self.spark, marker_path, f"{fingerprint} gave {token}")
        return token


def load_dumps(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    review_dump: str | None = None,
    product_dump: str | None = None,
    fraction: float = 1.0,
) -> DataFrame:
    """Convert both dumps and load them into <output>/tables; return the tables' control totals."""
    output = output_folder(spark, output, "load_dumps")
    _convert_and_load(
        StageTracker(spark, output), tables, review_dump, product_dump, fraction
    )
    return star_schema_summary(spark, f"{output}/tables")


def carry_extra_fields(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    review_dump: str | None = None,
    product_dump: str | None = None,
) -> DataFrame:
    """Load both dumps, merge in the raw tables, and return the remaining undeclared fields.

    Loaded tables are written to <output>/tables and merged tables to <output>/merged. Undeclared
    fields are preserved when a review is updated, but dropped when a product is replaced.
    """
    output = output_folder(spark, output, "carry_extra_fields")
    loaded_path = f"{output}/tables"
    merged_path = f"{output}/merged"
    _convert_and_load(
        StageTracker(spark, output), tables, review_dump, product_dump, 1.0
    )
    reviews, products = run_concurrently(
        spark,
        lambda: merged_reviews(spark, loaded_path, tables, merged_path),
        lambda: merged_products(spark, loaded_path, tables, merged_path),
    )
    publish_tables(spark, merged_path, {"reviews": reviews, "products": products})

    def read_extra_fields(name: str, id_column: str) -> DataFrame:
        keys = lit(name).alias("table_name"), col(id_column).alias("record_id")
        return conversion.explode_other_fields(
            read_table(spark, merged_path, name), *keys
        )

    return read_extra_fields("reviews", "review_id").union(
        read_extra_fields("products", "listing_id")
    )


def dumps_to_dashboard(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    review_dump: str | None = None,
    product_dump: str | None = None,
    fraction: float = 1.0,
) -> DataFrame:
    """Convert both dumps, load them and export the dashboard; return the top-brands feed."""
    output = output_folder(spark, output, "dumps_to_dashboard")
    tracker = StageTracker(spark, output)
    load_token = _convert_and_load(tracker, tables, review_dump, product_dump, fraction)
    feeds_path = f"{output}/dashboard"
    tracker.ensure(
        "feeds",
        load_token,
        lambda: dashboard_export(spark, f"{output}/tables", feeds_path),
    )
    return read_feed(spark, f"{feeds_path}/top_brands", TOP_BRANDS_FEED_SCHEMA).drop(
        "avg_price"
    )


def full_analytics_refresh(
    spark: SparkSession,
    tables: Tables,
    output: str | None = None,
    review_dump: str | None = None,
    product_dump: str | None = None,
    fraction: float = 1.0,
) -> DataFrame:
    """Convert and load both dumps, run every analysis, and return one summary row per analysis.

    Each row holds the result's row count. For the two predictive models it also holds the metric
    name (``measure``), its hold-out value (``quality``) and a naive model's score (``baseline``).

    The analyses are independent and run concurrently. Each has its own folder under ``output``,
    and its main result is written to a table of the same name in ``<output>/results``.
    """
    output = output_folder(spark, output, "full_analytics_refresh")
    store = f"{output}/tables"
    results_path = f"{output}/results"
    tracker = StageTracker(spark, output)
    load_token = _convert_and_load(tracker, tables, review_dump, product_dump, fraction)
    stop_words_token = tracker.ensure(
        "stop_words",
        fingerprint_tables(spark, tables, "stop_words"),
        lambda: write_table(read_stop_word_lists(spark, tables), store, "stop_words"),
    )
    text_fingerprint = f"{load_token}+{stop_words_token}"

    def build_synonyms(folder: str) -> DataFrame:
        word_vectors(spark, store, folder)
        return synonym_search(spark, store, f"{folder}/model")

    analyses = {
        "dashboard": (
            load_token,
            lambda folder: dashboard_export(spark, store, folder),
        ),
        "keywords": (text_fingerprint, lambda _: product_pros_cons(spark, store)),
        "sentiment": (
            text_fingerprint,
            lambda folder: sentiment_analysis(spark, store, folder),
        ),
        "synonyms": (text_fingerprint, build_synonyms),
        "recommendations": (
            load_token,
            lambda folder: recommend_products(spark, store, folder),
        ),
        "graph": (load_token, lambda folder: graph_report(spark, store, folder)),
    }

    def run_analysis(name: str) -> DataFrame:
        fingerprint, job = analyses[name]
        folder = f"{output}/{name}"
        tracker.ensure(
            name, fingerprint, lambda: write_table(job(folder), results_path, name)
        )
        metric_name = metric_value = baseline = None
        if name in QUALITY_METRICS:
            metric_name = QUALITY_METRICS[name][0]
            metrics = read_table(spark, folder, "quality").selectExpr(
                *QUALITY_METRICS[name]
            )
            metric_value, baseline = metrics.first()
        return read_table(spark, results_path, name).agg(
            lit(name).alias("stage"),
            count("*").alias("row_count"),
            lit(metric_name).cast("string").alias("measure"),
            lit(metric_value).cast("double").alias("quality"),
            lit(baseline).cast("double").alias("baseline"),
        )

    summaries = run_concurrently(
        spark, *[partial(run_analysis, name) for name in analyses]
    )
    return reduce(DataFrame.unionByName, summaries)


def _convert_and_load(
    tracker: StageTracker,
    tables: Tables,
    review_dump: str | None,
    product_dump: str | None,
    fraction: float,
) -> str:
    spark, output = tracker.spark, tracker.output

    def ensure_converted(name: str, dump_path: str | None) -> str:
        table_name = ingest.LINE_TABLES[name]
        return tracker.ensure(
            f"convert_{name}",
            (
                files.fingerprint(spark, dump_path)
                if dump_path
                else fingerprint_tables(spark, tables, table_name)
            ),
            lambda: ingest.convert_dump(spark, tables, name, output, dump_path),
        )

    def read_converted(name: str) -> DataFrame:
        return dumps.read_records(spark, dumps.converted_folder(output, name))

    def load_tables() -> None:
        reviews = conversion.raw_reviews(read_converted("reviews"))
        products = conversion.raw_products(read_converted("products"))
        store_star_schema(reviews, products, f"{output}/tables", fraction)

    tokens = run_concurrently(
        spark,
        lambda: ensure_converted("reviews", review_dump),
        lambda: ensure_converted("products", product_dump),
    )
    return tracker.ensure("load", "+".join([*tokens, str(fraction)]), load_tables)
