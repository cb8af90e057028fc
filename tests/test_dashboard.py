import csv
import itertools
import math

from pyspark.sql import functions as F

from starsift.operators import kpis
from starsift.plans import dashboard
from starsift.sources.feeds import write_feed
from tests.support import (
    assert_matches_sql,
    frame,
    as_dicts,
    as_tuples,
    sql,
    write_tables,
)

EXACT_REACH_SQL = """
    SELECT brand, count(*) AS sales_volume, count(DISTINCT user_id) AS reviewer_estimate
    FROM reviews JOIN products USING (product_id)
    WHERE brand <> ''
    GROUP BY brand
"""


def read_csv_feed(folder):
    (csv_path,) = folder.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.DictReader(csv_file))


def test_export_overwrites_each_feed_with_single_sorted_csv(
    spark, shop, odd_shop, tmp_path
):
    dashboard.dashboard_export(spark, shop, str(tmp_path))
    exported = as_dicts(dashboard.dashboard_export(spark, odd_shop, str(tmp_path)))
    for name, (subject_column, *_) in dashboard.FEED_SUMMARIES.items():
        report_rows = [row for row in exported if row["report"] == name]
        csv_rows = [
            (int(row["place"]), row[subject_column])
            for row in read_csv_feed(tmp_path / name)
        ]
        assert csv_rows == sorted(
            (row["place"], row["subject"] or "") for row in report_rows
        )


def test_feed_round_trips_nulls_and_special_characters(spark, tmp_path):
    fragments = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "null",
        "😀",
    ]
    subjects = [
        None,
        *sorted(set(map("".join, itertools.product(fragments, repeat=3)))),
    ]
    rows = [(rank, subject, 0.5) for rank, subject in enumerate(subjects)]
    report_df = frame(spark, rows, "place int, subject string, measure double")
    assert as_tuples(write_feed(report_df, str(tmp_path))) == rows


def test_duplicate_listings_inflate_sales_and_metrics_round_half_up(spark, tmp_path):
    tables = write_tables(
        tmp_path,
        reviews=[
            {"review_id": 1, "product_id": "P", "overall": 1.005, "helpful_votes": 0}
        ],
        products=[
            {"listing_id": n, "product_id": "P", "brand": "Acme", "price": 2.675}
            for n in range(3)
        ],
    )
    assert as_tuples(dashboard.top_brands(spark, tables)) == [
        (1, "Acme", 3, 2.68, 8.03, 1.01)
    ]
    assert as_tuples(dashboard.brand_revenue_deduplicated(spark, tables)) == [
        ("Acme", 1, 2.68, 3, 8.03)
    ]


def test_brand_reviews_view_matches_best_rated_brands(spark, shop):
    best_brands_df = dashboard.best_rated_brands(spark, shop).orderBy("place")
    view_result_df = spark.sql("""
        SELECT brand, count(*) AS ratings, round(avg(overall), 2) AS mean
        FROM brand_reviews GROUP BY brand HAVING ratings > 20 ORDER BY mean DESC, brand LIMIT 5
    """)
    assert as_tuples(
        best_brands_df.select("brand", "review_count", "rating")
    ) == as_tuples(view_result_df)


def test_reach_is_exact_for_small_brands(
    spark, unbroadcast, shop, odd_shop, empty_shop
):
    for session, tables in [
        (spark, shop),
        (unbroadcast, odd_shop),
        (spark, empty_shop),
    ]:
        assert_matches_sql(
            dashboard.approx_brand_reach(session, tables), tables, EXACT_REACH_SQL
        )


def test_large_brand_reach_is_within_tolerance_and_ignores_duplicates(spark):
    listings = [(str(n), "large") for n in range(50)] + [("anonymous", "unknown")]
    products_df = frame(spark, listings, "product_id string, brand string")
    reviews_df = spark.range(60_000).selectExpr(
        "string(id % 50) product_id", "string(id) user_id"
    )
    reviews_df = reviews_df.union(
        frame(spark, [("anonymous", None)], "product string, user string")
    )

    def estimate_reach(df):
        return dict(
            as_tuples(kpis.estimate_brand_reach(df, products_df).drop("sales_volume"))
        )

    estimates = estimate_reach(reviews_df)
    assert math.isclose(estimates["large"], 60_000, rel_tol=0.04)
    assert estimates["unknown"] == 0
    assert (
        estimate_reach(reviews_df.union(reviews_df).repartition(5, F.hash("user_id")))
        == estimates
    )


def test_sampled_category_estimates_are_within_error_bounds(spark, shop):
    exact_stats_sql = """
        SELECT main_cat, count(*), avg(overall), stddev(overall), avg((overall < 3)::INT)
        FROM reviews
        JOIN (FROM products QUALIFY listing_id = min(listing_id) OVER (PARTITION BY product_id))
            USING (product_id)
        WHERE isfinite(overall) GROUP BY main_cat HAVING count(*) >= 1000
    """
    estimates = {
        row[0]: row[1:]
        for row in as_tuples(dashboard.sampled_category_issues(spark, shop))
    }
    large_categories = as_tuples(sql(shop, exact_stats_sql))
    assert large_categories
    for category, count, mean, stddev, negative_rate in large_categories:
        sample_size, estimated_count, sample_mean, sample_negative_rate = estimates[
            category
        ]
        assert estimated_count == 20 * sample_size
        assert abs(estimated_count - count) <= 5 * math.sqrt(19 * count)
        assert abs(sample_mean - mean) <= 5 * stddev / math.sqrt(sample_size)
        assert abs(sample_negative_rate - negative_rate) <= 2.5 / math.sqrt(sample_size)


def test_all_finite_values_are_aggregated_without_double_rounding(spark, tmp_path):
    values = {
        "a": 8e307,
        "b": 1e30,
        "c": 1e17,
        "d": 1e15,
        "e": 1.005,
        "f": 1.0049999999,
    }
    tables = write_tables(
        tmp_path,
        reviews=[
            {"product_id": id_, "overall": value} for id_, value in values.items()
        ],
        products=[
            {"product_id": id_, "brand": id_, "price": value}
            for id_, value in values.items()
        ],
    )
    rounded = values | {"e": 1.01, "f": 1.0}
    expected = [
        (rank, id_, 1, *[rounded[id_]] * 3) for rank, id_ in enumerate(values, 1)
    ]
    assert as_tuples(dashboard.top_brands(spark, tables)) == expected
