import gzip
import json
import math

import pytest

from starsift.plans import ingest, refresh
from starsift.plans.dashboard import dashboard_export
from starsift.plans.text import product_pros_cons
from tests.odd_rows import PRODUCT_LINES, REVIEW_LINES
from tests.support import (
    append_table_file,
    assert_same_rows,
    make_line_records,
    as_tuples,
    sql,
    write_tables,
)

EDGE_CASE_TOP_BRANDS = [(1, "Acme", 8, 12.02, 4.0), (2, "Bolt", 1, None, 4.5)]


def stop(*_):
    raise RuntimeError("stopped")


def test_loosely_typed_records_are_loaded_and_exported(spark, odd_shop, tmp_path):
    assert (
        as_tuples(refresh.dumps_to_dashboard(spark, odd_shop, str(tmp_path)))
        == EDGE_CASE_TOP_BRANDS
    )
    assert len(list(tmp_path.glob("dashboard/*/*.csv"))) == 3
    products_query = (
        "SELECT sales_rank, description, other_fields FROM products ORDER BY listing_id"
    )
    assert as_tuples(sql(tmp_path / "tables", products_query)) == [
        ("#1", None, None),
        (None, ["one paragraph"], None),
        (None, None, '{"details":{"Size":[1,{"deep":true}]}}'),
    ]


def test_gzip_dumps_are_reloaded_when_sample_fraction_changes(spark, tmp_path):
    dumps = {
        tmp_path / "reviews.gz": REVIEW_LINES,
        tmp_path / "products.gz": PRODUCT_LINES,
    }
    for file, lines in dumps.items():
        file.write_bytes(gzip.compress("\n".join(lines).encode()))
    args = (spark, str(tmp_path), str(tmp_path / "out"), *map(str, dumps))

    expected = [
        ("reviews", 6, 3, 2, 3.0),
        ("products", 3, None, 2, 3.005),
        ("users", 4, 3, None, None),
    ]
    assert_same_rows(refresh.load_dumps(*args), expected)
    assert (
        as_tuples(refresh.load_dumps(*args, fraction=0).select("row_count"))
        == [(0,)] * 3
    )


def test_refresh_resumes_after_failure_and_detects_new_input(
    spark, odd_shop, tmp_path, monkeypatch
):
    tables = str(tmp_path / "in")
    output = str(tmp_path / "out")
    for table in ingest.LINE_TABLES.values():
        append_table_file(tables, table, sql(odd_shop, f"FROM {table}").to_pylist())
    original_store = refresh.store_star_schema

    def store_partial_then_fail(reviews, *args):
        original_store(reviews.limit(1), *args)
        stop()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(refresh, "store_star_schema", store_partial_then_fail)
        refresh.dumps_to_dashboard(spark, tables, output)
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "convert_dump", stop)
        assert (
            as_tuples(refresh.dumps_to_dashboard(spark, tables, output))
            == EDGE_CASE_TOP_BRANDS
        )

    append_table_file(
        tables,
        "review_lines",
        [{"line_no": 99, "line_text": '{"asin": "12", "overall": 1}'}],
    )
    assert (2, "Cobalt", 1, 3.0, 1.0) in as_tuples(
        refresh.dumps_to_dashboard(spark, tables, output)
    )


def test_full_refresh_reruns_only_failed_stage(spark, shop, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(refresh, "product_pros_cons", stop)
        refresh.full_analytics_refresh(spark, shop, str(tmp_path))
    for completed in (
        "store_star_schema",
        "sentiment_analysis",
        "recommend_products",
        "graph_report",
    ):
        monkeypatch.setattr(refresh, completed, stop)

    stages = {
        row[0]: row[1:]
        for row in as_tuples(refresh.full_analytics_refresh(spark, shop, str(tmp_path)))
    }
    assert stages.keys() == {file.stem for file in (tmp_path / "results").iterdir()}
    assert len(stages) == 6 and all(row_count for row_count, *_ in stages.values())
    assert stages["sentiment"][1] == "auc" and stages["sentiment"][2] > 0.7
    assert stages["recommendations"][1] == "rmse"
    assert stages["recommendations"][2] < 1.5 * stages["recommendations"][3]
    for stage, job in {
        "dashboard": dashboard_export,
        "keywords": product_pros_cons,
    }.items():
        assert_same_rows(
            sql(tmp_path / "results", f"FROM {stage}"), job(spark, f"{tmp_path}/tables")
        )


def test_undeclared_fields_are_preserved_through_load_and_merges(spark, tmp_path):
    review = {
        "reviewerID": "u",
        "asin": "A",
        "unixReviewTime": 5,
        "image": ["x"],
        "gone": None,
    }
    tables = write_tables(
        tmp_path,
        review_lines=make_line_records(
            [repr(review), "{'asin': 'B', 'ASIN': '<b>', 'odd': nan}"]
        ),
        product_lines=make_line_records(
            ['{"asin": "A", "fit": "old"}', '{"asin": "B", "details": {"k": 1}}']
        ),
        raw_reviews=[
            {"reviewer_id": "u", "asin": "A", "unix_review_time": 5, "overall": 1.0}
        ],
        raw_products=[{"line_no": 1, "asin": "A"}],
    )
    actual = [
        (*row[:4], json.loads(row[4]))
        for row in as_tuples(refresh.carry_extra_fields(spark, tables))
    ]
    expected = [
        ("reviews", 1, "image", None, ["x"]),
        ("reviews", 2, "ASIN", "<b>", "<b>"),
        ("reviews", 2, "odd", None, math.nan),
        ("products", 2, "details", None, {"k": 1}),
    ]
    assert_same_rows(actual, expected)
