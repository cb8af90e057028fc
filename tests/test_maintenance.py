import pytest
from pyspark.sql.functions import assert_true, col, lit

from starsift.operators import merging
from starsift.plans import dashboard, maintenance
from starsift.sources import files
from starsift.sources.tables import read_table, write_table
from starsift.sources.versions import KeyedTable, Snapshots
from tests.support import assert_same_rows, frame, as_tuples, sql, write_tables


def test_product_upsert_is_idempotent(spark, odd_shop, tmp_path):
    maintenance.upsert_products(spark, odd_shop, str(tmp_path))
    merged_df = read_table(spark, str(tmp_path), "products")
    replayed_df = merging.merge_products(
        merged_df, read_table(spark, odd_shop, "raw_products")
    )
    assert_same_rows(replayed_df.drop("origin"), merged_df)
    assert_same_rows(
        sql(tmp_path, "SELECT line_no FROM rejected_products"),
        sql(odd_shop, "SELECT line_no FROM raw_products WHERE asin IS NULL"),
    )


def test_review_upsert_is_idempotent(spark, odd_shop, tmp_path):
    maintenance.upsert_reviews(spark, odd_shop, str(tmp_path))
    merged_df = read_table(spark, str(tmp_path), "reviews")
    deduplicated_df = merging.deduplicate_reviews(
        read_table(spark, odd_shop, "raw_reviews")
    )
    assert_same_rows(
        merging.merge_reviews(merged_df, deduplicated_df).drop("origin"), merged_df
    )
    null_key_predicate = (
        "reviewer_id IS NULL OR asin IS NULL OR unix_review_time IS NULL"
    )
    assert_same_rows(
        sql(tmp_path, "SELECT reviewer_id, asin, vote FROM rejected_reviews"),
        sql(
            odd_shop,
            f"SELECT reviewer_id, asin, vote FROM raw_reviews WHERE {null_key_predicate}",
        ),
    )


def test_reviewer_merge_is_idempotent(spark, odd_shop):
    merged_df = maintenance.merge_reviewers(spark, odd_shop)
    replayed_df = merging.merge_users(
        merged_df, read_table(spark, odd_shop, "raw_reviews")
    )
    assert_same_rows(replayed_df, merged_df.withColumn("origin", lit("stored")))


def test_upsert_updates_existing_review_with_cleaned_text(spark, tmp_path):
    merge_key = {"reviewer_id": "u", "asin": "P", "unix_review_time": 5}
    tables = write_tables(
        tmp_path / "in",
        reviews=[
            {"review_id": 9, "user_id": "u", "product_id": "P", "unix_review_time": 5}
        ],
        raw_reviews=[
            {**merge_key, "vote": "2", "overall": 5.0, "review_text": "fewer votes"},
            {
                **merge_key,
                "vote": "1,000",
                "overall": 1.0,
                "review_text": "<b>most</b>  votes",
            },
        ],
    )
    maintenance.upsert_reviews(spark, tables, str(tmp_path))
    merged_df = read_table(spark, str(tmp_path), "reviews")
    assert as_tuples(merged_df.select("review_id", "overall", "review_text")) == [
        (9, 1.0, "most votes")
    ]


def test_in_place_upserts_accumulate_until_table_is_overwritten(spark, tmp_path):
    tables = write_tables(
        tmp_path / "shop",
        products=[{"listing_id": 1, "product_id": "old", "brand": "stored"}],
        raw_products=[{"line_no": 1, "asin": "monday", "brand": "first"}],
    )
    next_batch = write_tables(
        tmp_path / "later", raw_products=[{"line_no": 1, "asin": "tuesday"}]
    )

    def get_product_brands():
        return dict(
            as_tuples(
                maintenance.dedupe_products(spark, tables).select("product_id", "brand")
            )
        )

    maintenance.upsert_products(spark, tables, tables)
    write_table(read_table(spark, next_batch, "raw_products"), tables, "raw_products")
    maintenance.upsert_products(spark, tables, tables)
    assert get_product_brands() == {"old": "stored", "monday": "first", "tuesday": None}
    assert as_tuples(sql(tables, "SELECT product_id FROM products")) == [("old",)]

    write_table(read_table(spark, next_batch, "products"), tables, "products")
    assert get_product_brands() == {}


def test_apply_delivery_updates_all_tables_atomically(
    spark, odd_shop, tmp_path, monkeypatch
):
    store = str(tmp_path / "store")
    table_names = ("reviews", "products", "reviewers")
    first_result = as_tuples(maintenance.apply_delivery(spark, odd_shop, output=store))
    dashboard_rows, table_stats = (
        [row for row in first_result if (row[0] == "store") == is_store]
        for is_store in (False, True)
    )
    assert_same_rows(dashboard_rows, dashboard.dashboard_export(spark, store))
    merge_jobs = (
        maintenance.upsert_reviews,
        maintenance.upsert_products,
        maintenance.merge_reviewers,
    )
    for (_, _, table_name, row_count, inserted_count, _), merge_job in zip(
        sorted(table_stats), merge_jobs
    ):
        origins = [
            origin
            for (origin,) in as_tuples(merge_job(spark, odd_shop).select("origin"))
        ]
        assert row_count == len(origins) == read_table(spark, store, table_name).count()
        assert inserted_count == len(origins) - origins.count("stored") - origins.count(
            "updated"
        )
    for name in table_names[:2]:
        ids = [row[0] for row in as_tuples(read_table(spark, store, name))]
        assert len(set(ids) - {None}) == len(ids)

    new_record = {
        "reviewer_id": "new",
        "asin": "new",
        "unix_review_time": 1,
        "line_no": 1,
    }
    next_batch = write_tables(
        tmp_path / "later", raw_reviews=[new_record], raw_products=[new_record]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        maintenance.apply_delivery(spark, store, next_batch, store)
    replayed_df = maintenance.apply_delivery(spark, store, odd_shop, store)
    assert_same_rows(
        replayed_df, dashboard_rows + [(*row[:4], 0.0, None) for row in table_stats]
    )


def test_failed_publish_keeps_previous_snapshot_current(spark, tmp_path):
    table = Snapshots(spark, str(tmp_path))
    table.publish(spark.range(3))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 90, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.publish(failing_df)
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert table.read().count() == 5


def test_upserts_are_consistent_across_compactions_and_replays(spark, tmp_path):
    schema_ddl = "key string, value int"
    schema = frame(spark, [], schema_ddl).schema
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], compact_every=3)
    batches = [
        {"a": 1, None: 2},
        {"a": 3, "b": 4},
        {"b": None},
        {None: 5},
        {"c": 6, None: 7},
    ]
    expected = {}
    for version, batch in enumerate(batches):
        expected |= batch
        table.upsert(frame(spark, batch.items(), schema_ddl), version)
        table.upsert(frame(spark, [("replayed", 0)], schema_ddl), version)
        assert_same_rows(table.read(), list(expected.items()))
