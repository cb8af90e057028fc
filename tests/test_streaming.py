"""Test that streaming output is independent of batch boundaries, arrival order and restarts."""

import gzip
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from starsift import streaming
from starsift.jobs import JOBS
from starsift.operators.classifier import SentimentClassifier
from starsift.operators.reviews import split
from starsift.plans import ingest, load, maintenance, sentiment
from starsift.sources.models import load_model
from starsift.sources.tables import read_table, write_table
from starsift.sources.versions import KeyedTable, Snapshots
from starsift.streaming import deliveries, reports
from starsift.streaming.runner import ROCKSDB_STATE_SETTINGS, TriggerConfig
from tests.support import (
    append_table_file,
    assert_matches_sql,
    assert_same_rows,
    is_finite,
    as_tuples,
    sql,
    read_table_records,
    write_tables,
)

SOURCE_TABLES = {
    "stream_category_issues": "raw_reviews",
    "stream_top_users": "raw_reviews",
    "stream_daily_product_ratings": "raw_reviews",
    "stream_product_upsert": "raw_products",
}


def read_job_sql(job):
    return (Path(streaming.__file__).parent / "sql" / f"{job}.sql").read_text()


class OutOfOrderSource:
    """File source with rows in reverse order: two initial files, then a backdated one on ``complete``."""

    def __init__(self, spark, folder, dataset_dir, table, *static_tables):
        self.spark, self.table = spark, table
        self.tables = str(folder / "in")
        self.output = str(folder / "out")
        for name in static_tables:
            append_table_file(self.tables, name, read_table_records(dataset_dir, name))
        *initial_batches, self.late = np.array_split(
            read_table_records(dataset_dir, table)[::-1], 3
        )
        for batch in initial_batches:
            append_table_file(self.tables, table, batch)

    def run(self, job):
        return job(
            self.spark, self.tables, self.output, TriggerConfig(files_per_batch=1)
        )

    def complete(self, job):
        os.utime(append_table_file(self.tables, self.table, self.late), (0, 0))
        return self.run(job)

    def in_two_runs(self, job):
        self.run(job)
        return self.complete(job)


@pytest.mark.parametrize("job", SOURCE_TABLES)
def test_recovers_from_failure_between_write_and_commit(
    unbroadcast, odd_shop, tmp_path, monkeypatch, job
):
    source = OutOfOrderSource(
        unbroadcast, tmp_path, odd_shop, SOURCE_TABLES[job], "products"
    )
    original_publish = Snapshots.publish

    def publish_then_fail(table, batch, version):
        published = original_publish(table, batch, version)
        if version == 1:
            raise RuntimeError("stopped")
        return published

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Snapshots, "publish", publish_then_fail)
        source.run(JOBS[job])
    assert_matches_sql(source.complete(JOBS[job]), odd_shop, read_job_sql(job))
    assert not any(unbroadcast.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS)


def test_streamed_reviews_have_stable_ids_and_holdout_split(spark, odd_shop, tmp_path):
    source = OutOfOrderSource(spark, tmp_path, odd_shop, "raw_reviews")
    source.in_two_runs(deliveries.stream_clean_reviews)
    deliveries.stream_clean_reviews(spark, source.tables, str(tmp_path / "at-once"))
    reviews = read_table(spark, source.output, "reviews")
    assert_same_rows(reviews, read_table(spark, str(tmp_path / "at-once"), "reviews"))
    splits = dict(as_tuples(load.split_reviews(spark, source.output).drop("bucket")))
    holdout_ids = {row[0] for row in as_tuples(split(reviews)[1])}
    assert holdout_ids == {
        review_id for review_id, split_name in splits.items() if split_name == "test"
    }
    assert (
        len(splits) == reviews.count() and 0.12 < len(holdout_ids) / len(splits) < 0.28
    )


def test_ids_differing_after_nul_byte_are_not_deduplicated(spark, tmp_path):
    rows = [
        {"reviewer_id": id_, "asin": "A", "unix_review_time": 1}
        for id_ in ("a\0b", "a\0c", "a")
    ]
    assert (
        deliveries.stream_dedupe_reviews(
            spark, write_tables(tmp_path, raw_reviews=rows)
        ).count()
        == 3
    )


def test_batch_jobs_read_streamed_products_table(spark, odd_shop, tmp_path):
    streamed = deliveries.stream_product_upsert(spark, odd_shop, str(tmp_path))
    deduped = maintenance.dedupe_products(spark, str(tmp_path))
    assert_same_rows(
        deduped.select("product_id", "price"), streamed.select("product_id", "price")
    )
    write_table(
        read_table(spark, odd_shop, "products").limit(1), str(tmp_path), "products"
    )
    assert read_table(spark, str(tmp_path), "products").count() == 1


def test_leaderboard_does_full_scan_only_when_top_user_total_decreases(
    spark, tmp_path, monkeypatch
):
    reads, original_read = [], KeyedTable.read
    monkeypatch.setattr(
        KeyedTable, "read", lambda table: reads.append(table) or original_read(table)
    )

    def run_batch(votes):
        batch = [
            {"reviewer_id": user, "vote": str(vote)} for user, vote in votes.items()
        ]
        append_table_file(tmp_path / "in", "raw_reviews", batch)
        leaderboard = reports.stream_top_users(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        users = [row[1] for row in sorted(as_tuples(leaderboard))]
        return users[0], users[-1], len(reads)

    assert run_batch({f"u{n}": n for n in range(102)}) == ("u101", "u2", 0)
    assert run_batch({"u0": 500, "u50": 1}) == ("u0", "u3", 0)
    assert run_batch({"u0": -500}) == ("u101", "u2", 1)


def test_deduplicates_reviews_across_runs(unbroadcast, odd_shop, tmp_path):
    source = OutOfOrderSource(unbroadcast, tmp_path, odd_shop, "raw_reviews")
    deduped = as_tuples(source.in_two_runs(deliveries.stream_dedupe_reviews))
    columns = "reviewer_id, asin, unix_review_time, overall, review_text"
    input_rows = as_tuples(sql(odd_shop, f"SELECT {columns} FROM raw_reviews"))
    keys = {row[:3] for row in input_rows if None not in row[:3]}
    assert sorted(row[:3] for row in deduped) == sorted(keys)
    assert set(map(repr, deduped)) <= set(map(repr, input_rows))


def test_each_line_is_routed_to_exactly_one_output(spark, shop, tmp_path):
    converted = ingest.convert_review_dump(spark, shop)
    valid_rows = {row[0]: row[2:5] for row in as_tuples(converted)}
    expected = [
        (line_no, line_no in valid_rows, *valid_rows.get(line_no, [None] * 3))
        for (line_no,) in as_tuples(sql(shop, "SELECT line_no FROM review_lines"))
    ]
    source = OutOfOrderSource(spark, tmp_path, shop, "review_lines")
    assert_same_rows(source.in_two_runs(deliveries.stream_dump_ingest), expected)


def test_gzip_dumps_are_ingested_incrementally(spark, tmp_path):
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    # The second line is deliberately truncated.
    for name, text in {
        "monday": '{"asin": "A"}\n{"asi',
        "tuesday": "{'asin': 'B'}",
    }.items():
        (dump_dir / f"{name}.gz").write_bytes(gzip.compress(text.encode()))
        if name == "tuesday":
            os.utime(dump_dir / f"{name}.gz", (0, 0))
        actual = deliveries.stream_dump_ingest(
            spark, "", str(tmp_path / "out"), dump=str(dump_dir)
        )
    assert_same_rows(
        actual.select("is_good", "asin"), [(True, "A"), (False, None), (True, "B")]
    )


def test_product_sentiment_reuses_model_after_restart(
    unbroadcast, shop, tmp_path, monkeypatch
):
    source = OutOfOrderSource(
        unbroadcast, tmp_path, shop, "raw_reviews", "reviews", "stop_words"
    )
    source.run(reports.stream_product_sentiment)
    monkeypatch.setattr(
        reports, "train_classifier", lambda *_: pytest.fail("trained again")
    )
    actual = as_tuples(source.complete(reports.stream_product_sentiment))

    saved_model = load_model(
        unbroadcast, f"{source.output}/model", SentimentClassifier.load
    )
    raw_reviews = read_table(unbroadcast, shop, "raw_reviews").dropna(subset="asin")
    predictions = defaultdict(list)
    ratings = defaultdict(list)
    for _, product, _, overall, _, prediction in as_tuples(
        sentiment.score_delivery(saved_model, raw_reviews)
    ):
        predictions[product].append(prediction)
        ratings[product] += [overall] if is_finite(overall) else []
    expected = [
        (id_, len(preds), 100 * sum(preds) / len(preds))
        for id_, preds in predictions.items()
    ]
    assert_same_rows(actual, expected)
    score_rating_pairs = [
        (score, np.mean(ratings[product]))
        for product, count, score in actual
        if count >= 5
    ]
    assert np.corrcoef(*zip(*score_rating_pairs))[0, 1] > 0
