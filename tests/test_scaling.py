"""Scalability tests for large, skewed tables: salting, range-partitioned ranking and query plans."""

import itertools
import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, spark_partition_id, when

from starsift.jobs import JOBS
from starsift.operators import kpis, ranking
from starsift.operators.balance import skew_join, many_to_many_join
from starsift.sources import scratch
from starsift.sources.tables import read_table
from tests.support import assert_same_rows, frame, get_executed_plan, as_tuples


@pytest.fixture(scope="module")
def skewed(unbroadcast):
    """Return two join inputs. In the first, a third of rows share a key and a tenth have null keys."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 7 > 0, row_id % 1000 + 1)
    right_df = unbroadcast.range(1200).select(
        (row_id % 800).alias("key"), row_id.alias("partner")
    )
    return unbroadcast.range(300_000).withColumn("key", key), right_df


def digest(df):
    return as_tuples(df.agg(count("*"), F.sum(F.hash(*df.columns))))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    left_df, right_df = skewed
    joined = skew_join(left_df, right_df, "key", how)
    assert "_salt" in get_executed_plan(joined)
    assert digest(joined) == digest(left_df.join(right_df, "key", how))


def test_left_hot_key_is_spread_across_partitions(skewed):
    with_partition_id = skew_join(*skewed, "key", "left_semi").withColumn(
        "task", spark_partition_id()
    )
    counts = [
        n
        for _, n in as_tuples(
            with_partition_id.groupBy("task").agg(count_if(col("key") == 0))
        )
    ]
    assert sum(counts) == 100_000
    assert max(counts) < 60_000


def test_right_hot_key_is_spread_across_partitions(skewed):
    skewed_df, small_df = skewed
    joined = many_to_many_join(small_df, skewed_df, "key")
    with_partition_id = joined.withColumn("task", spark_partition_id())
    counts = [
        n
        for _, n in as_tuples(
            with_partition_id.groupBy("task").agg(count_if(col("key") == 0))
        )
    ]
    assert max(counts) < 0.6 * sum(counts)
    assert digest(joined) == digest(small_df.join(skewed_df, "key"))


def test_many_to_many_join_salts_hot_keys_on_both_sides(skewed):
    left_df, _ = skewed
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") - 1)
    right_df = left_df.select(key.alias("key"), col("id").alias("partner"))
    left_df = left_df.withColumn("key", when(col("id") == 1, -1).otherwise(col("key")))
    joined = many_to_many_join(left_df, right_df, "key")
    assert re.search(
        r"SortMergeJoin \[key\S+, _salt\S+, _partner_salt", get_executed_plan(joined)
    )
    assert digest(joined) == digest(left_df.join(right_df, "key"))


def test_skew_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError):
        skew_join(*skewed, "key", "full")


def test_row_numbers_and_prefix_sums_span_range_partitions(unbroadcast):
    rng = random.Random(2)
    rows = [(key, rng.randrange(5)) for key in range(2000)]
    df = frame(unbroadcast, rng.sample(rows, len(rows)), "key int, amount bigint")

    numbered = ranking.with_row_numbers(df, [desc("amount"), "key"], "place")
    sorted_rows = sorted(rows, key=lambda row: -row[1])
    assert_same_rows(
        numbered, [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    )

    prefix_sums = ranking.with_exclusive_prefix_sum(df, ["key"], "amount", "before")
    expected_sums = itertools.accumulate((amount for _, amount in rows), initial=0)
    assert_same_rows(
        prefix_sums, [(*row, total) for row, total in zip(rows, expected_sums)]
    )
    assert "SinglePartition" not in get_executed_plan(numbered) + get_executed_plan(
        prefix_sums
    )


def test_reviews_are_column_pruned_and_aggregated_before_product_join(
    unbroadcast, shop
):
    tables = [read_table(unbroadcast, shop, name) for name in ("reviews", "products")]
    plan = get_executed_plan(kpis.get_top_brands(kpis.compute_listing_sales(*tables)))
    assert "struct<product_id:string,overall:double>" in plan
    assert "IsNotNull(brand)" in plan
    assert re.search(
        r"SortMergeJoin.*HashAggregate\(keys=\[product_id", plan, re.DOTALL
    )


@pytest.mark.parametrize(
    "job", ["all_products_pros_cons", "also_buy_recommendations", "category_top_brands"]
)
def test_window_group_limit_is_applied_before_shuffle(unbroadcast, shop, job):
    plan = get_executed_plan(JOBS[job](unbroadcast, shop))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


def test_nearest_neighbour_search_avoids_cross_join(unbroadcast, shop):
    plan = get_executed_plan(JOBS["nearest_vectors"](unbroadcast, shop))
    assert "WindowGroupLimit" in plan
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(3), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_root_falls_back_to_warehouse_dir():
    session = SimpleNamespace(conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"})
    assert scratch.shared_root(session) == "hdfs:///warehouse/starsift"
