"""Ranks, row numbers and running totals that avoid sorting a large table in a single partition.

Every sort order must be a total order; otherwise tied rows are ranked nondeterministically.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starsift.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def with_rank(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Prepend a ``place`` rank column. The input must be small enough for a single partition."""
    return df.select(row_number().over(Window.orderBy(*order_by)).alias("place"), "*")


def top_n(df: DataFrame, count: int, order_by: SortOrder) -> DataFrame:
    """Return the top ``count`` rows with a ``place`` rank. Each task emits only its local top N."""
    return with_rank(df.orderBy(*order_by).limit(count), order_by)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], count: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``count`` rows per group with a ``place`` rank.

    Spark also applies the limit before the shuffle, so each task emits at most ``count`` rows per
    group, regardless of group size.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= count)


def with_row_numbers(
    df: DataFrame, order_by: SortOrder, output_column: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers in the given sort order.

    The sort range-partitions the data. Rows are numbered within each partition, and only partition
    sizes and starting positions are collected to compute the global offsets.
    """
    position_columns = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(position_columns), "numbered"
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_position")).collect()
    )
    offsets = {}
    for partition_id, row_count, first_position in sorted(partition_stats):
        offsets[partition_id] = start - first_position
        start += row_count
    return sorted_df.withColumn(
        output_column, col("_position") + _lookup_by_partition(offsets)
    ).drop(*position_columns)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: SortOrder, count: str, output_column: str
) -> DataFrame:
    """Add the sum of the integer column ``count`` over all preceding rows in the sort order."""
    # Range boundaries are sampled, so materialize to keep them consistent across both passes.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    materialized = materialize(partitioned, "running-total")
    offsets, total = {}, 0
    for partition_id, partition_sum in sorted(
        materialized.groupBy("_range").sum(count).collect()
    ):
        offsets[partition_id] = total
        total += partition_sum
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = _lookup_by_partition(offsets) + F.sum(count).over(window) - col(count)
    return materialized.withColumn(output_column, prefix_sum).drop("_range")


def _lookup_by_partition(values_by_partition: dict[int, int]) -> Column:
    """Look up the value for each row's range partition in a single array literal."""
    values = [
        values_by_partition.get(index, 0)
        for index in range(max(values_by_partition, default=0) + 1)
    ]
    return from_json(lit(str(values)), "array<bigint>")[col("_range")]
