"""Improve parallelism by repartitioning small inputs and salting skewed join keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from starsift.sessions import estimated_bytes, is_broadcastable, parallelism

SALT = "_salt"
RIGHT_SALT = "_partner_salt"

# Inputs in this size range are worth parallelizing but may have too few row groups to split.
MIN_REPARTITION_BYTES = 128 << 10
MIN_REPARTITION_BYTES_PER_CORE = 32 << 10
MAX_SPREAD_BYTES_PER_CORE = 16 << 20

# Hot keys are detected from a sample. Sampling only affects partitioning, never the join result.
KEY_SAMPLE_FRACTION = 0.005
ROWS_PER_SALT = 10_000
# No key outside the 500 most frequent can account for more than 1/500 of the rows.
MAX_HOT_KEYS = 500


def repartition_if_small(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across cores before expensive per-row work.

    Large inputs are returned unchanged. So are streams, which have no size estimate, unless
    ``like`` provides a table representative of their micro-batches.
    """
    like = df if like is None else like
    if like.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(like)
    if MIN_REPARTITION_BYTES < size_bytes < cores * MAX_SPREAD_BYTES_PER_CORE:
        return df.repartition(min(cores, size_bytes // MIN_REPARTITION_BYTES_PER_CORE))
    return df


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Apply ``repartition_if_small`` if there are fewer input files than cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition_if_small(df) if len(df.inputFiles()) < cores else df


class HotKeys:
    """Detects and salts join key values that are too frequent for a single task.

    Detection runs lazily when a join first needs it, and the result is cached.
    """

    def __init__(self, df: DataFrame, keys: str | Sequence[str], salt_col: str = SALT):
        self._rows = df
        self._salt = salt_col
        self._keys = [keys] if isinstance(keys, str) else list(keys)

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Equi-join on the keys, salting hot keys unless either side can be broadcast."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A {how} join would return replicated rows more than once"
            )
        if is_broadcastable(right) or is_broadcastable(left):
            return left.join(right, self._keys, how)
        salted = self.scatter(left).join(self.replicate(right), self.join_keys, how)
        return salted.drop(self._salt)

    @property
    def join_keys(self) -> list[str]:
        """The join columns, including the salt column if there are hot keys."""
        return [*self._keys, self._salt] if self._row_counts else self._keys

    def scatter(self, df: DataFrame) -> DataFrame:
        """Salt each hot-key row by hashing its content, so task retries are deterministic."""
        if not self._row_counts:
            return df
        salt = pmod(F.hash(*df.columns), self._salts())
        return df.withColumn(self._salt, self._if_hot(salt))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot-key row once per salt value."""
        if not self._row_counts:
            return df
        salts = sequence(lit(0), self._if_hot(self._salts() - 1))
        return df.withColumn(self._salt, explode(salts))

    @cached_property
    def _row_counts(self) -> dict[int, float]:
        """The estimated row count of each hot key, indexed by key hash."""
        if is_broadcastable(self._rows):
            return {}
        hot_key_counts = (
            self._rows.sample(KEY_SAMPLE_FRACTION, seed=0)
            .groupBy(xxhash64(*self._keys))
            .agg((count("*") / KEY_SAMPLE_FRACTION).alias("rows"))
            .filter(col("rows") > ROWS_PER_SALT)
        )
        return dict(hot_key_counts.orderBy(desc("rows")).take(MAX_HOT_KEYS))

    def _salts(self) -> Column:
        required_salts = math.ceil(max(self._row_counts.values()) / ROWS_PER_SALT)
        return lit(min(required_salts, 4 * parallelism(self._rows.sparkSession)))

    def _if_hot(self, value: Column) -> Column:
        return when(xxhash64(*self._keys).isin(*self._row_counts), value).otherwise(0)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames whose left side may be heavily skewed on the join key.

    Hot keys are salted because AQE cannot split a skewed partition when the other side comes
    directly from an aggregation, as most lookups here do. ``left`` should include a column that
    distinguishes its rows. Pass ``like`` to detect hot keys from a cheaper table with the same
    keys as ``left``.
    """
    return HotKeys(left if like is None else like, keys).join(left, right, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: str | Sequence[str]
) -> DataFrame:
    """Inner equi-join two DataFrames where either or both may be skewed on the join key.

    Each side is salted independently, so a key that is hot on both is joined in a grid of tasks.
    """
    if is_broadcastable(right) or is_broadcastable(left):
        return skew_join(left, right, keys)
    left_hot = HotKeys(left, keys)
    right_hot = HotKeys(right, keys, RIGHT_SALT)
    on = list(dict.fromkeys(left_hot.join_keys + right_hot.join_keys))
    salted = right_hot.replicate(left_hot.scatter(left)).join(
        left_hot.replicate(right_hot.scatter(right)), on
    )
    return salted.drop(SALT, RIGHT_SALT)
