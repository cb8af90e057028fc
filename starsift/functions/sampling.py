"""Deterministic sampling and train/test splits based on a hash of the row key.

Unlike ``DataFrame.sample`` and ``randomSplit``, row selection is stable across clusters, task
retries and table growth, and requires no shuffle or caching.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, pmod, substring, xxhash64

SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42
SAMPLE_RESOLUTION = 1_000_000_000

SPLIT_SEED = 1234
SPLIT_BUCKETS = 10_000
TRAINING_BUCKETS = 8_000


def is_sampled(
    key: Column, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> Column:
    """Return true for about ``fraction`` of all keys. A larger fraction selects a superset."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The sample fraction must be between 0 and 1, not {fraction}")
    bucket = pmod(xxhash64(lit(seed), key), lit(SAMPLE_RESOLUTION))
    return bucket < round(fraction * SAMPLE_RESOLUTION)


def split_bucket(key: Column, seed: int = SPLIT_SEED) -> Column:
    """Hash ``<key>:<seed>`` to a bucket below 10,000, using MD5 so other tools can reproduce it."""
    digest = md5(concat(key.cast("string"), lit(f":{seed}")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % SPLIT_BUCKETS).cast(
        "int"
    )


def is_held_out(key: Column, seed: int = SPLIT_SEED) -> Column:
    """Return true for the 20% of keys in the test set. Null keys go to the training set."""
    return (split_bucket(key, seed) >= TRAINING_BUCKETS).eqNullSafe(True)
