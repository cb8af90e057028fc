"""Near-duplicate detection with SimHash (Charikar, 2002) fingerprints and Hamming distance."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, length, struct, to_json
from xxhash import xxh64_intdigest

from starsift.llm.tasks import make_arrow_udf
from starsift.llm.vantage import SHARD_SIZE, build_hamming_edges
from starsift.operators.balance import skew_join
from starsift.operators.components import connected_components
from starsift.operators.ranking import top_n_per_group
from starsift.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# The largest batch whose per-bit counts cannot overflow a uint16.
SHINGLES_PER_COUNT = 65_535


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a UTF-8 text's signed SimHash: the bits set in over half of its XXH64 shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_words``
    words is treated as a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    starts = range(min(shingle_words, len(words)))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in starts)))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Null texts are treated as empty, and rows with a null id are dropped. Rows with
    duplicate ids are all kept, each grouped by its own text.
    """
    kernel = partial(_simhash_batch, shingle_words=shingle_words)
    simhash_udf = make_arrow_udf(documents.sparkSession, kernel, "long")
    fingerprints = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        simhash_udf(col("text").cast("binary")).alias("fingerprint"),
    )
    return group_fingerprints(
        materialize(fingerprints, "simhashes"), max_distance, shard_size
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated first, so each distinct value is searched only once.
    """
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), count("*").alias("copies")
        ),
        "distinct-simhashes",
    )
    edges = materialize(
        build_hamming_edges(vertices, max_distance, shard_size), "simhash-links"
    )
    groups = (
        vertices.join(connected_components(edges), "id", "left")
        .filter((col("copies") > 1) | col("component_id").isNotNull())
        .select("fingerprint", coalesce("component_id", "id").alias("component_id"))
    )
    joined = skew_join(
        fingerprints, materialize(groups, "groups"), "fingerprint", "left"
    )
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving its columns.

    Rows with a null id are dropped. For duplicate ids, the row with the longest text is kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    duplicates = materialize(
        id_stats.filter(~col("stays") | (col("rows") > 1)), "duplicates"
    )
    rows = documents.select("doc_id", struct("*").alias("row")).dropna(subset="doc_id")
    deduplicated = rows.join(duplicates, "doc_id", "left_anti")
    if not (repeated_ids := duplicates.filter("stays")).isEmpty():
        order_by = [length("row.text").desc(), to_json("row")]
        longest_rows = top_n_per_group(
            rows.join(repeated_ids, "doc_id", "left_semi"), ["doc_id"], 1, order_by
        )
        deduplicated = deduplicated.unionByName(longest_rows.drop("place"))
    return deduplicated.select("row.*")


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [simhash(text.as_py() or b"", shingle_words) for text in texts], pa.int64()
    )
