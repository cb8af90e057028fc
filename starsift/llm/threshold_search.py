"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor (2001).

Candidates are hash-partitioned into shards and queries into blocks, and each task pairs one block
with one shard. It sorts the shard along every dimension and scans each list in descending order for
positive query components and ascending order for negative ones. The values at the current scan depth
give an upper bound on the score of any unseen candidate, so a query terminates early once its k-th
result reaches that bound. Spark then merges the per-shard results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from starsift.llm.tasks import map_groups
from starsift.operators.ranking import top_n_per_group

CANDIDATES_PER_SHARD = 8192
QUERIES_PER_BLOCK = 8192
# Number of queries batched into one scan of the sorted lists, sharing each candidate lookup.
QUERIES_PER_SCAN = 128
INT64_LIMITS = np.iinfo(np.int64)

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x). Return null if any is null, NaN or infinite."""
    is_valid = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    shard_size: int = CANDIDATES_PER_SHARD,
    block_size: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``id`` and ``score`` for each query's top ``count`` candidates.

    Both inputs need an integer ``id`` and a ``vector`` of integers. A query never matches its own
    id, and ties are broken by ascending id. Rows with a null id or vector are dropped, and duplicate
    ids keep the smallest vector. Null and missing components are treated as zero. Scores are clamped
    to the int64 range.
    """
    queries = _deduplicate_by_id(queries)
    candidates = _deduplicate_by_id(candidates)
    num_blocks = max(1, math.ceil(queries.count() / block_size))
    num_shards = max(1, math.ceil(candidates.count() / shard_size))
    tiles = _replicate_to_tiles(
        queries, True, ("block", num_blocks), ("shard", num_shards)
    ).unionByName(
        _replicate_to_tiles(
            candidates, False, ("shard", num_shards), ("block", num_blocks)
        )
    )
    tiles = tiles.withColumn("tile", col("block") * num_shards + col("shard"))
    num_tasks = min(num_blocks * num_shards, 1 << 20)
    partitioned = tiles.drop("block", "shard").repartition(2 * num_tasks, "tile")
    matches = map_groups(
        partitioned, ["tile"], partial(_search_tile, count=count), MATCH_SCHEMA
    )
    top_k = top_n_per_group(matches, ["query_id"], count, [desc("score"), "id"])
    return top_k.select("query_id", col("place").alias("rank"), "id", "score")


class SortedLists:
    """Index over one shard's id-ordered vectors, with one value-sorted list per dimension.

    Matches are ranked by a single sort key: score times shard size, plus a tie-breaker favoring
    smaller ids. The id order thus acts as one more sorted list, so the bound also handles ties.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, max_score: int):
        self.ids = ids
        self.size = len(ids)
        # Doubles multiply fastest, and are exact for integers of up to 53 bits.
        self.kind = np.float64 if (max_score + 2) * self.size < 1 << 53 else object
        self.no_match = -(max_score + 2) * self.size
        self.rising = np.argsort(vectors, axis=0)
        self.vectors = vectors.astype(self.kind)
        self.values = np.take_along_axis(self.vectors, self.rising, axis=0)
        self.pairs_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, candidate ids and scores of each query's top matches, unsorted."""
        queries = queries.astype(self.kind)
        top_k = np.full((len(queries), count), self.no_match, self.kind)
        is_seen = np.zeros(self.size, bool)
        active, depth = np.arange(len(queries)), 0
        while len(active):
            next_depth = min(self.size, max(1, 2 * depth))
            candidates = self._read(queries[active], depth, next_depth)
            candidates = candidates[~is_seen[candidates]]
            is_seen[candidates] = True
            sort_keys = self._ranked(
                queries[active] @ self.vectors[candidates].T, candidates
            )
            sort_keys[query_ids[active, None] == self.ids[candidates]] = self.no_match
            self.pairs_scored += sort_keys.size
            top_k[active] = np.partition(np.hstack([top_k[active], sort_keys]), -count)[
                :, -count:
            ]
            if is_seen.all():
                break
            depth = next_depth
            active = active[
                top_k[active].min(axis=1) < self._bound(queries[active], depth)
            ]

        query_indices, match_indices = np.nonzero(top_k > self.no_match)
        match_keys = top_k[query_indices, match_indices]
        positions = self.size - 1 - (match_keys % self.size).astype(np.int64)
        return (
            query_ids[query_indices],
            self.ids[positions],
            (match_keys // self.size).astype(np.int64),
        )

    def _read(self, queries: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the distinct candidate positions at depths [start, stop) of the scanned lists."""
        lowest = self.rising[start:stop, (queries < 0).any(axis=0)]
        highest = self.rising[::-1][start:stop, (queries > 0).any(axis=0)]
        return np.unique(
            np.concatenate([lowest.ravel(), highest.ravel(), np.arange(start, stop)])
        )

    def _bound(self, queries: np.ndarray, depth: int) -> np.ndarray:
        next_values = np.where(queries > 0, self.values[-1 - depth], self.values[depth])
        return self._ranked((queries * next_values).sum(axis=1), depth)

    def _ranked(self, scores: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
        if self.kind is object:
            scores = np.minimum(np.maximum(scores, INT64_LIMITS.min), INT64_LIMITS.max)
        return scores * self.size + (self.size - 1 - positions)


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    valid_df = df.select(
        col("id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _replicate_to_tiles(
    df: DataFrame,
    is_query: bool,
    hash_axis: tuple[str, int],
    replica_axis: tuple[str, int],
) -> DataFrame:
    """Hash each row to one bucket of ``hash_axis`` and replicate it across ``replica_axis``."""
    return df.select(
        "*",
        lit(is_query).alias("is_query"),
        pmod(xxhash64("id"), lit(hash_axis[1])).alias(hash_axis[0]),
        explode(sequence(lit(0).cast("long"), lit(replica_axis[1] - 1))).alias(
            replica_axis[0]
        ),
    )


def _search_tile(tile: pa.Table, count: int) -> dict:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    vectors = _to_matrix(tile)
    if is_query.all() or not is_query.any():
        return dict.fromkeys(MATCH_SCHEMA.names, [])
    max_abs = max(int(vectors.max()), -int(vectors.min()))
    sorted_lists = SortedLists(
        ids[~is_query], vectors[~is_query], vectors.shape[1] * max_abs**2
    )
    query_indices = np.flatnonzero(is_query)
    query_batches = np.array_split(
        query_indices, math.ceil(len(query_indices) / QUERIES_PER_SCAN)
    )
    matches = [
        sorted_lists.search(ids[batch], vectors[batch], count)
        for batch in query_batches
    ]
    return dict(zip(MATCH_SCHEMA.names, map(np.concatenate, zip(*matches))))


def _to_matrix(tile: pa.Table) -> np.ndarray:
    lengths = pc.list_value_length(tile["vector"]).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())), np.int64)
    is_present = np.arange(matrix.shape[1]) < lengths[:, None]
    matrix[is_present] = pc.list_flatten(tile["vector"]).fill_null(0).to_numpy()
    return matrix
