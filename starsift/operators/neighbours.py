"""Nearest-neighbour search between DataFrames with ``id`` and ``vector`` columns.

Candidates are partitioned into cells, and queries are routed to cells by key. Large cells are split
into tiles of bounded size. Each tile is scored with a matrix multiplication and emits only the
top-k matches per query, so the full set of pairs is never materialized as rows.

Exact searches first probe each query's most promising cell. The k-th best score there is a lower
bound (``floor``), and other cells are pruned if their geometric upper bound falls below it. The
approximate search probes only the cells closest to each query.

Results have the columns ``id``, ``place``, ``match_id`` and ``score``; ties go to the lower id.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrow_udf,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from starsift.operators import tiles
from starsift.operators.balance import skew_join
from starsift.operators.ranking import top_n_per_group
from starsift.sessions import is_broadcastable, parallelism
from starsift.sources.scratch import materialize

# Approximate number of queries, and of candidates, that one task holds at a time.
TILE_SIZE = 32_768

# Pruning has a fixed overhead that only pays off above this many full tiles of work.
MIN_TILES = 16

# Smaller cells prune better, but each probe costs as much as scoring thousands of pairs.
CELLS_PER_TILE = 8

# The highest-norm candidates are bucketed into shells, each nearly filling a tile. Shells hold a
# capped fraction of all candidates, and their norms must exceed the median by a minimum ratio.
MAX_SHELLS = 4
SHELL_FILL = 0.9
MAX_SHELL_SHARE = 0.25
MIN_SHELL_NORM_RATIO = 1.02

# Tiles are split further to increase parallelism, but not below this many pairs.
MIN_PAIRS_PER_TASK = 5_000_000

# Cell centroids are trained on a sample. Only the centroids and cell bounds are broadcast.
MAX_CELLS = 32_768
SAMPLE_PER_CELL = 256
MAX_SAMPLE = 4 * MAX_CELLS

# The approximate search is tuned on the exact neighbours of this many vectors.
TUNING_QUERIES = 256

# Vectors count as unclustered if a query must probe more than UNCLUSTERED_SHARE of the cells.
# Routing a query to a cell and merging its results costs roughly PAIRS_PER_VISIT scored pairs.
UNCLUSTERED_SHARE = 0.25
PAIRS_PER_VISIT = 5_000


def find_top_dot_products(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    barred: DataFrame | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each query's top ``count`` candidates by exact maximum inner product search.

    ``barred`` lists (``id``, ``match_id``) pairs to exclude, with no limit per query.

    Cells are bounding balls of candidates with similar direction and norm. A ball is pruned if
    either gives an upper bound on the dot product below the query's ``floor`` (Ram and Gray,
    "Maximum inner-product search using cone trees", 2012). A few high-norm outliers would defeat
    pruning, so they get separate cells (shells, bucketed by norm). Most queries probe only those.
    """
    search = _TiledSearch(count, tile_size, barred=barred)
    queries = _assign_single_cell(queries)
    candidates = _assign_single_cell(candidates)
    sizes = _collect_cell_sizes(queries, candidates)
    if not search.gains_by_pruning(sizes):
        return search.ranked(search.matches(queries, candidates, sizes))

    num_cells = search.cell_count(sizes)
    sample = tiles.append_norms(_sample_vectors(candidates, num_cells))
    broadcast = queries.sparkSession.sparkContext.broadcast
    shell_boundaries = _compute_shell_boundaries(
        sample[:, -1], sizes.candidates.sum(), tile_size
    )
    shell_ids = tiles.assign_shells(shell_boundaries, sample[:, -1])
    inner_centroids = tiles.train_centroids(
        sample[shell_ids == len(shell_boundaries)], num_cells, on_sphere=False
    )
    layout = broadcast((shell_boundaries, inner_centroids))
    assign_ball_udf = arrow_udf(
        lambda vectors: tiles.assign_to_balls(*layout.value, vectors),
        "cell int, distance double, length double",
    )
    assigned = materialize(
        candidates.withColumn("ball", assign_ball_udf("vector")), "placed-candidates"
    )
    cell_bounds = assigned.groupBy("ball.cell").agg(
        F.max("ball.distance"), F.max("ball.length")
    )
    cell_ids, *bounds = (
        column.to_numpy() for column in cell_bounds.toArrow().sort_by("cell").columns
    )
    centres = tiles.get_ball_centres(shell_boundaries, inner_centroids)[cell_ids]
    balls = broadcast((cell_ids, centres, *bounds))
    # A shell's centre is not representative of its members, so use samples for the outermost shell.
    outer_sample = sample[shell_ids < min(len(shell_boundaries), 1), :-1]
    representatives = broadcast(
        (np.pad(cell_ids, (0, len(outer_sample))), np.vstack([centres, outer_sample]))
    )
    first_cell = _assign_cells(tiles.likeliest_ball, representatives, "vector")
    return search.with_pruning(
        materialize(queries.withColumn("cells", first_cell), "placed-queries"),
        assigned.withColumn("cells", array("ball.cell")),
        _assign_cells(tiles.promising_balls, balls, "vector", "floor"),
    )


def find_nearest_neighbours(
    candidates: DataFrame,
    count: int,
    queries: DataFrame | None = None,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each query's exact nearest neighbours by cosine similarity, excluding self-matches.

    ``queries`` defaults to ``candidates``. A zero vector has similarity 0 to every other vector.
    """
    search = _TiledSearch(count, tile_size, by_cosine=True)
    candidates = _assign_single_cell(candidates)
    queries = candidates if queries is None else _assign_single_cell(queries)
    sizes = _collect_cell_sizes(queries, candidates)
    if not search.gains_by_pruning(sizes):
        return search.ranked(search.matches(queries, candidates, sizes))

    centroids = _broadcast_centres(candidates, search.cell_count(sizes))
    nearest_cell = {"cells": _assign_cells(tiles.closest_cells, centroids, "vector")}
    eligible_candidates = _limit_duplicate_vectors(candidates, count)
    return search.with_pruning(
        materialize(queries.withColumns(nearest_cell), "placed-queries"),
        materialize(eligible_candidates.withColumns(nearest_cell), "placed-candidates"),
        _assign_cells(tiles.promising_cells, centroids, "vector", "floor"),
    )


def find_approximate_neighbours(
    vectors: DataFrame, count: int, recall: float = 0.9, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Approximate ``find_nearest_neighbours`` at a target ``recall``, with exact similarity scores.

    Each vector is assigned to one cell and, as a query, probes its closest cells. The number of
    probes is tuned on the input: the better the vectors cluster, the fewer are needed. Falls back
    to the exact search if probing would cost more.
    """
    num_vectors = vectors.count()
    if num_vectors <= TUNING_QUERIES:
        return find_nearest_neighbours(vectors, count, tile_size=tile_size)
    search = _TiledSearch(count, tile_size, by_cosine=True)
    centroids = _broadcast_centres(
        vectors, min(math.isqrt(num_vectors) // 8, MAX_CELLS)
    )

    # Sample tuning queries in reverse hash order to minimize overlap with the training sample.
    probes = vectors.orderBy(xxhash64("id").desc(), "id").limit(TUNING_QUERIES)
    sizes = pd.DataFrame(
        {"cell": [0], "queries": [TUNING_QUERIES], "candidates": [num_vectors]}
    )
    exact_matches = search.ranked(
        search.matches(_assign_single_cell(probes), _assign_single_cell(vectors), sizes)
    )
    ground_truth = F.broadcast(exact_matches.join(probes, "id"))
    pairs = (
        vectors.toDF("match_id", "match_vector")
        .join(ground_truth, "match_id")
        .toArrow()
    )
    pair_matrices = tiles.matrix(pairs["vector"]), tiles.matrix(pairs["match_vector"])
    required_probes = list(
        map(partial(tiles.probes_needed, centroids.value), *pair_matrices)
    )
    probes = int(np.quantile(required_probes, recall, method="higher"))
    num_cells = len(centroids.value)
    if (
        probes > num_cells * UNCLUSTERED_SHARE
        and probes * (num_vectors / num_cells + PAIRS_PER_VISIT) > num_vectors
    ):
        return find_nearest_neighbours(vectors, count, tile_size=tile_size)

    select_cells = partial(tiles.closest_cells, count=probes)
    nearest_cell = _assign_cells(tiles.closest_cells, centroids, "vector")
    assigned = materialize(vectors.withColumn("cells", nearest_cell), "placed-vectors")
    eligible_candidates = materialize(
        _limit_duplicate_vectors(assigned, count), "placed-candidates"
    )
    return search.with_pruning(
        assigned, eligible_candidates, _assign_cells(select_cells, centroids, "vector")
    )


@dataclass(frozen=True)
class _TiledSearch:
    count: int
    tile_size: int
    by_cosine: bool = False
    barred: DataFrame | None = None

    def cell_count(self, sizes: pd.DataFrame) -> int:
        return min(
            math.ceil(CELLS_PER_TILE * sizes.candidates.sum() / self.tile_size),
            MAX_CELLS,
        )

    def gains_by_pruning(self, sizes: pd.DataFrame) -> bool:
        is_large = _count_pairs(sizes).sum() > MIN_TILES * self.tile_size**2
        return is_large and 1 < self.cell_count(sizes) < sizes.queries.sum()

    def ranked(self, matches: DataFrame) -> DataFrame:
        """Merge per-tile matches into the top-k per query. Duplicate pairs share a rank."""
        rank = dense_rank().over(
            Window.partitionBy("id").orderBy(desc("score"), "match_id")
        )
        ranked_matches = matches.select("id", rank.alias("place"), "match_id", "score")
        return ranked_matches.where(col("place") <= self.count)

    def with_pruning(
        self, queries: DataFrame, candidates: DataFrame, probe_cells: Column
    ) -> DataFrame:
        """Search each query's ``cells`` to set its ``floor``, then the other ``probe_cells``."""
        initial_matches = materialize(
            self.ranked(self.matches(queries, candidates)), "first-matches"
        )
        kth_scores = initial_matches.where(col("place") == self.count).select(
            "id", "score"
        )
        rerouted = (
            queries.join(kth_scores, "id", "left")
            .withColumn("floor", coalesce("score", lit(-math.inf)))
            .select(
                "id",
                "vector",
                "floor",
                array_except(probe_cells, "cells").alias("cells"),
            )
            .where(size("cells") > 0)
        )
        additional_matches = self.matches(
            materialize(rerouted, "rerouted-queries"), candidates
        )
        return self.ranked(
            initial_matches.drop("place").unionByName(additional_matches)
        )

    def matches(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        sizes: pd.DataFrame | None = None,
    ) -> DataFrame:
        """Return each query's top-k matches per tile, for the ``cells`` present on both sides."""
        sizes = _collect_cell_sizes(queries, candidates) if sizes is None else sizes
        grid, num_tasks = self._grid(queries.sparkSession, sizes)
        min_score = col("floor") if "floor" in queries.columns else lit(-math.inf)
        cell = explode("cells").alias("cell")
        query_cells = queries.select(
            cell, "id", "vector", min_score.alias("floor")
        ).join(grid, "cell")
        candidates = candidates.select(cell, "id", "vector").join(grid, "cell")

        id_type = queries.schema["id"].dataType
        match_type = candidates.schema["id"].dataType
        tiled_candidates = candidates.select(
            "*", _explode_blocks("query"), _hash_to_block("candidate", "id")
        )
        tiled_queries = query_cells.select(
            "*", _hash_to_block("query", "id"), _explode_blocks("candidate")
        )
        tiled_queries = tiled_queries.withColumn("barred", lit(None).cast(match_type))
        if self.barred is not None:
            exclusions = self._bars(queries, candidates)
            tiled_queries = tiled_queries.unionByName(
                exclusions, allowMissingColumns=True
            )

        score_tile = partial(
            tiles.best_in_tile, count=self.count, by_cosine=self.by_cosine
        )
        tiled_queries = _repartition_by_tile(
            tiled_queries, num_tasks, "id", "vector", "floor", "barred"
        )
        return tiled_queries.cogroup(
            _repartition_by_tile(tiled_candidates, num_tasks, "id", "vector")
        ).applyInArrow(
            lambda query_table, candidate_table: score_tile(
                query_table, candidate_table
            ),
            f"id {id_type.simpleString()}, match_id {match_type.simpleString()}, score double",
        )

    def _grid(self, spark: SparkSession, sizes: pd.DataFrame) -> tuple[DataFrame, int]:
        """Return the query and candidate block counts per cell, and the total number of tasks."""
        pair_counts = _count_pairs(sizes)
        num_tasks = min(
            math.ceil(pair_counts.sum() / MIN_PAIRS_PER_TASK) or 1, parallelism(spark)
        )
        tasks_per_cell = num_tasks * pair_counts / pair_counts.sum()
        # Each side is replicated to every block of the other, and query matches are shuffled too.
        optimal_splits = np.floor(
            np.sqrt(tasks_per_cell * sizes.candidates / (2 * sizes.queries))
        )
        splits = np.minimum(optimal_splits, tasks_per_cell)
        candidate_blocks = np.ceil(
            np.maximum(sizes.candidates / self.tile_size, splits)
        )
        splits = tasks_per_cell / candidate_blocks
        query_blocks = np.ceil(np.maximum(sizes.queries / self.tile_size, splits))
        tile_counts = query_blocks * candidate_blocks
        grid = sizes[["cell"]].assign(
            query_blocks=query_blocks,
            candidate_blocks=candidate_blocks,
            first_tile=tile_counts.cumsum() - tile_counts,
        )
        table = pa.Table.from_pandas(grid.astype("int64"), preserve_index=False)
        return F.broadcast(spark.createDataFrame(table)), num_tasks

    def _bars(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Route each excluded pair to the tile that would score it, if there is one."""
        excluded_pairs = self.barred.select(
            "id", col("match_id").alias("barred")
        ).dropna()
        if is_broadcastable(queries.select("id")):
            excluded_pairs = excluded_pairs.join(
                queries.select("id"), "id", "left_semi"
            )
        candidate_cells = candidates.drop("vector").withColumnRenamed("id", "barred")
        pairs_with_cell = skew_join(
            excluded_pairs.distinct(), candidate_cells, "barred", like=excluded_pairs
        )
        return (
            skew_join(
                pairs_with_cell,
                queries.select("id", "cells"),
                "id",
                like=excluded_pairs,
            )
            .where(array_contains("cells", col("cell")))
            .select(
                *pairs_with_cell.columns,
                _hash_to_block("query", "id"),
                _hash_to_block("candidate", "barred"),
            )
        )


def _assign_single_cell(vectors: DataFrame) -> DataFrame:
    return vectors.select("id", "vector", array(lit(0)).alias("cells"))


def _collect_cell_sizes(queries: DataFrame, candidates: DataFrame) -> pd.DataFrame:
    """Count the ``queries`` and ``candidates`` in each ``cell`` that has both."""
    cell = explode("cells").alias("cell")
    is_query = col("is_query")
    sizes = (
        queries.select(cell, lit(True).alias("is_query"))
        .union(candidates.select(cell, lit(False)))
        .groupBy("cell")
        .agg(
            count_if(is_query).alias("queries"), count_if(~is_query).alias("candidates")
        )
    )
    return sizes.where("queries > 0 AND candidates > 0").toArrow().to_pandas()


def _count_pairs(sizes: pd.DataFrame) -> pd.Series:
    return sizes.queries.astype(float) * sizes.candidates


def _hash_to_block(side: str, key: str) -> Column:
    return pmod(xxhash64(key), col(f"{side}_blocks")).alias(f"{side}_block")


def _explode_blocks(side: str) -> Column:
    return explode(sequence(lit(0), col(f"{side}_blocks") - 1)).alias(f"{side}_block")


def _repartition_by_tile(df: DataFrame, num_tasks: int, *columns: str):
    """Distribute tiles round-robin. They are small but CPU-heavy, so avoid coalescing by size."""
    tile_offset = col("query_block") * col("candidate_blocks") + col("candidate_block")
    tile_id = col("first_tile") + tile_offset
    keyed = df.select(
        (tile_id % num_tasks).cast("int").alias("task"), tile_id.alias("tile"), *columns
    )
    return (
        keyed.toDF(*keyed.columns)
        .repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
    )


def _limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep the lowest ``count`` ids per distinct vector, plus one to allow for a self-match."""
    hashed = vectors.withColumn("hash", xxhash64("vector"))
    return top_n_per_group(hashed, ["hash", "vector"], count + 1, ["id"]).drop(
        "hash", "place"
    )


def _sample_vectors(vectors: DataFrame, num_cells: int) -> pa.ChunkedArray:
    """Sample vectors deterministically by the hash of their ids."""
    sample_size = min(SAMPLE_PER_CELL * num_cells, MAX_SAMPLE)
    return (
        vectors.orderBy(xxhash64("id"), "id")
        .limit(sample_size)
        .select("vector")
        .toArrow()["vector"]
    )


def _compute_shell_boundaries(
    norms: np.ndarray, num_candidates: int, tile_size: int
) -> np.ndarray:
    """Return descending shell lower bounds from sampled norms; empty if the norms are similar."""
    shell_fraction = min(SHELL_FILL * tile_size / num_candidates, MAX_SHELL_SHARE)
    count = min(int(MAX_SHELL_SHARE / shell_fraction), MAX_SHELLS)
    boundaries = np.quantile(norms, 1 - shell_fraction * np.arange(1, count + 1))
    return boundaries[boundaries > MIN_SHELL_NORM_RATIO * np.median(norms)]


def _broadcast_centres(vectors: DataFrame, count: int) -> Broadcast:
    """Train centroids on a sample of normalized vectors and broadcast them."""
    centroids = tiles.train_centroids(
        tiles.directions(_sample_vectors(vectors, count)), count, on_sphere=True
    )
    return vectors.sparkSession.sparkContext.broadcast(centroids)


def _assign_cells(
    select_cells: Callable, cell_metadata: Broadcast, *columns: str
) -> Column:
    """Apply a cell selection function from ``tiles`` as an Arrow UDF, giving cell ids per row."""
    select_cells_udf = arrow_udf(
        lambda *arrays: select_cells(cell_metadata.value, *arrays), "array<int>"
    )
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return select_cells_udf.asNondeterministic()(*columns)
