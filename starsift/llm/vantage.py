"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each node partitions fingerprints into an inner and an outer branch by their distance from its
vantage point (Yianilos, 1993). By the triangle inequality, two fingerprints r bits apart differ by
at most r in that distance. The upper levels run in Spark, with branches overlapping by r at the
boundary so that every close pair shares at least one shard. Each task then searches a local tree
over its shard, using the same bound to prune branches.

Distances between random fingerprints concentrate around their mean, so a four-bit overlap would
replicate 38% of the rows at every level. To reduce this, several trees are used, each measuring
distance on its own bit slice. A close pair differs by at most one bit in at least one slice, so
that slice's tree finds it with a one-bit overlap, which replicates 17%.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starsift.llm.tasks import map_groups
from starsift.operators.balance import skew_join
from starsift.sessions import parallelism
from starsift.sources.scratch import materialize

BITS = 64
SLICE_DISTANCE = 1
SHARD_SIZE = 16_384
MIN_DEPTH = 3
# A branch with at most this many candidate pairs is a leaf and is searched by brute force.
LEAF_PAIRS = 1 << 16
# Minimum fraction of a branch's pairs that a vantage point must prune to be used.
MIN_SAVING = 0.1
VANTAGE_TRIES = 2
# Each cluster is returned as a tree with this branching factor to avoid high-degree nodes.
FAN_OUT = 8

EDGE_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})

Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def build_hamming_edges(
    points: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``source``/``target`` edges with the same connected components as all close pairs.

    ``points`` must be a materialized table of ``id`` and distinct ``fingerprint``. Every close pair
    is found, but each task emits at most one edge per cluster member. If a dense cluster pushes a
    shard past twice ``shard_size``, it is split into parts and each pair of parts (a tile) is
    searched separately.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"A distance of {max_distance} bits does not mean that texts are alike"
        )
    masks = slice_masks(max_distance)
    routed = _route_to_shards(
        points, masks, _tree_depth(points.count(), shard_size, BITS // len(masks))
    )
    skewed = (
        routed.groupBy("mask", "shard").count().filter(col("count") > 2 * shard_size)
    )
    splits = skewed.select(
        "mask", "shard", ceil(col("count") / shard_size).alias("parts")
    )
    with_splits = skew_join(
        routed, materialize(splits, "large-shards"), ["mask", "shard"], "left"
    )

    num_parts = coalesce("parts", lit(1))
    tiles = (
        with_splits.withColumn("part", pmod(xxhash64("fingerprint"), num_parts))
        .withColumn("other", explode(sequence(lit(0), num_parts - 1)))
        .withColumn(
            "tile", least("part", "other") * num_parts + greatest("part", "other")
        )
        .drop("parts", "other")
    )
    keys = ["mask", "shard", "tile"]
    # Tiles are small but CPU-heavy, so set the partition count to stop AQE coalescing by size.
    partitioned = tiles.repartition(parallelism(points.sparkSession), *keys)
    build_edges = partial(_build_tile_edges, max_distance=max_distance)
    return map_groups(partitioned, keys, build_edges, EDGE_SCHEMA).distinct()


def slice_masks(max_distance: int) -> list[int]:
    """Return enough disjoint bit masks that a close pair differs by at most one bit under one."""
    num_slices = max_distance // (SLICE_DISTANCE + 1) + 1
    bounds = [BITS * index // num_slices for index in range(num_slices + 1)]
    masks = [(1 << high) - (1 << low) for low, high in pairwise(bounds)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_close_pairs(
    fingerprints: np.ndarray,
    queries: np.ndarray,
    members: np.ndarray,
    mask: int,
    max_distance: int,
) -> Pairs:
    """Yield bounded batches of close (query, member) pairs as indices into ``fingerprints``.

    The output includes every close pair that differs by at most one bit within ``mask``. When that
    slice no longer separates the members, the search falls back to the distance over all bits.
    """
    metrics = (
        (np.uint64(mask % (1 << BITS)), SLICE_DISTANCE),
        (~np.uint64(0), max_distance),
    )
    rng = np.random.default_rng(0)
    stack = [(queries, members)]
    while stack:
        queries, members = stack.pop()
        is_leaf = len(queries) * len(members) <= LEAF_PAIRS
        if not is_leaf and (
            branches := _split_node(fingerprints, queries, members, metrics, rng)
        ):
            stack += branches
        elif len(members):
            batch_size = max(1, LEAF_PAIRS // len(members))
            candidates = fingerprints[members]
            for start in range(0, len(queries), batch_size):
                query_batch = queries[start : start + batch_size]
                distances = np.bitwise_count(
                    fingerprints[query_batch, None] ^ candidates
                )
                rows, columns = np.divmod(
                    np.flatnonzero(distances <= max_distance), len(members)
                )
                yield query_batch[rows], members[columns]


def _split_node(
    fingerprints: np.ndarray,
    queries: np.ndarray,
    members: np.ndarray,
    metrics: tuple[tuple[np.uint64, int], ...],
    rng: np.random.Generator,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the (queries, members) of the inner, outer and cross-boundary branches.

    The result is empty if no attempted split prunes enough pairs.
    """
    for mask, margin in metrics:
        for _ in range(VANTAGE_TRIES):
            vantage_point = fingerprints[members[rng.integers(len(members))]]
            member_dist, query_dist = (
                np.bitwise_count((fingerprints[indices] ^ vantage_point) & mask).astype(
                    np.int16
                )
                for indices in (members, queries)
            )
            radius = int(
                np.abs(np.bincount(member_dist).cumsum() - len(members) / 2).argmin()
            )
            query_groups = _partition_by_radius(queries, query_dist - radius, margin)
            inner, outer, inner_band, outer_band = _partition_by_radius(
                members, member_dist - radius, margin
            )
            branches = list(zip(query_groups, (inner, outer, outer_band, inner_band)))
            remaining_pairs = sum(len(left) * len(right) for left, right in branches)
            if remaining_pairs <= (1 - MIN_SAVING) * len(queries) * len(members):
                return branches
    return []


def _partition_by_radius(
    indices: np.ndarray, signed_dist: np.ndarray, margin: int
) -> list[np.ndarray]:
    """Return the indices inside and outside a node's radius, then the boundary band of each."""
    is_inner = signed_dist <= 0
    near_boundary = (signed_dist > -margin) & (signed_dist <= margin)
    regions = (is_inner, ~is_inner, is_inner & near_boundary, ~is_inner & near_boundary)
    return [indices[region] for region in regions]


def _tree_depth(count: int, shard_size: int, slice_bits: int) -> int:
    """Return the depth at which uniformly distributed fingerprints fit in ``shard_size`` shards."""
    branch_fraction = (1 + math.comb(slice_bits, slice_bits // 2) / 2**slice_bits) / 2
    required_depth = math.ceil(math.log(shard_size / max(count, 1), branch_fraction))
    return min(max(required_depth, MIN_DEPTH), 2 * slice_bits, BITS - 2)


def _route_to_shards(points: DataFrame, masks: list[int], depth: int) -> DataFrame:
    """Return one row per point for every ``shard`` it reaches in the tree of each ``mask``.

    A node's vantage point is the hash of its id, and its radius is the median distance of random
    fingerprints, so the upper levels need neither sampling nor a stored tree.
    """

    def route_to_children(node: Column) -> Column:
        diff_bits = (
            col("fingerprint").bitwiseXOR(xxhash64(node)).bitwiseAND(col("ruler"))
        )
        signed_dist = 2 * bit_count(diff_bits) - bit_count("ruler")
        inner, outer = 2 * node, 2 * node + 1
        single_child = when(signed_dist < 0, array(inner)).when(
            signed_dist > 0, array(outer)
        )
        return single_child.otherwise(array(inner, outer))

    shards = aggregate(
        array_repeat(lit(0), depth),
        array(lit(1).cast("long")),
        lambda nodes, _: flatten(transform(nodes, route_to_children)),
    )
    # Use an even number of bits so that an exact middle distance splits the branches evenly.
    routing_masks = [
        mask ^ (mask & -mask) if (mask % (1 << BITS)).bit_count() % 2 else mask
        for mask in masks
    ]
    trees = [
        struct(
            lit(mask).cast("long").alias("mask"),
            lit(routing_mask).cast("long").alias("ruler"),
        )
        for mask, routing_mask in zip(masks, routing_masks)
    ]
    points_by_tree = points.select("id", "fingerprint", inline(array(*trees)))
    return points_by_tree.select(
        "id", "fingerprint", "mask", explode(shards).alias("shard")
    )


def _build_tile_edges(tile: pa.Table, max_distance: int) -> dict:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    parts = tile["part"].to_numpy()
    fingerprints = tile["fingerprint"].to_numpy().view(np.uint64)
    sides = (np.flatnonzero(parts == parts.min()), np.flatnonzero(parts == parts.max()))
    roots = _find_component_roots(
        len(ids),
        find_close_pairs(fingerprints, *sides, tile["mask"][0].as_py(), max_distance),
    )
    parents, children = _build_component_trees(roots)
    return {"source": ids[parents], "target": ids[children]}


def _build_component_trees(roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parent and child indices forming one balanced tree per connected component."""
    members = np.argsort(roots, kind="stable")
    component_starts = np.searchsorted(roots[members], roots[members])
    ranks = np.arange(len(members)) - component_starts
    is_child = ranks > 0
    return (
        members[(component_starts + (ranks - 1) // FAN_OUT)[is_child]],
        members[is_child],
    )


def _find_component_roots(count: int, pairs: Pairs) -> np.ndarray:
    """Map each index to the smallest index in its connected component using union-find."""
    parents = np.arange(count)

    def find_roots(indices: np.ndarray) -> np.ndarray:
        roots = parents[indices]
        while not np.array_equal(ancestors := parents[roots], roots):
            parents[roots] = parents[ancestors]
            roots = parents[roots]
        parents[indices] = roots
        return roots

    for left, right in pairs:
        while (unmerged := parents[left] != parents[right]).any():
            left = find_roots(left[unmerged])
            right = find_roots(right[unmerged])
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    return find_roots(np.arange(count))
