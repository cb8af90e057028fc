import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from starsift.operators import neighbours, tiles
from starsift.plans import semantics
from tests.support import assert_same_rows, frame, as_tuples


def table(spark, vectors):
    return frame(spark, enumerate(vectors.tolist()), "id bigint, vector array<double>")


def brute_force_top_k(queries, candidates, count, excluded_pairs=()):
    results = []
    for id_, query in enumerate(queries):
        scores = (candidates * query).sum(axis=1)
        ranked_ids = [
            int(m)
            for m in np.argsort(-scores, kind="stable")
            if (id_, m) not in excluded_pairs
        ]
        results += [
            (id_, rank, m, float(scores[m]))
            for rank, m in enumerate(ranked_ids[:count], 1)
        ]
    return results


def brute_force_nearest_neighbours(vectors, count):
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)
    return brute_force_top_k(
        unit_vectors,
        unit_vectors,
        count,
        {(id_, id_) for id_ in range(len(unit_vectors))},
    )


def make_edge_case_vectors(count, dimensions, seed):
    """Generate clustered vectors with varying norms. A third are identical, and a few are zero."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, dimensions))[rng.integers(8, size=count)]
    vectors = centroids + 0.3 * rng.normal(size=centroids.shape)
    vectors *= rng.lognormal(size=(count, 1))
    vectors[::3] = vectors[0]
    vectors[1::100] = 0
    return vectors


@pytest.fixture
def pruning():
    original = neighbours._TiledSearch.with_pruning
    with mock.patch.object(
        neighbours._TiledSearch, "with_pruning", autospec=True
    ) as spy:
        spy.side_effect = original
        yield spy


@pytest.mark.parametrize(
    "tile_size, prunes", [(1000, False), (200, False), (140, True)]
)
def test_cosine_search_is_exact(spark, pruning, tile_size, prunes):
    vectors = make_edge_case_vectors(600, 6, seed=1)
    actual_df = neighbours.find_nearest_neighbours(
        table(spark, vectors), 5, tile_size=tile_size
    )
    assert_same_rows(actual_df, brute_force_nearest_neighbours(vectors, 5))
    assert pruning.called == prunes


@pytest.mark.parametrize("tile_size, prunes", [(1000, False), (100, False), (80, True)])
def test_dot_product_search_is_exact_with_excluded_pairs(
    unbroadcast, pruning, tile_size, prunes
):
    queries = make_edge_case_vectors(250, 4, seed=2)
    candidates = make_edge_case_vectors(500, 4, seed=3)
    top_pairs = {
        (row[0], row[2]) for row in brute_force_top_k(queries[:100], candidates, 40)
    }
    excluded_pairs = (
        top_pairs | {(7, m) for m in range(498)} | {(8, m) for m in range(500)}
    )
    exclusions_df = frame(
        unbroadcast,
        [*excluded_pairs, *excluded_pairs, (9, None)],
        "id bigint, match_id bigint",
    )
    actual_df = neighbours.find_top_dot_products(
        table(unbroadcast, queries),
        table(unbroadcast, candidates),
        5,
        exclusions_df,
        tile_size,
    )
    assert_same_rows(
        actual_df, brute_force_top_k(queries, candidates, 5, excluded_pairs)
    )
    assert pruning.called == prunes


def test_dot_product_search_returns_top_k_when_all_scores_are_negative(spark, pruning):
    rng = np.random.default_rng(4)
    queries = -rng.random((160, 3))
    candidates = rng.random((300, 3))
    actual_df = neighbours.find_top_dot_products(
        table(spark, queries), table(spark, candidates), 3, tile_size=50
    )
    assert_same_rows(actual_df, brute_force_top_k(queries, candidates, 3))
    assert pruning.called


def test_search_handles_fewer_than_k_candidates(spark):
    vectors = np.array([[1.0, 0.0], [0.0, 2.0], [-3.0, 0.0]])
    actual_df = neighbours.find_nearest_neighbours(table(spark, vectors), 10)
    assert_same_rows(actual_df, brute_force_nearest_neighbours(vectors, 10))


def test_clustered_queries_probe_few_cells():
    vectors = np.unique(make_edge_case_vectors(3000, 6, seed=5), axis=0)
    score_thresholds = [
        row[3] for row in brute_force_nearest_neighbours(vectors, 5) if row[1] == 5
    ]
    arrow_vectors = pa.array(vectors.tolist())
    centroids = tiles.get_distinct_directions(tiles.directions(arrow_vectors)[::30])
    probed_cells = tiles.promising_cells(
        centroids, arrow_vectors, pa.array(score_thresholds)
    ).to_pylist()
    assert np.mean(list(map(len, probed_cells))) < 0.2 * len(centroids)


@pytest.mark.parametrize("tables", ["shop", "odd_shop"])
def test_approximate_search_has_high_recall(spark, request, tables):
    tables = request.getfixturevalue(tables)
    exact_scores = {
        (row[0], row[2]): row[3]
        for row in as_tuples(semantics.nearest_vectors(spark, tables))
    }
    actual = as_tuples(semantics.approx_nearest_vectors(spark, tables))
    hits = [row for row in actual if (row[0], row[2]) in exact_scores]
    assert len({row[:2] for row in actual}) == len(actual) <= len(exact_scores)
    assert len(hits) >= 0.85 * len(exact_scores)
    assert all(
        similarity == exact_scores[id_, match_id]
        for id_, _, match_id, similarity in hits
    )


def test_probing_has_high_recall_on_unclustered_vectors(spark, pruning, monkeypatch):
    monkeypatch.setattr(neighbours, "PAIRS_PER_VISIT", 0)
    vectors = np.random.default_rng(8).normal(size=(1600, 16))
    exact_pairs = {
        (row[0], row[2]) for row in brute_force_nearest_neighbours(vectors, 10)
    }
    actual = as_tuples(
        neighbours.find_approximate_neighbours(table(spark, vectors), 10)
    )
    assert len(exact_pairs & {(row[0], row[2]) for row in actual}) >= 0.85 * len(
        exact_pairs
    )
    assert pruning.called


def test_approximate_search_with_duplicates_is_independent_of_partitioning(
    spark, unbroadcast
):
    vectors = make_edge_case_vectors(900, 16, seed=6)
    actual = as_tuples(
        neighbours.find_approximate_neighbours(table(spark, vectors), 10)
    )
    exact_pairs = {
        (row[0], row[2]) for row in brute_force_nearest_neighbours(vectors, 10)
    }
    assert len(exact_pairs & {(row[0], row[2]) for row in actual}) >= 0.85 * len(
        exact_pairs
    )
    repartitioned_df = table(unbroadcast, vectors).repartition(5)
    assert_same_rows(
        neighbours.find_approximate_neighbours(repartitioned_df, 10, tile_size=100),
        actual,
    )


@pytest.mark.parametrize("search", ["approximate", "dot products"])
def test_search_prunes_most_pairs_of_clustered_unit_vectors(spark, monkeypatch, search):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(8, 16))[np.arange(6400) % 8] + 0.1 * rng.normal(
        size=(6400, 16)
    )
    vectors_df = table(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    pair_counts = []
    original_grid = neighbours._TiledSearch._grid

    def count_scored_pairs(self, session, sizes):
        pair_counts.append((sizes.queries * sizes.candidates).sum())
        return original_grid(self, session, sizes)

    monkeypatch.setattr(neighbours._TiledSearch, "_grid", count_scored_pairs)
    if search == "approximate":
        neighbours.find_approximate_neighbours(vectors_df, 10)
    else:
        neighbours.find_top_dot_products(vectors_df, vectors_df, 5, tile_size=1000)
    assert sum(pair_counts) < 0.3 * len(vectors) ** 2


@pytest.fixture
def grids(monkeypatch):
    """Record the cell sizes and block counts for each search pass."""
    recorded_grids = []
    original_grid = neighbours._TiledSearch._grid

    def record_grid(self, session, sizes):
        grid, num_tasks = original_grid(self, session, sizes)
        recorded_grids.append(sizes.merge(grid.toArrow().to_pandas(), on="cell"))
        return grid, num_tasks

    monkeypatch.setattr(neighbours._TiledSearch, "_grid", record_grid)
    return recorded_grids


@pytest.mark.parametrize("size", [3000, 9000])
def test_queries_probe_few_cells_regardless_of_catalogue_size(
    spark, grids, pruning, size
):
    rng = np.random.default_rng(9)
    queries, candidates = (
        rng.normal([2] + [0] * 9, [0.25] + [0.15] * 9, (count, 10))
        for count in (1500, size)
    )
    actual_df = neighbours.find_top_dot_products(
        table(spark, queries), table(spark, candidates), 5, tile_size=500
    )
    top_k_ids = np.argsort(-queries @ candidates.T)[:, :5].tolist()
    expected = [
        (id_, *match)
        for id_, match_ids in enumerate(top_k_ids)
        for match in enumerate(match_ids, 1)
    ]
    assert_same_rows(actual_df.drop("score"), expected)
    assert pruning.called
    assert sum(grid.queries.sum() for grid in grids) < 2 * len(queries)


def test_candidates_are_not_replicated_to_every_task(spark, grids, monkeypatch):
    monkeypatch.setattr(neighbours, "MIN_PAIRS_PER_TASK", 1)
    monkeypatch.setattr(neighbours, "parallelism", lambda _: 36)
    vectors = make_edge_case_vectors(300, 6, seed=10)
    actual_df = neighbours.find_nearest_neighbours(table(spark, vectors), 5)
    assert_same_rows(actual_df, brute_force_nearest_neighbours(vectors, 5))
    (grid,) = grids
    assert (grid.query_blocks * grid.candidate_blocks).item() >= 36
    assert (grid.query_blocks + grid.candidate_blocks).item() <= 14


def make_tile_inputs(queries, candidates, excluded_pairs=()):
    """Build the query and candidate Arrow tables that a task receives for these vectors."""
    query_rows = [
        {"id": n, "vector": vector, "floor": -np.inf}
        for n, vector in enumerate(queries)
    ]
    exclusion_rows = [
        {"id": id_, "barred": match_id} for id_, match_id in excluded_pairs
    ]
    candidate_table = pa.table(
        {"id": range(len(candidates)), "vector": list(candidates)}
    )
    schema = pa.schema(
        [*candidate_table.schema, ("floor", pa.float64()), ("barred", pa.int64())]
    )
    return pa.Table.from_pylist(query_rows + exclusion_rows, schema), candidate_table


def measure_peak_memory_mb(queries, candidates):
    tile_inputs = make_tile_inputs(queries, candidates)
    tracemalloc.start()
    try:
        assert len(tiles.best_in_tile(*tile_inputs, 5, by_cosine=False)) == 5 * len(
            queries
        )
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_scoring_full_tile_has_bounded_peak_memory():
    vectors = np.random.default_rng(11).normal(size=(neighbours.TILE_SIZE, 10))
    assert measure_peak_memory_mb(vectors[:300], vectors) < 12


@pytest.mark.parametrize("slab_size", [3, 64])
def test_tie_breaking_and_exclusions_are_consistent_across_slabs(
    monkeypatch, slab_size
):
    monkeypatch.setattr(tiles, "SLAB_SIZE", slab_size)
    vectors = make_edge_case_vectors(150, 4, seed=12)
    excluded_pairs = {
        (row[0], row[2]) for row in brute_force_top_k(vectors[:100], vectors, 20)
    }
    for actual, expected in (
        (
            tiles.best_in_tile(
                *make_tile_inputs(vectors, vectors, excluded_pairs), 5, by_cosine=False
            ),
            brute_force_top_k(vectors, vectors, 5, excluded_pairs),
        ),
        (
            tiles.best_in_tile(*make_tile_inputs(vectors, vectors), 5, by_cosine=True),
            brute_force_nearest_neighbours(vectors, 5),
        ),
    ):
        assert_same_rows(
            actual, [(id_, match_id, score) for id_, _, match_id, score in expected]
        )


def test_scoring_high_dimensional_tile_avoids_full_copy():
    vectors = np.random.default_rng(13).normal(size=(neighbours.TILE_SIZE, 128))
    assert (
        measure_peak_memory_mb(vectors[:300], vectors.astype(np.float32))
        < vectors.nbytes / 1e6
    )
