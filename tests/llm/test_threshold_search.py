import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.threshold_search import SortedLists, top_inner_products
from tests.llm.corpus import write_corpus
from tests.support import assert_matches_sql, assert_same_rows, frame


def brute_force_search(query_vectors, candidates, count):
    def score(left, right):
        inner_product = sum((x or 0) * (y or 0) for x, y in zip(left, right))
        return min(max(inner_product, -(1 << 63)), (1 << 63) - 1)

    matches = []
    for query_id, query in query_vectors:
        scored = sorted(
            (-score(query, vector), id) for id, vector in candidates if id != query_id
        )
        matches += [
            (query_id, i + 1, id, -neg_score)
            for i, (neg_score, id) in enumerate(scored[:count])
        ]
    return matches


def test_closest_embeddings_matches_sql(spark, any_corpus):
    result = queries.closest_embeddings(spark, any_corpus)
    assert_matches_sql(result, any_corpus, queries.TOP_INNER_PRODUCTS_SQL)


def test_invalid_vectors_are_excluded(spark, tmp_path):
    vectors = [
        [0.5, -0.3],
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [0.0, 0.0],
    ]
    vectors += [[-0.001, 0.999], [0.5, -0.3]]
    tables = write_corpus(
        tmp_path, embeddings=[(20 * i, vector) for i, vector in enumerate(vectors)]
    )
    result = queries.closest_embeddings(spark, tables).toArrow()
    assert len(result) == 12
    assert_matches_sql(result, tables, queries.TOP_INNER_PRODUCTS_SQL)


def test_sharded_search_handles_duplicate_ragged_and_overflowing_vectors(unbroadcast):
    vectors = (
        np.random.default_rng(0).integers(-3, 4, (90, 4)).tolist() + [[1, 1, 0, 2]] * 45
    )
    vectors += [
        [],
        [None, 2],
        [1, 2, 3, 4, 5],
        [1 << 62, -(1 << 63)],
        [(1 << 40) + 1, 3],
    ]
    rows = list(enumerate(vectors))
    vectors_df = frame(
        unbroadcast,
        [*rows, rows[0], (None, [9]), (999, None)],
        "id long, vector array<long>",
    )
    actual = top_inner_products(vectors_df, vectors_df, 7, shard_size=40, block_size=50)
    assert_same_rows(actual, brute_force_search(rows, rows, 7))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.integers(-4, 4)] * 3), min_size=1, max_size=60),
    st.integers(1, 5),
)
def test_early_termination_preserves_matches_and_ties(vectors, count):
    ids = np.arange(len(vectors))
    rows = list(enumerate(vectors))
    _, match_ids, scores = SortedLists(ids, np.array(vectors), 48).search(
        ids[:1], np.array(vectors[:1]), count
    )
    expected = brute_force_search(rows[:1], rows, count)
    assert set(zip(match_ids, scores)) == {(id, score) for _, _, id, score in expected}


def test_threshold_prunes_most_candidates_in_low_dimensions():
    vectors = np.random.default_rng(1).normal(0, 100, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(len(vectors)), vectors, 3 * 1000**2)
    index.search(np.arange(50), vectors[:50], 10)
    assert index.pairs_scored < 0.25 * 50 * len(vectors)
