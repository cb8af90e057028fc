"""Test that ML and estimation jobs complete with valid results on edge-case and empty tables."""

import math

import pytest

from starsift.jobs import JOBS
from starsift.plans.semantics import SEARCH_TERMS
from tests.support import assert_same_rows, as_dicts

EXPECTED_ON_EMPTY_TABLES = {
    "convert_review_dump": [],
    "dump_field_profile": [],
    "sample_reviews": [],
    "sentiment_model_quality": [(0, 0, 0, 0, None, None)],
    "score_new_reviews": [],
    "approx_category_auc": [],
    "review_vectors": [],
    "synonym_search": [(term, 0, None, None) for term in SEARCH_TERMS],
    "expanded_review_search": [(term, [], 0, 0, None) for term in SEARCH_TERMS],
    "sentiment_sql_view": [],
    "carry_extra_fields": [],
    "approx_nearest_vectors": [],
    "rating_model_quality": [(0, 0, 0, 0, 0, None, None)],
    "recommend_unseen_products": [],
    "similar_products_by_taste": [],
    "centrality_by_category_and_price": [],
    "stream_dump_ingest": [],
    "stream_product_sentiment": [],
    "full_analytics_refresh": [
        ("dashboard", 0, None, None, None),
        ("keywords", 0, None, None, None),
        ("sentiment", 0, "auc", None, 0.5),
        ("synonyms", len(SEARCH_TERMS), None, None, None),
        ("recommendations", 0, "rmse", None, None),
        ("graph", 1, None, None, None),
    ],
}

# Maps each job to an output column and its inclusive lower and upper bounds.
EXPECTED_BOUNDS_ON_EDGE_CASE_TABLES = {
    "sentiment_analysis": ("probability", 0, 1),
    "score_new_reviews": ("probability", 0, 1),
    "vocabulary_thesaurus": ("similarity", -1, 1),
    "review_vectors": ("known_count", 0, 3001),
    "recommend_products": ("rating", 1, 5),
    "recommend_unseen_products": ("rating", 1, 5),
    "similar_products_by_taste": ("rating_count", 1, math.inf),
    "sampled_category_issues": ("negative_ratio", 0, 1),
}


@pytest.mark.parametrize("job", EXPECTED_ON_EMPTY_TABLES)
def test_job_handles_empty_tables(spark, empty_shop, in_parallel, job):
    actual = in_parallel(lambda job: JOBS[job](spark, empty_shop).toArrow())
    assert_same_rows(actual, EXPECTED_ON_EMPTY_TABLES[job])


@pytest.mark.parametrize("job", EXPECTED_BOUNDS_ON_EDGE_CASE_TABLES)
def test_job_output_is_within_bounds_on_edge_case_tables(
    unbroadcast, odd_shop, in_parallel, job
):
    actual = in_parallel(lambda job: as_dicts(JOBS[job](unbroadcast, odd_shop)))
    column, lower_bound, upper_bound = EXPECTED_BOUNDS_ON_EDGE_CASE_TABLES[job]
    assert actual
    assert all(lower_bound <= row[column] <= upper_bound for row in actual)
