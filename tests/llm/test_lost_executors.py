"""Test that jobs that write files or assign row numbers tolerate lost shuffle output."""

import pytest

from starsift.llm import queries
from tests.support import assert_same_rows, as_tuples
from tests.test_lost_executors import losing_data


@pytest.mark.parametrize(
    "job", [queries.archive_pages, queries.store_tokens, queries.packed_pieces]
)
def test_result_is_unchanged_after_shuffle_data_loss(unbroadcast, shop, job):
    expected = as_tuples(job(unbroadcast, shop))
    with losing_data(unbroadcast, 3) as injected_failures:
        result = as_tuples(job(unbroadcast, shop))
    assert injected_failures
    assert_same_rows(result, expected)
