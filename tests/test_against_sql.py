"""Compare each job that has a reference SQL file with DuckDB's result for that query."""

from functools import partial
from pathlib import Path

import pytest

import starsift
from starsift.jobs import JOBS
from tests.support import assert_matches_sql

SQL_FILES = {
    file.stem: file for file in sorted(Path(starsift.__file__).parent.rglob("*.sql"))
}


def check(spark, tables, job):
    assert_matches_sql(JOBS[job](spark, tables), tables, SQL_FILES[job].read_text())


@pytest.mark.parametrize("job", SQL_FILES)
def test_sample_tables(spark, shop, in_parallel, job):
    in_parallel(partial(check, spark, shop))


@pytest.mark.parametrize("job", SQL_FILES)
def test_edge_case_tables_without_broadcast_joins(
    unbroadcast, odd_shop, in_parallel, job
):
    in_parallel(partial(check, unbroadcast, odd_shop))


@pytest.mark.parametrize("job", SQL_FILES)
def test_empty_tables(spark, empty_shop, in_parallel, job):
    in_parallel(partial(check, spark, empty_shop))
