"""Tests for the shuffle volume and per-task memory usage of matrix factorisation."""

import inspect
import itertools
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from starsift.jobs import JOBS
from starsift.operators import factorisation
from starsift.operators.factorisation import COLUMN, ROW, Factorisation
from starsift.sources.scratch import materialize
from tests.support import assert_same_rows, add_sequential_ids, as_tuples, write_tables

WORD_JOBS = [
    "review_vectors",
    "expanded_review_search",
    "synonym_search",
    "word_vectors",
]


@pytest.fixture(scope="module")
def dense(spark):
    """Return a dense 200 x 200 matrix as a DataFrame with one row per entry."""
    rng = np.random.default_rng(0)
    id_columns = dict(zip((ROW, COLUMN), np.divmod(np.arange(40_000), 200)))
    value_columns = {"value": rng.normal(size=40_000), "weight": rng.random(40_000)}
    return materialize(
        spark.createDataFrame(pa.table(id_columns | value_columns)), "dense"
    )


@pytest.fixture
def steps(spark, monkeypatch):
    """Record (solver, side, result) for the first step of each fit, simulating eight cores."""
    calls = []
    original_started = factorisation._BlockSolver.started

    def record_step(self, side):
        calls.append((self, side, original_started(self, side)))
        return calls[-1][-1]

    monkeypatch.setattr(factorisation._BlockSolver, "started", record_step)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    return calls


def count_sent_values(step):
    return step[-1].agg(F.sum(length("numbers"))).first()[0] // 4


def test_factors_are_replicated_per_task_not_per_block(dense, steps, monkeypatch):
    monkeypatch.setattr(factorisation, "NUMBERS_PER_BLOCK", 4000)
    Factorisation(4, 1, seed=0, ridge=1.0).fit(dense)
    assert steps[0][0].count == 40
    assert count_sent_values(steps[0]) == 8 * 200 * 4


@pytest.mark.parametrize("numbers_per_block, is_split", [(8000, False), (3000, True)])
def test_oversized_tasks_are_split_without_changing_factors(
    dense, steps, monkeypatch, numbers_per_block, is_split
):
    monkeypatch.setattr(factorisation, "NUMBERS_PER_BLOCK", numbers_per_block)
    estimator = Factorisation(4, 1, seed=0, ridge=1.0, min_entries_per_share=100)
    baseline_factors = as_tuples(estimator.fit(dense)[1])
    monkeypatch.setattr(factorisation, "ENTRIES_PER_TASK", 4000)
    assert_same_rows(estimator.fit(dense)[1], baseline_factors, tolerance=0)
    assert steps[0][0].tasks <= 8 and steps[1][0].tasks >= 10
    assert steps[0][1].has_shares == is_split


@pytest.mark.parametrize("job", WORD_JOBS)
def test_word_jobs_send_each_vector_once_per_task(
    spark, steps, monkeypatch, tmp_path, job
):
    # The words and reviews are synthetic test data.
    words = ["".join(letters) for letters in itertools.product("bcdfgh", "aeiou", "x")]
    texts = np.random.default_rng(1).choice(words, (200, 20))
    reviews = add_sequential_ids(
        "review_id", [{"review_text": " ".join(text)} for text in texts]
    )
    monkeypatch.setattr(factorisation, "NUMBERS_PER_BLOCK", 3000)
    assert as_tuples(JOBS[job](spark, write_tables(tmp_path, reviews=reviews)))
    assert steps[0][0].count == 31
    assert count_sent_values(steps[0]) == 8 * len(words) * 100


def test_large_block_is_solved_in_chunks_without_changing_factors(
    dense, steps, monkeypatch
):
    estimator = Factorisation(4, 1, seed=0, ridge_per_weight=0.1)
    baseline_factors = as_tuples(estimator.fit(dense)[1])
    monkeypatch.setattr(factorisation, "ENTRIES_PER_SHEET", 2000)
    assert_same_rows(estimator.fit(dense)[1], baseline_factors, tolerance=0)
    chunks = steps[1][1].entries.filter(col("kind") == factorisation.ENTRIES).toArrow()
    assert [
        len(factorisation._decompress_chunk(chunk)[0]) for chunk in chunks.to_pylist()
    ] == [2000] * 20


def test_hot_key_normal_equations_are_correct_with_bounded_memory():
    num_users = 250_000
    rank = 20
    rng = np.random.default_rng(2)
    user_ids = np.arange(num_users)
    ratings = rng.uniform(1, 5, num_users)
    user_factors = rng.normal(size=(num_users, rank)).astype(np.float32)
    entries = pa.table(
        {COLUMN: np.zeros(num_users, int), ROW: user_ids, "value": ratings}
    )
    chunk = {"numbers": factorisation._compress_chunk(entries).tobytes()}
    solver = factorisation._BlockSolver(
        Factorisation(rank, 1, seed=0),
        ["value"],
        lambda values: (values, np.ones(num_users)),
        1,
        1,
        1,
        num_users,
    )
    tracemalloc.start()
    try:
        ((_, systems),) = solver._systems(chunk, user_ids, user_factors)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(
        systems[0], user_factors.T @ np.column_stack([user_factors, ratings])
    )
    assert peak_bytes < num_users * rank * 8


def test_task_does_not_retain_arrow_batches_of_fetched_factors(spark):
    num_users, rank = 160_000, 25
    user_ids = np.arange(num_users)
    ones = np.ones(num_users)
    ratings = pa.table(
        {ROW: user_ids, COLUMN: user_ids // 8 % 16, "value": ones, "weight": ones}
    )
    fetched_bytes = num_users // factorisation.MIN_BLOCKS * rank * 4
    entries_processed, memory_violations = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def instrumented_loss(values, weights):
        stack_locals = (
            value
            for frame_info in inspect.stack(0)
            for value in frame_info.frame.f_locals.values()
        )
        arrow_sizes = [
            obj.nbytes
            for obj in stack_locals
            if isinstance(obj, pa.Table | pa.RecordBatch)
        ]
        entries_processed.add(len(values))
        memory_violations.add(sum(arrow_sizes) >= fetched_bytes)
        return values, weights

    entries_df = materialize(spark.createDataFrame(ratings), "ratings")
    _, column_factors_df = Factorisation(rank, 1, seed=0, ridge=1.0).fit(
        entries_df, loss=instrumented_loss
    )
    assert len(as_tuples(column_factors_df)) == 16
    assert (entries_processed.value, memory_violations.value) == (2 * num_users, 0)
