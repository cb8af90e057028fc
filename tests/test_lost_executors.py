"""Test that job results are unchanged when all shuffle output and cached data are lost mid-stage."""

import threading
from contextlib import contextmanager

import pytest

from starsift.jobs import JOBS
from tests.support import assert_same_rows, as_tuples

# Spark aborts a stage after four consecutive failed attempts.
NUM_EXECUTOR_LOSSES = 3

STAGES_BETWEEN_LOSSES = {
    "convert_review_dump": 1,
    "index_ids": 2,
    "exact_auc": 2,
    "sentiment_drivers": 5,
    "rating_model_quality": 11,
    "word_vectors": 9,
    "product_pagerank": 7,
    "connected_components": 3,
}


@contextmanager
def losing_data(spark, every):
    """Simulate executor loss by dropping shuffle output and cached RDDs once per `every` stages.

    Yields a list that collects the IDs of the affected stages.
    """
    sc = spark.sparkContext
    stop_event = threading.Event()
    seen_stages = set()
    affected_stages = []
    spark_env = sc._jsc.sc().env()

    def inject_failures():
        while len(affected_stages) < NUM_EXECUTOR_LOSSES and not stop_event.wait(0.005):
            for stage_id in set(sc.statusTracker().getActiveStageIds()) - seen_stages:
                seen_stages.add(stage_id)
                if len(seen_stages) % every == 0:
                    affected_stages.append(stage_id)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )
                    for rdd_id in list(sc._jsc.getPersistentRDDs()):
                        spark_env.blockManager().master().removeRdd(rdd_id, False)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield affected_stages
    finally:
        stop_event.set()
        injector_thread.join()


@pytest.fixture(scope="module")
def undisturbed(sample_results):
    return sample_results(*STAGES_BETWEEN_LOSSES)


@pytest.mark.parametrize("job", STAGES_BETWEEN_LOSSES)
def test_results_are_unchanged_after_executor_loss(spark, shop, undisturbed, job):
    with losing_data(spark, STAGES_BETWEEN_LOSSES[job]) as affected_stages:
        actual = as_tuples(JOBS[job](spark, shop))
    assert affected_stages
    assert_same_rows(actual, undisturbed[job], 1e-4)
