import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starsift.cli import SESSION_SETTINGS
from starsift.jobs import JOBS

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "6g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def unbroadcast(spark):
    """Return a session that plans queries as if every table were large.

    Disables automatic broadcast joins and partition coalescing, and sets an unusual time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def shop():
    """Return the path to the sample tables, which contain 10,000 reviews."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    from tests import odd_rows, support

    return support.write_tables(
        tmp_path_factory.mktemp("odd-shop"), **odd_rows.tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    from tests import support

    return support.write_tables(tmp_path_factory.mktemp("empty-shop"))


@pytest.fixture(scope="session")
def sample_results(spark, shop):
    """Return a function that runs named jobs concurrently on the sample tables and caches results."""
    results = {}

    def get_results(*jobs):
        uncached_jobs = [job for job in jobs if job not in results]
        with ThreadPoolExecutor() as pool:
            results.update(
                zip(
                    uncached_jobs,
                    pool.map(
                        lambda job: JOBS[job](spark, shop).toArrow(), uncached_jobs
                    ),
                )
            )
        return results

    return get_results


@pytest.fixture(scope="module")
def workers():
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def in_parallel(request, workers):
    """Run a function concurrently for all of a test's parameter sets and return this case's result.

    Jobs on small tables would otherwise leave most cores idle.
    """
    pool, futures = workers

    def run_cases(func):
        for case in request.session.items:
            if case.function is request.function and case not in futures:
                futures[case] = pool.submit(func, **case.callspec.params)
        return futures[request.node].result()

    return run_cases
