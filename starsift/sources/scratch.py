"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and gives the
optimiser an actual size instead of an estimate.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files

log = logging.getLogger(__name__)


def shared_root(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``, or else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/starsift").rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under the shared root."""
    return f"{shared_root(spark)}/starsift-{spark.sparkContext.applicationId}"


def output_folder(
    spark: SparkSession, requested_folder: str | None, job_name: str
) -> str:
    """Return the requested output folder, defaulting to a new one that is not deleted on exit."""
    folder = requested_folder or f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job_name, folder)
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/scratch/{label}-{uuid.uuid4().hex}"
    file_system, path = files.resolve(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write the DataFrame to a temporary table that lasts until the application exits."""
    return IterationCheckpoint(rows.sparkSession, label).advance(rows)


class IterationCheckpoint:
    """A checkpoint for an iterative job's state. Only the latest version is retained."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = scratch_folder(spark, label)
        self._version = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write and return the next version. The previous one is deleted and becomes unreadable."""
        previous_path, next_path = (
            f"{self._folder}/{self._version + offset}" for offset in (0, 1)
        )
        rows.write.parquet(next_path)
        if self._version:
            file_system, path = files.resolve(self._spark, previous_path)
            file_system.delete(path, True)
        self._version += 1
        return self._spark.read.schema(rows.schema).parquet(next_path)
