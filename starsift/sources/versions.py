"""Versioned Parquet tables with atomic writes.

Each write goes to a new numbered folder and is committed once Spark writes its ``_SUCCESS`` marker.
This module deletes nothing: versions older than the latest snapshot are no longer read and can be
cleaned up by a retention policy.
"""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from starsift.sources import files


class Snapshots:
    """A table stored as full snapshots. An interrupted write leaves the previous version current.

    Versions are listed only once, on initialization, so concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        markers = files.glob_paths(spark, f"{folder}/version=*/_SUCCESS")
        self.versions = {
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        }

    def path(self, version: int | str) -> str:
        return f"{self.folder}/version={version}"

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest version earlier than ``before``.

        If there is none, return an empty DataFrame, or raise an error if the schema is unknown.
        """
        versions = [
            version for version in self.versions if before is None or version < before
        ]
        if versions:
            return self.spark.read.load(
                self.path(max(versions)), "parquet", self.schema
            )
        if self.schema is None:
            raise FileNotFoundError(f"{self.folder} holds no finished version")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write the given version (by default the next one) and read it back.

        A committed version is never overwritten. The DataFrame is still evaluated in that case,
        because a replayed micro-batch must update its state.
        """
        if version is None:
            version = max(self.versions, default=-1) + 1
        if version in self.versions:
            df.write.save(format="noop", mode="append")
        else:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(self.path(version), mode="overwrite")
            self.versions.add(version)
        return self.spark.read.schema(df.schema).parquet(self.path(version))


class KeyedTable:
    """A merge-on-read table whose upserts write only the changed rows.

    Changes are stored alongside the latest snapshot and merged with it on read. After
    ``compact_every`` upserts, they are compacted into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: list[str],
        compact_every: int = 32,
    ):
        self.spark = spark
        self.schema = schema
        self.keys = keys
        self.compact_every = compact_every
        self._snapshots = Snapshots(spark, f"{folder}/snapshots", schema)
        self._changes = Snapshots(spark, f"{folder}/changes", schema)

    @classmethod
    def create(
        cls, spark: SparkSession, folder: str, schema: StructType, keys: list[str]
    ) -> "KeyedTable":
        """Create or reopen a table, saving its schema and keys so other jobs can ``find`` it."""
        metadata_json = json.dumps({"schema": schema.jsonValue(), "keys": keys})
        if files.read_marker(spark, f"{folder}/_LAYOUT") != metadata_json:
            files.write_text(spark, f"{folder}/_LAYOUT", metadata_json)
        return cls(spark, folder, schema, keys)

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> "KeyedTable | None":
        """Open the table in this folder, or return None if there is none."""
        if not (metadata_json := files.read_marker(spark, f"{folder}/_LAYOUT")):
            return None
        metadata = json.loads(metadata_json)
        return cls(
            spark, folder, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert the rows and read them back. ``df`` must have at most one row per key.

        Replaying a version is idempotent.
        """
        committed_changes = self._changes.publish(df, version)
        if len(self._pending()) >= self.compact_every:
            self._snapshots.publish(self.read(), version)
        return committed_changes

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        pending_versions = self._pending()
        if not pending_versions:
            return self._snapshots.read()
        snapshot = self._snapshots.read(before=pending_versions[0])
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._changes.folder
        )
        changes = reader.parquet(*map(self._changes.path, pending_versions))
        if len(pending_versions) > 1:
            latest_row = max_by(struct(*self.schema.names), "version").alias("row")
            changes = changes.groupBy(*self.keys).agg(latest_row).select("row.*")
        join_condition = [snapshot[key].eqNullSafe(changes[key]) for key in self.keys]
        unchanged = snapshot.join(changes, join_condition, "left_anti")
        return unchanged.unionByName(changes.select(*self.schema.names))

    def _pending(self) -> list[int]:
        compacted_version = max(self._snapshots.versions, default=-1)
        return sorted(
            version for version in self._changes.versions if version > compacted_version
        )
