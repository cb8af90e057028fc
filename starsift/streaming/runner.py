"""Shared streaming helpers for reading file sources, running queries and upserting results."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from starsift.operators.balance import repartition_if_small
from starsift.sessions import parallelism, unless_set
from starsift.sources import files, schemas
from starsift.sources.tables import Store, Tables, as_store, read_table
from starsift.sources.versions import KeyedTable

STATE_STORE = "spark.sql.streaming.stateStore"

# Use RocksDB because the default state store keeps all state on the heap and these jobs never evict keys.
ROCKSDB_STATE_SETTINGS = {
    f"{STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark silently skips files more than a week older than the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500000d"}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size limits and trigger interval for a streaming job.

    ``files_per_batch`` overrides ``bytes_per_batch``. With an ``interval`` such as ``"5 minutes"``,
    the job runs until stopped. Otherwise it processes the available files and exits.
    """

    bytes_per_batch: int = 256 << 30
    files_per_batch: int | None = None
    interval: str | None = None

    def reader_options(self) -> dict[str, int | str]:
        if self.files_per_batch:
            return UNLIMITED_FILE_AGE_OPTIONS | {
                "maxFilesPerTrigger": self.files_per_batch
            }
        return UNLIMITED_FILE_AGE_OPTIONS | {"maxBytesPerTrigger": self.bytes_per_batch}


def read_table_stream(
    spark: SparkSession,
    tables: Tables,
    table_name: str,
    trigger_config: TriggerConfig,
    share_out: bool = False,
    id_column: str | None = None,
) -> DataFrame:
    """Stream a table's existing and new files using its declared schema.

    Set ``share_out`` before expensive per-row work to repartition micro-batches across all cores if
    the table is small at startup. ``id_column`` adds a deterministic row ID independent of batching.
    """
    store = as_store(tables)
    location = store.path(table_name)
    if files.is_file(spark, location):
        # The file source requires a directory or glob, so use a glob that matches only this file.
        folder, _, file_name = location.rpartition("/")
        location = f"{folder}/{{{file_name}}}"
    reader = spark.readStream.options(
        **store.options, **trigger_config.reader_options()
    )
    df = reader.load(location, store.format, schemas.SCHEMAS_BY_TABLE[table_name])
    if id_column:
        df = df.select(_row_id(df, store.format).alias(id_column), *df.columns)
    return (
        repartition_if_small(df, like=read_table(spark, store, table_name))
        if share_out
        else df
    )


def read_text_stream(
    spark: SparkSession, folder: str, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream lines from a folder's existing and new plain or gzip text files, with null ``line_no``.

    Gzip files are not splittable, so the lines are repartitioned across all cores after reading.
    """
    text_df = spark.readStream.options(**trigger_config.reader_options()).text(folder)
    lines = text_df.select(lit(None).cast("bigint"), "value").toDF(
        "line_no", "line_text"
    )
    return lines.repartition(parallelism(spark))


def create_file_sink(
    df: DataFrame, folder: str, file_format: str = "parquet"
) -> DataStreamWriter:
    """Create a file sink writer. Its metadata log hides a batch's files until all are written."""
    return df.writeStream.format(file_format).option("path", folder)


def run(
    spark: SparkSession,
    output: str,
    trigger_config: TriggerConfig,
    **writers: DataStreamWriter,
) -> None:
    """Run the named queries concurrently until all terminate or one fails."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    queries = []
    try:
        with unless_set(spark, ROCKSDB_STATE_SETTINGS):
            for name, writer in writers.items():
                checkpoint = f"{output}/_checkpoints/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


def upsert_aggregates(
    aggregates: DataFrame,
    keys: list[str],
    output: str,
    table_name: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into a keyed table and return its contents."""
    spark = aggregates.sparkSession
    table = KeyedTable.create(
        spark, Store(output).keyed_path(table_name), aggregates.schema, keys
    )
    writer = aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
    run(spark, output, trigger_config, **{table_name: writer})
    return table.read()


def _row_id(df: DataFrame, file_format: str) -> Column:
    """Return a 64-bit hash of a row's values and source file metadata.

    Duplicate rows within a file get distinct IDs only in Parquet, which exposes a row index.
    """
    metadata_columns = ["_metadata.file_name", "_metadata.file_size"]
    if file_format == "parquet":
        metadata_columns.append("_metadata.row_index")
    return xxhash64(*metadata_columns, *df.columns)
