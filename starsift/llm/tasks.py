"""Helpers for running this package's Arrow kernels and file I/O inside Spark tasks."""

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.operators.balance import repartition_if_small
from starsift.sources import files
from starsift.sources.shipping import ship_library

# Row-at-a-time output is buffered and returned to Spark in batches of about this size.
BATCH_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 256
ROWS_PER_CONVERSION = 128

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition's row iterator. Columns missing from an output row are null."""
    return map_batches(
        df, lambda batches: _rows_to_batches(func(_rows(batches)), schema), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], dict],
    schema: pa.Schema,
) -> DataFrame:
    """Map each group to a dict of output columns with ``func``. The caller must bound group sizes."""
    ship_library(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema)

    return df.groupBy(*keys).applyInArrow(apply, from_arrow_schema(schema))


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``func`` in a vectorized UDF that processes one Arrow array at a time."""
    ship_library(spark)

    def apply(values: pa.Array) -> pa.Array:
        return func(values)

    return arrow_udf(apply, return_type)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame if it has too few input files to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return repartition_if_small(df) if len(df.inputFiles()) < num_cores else df


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to an Arrow file system and path."""
    if "://" not in location or location.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Open a temp file and rename it on success, so a failed task never publishes a partial file."""
    file_system, path = resolve_file_system(location)
    folder, _, name = path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's qualified URI for use in tasks. Raise if non-empty, to avoid overwrites."""
    if files.glob_paths(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    file_system, path = files.resolve(spark, folder)
    return file_system.makeQualified(path).toString()


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_CONVERSION):
            yield from batch.slice(start, ROWS_PER_CONVERSION).to_pylist()


def _rows_to_batches(rows: Iterable[dict], schema: pa.Schema) -> Batches:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += ROW_OVERHEAD_BYTES
        buffer_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
