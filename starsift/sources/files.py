"""File listing and small-file I/O through the Hadoop file systems that Spark uses."""

import hashlib

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve(spark, location)
    return file_system.isFile(path)


def is_same_location(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether two locations resolve to the same fully qualified path."""
    resolved = (resolve(spark, location) for location in (one, other))
    return (
        len(
            {
                file_system.makeQualified(path).toString()
                for file_system, path in resolved
            }
        )
        == 1
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and folders that match a glob pattern."""
    file_system, path = resolve(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def read_marker(spark: SparkSession, location: str) -> str:
    """Read a small marker file, returning an empty string if it does not exist."""
    return read_text(spark, location) if exists(spark, location) else ""


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    file_system, path = resolve(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def fingerprint(spark: SparkSession, *patterns: str) -> str:
    """Return a metadata hash that changes when matching files are added, removed or replaced."""
    digest = hashlib.sha256()
    for pattern in patterns:
        digest.update(pattern.encode())
        file_system, path = resolve(spark, pattern)
        for status in file_system.globStatus(path) or ():
            summary = file_system.getContentSummary(status.getPath())
            metadata = (
                status.getModificationTime(),
                summary.getFileCount(),
                summary.getLength(),
            )
            digest.update(repr(metadata).encode())
    return digest.hexdigest()[:32]
