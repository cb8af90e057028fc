"""Readers and writers for dump files and their converted JSON Lines output.

A converted dump has two partitions, written in a single pass and committed together:

    <folder>/part=records      {"line_no": 7, "record": {...the record, all keys kept...}}
    <folder>/part=quarantine   {"line_no": 8, "reason": "malformed", "line_text": "..."}
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from starsift.operators.balance import skew_join
from starsift.operators.ranking import with_exclusive_prefix_sum
from starsift.sources.scratch import materialize

log = logging.getLogger(__name__)

RECORDS = "records"
QUARANTINE = "quarantine"

CONVERTED_SCHEMA = (
    "line_no bigint, record variant, reason string, line_text string, part string"
)


class LineCounts(NamedTuple):
    good: int
    bad: int


def converted_folder(output: str, dump_name: str) -> str:
    return f"{output}/converted/{dump_name}"


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzip text files, numbering lines from 1 across files in name order.

    Gzip files are not splittable, so each is read by a single task. They are decompressed once
    into a table that downstream stages can read in parallel.
    """
    lines = spark.read.text(location)
    return with_line_numbers(lines, "line_no", col("value").alias("line_text"))


def with_line_numbers(
    lines: DataFrame, output_col: str, *columns: Column | str
) -> DataFrame:
    """Materialize columns computed from a text file scan and number the rows from 1.

    Numbering runs across files in name order, regardless of how Spark partitions the input.
    """
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
        "_position": monotonically_increasing_id(),
    }
    materialized = materialize(
        lines.withColumns(position_cols).select(*position_cols, *columns), "lines"
    )
    block_keys = ["_file", "_block"]
    block_stats = materialized.groupBy(*block_keys).agg(
        count("*").alias("_lines"), F.min("_position").alias("_first")
    )
    with_offsets = skew_join(
        materialized,
        with_exclusive_prefix_sum(block_stats, block_keys, "_lines", "_earlier"),
        block_keys,
    )
    line_no = col("_earlier") + col("_position") - col("_first") + 1
    return with_offsets.select(
        line_no.alias(output_col), *materialized.drop(*position_cols).columns
    )


def format_output_lines(converted: DataFrame) -> DataFrame:
    """Serialize each converted line as JSON and assign its output partition, ``part``."""
    is_valid = col("reason").isNull()
    line_no = coalesce(col("line_no").cast("string"), lit("null"))
    record_json = concat(
        lit('{"line_no":'), line_no, lit(',"record":'), "record", lit("}")
    )
    quarantine_json = to_json(struct("line_no", "reason", "line_text"))
    return converted.select(
        when(is_valid, record_json).otherwise(quarantine_json).alias("value"),
        when(is_valid, RECORDS).otherwise(QUARANTINE).alias("part"),
    )


def write_converted(converted: DataFrame, folder: str) -> LineCounts:
    """Overwrite the folder with the converted lines, counting them in the same pass."""
    observation = Observation()
    lines = format_output_lines(converted).observe(
        observation,
        count_if(col("part") == RECORDS).alias("good"),
        count_if(col("part") == QUARANTINE).alias("bad"),
    )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("part").text(folder)
    counts = LineCounts(**observation.get)
    log.info("%s: %d good lines, %d in quarantine", folder, *counts)
    return counts


def read_converted(spark: SparkSession, folder: str) -> DataFrame:
    """Read both partitions of a converted dump, one row per line."""
    return spark.read.json(folder, CONVERTED_SCHEMA)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid lines of a converted dump as ``line_no`` and a variant ``record``."""
    return (
        read_converted(spark, folder)
        .filter(col("part") == RECORDS)
        .select("line_no", "record")
    )
