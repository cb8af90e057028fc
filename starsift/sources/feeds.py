"""Read and write the dashboard's CSV feeds.

Fields are quoted per RFC 4180, preserving whitespace and line breaks. A null is written as an empty
field and an empty string as ``""``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_feed(report: DataFrame, folder: str, sort_col: str = "place") -> DataFrame:
    """Overwrite the folder with one sorted CSV file and read it back. For final reports only."""
    report.coalesce(1).sortWithinPartitions(sort_col).write.csv(
        folder, mode="overwrite", **CSV_OPTIONS
    )
    return read_feed(report.sparkSession, folder, report.schema)


def read_feed(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    # Use a null marker that matches no field, so Spark does not read "" as null.
    return spark.read.csv(
        folder, schema, multiLine=True, nullValue=uuid.uuid4().hex, **CSV_OPTIONS
    )
