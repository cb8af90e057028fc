"""Distribute the library to executors so that tasks can import it."""

import io
import threading
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from starsift.sources import files
from starsift.sources.scratch import scratch_folder

LIBRARY_ARCHIVE = "starsift-library.zip"

_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once, so it does not have to be installed on them."""
    sc = spark.sparkContext
    with _shipping_lock:
        if any(name.endswith(LIBRARY_ARCHIVE) for name in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            _add_sources(archive, resources.files("starsift"), "starsift")
        location = f"{scratch_folder(spark, 'library')}/{LIBRARY_ARCHIVE}"
        files.write_bytes(spark, location, buffer.getvalue())
        file_system, path = files.resolve(spark, location)
        sc.addPyFile(file_system.makeQualified(path).toUri().toString())


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
