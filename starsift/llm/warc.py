"""Write pages to WARC archives and read archives that may contain segmented records.

A record's segments can span multiple files. The reader repartitions them by origin record id, sorts
them by segment number, validates their total length and decodes the HTTP chunked transfer encoding.
Unsegmented records are never shuffled. The writer stores segmented and unsegmented records in
separate files so that each file only needs to be read once.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, length, lit, sha2, unhex

from starsift.llm import warc_records
from starsift.llm.tasks import (
    resolve_file_system,
    map_rows,
    new_file,
    require_empty_folder,
)
from starsift.operators.balance import skew_join
from starsift.sessions import parallelism
from starsift.sources import files
from starsift.sources.scratch import materialize

FILE_BYTES = 1 << 30
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
MANIFEST_FILE = "manifest.parquet"
# The kind of records a file contains. Files written by other tools may contain both kinds.
WHOLE = "whole"
SEGMENTED = "segmented"
MIXED = "mixed"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "holds": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "segments": pa.int64(),
        "problem": pa.string(),
    }
)
SEGMENT_SCHEMA = pa.schema(
    {
        "origin": pa.string(),
        "number": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` rows in an empty folder and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    stored as a response and the rest as revisits of it. Null HTML becomes an empty payload and a
    null URL becomes ``about:blank``. Spaces and control characters in URLs are percent-encoded.
    Every row produces a record, duplicate rows produce identical records, and a row with a null id
    is always a response.

    The manifest is written last and lists only completed files.
    """
    spark = pages.sparkSession
    folder = require_empty_folder(spark, folder)
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    with_originals = df.join(
        _find_revisits(df, min_revisit_bytes), ["page_id", "content"], "left"
    )
    write_partition = partial(
        _write_files,
        folder=folder,
        date=datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
        segment_bytes=segment_bytes,
        file_bytes=file_bytes,
    )
    map_rows(with_originals, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/{MANIFEST_FILE}"
    )
    return spark.read.parquet(f"{folder}/{MANIFEST_FILE}")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per logical record.

    ``payload`` is the HTTP body, or the full block for non-HTTP records. ``payload_digest`` is its
    Base32 SHA-1, or the declared digest for a revisit. A record with invalid segments, framing or
    digest has ``problem`` set and a null payload. A file that cannot be read to the end adds one
    such error row. If the folder has a manifest, only the files listed in it are read.
    """
    archives = _list_archives(spark, folder)
    sorted_segments = (
        map_rows(_filter_archives(archives, SEGMENTED), _read_segments, SEGMENT_SCHEMA)
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    unsegmented = map_rows(
        _filter_archives(archives, WHOLE), _read_unsegmented_records, RECORD_SCHEMA
    )
    return unsegmented.unionByName(
        map_rows(sorted_segments, _reassemble_records, RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, and add that page id as ``refers_to``.

    ``records`` should be materialized. A revisit with no matching response gets nulls.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.filter(~is_revisit)
        .groupBy(col("record_id").alias("refers_to_record"))
        .agg(
            *(F.max(name).alias(name) for name in columns),
            F.max("page_id").alias("refers_to"),
        )
    )
    revisits = records.filter(is_revisit).drop(*columns)
    resolved = skew_join(revisits, originals, "refers_to_record", "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _find_revisits(df: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages that duplicate a lower-id page's payload, with the lowest id as ``original``."""
    eligible = df.filter(col("page_id").isNotNull() & (length("payload") >= min_bytes))
    digests = materialize(eligible.select("page_id", "content"), "payload-digests")
    originals = (
        digests.groupBy("content")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter(col("original") < col("last"))
        .drop("last")
    )
    duplicates = skew_join(digests, originals, "content").filter("page_id > original")
    return materialize(duplicates.distinct(), "revisits")


class _RollingFileWriter(ExitStack):
    """Writes one kind of record for a task, rolling over to a new file at ``file_bytes``."""

    def __init__(self, folder: str, holds: str, file_bytes: int):
        super().__init__()
        self._folder = folder
        self._holds = holds
        self._file_bytes = file_bytes
        self.files: list[dict] = []

    def write(self, gzip_member: bytes) -> None:
        if not self.files or self.files[-1]["bytes"] >= self._file_bytes:
            self.close()
            partition_id = TaskContext.get().partitionId()
            name = f"{self._holds}-{partition_id:06d}-{len(self.files):05d}.warc.gz"
            self._stream = self.enter_context(new_file(f"{self._folder}/{name}"))
            self.files.append(
                {"file": name, "holds": self._holds, "records": 0, "bytes": 0}
            )
        self.files[-1]["records"] += 1
        self.files[-1]["bytes"] += self._stream.write(gzip_member)


def _write_files(
    pages: Iterator[dict], folder: str, date: str, segment_bytes: int, file_bytes: int
) -> list[dict]:
    with (
        _RollingFileWriter(folder, WHOLE, file_bytes) as unsegmented_writer,
        _RollingFileWriter(folder, SEGMENTED, file_bytes) as segmented_writer,
    ):
        for page in pages:
            for fields, block in warc_records.segments(
                *_build_page_record(page, date), segment_bytes
            ):
                writer = (
                    segmented_writer
                    if "WARC-Segment-Number" in fields
                    else unsegmented_writer
                )
                writer.write(warc_records.gzip_record(fields, block))
    return unsegmented_writer.files + segmented_writer.files


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    url = INVALID_HEADER_CHARS.sub(
        lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    page_key = url if page["page_id"] is None else page["page_id"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": warc_records.record_id(date, page_key, page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{warc_records.digest(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None:
        return fields, warc_records.build_http_response(page["payload"], CHUNK_BYTES)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": warc_records.record_id(
            date, page["original"], page["content"]
        ),
    }
    return fields | revisit_fields, warc_records.HTTP_HEAD


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        file_system, path = files.resolve(spark, folder)
        prefix = lit(f"{file_system.makeQualified(path).toString()}/")
        manifest = spark.read.schema("file string, holds string").parquet(
            f"{folder}/{MANIFEST_FILE}"
        )
        return manifest.select(concat(prefix, "file").alias("path"), "holds").fillna(
            MIXED
        )
    listing = spark.read.load(folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return listing.select("path", lit(MIXED).alias("holds"))


def _filter_archives(archives: DataFrame, kind: str) -> DataFrame:
    """Select the files that may contain this kind of record and repartition them across tasks."""
    matching = archives.filter(col("holds").isin(kind, MIXED))
    return matching.repartition(
        max(1, min(matching.count(), parallelism(archives.sparkSession)))
    )


def _read_archive(archive: dict) -> Iterator[tuple[dict[str, str], bytes] | str]:
    """Yield a file's records, followed by an error message if corrupt content stops the read."""
    file_system, path = resolve_file_system(archive["path"])
    with file_system.open_input_stream(path, compression=None) as raw:
        stream = (
            gzip.open(raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
        )
        try:
            yield from warc_records.read_records(stream)
        except (
            ValueError,
            OverflowError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            yield f"{archive['path']}: {error}"


def _read_unsegmented_records(archives: Iterator[dict]) -> Iterator[dict]:
    for archive in archives:
        for record in _read_archive(archive):
            if isinstance(record, str):
                yield {"problem": record}
            elif "warc-segment-number" not in record[0]:
                yield _decode_record(*record) | {"segments": 1}


def _read_segments(archives: Iterator[dict]) -> Iterator[dict]:
    """Yield each file's segments, plus read errors for files the unsegmented reader skips."""
    for archive in archives:
        for record in _read_archive(archive):
            if isinstance(record, str):
                if archive["holds"] == SEGMENTED:
                    yield {"origin": archive["path"], "problem": record}
            elif "warc-segment-number" in record[0]:
                fields, block = record
                origin_id = fields.get("warc-segment-origin-id") or fields.get(
                    "warc-record-id"
                )
                number = _try_parse_int64(fields["warc-segment-number"])
                yield {
                    "origin": origin_id,
                    "number": number,
                    "fields": fields,
                    "block": block,
                }


def _reassemble_records(segments: Iterator[dict]) -> Iterator[dict]:
    for (origin_id, error), group in groupby(segments, itemgetter("origin", "problem")):
        yield from [{"problem": error}] if error else _merge_segments(origin_id, group)


def _merge_segments(origin_id: str, segments: Iterator[dict]) -> list[dict]:
    """Merge sorted segments into a record and return it once per stored copy."""
    fields = {"warc-record-id": origin_id}
    blocks = {}
    copies = 0
    total_length = None
    for segment in segments:
        blocks.setdefault(segment["number"], segment["block"])
        total_length = _try_parse_int64(
            dict(segment["fields"]).get("warc-segment-total-length")
        )
        if segment["number"] == 1:
            fields = dict(segment["fields"])
            copies = copies + 1
    block = b"".join(blocks.values())
    if total_length is None or list(blocks) != list(range(1, len(blocks) + 1)):
        record = _parse_metadata(fields) | {"problem": "a segment is missing"}
    elif total_length != len(block):
        record = _parse_metadata(fields) | {
            "problem": "the segments have the wrong total length"
        }
    else:
        record = _decode_record(fields, block)
    return [record | {"segments": len(blocks)}] * max(1, copies)


def _parse_metadata(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "page_id": _try_parse_int64(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
    }


def _decode_record(fields: dict[str, str], block: bytes) -> dict:
    record = _parse_metadata(fields)
    declared = re.fullmatch(
        r"sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", "")
    )
    if record["record_type"] == "revisit":
        return record | {"payload_digest": declared and declared[1]}
    try:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = warc_records.extract_http_payload(block) if is_http else block
    except ValueError as error:
        return record | {"problem": str(error)}
    digest = warc_records.digest(payload)
    # Many crawlers compute the digest over the raw body, including the chunked framing.
    if declared and digest != declared[1] != warc_records.digest(
        block.partition(b"\r\n\r\n")[2]
    ):
        return record | {"problem": "the payload does not match its digest"}
    return record | {"payload": payload, "payload_digest": digest}


def _try_parse_int64(text: str | None) -> int | None:
    is_integer = text is not None and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(1 << 63) <= int(text) < 1 << 63 else None
