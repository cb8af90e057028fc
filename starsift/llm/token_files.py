"""Read and write compressed binary files of token ids, sorted by document id.

A file is a sequence of blocks, each containing whole documents. The range coder's model is reset for
every block, so blocks can be read and verified independently. All numbers are little-endian:

    4 bytes   "TOK1"
    uint32    CRC-32 of the rest of the block
    uint32    CRC-32 of the token ids, as uint32
    uint32    one count each of documents, distinct token ids, lanes, table bytes and code words
    tables    zlib-compressed int64: delta-encoded document ids, document lengths, delta-encoded
              distinct token ids, and code word counts per lane
    uint32    the code words, lane by lane

A Parquet index in the same folder stores each block's location and global token offset.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.llm import range_coder
from starsift.llm.tasks import (
    Batches,
    resolve_file_system,
    map_batches,
    new_file,
    require_empty_folder,
)
from starsift.llm.tokens import TOKEN_IDS_TYPE, Encoding, compute_checksums, to_id_lists
from starsift.operators.ranking import with_exclusive_prefix_sum
from starsift.sessions import parallelism
from starsift.sources import files
from starsift.sources.scratch import materialize

MAGIC = b"TOK1"
PREAMBLE = struct.Struct("<4sI")
HEADER = struct.Struct("<6I")
TOKENS_PER_BLOCK = range_coder.MAX_LANES * range_coder.SYMBOLS_PER_LANE
INDEX_FILE = "index.parquet"
# Stored in place of a null document id.
NULL_ID_SENTINEL = -(1 << 63)

BLOCK_INDEX_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        **dict.fromkeys(["offset", "bytes", "documents", "tokens"], pa.int64()),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "start", "n_tokens", "ids_crc32"], pa.int64())
)


class Block(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray

    def to_bytes(self) -> bytes:
        is_used = np.zeros(self.ids.max() + 1, bool)
        is_used[self.ids] = True
        alphabet = np.flatnonzero(is_used)
        id_to_symbol = is_used.cumsum(dtype=np.int32) - 1
        words, lane_sizes = range_coder.encode(id_to_symbol[self.ids], len(alphabet))
        delta_encode = partial(np.diff, prepend=0)
        metadata = np.concatenate(
            [
                delta_encode(self.doc_ids),
                self.lengths,
                delta_encode(alphabet),
                lane_sizes,
            ]
        )
        tables = zlib.compress(metadata.astype("<i8"))
        counts = map(len, (self.doc_ids, alphabet, lane_sizes, tables, words))
        header = HEADER.pack(zlib.crc32(self.ids.astype("<i4", copy=False)), *counts)
        payload = header + tables + words.astype("<u4").tobytes()
        return PREAMBLE.pack(MAGIC, zlib.crc32(payload)) + payload

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        payload = data[PREAMBLE.size :]
        if not payload or data[: PREAMBLE.size] != PREAMBLE.pack(
            MAGIC, zlib.crc32(payload)
        ):
            raise ValueError("A block of token ids is damaged")
        checksum, num_docs, alphabet_size, _, table_bytes, num_words = (
            HEADER.unpack_from(payload)
        )
        tables = zlib.decompress(payload[HEADER.size : HEADER.size + table_bytes])
        doc_id_deltas, lengths, alphabet_deltas, lane_sizes = np.split(
            np.frombuffer(tables, "<i8"), np.cumsum([num_docs, num_docs, alphabet_size])
        )
        words = np.frombuffer(payload, "<u4", num_words, HEADER.size + table_bytes)
        alphabet = alphabet_deltas.cumsum().astype("<i4")
        token_ids = alphabet[
            range_coder.decode(words, lane_sizes, int(lengths.sum()), alphabet_size)
        ]
        if zlib.crc32(token_ids) != checksum:
            raise ValueError("A block does not decode to the ids that were written")
        return cls(doc_id_deltas.cumsum(), lengths, token_ids)


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoding: Encoding,
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Tokenize ``text``, write the token files to an empty folder, and return the block index.

    When files are read in name order, documents are sorted by ascending ``doc_id`` (nulls first),
    then by text. Null texts are treated as empty. The index is written last, and a retried task
    overwrites its own file.
    """
    spark = documents.sparkSession
    folder = require_empty_folder(spark, folder)
    df = documents.select(col("doc_id").cast("long"), "text")
    sorted_df = df.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    write_partition = partial(
        _write_file, folder=folder, encoding=encoding, block_tokens=block_tokens
    )
    blocks = materialize(
        map_batches(sorted_df, write_partition, BLOCK_INDEX_SCHEMA), "token-blocks"
    )
    index = with_exclusive_prefix_sum(blocks, ["file", "offset"], "tokens", "start")
    index.write.parquet(f"{folder}/{INDEX_FILE}")
    return spark.read.schema(index.schema).parquet(f"{folder}/{INDEX_FILE}")


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the global token offset. Every block is decoded, even when ``with_ids`` is false.
    A corrupt block raises an error.
    """
    file_system, path = files.resolve(spark, folder)
    schema = (
        DOCUMENT_SCHEMA.append(pa.field("ids", TOKEN_IDS_TYPE))
        if with_ids
        else DOCUMENT_SCHEMA
    )
    index = spark.read.parquet(f"{folder}/{INDEX_FILE}")
    partitioned = index.repartition(max(1, min(index.count(), parallelism(spark))))
    read_partition = partial(
        _read_blocks, folder=file_system.makeQualified(path).toString(), schema=schema
    )
    return map_batches(partitioned, read_partition, schema)


def _build_blocks(
    batches: Batches, encoding: Encoding, block_tokens: int
) -> Iterator[Block]:
    """Yield blocks of whole documents, flushing each block once it reaches ``block_tokens``."""
    buffer = Block(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32))
    for batch in batches:
        doc_ids = batch["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()
        for row_slice, token_ids, offsets in encoding.encode(batch["text"]):
            buffer = Block(
                *map(
                    np.concatenate,
                    zip(buffer, (doc_ids[row_slice], np.diff(offsets), token_ids)),
                )
            )
            while len(buffer.ids) >= block_tokens:
                end_offsets = buffer.lengths.cumsum()
                num_docs = np.searchsorted(end_offsets, block_tokens) + 1
                split_indices = (num_docs, num_docs, end_offsets[num_docs - 1])
                yield Block(
                    *(column[:split] for column, split in zip(buffer, split_indices))
                )
                buffer = Block(
                    *(column[split:] for column, split in zip(buffer, split_indices))
                )
    if len(buffer.ids):
        yield buffer


def _write_file(
    batches: Batches, folder: str, encoding: Encoding, block_tokens: int
) -> Batches:
    blocks = _build_blocks(batches, encoding, block_tokens)
    if (first_block := next(blocks, None)) is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.tok"
    entries = []
    with new_file(f"{folder}/{file_name}") as stream:
        for block in chain([first_block], blocks):
            offset, size = stream.tell(), stream.write(block.to_bytes())
            entry = (file_name, offset, size, len(block.doc_ids), len(block.ids))
            entries.append(dict(zip(BLOCK_INDEX_SCHEMA.names, entry)))
    yield pa.RecordBatch.from_pylist(entries, BLOCK_INDEX_SCHEMA)


def _read_blocks(batches: Batches, folder: str, schema: pa.Schema) -> Batches:
    file_system, path = resolve_file_system(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as file:
            block = Block.from_bytes(file.read_at(entry["bytes"], entry["offset"]))
        if len(block.ids) != entry["tokens"]:
            raise ValueError(f"{entry['file']} does not match the index")
        offsets = np.concatenate([[0], block.lengths.cumsum()])
        columns = {
            "doc_id": pa.array(block.doc_ids, mask=block.doc_ids == NULL_ID_SENTINEL),
            "start": entry["start"] + offsets[:-1],
            "n_tokens": block.lengths,
            "ids_crc32": compute_checksums(block.ids, offsets),
            "ids": to_id_lists(block.ids, offsets),
        }
        yield pa.record_batch(columns, schema=schema)
