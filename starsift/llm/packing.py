"""Pack documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest remaining piece (Fleszar and Hindi, 2002). A subset-sum search
over the other lengths finds the combination that minimizes unused capacity (Gupta and Ho, 1999),
and those pieces are removed. Pieces are distributed round-robin into fixed-size pools with the same
length distribution, so packing pools independently wastes about half a sequence per pool. Packing
shuffles only piece metadata, not token IDs.
"""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    flatten,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from starsift.llm.tasks import Batches, map_batches, map_groups
from starsift.llm.tokens import TOKEN_IDS_TYPE, Encoding, compute_checksums, to_id_lists
from starsift.operators.balance import skew_join
from starsift.operators.ranking import with_row_numbers
from starsift.sessions import parallelism
from starsift.sources.scratch import materialize

SEQUENCE_LENGTH = 4096
PIECES_PER_POOL = 32_768

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
PLACEMENT_SCHEMA = pa.schema(
    [*PIECE_SCHEMA, ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def tokenize_into_pieces(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int = SEQUENCE_LENGTH,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents into ``ids``, splitting only those that exceed ``capacity`` tokens.

    ``piece`` is the 0-based piece index, ``start`` is its token offset within the document, and
    ``ids_crc32`` is its checksum. Null texts are treated as empty. Every row is a separate
    document, even if its ID is null or duplicated.
    """
    schema = (
        PIECE_SCHEMA.append(pa.field("ids", TOKEN_IDS_TYPE))
        if with_ids
        else PIECE_SCHEMA
    )
    tokenize_fn = partial(
        _tokenize_and_split, encoding=encoding, capacity=capacity, schema=schema
    )
    return map_batches(
        documents.select(col("doc_id").cast("long"), "text"), tokenize_fn, schema
    )


def pack(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pool_size: int = PIECES_PER_POOL
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset``, dropping its token IDs.

    The result is independent of input partitioning. Duplicate rows are placed separately.
    """
    # This tiebreaker only exists so that the sort can spread identical rows across tasks.
    tiebreaker = monotonically_increasing_id().alias("serial")
    piece_metadata = materialize(
        pieces.select(*PIECE_SCHEMA.names, tiebreaker), "pieces"
    )
    pools = max(1, math.ceil(piece_metadata.count() / pool_size))
    ranked_pieces = with_row_numbers(
        piece_metadata, ["length", "doc_id", "piece", "ids_crc32", "serial"], "number"
    )
    pooled = ranked_pieces.drop("serial").withColumn("pool", col("number") % pools)
    repartitioned = pooled.repartition(
        min(4 * pools, parallelism(pieces.sparkSession)), "pool"
    )
    pack_fn = partial(_pack_pool, capacity=capacity, pools=pools)
    return map_groups(repartitioned, ["pool"], pack_fn, PLACEMENT_SCHEMA)


def assemble_sequences(pieces: DataFrame, placements: DataFrame) -> DataFrame:
    """Build each sequence's ``ids``, along with the ``doc_ids`` and ``offsets`` of its pieces.

    ``pieces`` must be the materialized table, including token IDs, used to compute ``placements``.
    """
    join_key = concat_ws(":", "piece", "length", "ids_crc32", "doc_id").alias("key")
    piece_tokens = pieces.select(join_key, "ids").dropDuplicates(["key"])
    keyed_placements = placements.select(join_key, "sequence_id", "offset", "doc_id")
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        skew_join(materialize(keyed_placements, "slots"), piece_tokens, "key")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def minimum_slack_bins(lengths: Iterable[int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin, reusing a combination while enough pieces remain."""
    length_counts = Counter(lengths)
    available = sorted(length_counts)
    if available and not 0 < available[0] <= available[-1] <= capacity:
        raise ValueError(f"Pieces must be 1 to {capacity} tokens long")
    while available:
        longest = available[-1]
        length_counts[longest] -= 1
        bin_lengths = [
            longest,
            *_find_best_fit_subset(available, length_counts, capacity - longest),
        ]
        length_counts[longest] += 1
        required_counts = Counter(bin_lengths)
        num_bins = min(
            length_counts[length] // count for length, count in required_counts.items()
        )
        for length, count in required_counts.items():
            length_counts[length] -= count * num_bins
            if not length_counts[length]:
                del available[bisect_left(available, length)]
        yield from [bin_lengths] * num_bins


def _find_best_fit_subset(
    available: list[int], length_counts: Counter, free_space: int
) -> list[int]:
    """Return the lengths with the largest sum that fits in ``free_space``.

    Longer pieces are tried first, saving shorter ones for later bins. Bit s of ``reachable_sums``
    is set if some subset of the lengths tried so far sums to s.
    """
    reachable_sums = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for index in reversed(range(bisect_right(available, free_space))):
        length = available[index]
        for _ in range(min(length_counts[length], free_space // length)):
            steps.append((length, reachable_sums))
            reachable_sums |= (reachable_sums << length) & capacity_mask
        if reachable_sums >> free_space:
            break
    total = reachable_sums.bit_length() - 1
    subset = []
    for length, previous_sums in reversed(steps):
        if not (previous_sums >> total) & 1:
            subset.append(length)
            total -= length
    return subset


def _tokenize_and_split(
    batches: Batches, encoding: Encoding, capacity: int, schema: pa.Schema
) -> Batches:
    for batch in batches:
        for row_slice, token_ids, doc_offsets in encoding.encode(batch["text"]):
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - (piece_counts.cumsum() - piece_counts)[doc_indices]
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": compute_checksums(token_ids, piece_offsets),
                "ids": to_id_lists(token_ids, piece_offsets),
            }
            yield pa.record_batch(columns, schema=schema)


def _pack_pool(pool: pa.Table, capacity: int, pools: int) -> dict:
    pool = pool.sort_by("number")
    lengths = pool["length"].to_numpy().tolist()
    rows_by_length = defaultdict(list)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].append(row_index)
    bin_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    for bin_id, bin_lengths in enumerate(minimum_slack_bins(lengths, capacity)):
        offset = 0
        for length in bin_lengths:
            row_index = rows_by_length[length].pop()
            bin_ids[row_index], offsets[row_index] = bin_id, offset
            offset += length
    placements = {
        "sequence_id": bin_ids * pools + pool["pool"][0].as_py(),
        "offset": offsets,
    }
    return {name: pool[name] for name in PIECE_SCHEMA.names} | placements
