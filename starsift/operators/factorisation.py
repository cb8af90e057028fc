"""Weighted alternating least squares for skewed matrices, where one id may hold a third of all entries.

Entries are shuffled into blocks once per side; after that only factors are exchanged. With the other
side held fixed, an id's factors solve a small linear system that is a sum over its entries. A skewed
id is salted across several blocks. Each block computes a partial system (a "share"), and the id's
home block sums the partials and solves once, so salting does not change the result.

A task processes several blocks, one compressed chunk ("sheet") of entries at a time, and fetches each
factor once for all of them. Factors are therefore copied once per task, regardless of the block count.

Tasks exchange messages: rows with the destination ``task`` and two arrays, ``ids`` and ``numbers``.
Messages are streamed one at a time, so a task holds only one copy of the factors it fetches.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.sessions import run_concurrently, with_settings
from starsift.sources.scratch import IterationCheckpoint, materialize
from starsift.sources.shipping import ship_library

ROW = "row"
COLUMN = "column"

# The block count is independent of cluster size, so every cluster learns the same factors.
NUMBERS_PER_BLOCK = 10_000_000
MIN_BLOCKS = 8
MIN_ENTRIES_PER_SHARE = 20_000
SHARES_PER_BLOCK = 4
VALUES_PER_MATMUL = 1 << 20
ITERATIONS_PER_CHECKPOINT = 5
INIT_NOISE = 0.5

# Use one task per core, or more if needed to keep entries and fetched factors within these limits.
ENTRIES_PER_TASK = 16_000_000
VALUES_PER_TASK = 32_000_000
ENTRIES_PER_SHEET = 1 << 16

MESSAGE_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "kind": pa.string(),
        "sender": pa.int32(),
        "ids": pa.binary(),
        "numbers": pa.binary(),
    }
)
ENTRIES = "entries"
REQUEST = "request"
SHARES = "shares"
FACTORS = "factors"
WANTED, ANSWER = "wanted", "answer"
MESSAGE_READ_ORDER = [WANTED, ANSWER, ENTRIES, FACTORS, SHARES, REQUEST]

# Approximate size of the Arrow batches sent to Python. Larger rows are sent one at a time.
BYTES_PER_BATCH = 1 << 20

Loss = Callable[..., tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Factorisation:
    """Matrix factorisation that minimises weighted squared error with L2 regularisation.

    Each id's regularisation strength is ``ridge`` plus ``ridge_per_weight`` times the total weight
    of its entries. If all values are positive, set ``lean`` to bias the random initialisation, so
    that loosely connected parts of the matrix agree in sign.
    """

    rank: int
    iterations: int
    seed: int
    ridge: float = 0.0
    ridge_per_weight: float = 0.0
    lean: float = 0.0
    min_entries_per_share: int = MIN_ENTRIES_PER_SHARE

    def fit(
        self,
        entries: DataFrame,
        measure_cols: Sequence[str] = ("value", "weight"),
        loss: Loss = lambda values, weights: (values, weights),
    ) -> tuple[DataFrame, DataFrame]:
        """Return the row and column factors (``index``, ``factors``) of all ids that have an entry.

        ``entries`` is a materialized table with ``row`` and ``column``, both densely indexed from 0,
        plus ``measure_cols``. ``loss`` converts the measure arrays to values and weights, so entries
        can be shuffled as counts, which take far less space than the floats derived from them.
        """
        spark = entries.sparkSession
        ship_library(spark)
        row_stats, column_stats = run_concurrently(
            spark, lambda: _Census.of(entries, ROW), lambda: _Census.of(entries, COLUMN)
        )
        num_entries = int(row_stats.entries.sum())
        min_blocks = min(
            math.ceil(num_entries / self.min_entries_per_share), MIN_BLOCKS
        )
        num_blocks = max(
            math.ceil(num_entries * self.rank / NUMBERS_PER_BLOCK), min_blocks, 1
        )
        num_tasks = self._task_count(
            num_blocks, spark.sparkContext.defaultParallelism, row_stats, column_stats
        )
        chunks_per_block = math.ceil(num_entries / num_blocks / ENTRIES_PER_SHEET) or 1
        skew_threshold = max(
            self.min_entries_per_share, num_entries // (SHARES_PER_BLOCK * num_blocks)
        )
        solver = _BlockSolver(
            self,
            measure_cols,
            loss,
            num_blocks,
            num_tasks,
            chunks_per_block,
            skew_threshold,
        )
        # Disable AQE: the plan is a long chain with fixed partitioning, so replanning is not worth it.
        aqe_conf = {"spark.sql.adaptive.enabled": False}
        arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": BYTES_PER_BATCH}
        entries = with_settings(entries, aqe_conf | arrow_conf)
        row_blocks, column_blocks = run_concurrently(
            entries.sparkSession,
            lambda: solver.dealt(entries, ROW, COLUMN, row_stats),
            lambda: solver.dealt(entries, COLUMN, ROW, column_stats),
        )

        checkpoint = IterationCheckpoint(entries.sparkSession, "row-factors")
        row_responses = solver.started(row_blocks)
        for remaining in reversed(range(self.iterations)):
            if remaining % ITERATIONS_PER_CHECKPOINT:
                column_responses = solver.passed_on(
                    row_blocks, row_responses, column_blocks
                )
            else:
                row_factors = checkpoint.advance(
                    solver.solved(row_blocks, row_responses)
                )
                column_responses = solver.answered(column_blocks, row_factors)
            row_responses = solver.passed_on(
                column_blocks, column_responses, row_blocks
            )
        column_factors = materialize(
            solver.solved(column_blocks, column_responses), "column-factors"
        )
        return solver.unpacked(row_factors), solver.unpacked(column_factors)

    def _task_count(
        self, num_blocks: int, num_cores: int, *side_stats: "_Census"
    ) -> int:
        """Return the smallest task count that keeps the cores busy and meets the per-task limits."""
        for blocks_per_task in range(
            math.ceil(num_blocks / max(num_cores, MIN_BLOCKS)), 1, -1
        ):
            num_tasks = math.ceil(num_blocks / blocks_per_task)
            if all(stats.fits(num_tasks, self.rank) for stats in side_stats):
                return num_tasks
        return num_blocks


class _Census(NamedTuple):
    """Log2 histogram of entries per id: each bucket's id count, total entries and maximum per id."""

    ids: np.ndarray
    entries: np.ndarray
    most: np.ndarray

    @classmethod
    def of(cls, entries: DataFrame, id_col: str) -> "_Census":
        buckets = entries.groupBy(id_col).count().groupBy(ceil(log2("count")))
        bucket_stats = buckets.agg(
            F.count("*"), F.sum("count"), F.max("count")
        ).collect()
        return cls(*np.array(bucket_stats, np.int64).reshape(-1, 4).T[1:])

    def fits(self, num_tasks: int, rank: int) -> bool:
        """Check whether ``num_tasks`` tasks are enough to meet the per-task limits.

        An id's factors are fetched at most once per task, and at most once per entry.
        """
        max_fetched_values = np.minimum(self.ids * num_tasks, self.entries).sum() * rank
        return num_tasks >= max(
            max_fetched_values / VALUES_PER_TASK, self.entries.sum() / ENTRIES_PER_TASK
        )


class _BlockedSide(NamedTuple):
    """Materialized row or column blocks, and whether any id is salted across several blocks."""

    entries: DataFrame
    requests: DataFrame
    has_shares: bool


@dataclass(frozen=True)
class _BlockSolver:
    """Runs the ALS steps over ``count`` blocks. An id's home block is its index modulo ``count``.

    Each block has ``sheets`` chunks, and blocks are assigned round-robin to ``tasks`` tasks.
    """

    settings: Factorisation
    measures: Sequence[str]
    loss: Loss
    count: int
    tasks: int
    sheets: int
    share: int

    def dealt(
        self, entries: DataFrame, id_col: str, other_id_col: str, stats: _Census
    ) -> _BlockedSide:
        """Partition the entries by task and build each task's requests for the other side's factors.

        An id salted across several blocks is stored as its bitwise complement, which is negative.
        """
        row_hash = xxhash64(*entries.columns)
        num_splits = lit(1)
        has_skewed_ids = bool((stats.most > self.share).any())
        if has_skewed_ids:
            # Safe to broadcast: at most SHARES_PER_BLOCK ids per block can exceed the threshold.
            skewed_ids = (
                entries.groupBy(id_col).count().where(col("count") > self.share)
            )
            entries = entries.join(broadcast(skewed_ids), id_col, "left")
            num_splits = coalesce(ceil(col("count") / self.share), lit(1))
        encoded_id = (
            when(num_splits > 1, bitwise_not(id_col))
            .otherwise(col(id_col))
            .alias(id_col)
        )
        index = greatest(id_col, bitwise_not(id_col))
        block_id = (index + col("shift")) % self.count
        chunk_id = floor(index / self.count) % self.sheets * self.count + block_id
        packed = (
            entries.select(
                pmod(row_hash, num_splits).alias("shift"),
                encoded_id,
                other_id_col,
                *self.measures,
            )
            .repartitionById(self.tasks, self._task(block_id).cast("int"))
            .select(chunk_id.alias("sheet"), id_col, other_id_col, *self.measures)
            .sortWithinPartitions("sheet")
            .mapInArrow(
                lambda batches: map(_to_record_batch, self._packed(batches)),
                from_arrow_schema(MESSAGE_SCHEMA),
            )
        )
        messages = materialize(packed, f"{id_col}-blocks")
        is_request = col("kind") == REQUEST
        return _BlockedSide(
            messages.where(~is_request), messages.where(is_request), has_skewed_ids
        )

    def started(self, side: _BlockedSide) -> DataFrame:
        """Respond to one side's requests with randomly initialised factors."""

        def init_responses(messages: Iterable[dict]) -> Iterator[dict]:
            requests = list(messages)
            return self._answers(requests, *self._start(requests))

        return self._apply(init_responses, side.requests)

    def solved(self, side: _BlockedSide, responses: DataFrame) -> DataFrame:
        """Compute one side's factors and partial systems from the responses to its requests."""
        return self._apply(self._solve_blocks, side.entries.union(responses))

    def answered(self, side: _BlockedSide, other_factors: DataFrame) -> DataFrame:
        """Respond to one side's requests using the other side's factors and partial systems."""
        return self._apply(self._answer_requests, side.requests.union(other_factors))

    def passed_on(
        self, side: _BlockedSide, responses: DataFrame, other_side: _BlockedSide
    ) -> DataFrame:
        """Solve one side and respond to the other, shuffling in between only if ids are salted."""
        if side.has_shares:
            return self.answered(other_side, self.solved(side, responses))
        return self._apply(
            lambda messages: self._answer_requests(self._solve_blocks(messages)),
            side.entries.union(other_side.requests).union(responses),
        )

    def unpacked(self, messages: DataFrame) -> DataFrame:
        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, factors in self._factor_pieces(_decode_messages(batches)):
                offsets = np.arange(len(ids) + 1) * self.settings.rank
                factor_lists = pa.ListArray.from_arrays(offsets, factors.ravel())
                yield pa.record_batch({"index": ids, "factors": factor_lists})

        return self._delivered(messages).mapInArrow(
            unpack, "index bigint, factors array<float>"
        )

    def _apply(
        self, step: Callable[..., Iterable[dict]], messages: DataFrame
    ) -> DataFrame:
        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, task_messages in itertools.groupby(
                _decode_messages(batches), itemgetter("task")
            ):
                yield from map(_to_record_batch, step(task_messages))

        return self._delivered(messages).mapInArrow(
            process_partition, from_arrow_schema(MESSAGE_SCHEMA)
        )

    def _delivered(self, messages: DataFrame) -> DataFrame:
        """Partition messages by task and sort each task's by ``MESSAGE_READ_ORDER``, then sender."""
        read_order = array_position(lit(MESSAGE_READ_ORDER), col("kind"))
        by_task = messages.repartitionById(self.tasks, "task")
        return by_task.sortWithinPartitions("task", read_order, "sender")

    def _task(self, number: int | np.ndarray | Column) -> int | np.ndarray | Column:
        """Return the task that owns the given block or chunk, or the given id's home block."""
        return number % self.count % self.tasks

    def _packed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        required_ids = empty = np.empty(0, np.int64)
        for chunk_id, chunk in _iter_chunks(batches):
            task = self._task(chunk_id)
            required_ids = _sorted_unique([required_ids, chunk.column(1).to_numpy()])
            sorted_chunk = chunk.sort_by(
                [(name, "ascending") for name in chunk.column_names]
            )
            yield _encode_message(
                task,
                ENTRIES,
                chunk_id % self.count,
                empty,
                _compress_chunk(sorted_chunk),
            )
        if len(required_ids):
            yield _encode_message(task, WANTED, task, required_ids, empty)
            for home_task, positions in _group_indices_by_key(self._task(required_ids)):
                yield _encode_message(
                    home_task, REQUEST, task, required_ids[positions], empty
                )

    def _start(self, requests: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
        ids = _sorted_unique(map(_ids, requests))
        rank = self.settings.rank
        factors = np.empty((len(ids), rank), np.float32)
        for block_id, positions in _group_indices_by_key(ids % self.count):
            rng = np.random.default_rng([self.settings.seed, int(block_id)])
            block_factors = rng.normal(
                0, INIT_NOISE / math.sqrt(rank), (len(positions), rank)
            )
            block_factors[:, 0] += self.settings.lean
            factors[positions] = block_factors
        return ids, factors

    def _answer_requests(self, messages: Iterable[dict]) -> Iterator[dict]:
        """Respond to requests using the factors and partial systems that precede them."""
        for is_request, group in itertools.groupby(
            messages, lambda message: message["kind"] == REQUEST
        ):
            if not is_request:
                ids, factors = self._factors(group)
            else:
                yield from self._answers(group, ids, factors)

    def _answers(
        self, requests: Iterable[dict], ids: np.ndarray, factors: np.ndarray
    ) -> Iterator[dict]:
        """Yield each request's factors in the order requested, so the ids can be omitted."""
        for request in requests:
            requested_factors = factors[np.searchsorted(ids, _ids(request))]
            yield _encode_message(
                request["sender"],
                ANSWER,
                request["task"],
                np.empty(0),
                requested_factors,
            )

    def _factors(self, messages: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate the output of ``_factor_pieces`` and sort it by id."""
        ids, factors = map(np.concatenate, zip(*self._factor_pieces(messages)))
        order = np.argsort(ids)
        return ids[order], factors[order]

    def _factor_pieces(
        self, messages: Iterable[dict]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of ids and factors, summing and solving any partial systems."""
        rank, systems = self.settings.rank, {}
        for message in messages:
            if message["kind"] == FACTORS:
                yield _ids(message), np.frombuffer(
                    message["numbers"], np.float32
                ).reshape(-1, rank)
                continue
            partial_systems = np.frombuffer(message["numbers"]).reshape(
                -1, rank, rank + 1
            )
            for index, partial_system in zip(_ids(message), partial_systems):
                systems[index] = systems.get(index, 0) + partial_system
        if systems:
            yield np.array(list(systems)), self._solutions(
                np.array(list(systems.values()))
            )

    def _solve_blocks(self, messages: Iterable[dict]) -> Iterator[dict]:
        """Yield the factors and partial systems of a task's chunks, then pass through any requests."""
        for kind, group in itertools.groupby(messages, itemgetter("kind")):
            if kind == WANTED:
                (required_ids,) = map(_ids, group)
            elif kind == ANSWER:
                fixed_factors = self._fetched(required_ids, group)
            elif kind == ENTRIES:
                for chunk in group:
                    yield from self._solve_sheet(chunk, required_ids, fixed_factors)
                required_ids = fixed_factors = None
            else:
                yield from group

    def _fetched(
        self, required_ids: np.ndarray, responses: Iterable[dict]
    ) -> np.ndarray:
        positions_by_task = dict(_group_indices_by_key(self._task(required_ids)))
        fixed_factors = np.empty((len(required_ids), self.settings.rank), np.float32)
        for response in responses:
            factors = np.frombuffer(response["numbers"], np.float32)
            fixed_factors[positions_by_task.pop(response["sender"])] = factors.reshape(
                -1, self.settings.rank
            )
        return fixed_factors

    def _solve_sheet(
        self, chunk: dict, required_ids: np.ndarray, fixed_factors: np.ndarray
    ) -> Iterator[dict]:
        block_id, solved_batches = chunk["sender"], []
        for ids, systems in self._systems(chunk, required_ids, fixed_factors):
            is_partial = ids < 0
            solved_batches.append(
                (ids[~is_partial], self._solutions(systems[~is_partial]))
            )
            for index, system in zip(~ids[is_partial], systems[is_partial]):
                yield _encode_message(
                    self._task(index), SHARES, block_id, index, system
                )
        yield _encode_message(
            chunk["task"], FACTORS, block_id, *map(np.concatenate, zip(*solved_batches))
        )

    def _systems(
        self, chunk: dict, required_ids: np.ndarray, fixed_factors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ids and their normal equations as augmented matrices (right-hand side last).

        Ids with similar entry counts are padded to the same length for a batched matrix multiply.
        Ids with very many entries are accumulated in slices.
        """
        entry_ids, other_ids, *measures = _decompress_chunk(chunk)
        values, weights = (np.asarray(array, float) for array in self.loss(*measures))
        unique_other_ids, factor_indices = np.unique(other_ids, return_inverse=True)
        factor_indices = np.searchsorted(required_ids, unique_other_ids)[factor_indices]
        ids, starts, counts = np.unique(
            entry_ids, return_index=True, return_counts=True
        )
        rank = self.settings.rank
        diagonal = np.arange(rank)
        for _, bucket in _group_indices_by_key(np.ceil(2 * np.log2(counts))):
            max_count = counts[bucket].max()
            for batch in _split_by_length(
                bucket, VALUES_PER_MATMUL // (rank * max(rank, max_count))
            ):
                systems = None
                for offsets in _split_by_length(
                    np.arange(max_count), VALUES_PER_MATMUL // rank
                ):
                    is_entry = offsets < counts[batch, None]
                    positions = starts[batch, None] + offsets * is_entry
                    terms = np.concatenate(
                        [
                            fixed_factors[factor_indices[positions]],
                            values[positions, None],
                        ],
                        axis=2,
                    )
                    masked_weights = weights[positions] * is_entry
                    sums = (terms[:, :, :rank] * masked_weights[:, :, None]).transpose(
                        0, 2, 1
                    ) @ terms
                    penalty = self.settings.ridge_per_weight * masked_weights.sum(
                        axis=1, keepdims=True
                    )
                    sums[:, diagonal, diagonal] += penalty
                    systems = sums if systems is None else systems + sums
                yield ids[batch], systems

    def _solutions(self, systems: np.ndarray) -> np.ndarray:
        diagonal = np.arange(self.settings.rank)
        float32_max = np.finfo(np.float32).max
        # With very large values the ridge term would be lost to rounding, leaving a singular matrix.
        systems[:, diagonal, diagonal] *= 1 + 1e-10
        systems[:, diagonal, diagonal] += self.settings.ridge
        solutions = np.linalg.solve(systems[:, :, :-1], systems[:, :, -1:])[:, :, 0]
        return solutions.clip(-float32_max, float32_max).astype(np.float32)


def _encode_message(
    task: int, kind: str, sender: int, ids: np.ndarray, numbers: np.ndarray
) -> dict:
    """Build a message, delta-encoding the ids so they compress well."""
    payload = (
        np.diff(np.ravel(ids), prepend=0).astype(np.int64).tobytes(),
        numbers.tobytes(),
    )
    return dict(zip(MESSAGE_SCHEMA.names, (int(task), kind, sender, *payload)))


def _to_record_batch(parcel: dict) -> pa.RecordBatch:
    """Convert a message to a single-row record batch without copying its binary fields."""

    def to_array(field: pa.Field) -> pa.Array:
        value = parcel[field.name]
        if field.type != pa.binary():
            return pa.array([value], field.type)
        offsets = np.array([0, len(value)], np.int32)
        return pa.Array.from_buffers(
            field.type, 1, [None, *map(pa.py_buffer, (offsets, value))]
        )

    return pa.RecordBatch.from_arrays(
        list(map(to_array, MESSAGE_SCHEMA)), schema=MESSAGE_SCHEMA
    )


def _to_arrow_table(messages: Iterable[dict]) -> pa.Table:
    return pa.Table.from_batches(map(_to_record_batch, messages), MESSAGE_SCHEMA)


def _decode_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield messages as dicts, copying one row at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()


def _ids(parcel: dict) -> np.ndarray:
    return np.frombuffer(parcel["ids"], np.int64).cumsum()


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield the id and entries of each chunk. The batches must be sorted by the ``sheet`` column."""
    fragments = (
        (int(chunk_id), batch.drop_columns("sheet").take(positions))
        for batch in batches
        for chunk_id, positions in _group_indices_by_key(batch["sheet"].to_numpy())
    )
    for chunk_id, group in itertools.groupby(fragments, lambda fragment: fragment[0]):
        yield chunk_id, pa.Table.from_batches(
            [batch for _, batch in group]
        ).combine_chunks()


def _compress_chunk(chunk: pa.Table) -> np.ndarray:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
        writer.write_table(chunk)
    return np.frombuffer(sink.getvalue(), np.uint8)


def _decompress_chunk(chunk: dict) -> list[np.ndarray]:
    reader = pa.ipc.open_stream(
        chunk["numbers"], options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [column.to_numpy() for column in reader.read_all().columns]


def _split_by_length(values: np.ndarray, length: int) -> list[np.ndarray]:
    length = max(length, 1)
    return np.split(values, range(length, len(values), length))


def _sorted_unique(arrays: Iterable[np.ndarray]) -> np.ndarray:
    combined = np.concatenate(list(arrays))
    combined.sort()
    return combined[np.r_[True, combined[1:] != combined[:-1]]]


def _group_indices_by_key(keys: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    groups = np.split(order, np.flatnonzero(sorted_keys[1:] != sorted_keys[:-1]) + 1)
    return ((keys[positions[0]], positions) for positions in groups if len(positions))
