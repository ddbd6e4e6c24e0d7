"""Cache training data on the executors between boosting passes.

This is the only module that uses RDDs. Each pass aggregates cached numeric blocks and is repeated
a few hundred times, so there is nothing for the query planner to optimize.
"""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial, reduce
from itertools import groupby, starmap
from operator import attrgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.matrices import to_matrix
from shelfcast.models.binning import CodedColumn
from shelfcast.models.growing import Block
from shelfcast.operators.joins import join_lookup
from shelfcast.sources.scratch import (
    Checkpoints,
    drop_checkpoint,
    materialize,
    get_shared_folder,
    ship_package,
)

BLOCK_ROWS = 64_000
PIECE_ROWS = 128_000
TRAINING_BLOCK_ROWS = 500_000
MIN_PARTITION_ROWS = 25_000
LARGE_PARTITION_ROWS = 200_000
MAX_PARTITION_ROWS = 4_000_000
MIN_PARTITION_PIECES = 8
# Maximum number of task results merged by a single reducer.
FAN_IN = 32
# Up to this many groups, finalizing on the driver is faster than shuffling in every short pass.
FEW_GROUPS = 8
UPDATES_PER_CHECKPOINT = 12
REUSED_BYTES = 30 * 2**20
PIECE_SCHEMA = "group string, n_rows bigint, n_bytes bigint, content binary"
CODEC = "zstd"


def to_blocks(
    batches: Iterable[pa.RecordBatch], size: int = PIECE_ROWS
) -> Iterator[Block]:
    """Convert Arrow batches of ``group``, ``inputs`` and ``label`` into single-group blocks."""
    for table in _rebatch(batches, size):
        groups = (
            table["group"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        matrices = [to_matrix(chunk).T.copy() for chunk in table["inputs"].chunks]
        codes, inputs = groups.indices.to_numpy(), np.hstack(matrices)
        for code, group in enumerate(groups.dictionary.to_pylist()):
            row_indices = np.flatnonzero(codes == code)
            columns = [CodedColumn.of(column[row_indices]) for column in inputs]
            yield Block(group, columns, table["label"].to_numpy()[row_indices], {})


class ClusterBlocks:
    """Training blocks cached on the executors. Use as a context manager to release them on exit.

    Lost partitions are recomputed from their lineage, which reliable checkpoints truncate. Each
    checkpoint is as large as the training set, so only the latest is retained.
    """

    def __init__(self, rows: DataFrame, n_rows: int, n_groups: int = 1) -> None:
        spark = self._spark = rows.sparkSession
        ship_package(spark)
        get_shared_folder(spark)
        n_cores = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / MIN_PARTITION_ROWS),
        )
        # Use a multiple of the core count so that no core is idle during the last wave of tasks.
        n_partitions = max(
            2, n_cores * math.ceil(n_rows / (n_cores * MAX_PARTITION_ROWS))
        )
        is_large = n_rows > n_partitions * LARGE_PARTITION_ROWS
        reduce_on_driver = (
            not is_large and n_partitions <= FAN_IN and n_groups <= FEW_GROUPS
        )
        self._deciding_tasks = 0 if reduce_on_driver else min(n_groups, n_partitions)
        # With many groups, each spans few partitions, so a single shuffle aggregates them all.
        self._fan_in = n_partitions if n_groups > FEW_GROUPS else FAN_IN
        # Rewriting scores has a fixed overhead, so doing it often only suits large partitions.
        self.update_every = 4 if is_large else 8
        self._held: list[RDD] = []
        self._checkpointed: list[RDD] = []
        self._updates = 0
        with Checkpoints() as self._sources:
            self._hold(_build_balanced_blocks(rows, n_rows, n_partitions))
            self._sources.retain_only(*self._sources.made)

    def __enter__(self) -> "ClusterBlocks":
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Apply ``transform`` to every block. It is evaluated lazily during the next pass."""
        self._hold(self._held[-1].map(transform))
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._held[-1].checkpoint()
            self._checkpointed.append(self._held[-1])

    def total(
        self, map_block: Callable[[Block], dict], add: Callable, finalize: Callable
    ) -> dict:
        """Map every block, reduce the results by key, and finalize each aggregate.

        Unless the row and group counts are both small, aggregates are finalized on the executors
        and only the results are collected.
        """
        partials = self._held[-1].mapPartitions(_with_frozen_gc).map(map_block)
        if self._deciding_tasks:
            sums = _tree_reduce_by_key(
                partials, add, self._deciding_tasks, self._fan_in
            )
            results = sums.map(lambda kv: (kv[0], finalize(*kv))).collectAsMap()
        else:
            serialized = partials.mapPartitions(
                partial(_serialize_partial_sums, add)
            ).collect()
            sums = reduce(partial(_add_by_key, add), starmap(_deserialize, serialized))
            results = {key: finalize(key, value) for key, value in sums.items()}
        self._release(keep=1)
        return results

    def _hold(self, blocks: RDD) -> None:
        # Blocks already serialize compactly, so skip JVM compression and per-pass decompression.
        self._held.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _release(self, keep: int) -> None:
        while len(self._held) > keep:
            self._held.pop(0).unpersist()
        if self._checkpointed or not keep:
            self._sources.retain_only()
        while len(self._checkpointed) > keep:
            drop_checkpoint(self._spark, self._checkpointed.pop(0))


class TaskBlocks:
    """In-memory blocks for a group known to be small enough to train in a single task."""

    update_every = 1

    def __init__(self, blocks: Iterable[Block]) -> None:
        self._blocks = list(blocks)

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Apply ``transform`` to every block."""
        self._blocks = list(map(transform, self._blocks))

    def total(
        self, map_block: Callable[[Block], dict], add: Callable, finalize: Callable
    ) -> dict:
        """Map every block, reduce the results by key, and finalize each aggregate."""
        sums = reduce(partial(_add_by_key, add), map(map_block, self._blocks))
        return {key: finalize(key, value) for key, value in sums.items()}


def _tree_reduce_by_key(parts: RDD, add: Callable, n_tasks: int, fan_in: int) -> RDD:
    """Tree-reduce partial aggregates by key, merging ``fan_in`` task results at a time."""

    def key_by_partition(index: int, partials: Iterator[dict]) -> Iterator[tuple]:
        return (
            ((key, index), value) for part in partials for key, value in part.items()
        )

    sums = parts.mapPartitionsWithIndex(key_by_partition)
    n_sources = parts.getNumPartitions()
    while n_sources > 1:
        n_sources = math.ceil(n_sources / fan_in)
        sums = sums.map(lambda kv: ((kv[0][0], kv[0][1] // fan_in), kv[1]))
        sums = sums.reduceByKey(add, max(n_sources, n_tasks))
    return sums.map(lambda kv: (kv[0][0], kv[1]))


def _build_balanced_blocks(rows: DataFrame, n_rows: int, n_partitions: int) -> RDD:
    """Build evenly partitioned blocks, compressing rows into chunks before the shuffle.

    Chunks are ordered by group and split into equal ranges, so each partition holds few groups and
    emits few histograms. Adjacent rows stay together, which keeps feature bundles small.
    """
    chunk_size = min(
        PIECE_ROWS, math.ceil(n_rows / (n_partitions * MIN_PARTITION_PIECES))
    )
    serialized = rows.mapInArrow(partial(_serialize_blocks, chunk_size), PIECE_SCHEMA)
    chunks = materialize(
        serialized.withColumn("piece", F.monotonically_increasing_id())
    )
    # The unpartitioned window only processes one narrow row per chunk.
    midpoint = (
        F.sum("n_rows").over(Window.orderBy("group", "piece")) - F.col("n_rows") / 2
    )
    partition_ids = chunks.select(
        "piece", (midpoint * n_partitions / n_rows).cast("int").alias("place")
    )
    shuffled = join_lookup(chunks, partition_ids, ["piece"]).repartitionById(
        n_partitions, "place"
    )
    return shuffled.sortWithinPartitions("group", "piece").rdd.mapPartitions(
        _deserialize_blocks
    )


def _serialize_blocks(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _with_frozen_gc(to_blocks(batches, size)):
        record = {"group": repr(block.group), "n_rows": len(block.label)}
        record["n_bytes"], record["content"] = _serialize(block)
        yield pa.RecordBatch.from_pylist([record])


def _deserialize_blocks(pieces: Iterable) -> Iterator[Block]:
    blocks = (_deserialize(row.n_bytes, row.content) for row in pieces)
    for _, group_blocks in groupby(blocks, attrgetter("group")):
        yield from map(
            _concat_blocks,
            _group_by_row_count(
                group_blocks, lambda block: len(block.label), TRAINING_BLOCK_ROWS
            ),
        )


def _serialize_partial_sums(
    add: Callable, parts: Iterable[dict]
) -> list[tuple[int, bytes]]:
    """Merge and compress a task's sums. Sums over few rows are mostly zeros and small integers."""
    return [_serialize(reduce(partial(_add_by_key, add), parts, {}))]


def _serialize(value: Any) -> tuple[int, bytes]:
    content = pickle.dumps(value)
    return len(content), pa.compress(content, CODEC, asbytes=True)


def _deserialize(n_bytes: int, content: bytes) -> Any:
    return pickle.loads(pa.decompress(content, n_bytes, CODEC))


def _concat_blocks(parts: list[Block]) -> Block:
    if len(parts) == 1:
        return parts[0]
    columns = list(map(CodedColumn.joined, zip(*(part.columns for part in parts))))
    return Block(
        parts[0].group, columns, np.concatenate([part.label for part in parts]), {}
    )


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    slices = (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )
    return map(pa.Table.from_batches, _group_by_row_count(slices, len, size))


def _group_by_row_count(
    parts: Iterable, count_rows: Callable, size: int
) -> Iterator[list]:
    """Group consecutive parts into lists of at least ``size`` rows; the last may be smaller."""
    buffer, n_rows = [], 0
    for part in parts:
        buffer.append(part)
        n_rows += count_rows(part)
        if n_rows >= size:
            yield buffer
            buffer, n_rows = [], 0
    if buffer:
        yield buffer


def _with_frozen_gc(blocks: Iterator[Block]) -> Iterator[Block]:
    _freeze_worker_gc()
    return blocks


@cache
def _freeze_worker_gc() -> None:
    """Exclude the libraries loaded by this worker from garbage collection.

    A reused worker runs GC after every task, and scanning them takes longer than a short pass.
    Freeing one large array also makes the C allocator retain smaller allocations for the next block
    instead of requesting new pages from the OS each time.
    """
    np.empty(REUSED_BYTES, np.uint8)
    gc.collect()
    gc.freeze()


def _add_by_key(add: Callable, ours: dict, theirs: dict) -> dict:
    return ours | {
        key: add(ours[key], val) if key in ours else val for key, val in theirs.items()
    }
