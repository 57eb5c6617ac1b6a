"""Hash-partition billions of small records, such as n-grams, into buckets that each fit in a task.

Spark's per-row overhead exceeds the size of such a record, so records are shuffled as compressed Arrow blocks.
The number of buckets scales with the input, which keeps bucket size bounded.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import mix64, find_runs
from tallyhouse.llm.frames import stored, use_small_batches
from tallyhouse.session import get_shuffle_partitions

Batches = Iterable[pa.RecordBatch]
KeyedBatches = Iterable[tuple[np.ndarray, pa.RecordBatch]]
Scatter = Callable[[pa.RecordBatch], KeyedBatches]

BLOCK_SCHEMA = "target int, block binary"

# Heavy keys are sent to every task (16 MB at most). Omitting one can increase skew but never changes results.
MAX_HEAVY_KEYS = 1_000_000

# Expected number of occurrences in the sample for a key exactly at the heavy-key threshold.
HEAVY_KEY_SAMPLE_HITS = 50

PACKED_AT_ONCE = 12 << 20

# Processing a record needs temporary arrays several times its size, so buckets are processed in chunks.
RECORDS_PER_CHUNK = 1 << 18


class SizingConfig(NamedTuple):
    """Tuning parameters for partitioning the work. They do not affect results."""

    max_bucket_bytes: int = 8 << 20
    min_bucket_bytes: int = 256 << 10
    min_heavy_records: int = 2_000
    fan_out: int = 1024
    buckets_per_pass: int = 128
    max_passes: int = 3


class KeyShard(NamedTuple):
    """The shard of the key space handled by one of several ``passes`` over the input."""

    number: int
    passes: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) >> np.uint64(32)) % np.uint64(self.passes) == self.number


class Buckets:
    """Hash buckets for records derived from a DataFrame's ``text`` column."""

    def __init__(self, rows: DataFrame, sizing: SizingConfig = SizingConfig()) -> None:
        use_small_batches(rows.sparkSession)
        self._rows, self._sizing = rows, sizing
        self._bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        target_parallelism = min(
            get_shuffle_partitions(rows.sparkSession),
            self._bytes // sizing.min_bucket_bytes,
        )
        self.count = max(target_parallelism, self._bytes // sizing.max_bucket_bytes + 1)

    def heavy_keys(
        self,
        key_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
        bytes_per_record: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample for skewed keys that would fill a quarter of a bucket. Return them sorted, with estimated counts."""
        threshold = max(
            self._bytes / bytes_per_record / self.count / 4,
            self._sizing.min_heavy_records,
        )
        fraction = min(1.0, HEAVY_KEY_SAMPLE_HITS / threshold)

        def extract_keys(batches: Batches) -> Batches:
            for batch in batches:
                yield from (
                    pa.record_batch({"key": keys.view(np.int64)})
                    for keys in key_fn(batch)
                )

        key_counts = (
            self._rows.sample(fraction, seed=0)
            .mapInArrow(extract_keys, "key long")
            .groupBy("key")
            .count()
        )
        heavy_keys_df = (
            key_counts.where(F.col("count") >= threshold * fraction)
            .orderBy(F.desc("count"))
            .limit(MAX_HEAVY_KEYS)
        )
        keys, sample_counts = (
            values.to_numpy() for values in heavy_keys_df.toArrow().columns
        )
        order = np.argsort(keys.view(np.uint64))
        return keys.view(np.uint64)[order], (sample_counts[order] / fraction).astype(
            np.int64
        )

    def exchange(
        self,
        scatter: Callable[[KeyShard, pa.RecordBatch], KeyedBatches],
        *rekey_fns: Scatter,
        gather: Callable[[pa.RecordBatch], Batches],
        schema: str,
    ) -> DataFrame:
        """Shuffle records into buckets, reshuffle once per rekey function, and call ``gather`` on each final bucket.

        Each step yields records with their 64-bit keys. ``scatter`` emits one shard's records from the input batches,
        and each of ``rekey_fns`` reads the previous step's buckets. Equal keys go to the same bucket.

        The initial records are several times the size of the text, so large inputs are read in multiple passes, each
        releasing its shuffle files before the next begins. A record's shard must depend only on its content.
        """
        n_passes = min(
            math.ceil(self.count / self._sizing.buckets_per_pass),
            self._sizing.max_passes,
        )
        initial_route, rekey_route = (
            ShuffleRoute(count, self._sizing.fan_out)
            for count in (math.ceil(self.count / n_passes), self.count)
        )
        steps = [
            (rekey_route.sender(_unpack_bucket, rekey_fn), BLOCK_SCHEMA)
            for rekey_fn in rekey_fns
        ]
        steps.append((partial(_gather_buckets, gather), schema))

        def shuffle_shard(shard_id: int) -> DataFrame:
            blocks = self._rows.mapInArrow(
                initial_route.sender(
                    iter, partial(scatter, KeyShard(shard_id, n_passes))
                ),
                BLOCK_SCHEMA,
            )
            return initial_route.delivered(blocks).mapInArrow(*steps[0])

        result_df = (
            reduce(
                DataFrame.union,
                (stored(shuffle_shard(shard_id)) for shard_id in range(n_passes)),
            )
            if n_passes > 1
            else shuffle_shard(0)
        )
        for step in steps[1:]:
            result_df = rekey_route.delivered(result_df).mapInArrow(*step)
        return result_df


class ShuffleRoute:
    """A shuffle plan that routes records to ``count`` buckets.

    When the bucket count exceeds the fan-out, records are shuffled in multiple hops so that blocks never shrink to
    single records. Each hop narrows the bucket range by the same factor. An intermediate task may receive far more
    than one bucket of data, so it streams blocks through as they arrive.
    """

    def __init__(self, count: int, fan_out: int) -> None:
        n_hops = 1
        while fan_out**n_hops < count:
            n_hops += 1
        branching_factor = min(math.ceil(count ** (1 / n_hops)), fan_out)
        self._count = count
        self._strides = [branching_factor**hop for hop in reversed(range(n_hops))]
        self.relays = [
            partial(_pack_blocks, _decompress_blocks, stride, count)
            for stride in self._strides[1:]
        ]

    def sender(
        self, source: Callable[[Batches], Batches], scatter: Scatter
    ) -> Callable[[Batches], Batches]:
        """Return a function that converts a task's input into blocks for the first hop."""
        return partial(
            _pack_blocks,
            partial(_assign_buckets, source, scatter, self._count),
            self._strides[0],
            self._count,
        )

    def delivered(self, blocks: DataFrame) -> DataFrame:
        """Shuffle the blocks produced by ``sender`` into one partition per bucket."""
        for relay in self.relays:
            blocks = blocks.repartitionById(self._count, F.col("target")).mapInArrow(
                relay, BLOCK_SCHEMA
            )
        return blocks.repartitionById(self._count, F.col("target"))


def split_by_hash(bucket: pa.RecordBatch, hash_column: str) -> Iterator[pa.RecordBatch]:
    """Split a bucket into chunks of bounded size, keeping records with the same ``hash_column`` value together."""
    n_chunks = len(bucket) // RECORDS_PER_CHUNK + 1
    chunk_ids = (bucket[hash_column].to_numpy() % n_chunks).astype(
        np.min_scalar_type(n_chunks)
    )
    return (
        bucket.filter(chunk_ids == chunk_id)
        for chunk_id in np.flatnonzero(np.bincount(chunk_ids))
    )


def _gather_buckets(
    gather: Callable[[pa.RecordBatch], Batches], blocks: Batches
) -> Batches:
    return (result for bucket in _unpack_bucket(blocks) for result in gather(bucket))


def _assign_buckets(
    source: Callable[[Batches], Batches], scatter: Scatter, count: int, batches: Batches
) -> Batches:
    for batch in source(batches):
        for keys, records in scatter(batch):
            yield records.append_column(
                "bucket", pa.array((mix64(keys) % np.uint64(count)).astype(np.int32))
            )


def _pack_blocks(
    source: Callable[[Batches], Batches], stride: int, count: int, batches: Batches
) -> Batches:
    """Pack records into compressed blocks, releasing each batch of blocks before building the next."""
    partition_id = TaskContext.get().partitionId()
    for buffered_batches in _coalesce_batches(source(batches)):
        yield _build_blocks(buffered_batches, partition_id, stride, count)
        pa.default_memory_pool().release_unused()


def _coalesce_batches(batches: Batches) -> Iterator[list[pa.RecordBatch]]:
    """Buffer batches until they reach ``PACKED_AT_ONCE`` bytes, since larger blocks compress better."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PACKED_AT_ONCE:
            yield buffered_batches
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield buffered_batches


def _build_blocks(
    buffered_batches: list[pa.RecordBatch], partition_id: int, stride: int, count: int
) -> pa.RecordBatch:
    """Build one block per range of ``stride`` buckets, using ``partition_id`` to pick its target within that range."""
    records = _concat_and_release(buffered_batches)
    range_starts = records["bucket"].to_numpy() // stride * stride
    targets = range_starts + partition_id % np.minimum(stride, count - range_starts)
    order = np.argsort(targets.astype(np.min_scalar_type(count)), kind="stable")
    starts, lengths = find_runs(targets[order])
    blocks = [
        _compress_batch(records.take(order[start : start + length]))
        for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {"target": targets[order[starts]], "block": pa.array(blocks, pa.binary())}
    )


def _concat_and_release(buffered_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches, then clear the input list and release its memory to the OS."""
    records = pa.concat_batches(buffered_batches)
    buffered_batches.clear()
    pa.default_memory_pool().release_unused()
    return records


def _compress_batch(records: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_batch(records)
    return sink.getvalue().to_pybytes()


def _decompress_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Lazily decompress each block into a record batch."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    blocks = (block.as_buffer() for batch in batches for block in batch["block"])
    return (
        pa.ipc.open_stream(block, options=options).read_next_batch() for block in blocks
    )


def _unpack_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield all records in a bucket as a single batch, or nothing if the bucket is empty."""
    if decompressed_batches := list(_decompress_blocks(batches)):
        yield _concat_and_release(decompressed_batches)
