"""Find the hashed keys of each text that occur more than once in the corpus.

Most keys are unique, so the shuffle is large and the result is small. Keys are shuffled in
compressed *key blocks*, one per text block and key range, at about eight bytes per key.

At terabyte scale there are more ranges than keys in a text block, which would leave one key per
key block. To avoid this, keys are first shuffled into coarse ranges, where key blocks are merged
and repacked into finer ranges.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tarmac.llm.support.arrays import (
    lengths_to_offsets,
    run_offsets,
    runs,
    splitmix64,
    text_blocks,
)
from tarmac.llm.support.frames import collect_most_frequent, stored
from tarmac.operators.keyed import get_shuffle_partitions

# Maps a block of texts to the row index and 64-bit key of every key occurrence.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

HOT_KEY_THRESHOLD = 4096
HOT_KEY_LIMIT = 2**20
SAMPLE_ONE_IN = 8
KEYS_PER_RANGE = 1_000_000
MAX_FAN_OUT = 16_384
KEY_BLOCK_SCHEMA = "range int, size long, data binary"


def find_shared_keys(
    texts: DataFrame,
    keys_of: KeyExtractor,
    hot_count: int = HOT_KEY_THRESHOLD,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``shared`` (key, count) pairs for each ``owner`` whose ``text`` has repeated keys.

    Duplicate detection is exact, and all owners see the same count for a key. Hot keys, those with
    more than ``hot_count`` occurrences, are found by sampling. They are already known to repeat,
    so they are partitioned by owner to avoid skew; their counts are estimates. Each batch of keys
    is split into at most about ``fan_out`` key blocks, which determines the number of shuffle
    stages but does not affect the result.
    """
    hot_keys, hot_counts, estimated_total = _sample_keys(texts, keys_of, hot_count)
    hot = texts.sparkSession.sparkContext.broadcast((hot_keys, hot_counts))
    num_tasks = get_shuffle_partitions(texts)
    range_counts = _plan_range_counts(
        num_tasks * max(ceil(estimated_total / KEYS_PER_RANGE / num_tasks), 1), fan_out
    )

    def find_repeats_in_range(key_blocks: pa.Table) -> pa.Table:
        return _find_repeated_keys(key_blocks, hot)

    extract_blocks = partial(_extract_key_blocks, keys_of, hot, range_counts[0])
    key_blocks = texts.select("owner", "text").mapInArrow(
        extract_blocks, KEY_BLOCK_SCHEMA
    )
    for coarse, fine in pairwise(range_counts):
        key_blocks = _repartition_by_range(key_blocks, coarse).mapInArrow(
            partial(_repack_key_blocks, hot, fine), KEY_BLOCK_SCHEMA
        )
    return (
        key_blocks.repartitionById(num_tasks, "range")
        .groupBy("range")
        .applyInArrow(find_repeats_in_range, "owner long, key long, count long")
        .groupBy("owner")
        .agg(collect_list(struct("key", "count")).alias("shared"))
    )


def _plan_range_counts(final_count: int, fan_out: int) -> list[int]:
    """Return the range count per shuffle stage, growing by equal factors of at most ``fan_out``."""
    num_stages = ceil(log(final_count, fan_out))
    return [
        *(ceil(final_count ** (stage / num_stages)) for stage in range(1, num_stages)),
        final_count,
    ]


def _repartition_by_range(key_blocks: DataFrame, range_count: int) -> DataFrame:
    """Repartition by coarse range, salting when there are fewer ranges than shuffle partitions."""
    num_salts = ceil(get_shuffle_partitions(key_blocks) / range_count)
    # Salt by source partition id, so a retried task routes every key to the same partition.
    target_partition = col("range") * num_salts + spark_partition_id() % num_salts
    return key_blocks.withColumn("lane", target_partition).repartitionById(
        range_count * num_salts, "lane"
    )


def _sample_keys(
    texts: DataFrame, keys_of: KeyExtractor, hot_count: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sorted hot keys, their estimated counts, and the estimated total key count."""

    def count_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            keys, counts = np.unique(keys_of(block["text"])[1], return_counts=True)
            is_repeated = counts > 1
            yield pa.record_batch(
                {"key": keys[is_repeated], "count": counts[is_repeated]}
            )
            yield pa.record_batch(
                {"key": pa.nulls(1, pa.int64()), "count": [counts.sum()]}
            )

    sample = texts.filter(pmod(xxhash64("owner"), SAMPLE_ONE_IN) == 0).select("text")
    counts = stored(
        sample.mapInArrow(count_repeats, "key long, count long")
        .groupBy("key")
        .agg((F.sum("count") * SAMPLE_ONE_IN).alias("count"))
        .filter(col("count") > hot_count)
    )
    # The null-key row holds the total across all keys, so it has the highest count.
    top_keys = collect_most_frequent(counts, HOT_KEY_LIMIT)
    hot = top_keys.drop_null().sort_by("key")
    estimated_total = int(top_keys["count"].to_numpy().max(initial=0))
    return hot["key"].to_numpy(), hot["count"].to_numpy(), estimated_total


def _extract_key_blocks(
    keys_of: KeyExtractor,
    hot: Broadcast,
    range_count: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        rows, keys = keys_of(block["text"])
        yield from _pack_key_blocks(
            keys, block["owner"].to_numpy()[rows], hot, range_count
        )


def _repack_key_blocks(
    hot: Broadcast, range_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in runs(
            lengths_to_offsets(batch["size"].to_numpy())[:-1] // KEYS_PER_RANGE
        ):
            yield from _pack_key_blocks(
                *_unpack_key_blocks(batch[chunk]), hot, range_count
            )


def _pack_key_blocks(
    keys: np.ndarray, owners: np.ndarray, hot: Broadcast, range_count: int
) -> Iterator[pa.RecordBatch]:
    partition_keys = np.where(
        _lookup_hot_key_counts(keys, hot) > 0, splitmix64(owners), keys
    ).view(np.uint64)
    order = np.argsort(partition_keys)
    pairs = np.column_stack([keys[order], owners[order]])
    range_ids = ((partition_keys[order] >> 32) * range_count >> 32).astype(np.int32)
    if range_slices := list(runs(range_ids)):
        yield pa.record_batch(
            {
                "range": range_ids[[range_slice.start for range_slice in range_slices]],
                "size": [
                    range_slice.stop - range_slice.start for range_slice in range_slices
                ],
                "data": [
                    _compress_pairs(pairs[range_slice]) for range_slice in range_slices
                ],
            }
        )


def _unpack_key_blocks(key_blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decompress key blocks into a two-row array of keys and owners."""
    pairs = map(
        _decompress_pairs,
        key_blocks["data"].to_pylist(),
        key_blocks["size"].to_pylist(),
    )
    return np.concatenate(list(pairs)).T


def _find_repeated_keys(key_blocks: pa.Table, hot: Broadcast) -> pa.Table:
    keys, owners = _unpack_key_blocks(key_blocks)
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    run_lengths = np.diff(run_offsets(keys))
    estimates = _lookup_hot_key_counts(keys, hot)
    counts = np.where(estimates > 0, estimates, np.repeat(run_lengths, run_lengths))

    indices = np.flatnonzero(counts > 1)
    indices = indices[np.argsort(owners[indices], kind="stable")]
    indices = indices[
        np.union1d(run_offsets(owners[indices]), run_offsets(keys[indices]))[:-1]
    ]
    return pa.table(
        {"owner": owners[indices], "key": keys[indices], "count": counts[indices]}
    )


def _lookup_hot_key_counts(keys: np.ndarray, hot: Broadcast) -> np.ndarray:
    """Return the estimated count for hot keys and 0 for all other keys."""
    hot_keys, counts = hot.value
    if not len(hot_keys):
        return np.zeros(len(keys), np.int64)
    indices = np.searchsorted(hot_keys[:-1], keys)
    return np.where(hot_keys[indices] == keys, counts[indices], 0)


def _compress_pairs(pairs: np.ndarray) -> bytes:
    """Compress integer pairs, byte-shuffling first so similar high-order bytes compress well."""
    return pa.compress(pairs.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _decompress_pairs(data: bytes, size: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data, 16 * size, "zstd"), np.uint8
    ).reshape(16, size)
    return np.ascontiguousarray(byte_planes.T).view(np.int64)
