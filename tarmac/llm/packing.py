"""Pack token chunks (pieces) into training sequences using best-fit decreasing bin packing.

Pieces are processed longest first, and each is assigned to the open sequence with the least free
space that fits it. A segment tree indexed by free space finds that sequence in logarithmic time
(Ding et al., "Fewer truncations improve language modeling", 2024). Pieces are partitioned
round-robin, so every shard has a similar length distribution and can be packed independently.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.support.frames import stash_columns, restore_columns
from tarmac.operators.keyed import get_shuffle_partitions

# Smaller shards would leave noticeably more sequences partially filled.
SHORT_PIECES_PER_SHARD = 20_000

# Each task keeps its open sequences in memory, so cap shards at this multiple of the target size.
MAX_SHARD_GROWTH = 50
SEQUENCE_BITS = 32


class OpenSequences:
    """Open sequences indexed by free space. Each segment tree node stores its subtree's maximum."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence and return the sequence index and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens cannot be packed into {self._capacity}"
            )
        if free_space := self._tightest_room(length):
            sequence_index = self._by_room[free_space].pop()
            self._refresh(free_space)
        else:
            sequence_index = self._count
            free_space = self._capacity
            self._count += 1
        if remaining := free_space - length:
            self._by_room[remaining].append(sequence_index)
            self._refresh(remaining)
        return sequence_index, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        """Return the smallest free space in any sequence that fits ``length``, or 0 if none does."""
        if self._tree[1] < length:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_pieces(
    pieces: DataFrame,
    short_pieces: int,
    capacity: int = 2048,
    shard_size: int = SHORT_PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece (``doc_id``, ``piece``, ``length``).

    ``short_pieces`` estimates the number of pieces shorter than ``capacity`` and determines the
    shard count; for ``tokenize_into_chunks`` output, use the document count. Pieces in a sequence
    are contiguous from offset 0. Duplicate rows are packed separately. A length that is null or
    outside 1 to ``capacity`` raises an error. Other columns are preserved unless they share a name
    with an output column.
    """
    max_shards = ceil(short_pieces / shard_size) or 1
    num_shards = max(
        min(max_shards, get_shuffle_partitions(pieces)),
        ceil(max_shards / MAX_SHARD_GROWTH),
    )
    length = zeroifnull("length").cast("long")
    df = stash_columns(
        pieces, doc_id="doc_id", piece="piece", length=length
    ).repartition(num_shards)
    df = df.withColumn("shard", spark_partition_id().cast("long"))
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    packed = df.sortWithinPartitions(desc("length"), "doc_id", "piece").mapInArrow(
        partial(_place_pieces, capacity), StructType([*df.schema, *placement_fields])
    )
    return restore_columns(
        packed, pieces, sequence_id=col("sequence_id"), offset=col("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with concatenated ``ids`` and piece start ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )


def _place_pieces(
    capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sequences = OpenSequences(capacity)
    for batch in batches:
        placements = map(sequences.place, batch["length"].to_numpy().tolist())
        sequence_indices, offsets = (
            np.array(list(placements), np.int64).reshape(-1, 2).T
        )
        sequence_ids = batch["shard"].to_numpy() << SEQUENCE_BITS | sequence_indices
        batch = batch.append_column("sequence_id", pa.array(sequence_ids))
        yield batch.append_column("offset", pa.array(offsets))
