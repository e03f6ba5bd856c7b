"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tarmac.operators.keyed import (
    KEY_HASH,
    is_sampled,
    key_hash,
    get_shuffle_partitions,
)

# Maximum on-disk size of a broadcast table.
BROADCAST_BYTE_LIMIT = 8 * 2**20

# Repeated values compress well, so the uncompressed size is also checked for all but tiny tables.
BROADCAST_MEMORY_LIMIT = 64 * 2**20
SIZE_CHECK_THRESHOLD_BYTES = 2**19
OVERHEAD_BYTES_PER_VALUE = 16

# Bounds the broadcast in ``prefilter``, where each key hashes to eight bytes regardless of length.
BROADCAST_KEY_LIMIT = 1_000_000

# Prefiltering is not worthwhile below this many on-disk table bytes per requested key.
PREFILTER_MIN_BYTES_PER_KEY = 500

# A key is hot if it holds at least 1 / num_salts of the sampled rows, so there are at most
# num_salts hot keys. Adaptive query execution (AQE) splits partitions still skewed after salting.
SALTS_PER_SHUFFLE_PARTITION = 4
MAX_SALTS = 1024
MIN_HOT_KEY_SAMPLES = 8


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` whose keys are not.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An aggregated ``table``, or a later grouping by the
    same keys, would prevent that. Adding a key hash to the join keys gives the join its own
    shuffles, so the split is always possible.
    """
    _require_same_types(rows, table, keys)
    hash_col = key_hash(keys)
    joined = rows.select("*", hash_col).join(
        table.select("*", hash_col), [KEY_HASH, *keys], how
    )
    return joined.drop(KEY_HASH)


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join stored DataFrames like ``lookup_join``, but salt hot keys up front.

    A small table is broadcast. Otherwise hot keys are detected by sampling: their rows are salted
    by ``row_id``, and only the matching rows of ``table`` are replicated, once per salt.
    """
    _require_same_types(rows, table, keys)
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    num_salts = min(
        SALTS_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows), MAX_SALTS
    )
    is_hot = xxhash64(*keys).isin(_find_hot_key_hashes(rows, keys, row_id, num_salts))
    salts_per_key = when(is_hot, num_salts).otherwise(1)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(row_id), salts_per_key))
    salted_table = _force_shuffle_join(table).withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted_rows.join(salted_table, [*keys, "_salt"], how).drop("_salt")


def flag_matches(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where a row's key exists in ``table``, which must have unique keys."""
    flagged_keys = table.select(*keys, lit(True).alias(flag_col))
    return lookup_join(rows, flagged_keys, keys).fillna(False, [flag_col])


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a stored table is small enough to broadcast, both on disk and uncompressed."""
    disk_bytes = _estimate_size_bytes(table)
    if disk_bytes > BROADCAST_BYTE_LIMIT:
        return False
    return (
        disk_bytes <= SIZE_CHECK_THRESHOLD_BYTES
        or _measure_uncompressed_bytes(table) <= BROADCAST_MEMORY_LIMIT
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if it is small enough; otherwise use a shuffle join."""
    return broadcast(table) if is_broadcastable(table) else _force_shuffle_join(table)


def is_worth_filtering(table: DataFrame, key_count: int) -> bool:
    """Return whether ``key_count`` rows are a small fraction of the table, based on file size."""
    return _estimate_size_bytes(table) >= key_count * PREFILTER_MIN_BYTES_PER_KEY


def can_prefilter(table: DataFrame, key_count: int) -> bool:
    """Return whether ``prefilter`` would filter the table for ``key_count`` keys."""
    return key_count <= BROADCAST_KEY_LIMIT and is_worth_filtering(table, key_count)


def prefilter(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Filter a large ``table`` to a small set of keys, reducing the shuffle in a later join.

    The result contains every row whose key is in ``keys_df``, and may contain others.
    ``key_count`` is an upper bound on the row count of ``keys_df``. If ``can_prefilter`` holds, the
    table is filtered by key hash during the scan; otherwise it is returned unchanged.
    """
    _require_same_types(table, keys_df, keys)
    if not can_prefilter(table, key_count):
        return table
    hashes = broadcast(keys_df.select(key_hash(keys)))
    return table.join(hashes, xxhash64(*keys) == col(KEY_HASH), "left_semi")


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Reject mismatched join key types, which hash differently and would silently fail to match."""
    for key in keys:
        types = sorted(
            {side.schema[key].dataType.simpleString() for side in (left, right)}
        )
        if len(types) > 1:
            raise TypeError(f"The join key {key} is both {' and '.join(types)}")


def _find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], row_id: str, num_salts: int
) -> list[int]:
    sample_counts = (
        rows.filter(is_sampled(xxhash64(row_id), num_salts))
        .groupBy(key_hash(keys))
        .count()
    )
    threshold = greatest(
        sample_counts.agg(F.sum("count")).scalar() / num_salts, lit(MIN_HOT_KEY_SAMPLES)
    )
    return [
        row[KEY_HASH]
        for row in sample_counts.filter(col("count") >= threshold).collect()
    ]


def _force_shuffle_join(table: DataFrame) -> DataFrame:
    """Prevent Spark from auto-broadcasting an oversized table based on its on-disk size."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return table.hint("merge") if _estimate_size_bytes(table) <= threshold else table


def _estimate_size_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _measure_uncompressed_bytes(table: DataFrame) -> int:
    overhead = OVERHEAD_BYTES_PER_VALUE * len(table.columns)
    row_bytes = octet_length(struct("*").cast("string")) + overhead
    return table.agg(zeroifnull(F.sum(row_bytes))).first()[0]
