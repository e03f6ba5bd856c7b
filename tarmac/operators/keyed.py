"""Aggregation helpers for skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

KEY_HASH = "_key_hash"


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, aliased as ``KEY_HASH``."""
    return xxhash64(*keys).alias(KEY_HASH)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_sampled(row_hash: Column, one_in_n: int) -> Column:
    """Return whether the 64-bit ``row_hash`` falls in a 1-in-N sample for hot key detection.

    Unlike random sampling, this is deterministic across retries.
    """
    return row_hash.between(0, 2**64 // one_in_n)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Compute the named aggregations per key, with map-side partial aggregation.

    Spark uses sort-based aggregation for strings and structs. Our keys are long and share
    prefixes, so a hash is prepended to the grouping keys to short-circuit most comparisons.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return rows.groupBy(key_hash(keys), *keys).agg(*agg_exprs).drop(KEY_HASH)


def first_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Return the first row per key in ascending ``order_by`` order; null keys compare equal.

    ``aggregations`` are computed over all rows for the key and replace columns of the same name.
    """
    return _extreme_by_key(F.min, rows, keys, order_by, aggregations)


def last_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregations: Column
) -> DataFrame:
    """Like ``first_by_key``, but return the last row per key."""
    return _extreme_by_key(F.max, rows, keys, order_by, aggregations)


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys that contain nulls."""
    counts = (
        rows.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )
    return counts.filter(col("row_count") > 1)


def _extreme_by_key(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: dict[str, Column],
) -> DataFrame:
    other_cols = [
        name for name in rows.columns if name not in (*keys, *order_by, *aggregations)
    ]
    aggregated = aggregate_by(
        rows, keys, _row=agg_func(struct(*order_by, *other_cols)), **aggregations
    )
    return aggregated.select(*keys, "_row.*", *aggregations)
