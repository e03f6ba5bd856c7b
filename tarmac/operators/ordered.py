"""Skew-tolerant row numbers, lags and running aggregates.

A standard window processes each group in a single task. These operators use a bounded sample to
detect oversized groups and range-partition them into consecutive slices. The window runs per
slice, and one summary row per slice supplies the aggregate of the preceding slices. The sample
only determines slice boundaries: results are exact and cover every row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tarmac.operators.keyed import is_sampled, get_shuffle_partitions

SLICES_PER_SHUFFLE_PARTITION = 2
SAMPLES_PER_SLICE = 16
MIN_ROWS_PER_SLICE = 2_000

# Caps the size of the sample, the boundaries and both broadcasts, regardless of input size.
MAX_SLICES = 16_384


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` whose partial results can be merged across consecutive slices."""

    value: Column | str
    of_sorted_rows: Callable[[Column], Column]
    of_unsorted_rows: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> Measure:
    """Return a measure for the sum over preceding rows, or 0 if there are none."""

    def add(earlier: Column, later: Column) -> Column:
        return zeroifnull(earlier) + zeroifnull(later)

    return Measure(value, F.sum, F.sum, add)


def row_count() -> Measure:
    """Return a measure for the number of preceding rows."""
    return total(lit(1))


def highest(value: Column | str) -> Measure:
    """Return a measure for the maximum value in preceding rows."""
    return Measure(value, F.max, F.max, greatest)


def latest(value: Column | str) -> Measure:
    """Return a measure for the last non-null value in preceding rows."""

    def last_non_null(values: Column) -> Column:
        return max_by(values, when(isnotnull(values), col("_order")))

    def prefer_later(earlier: Column, later: Column) -> Column:
        return coalesce(later, earlier)

    return Measure(value, partial(last, ignorenulls=True), last_non_null, prefer_later)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a 1-based row number per key as column ``name``; with no keys, numbering is global."""
    counted = with_preceding_aggregates(rows, keys, order_by, **{name: row_count()})
    return counted.withColumn(name, col(name) + 1)


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add each measure, aggregated over the strictly preceding rows with the same key.

    ``order_by`` sorts ascending with nulls first and should be unique within a key. ``rows`` is
    read up to three times, so materialise it first if it is expensive to compute.
    """
    # A constant key would be optimised away and leave the joins below without a condition.
    group_key = struct(*keys) if keys else pmod(F.hash(order_by[0]), lit(1))
    grouped = rows.select(
        "*", group_key.alias("_group"), struct(*order_by).alias("_order")
    )
    boundaries = _draw_cuts(grouped)
    slice_key = ["_group"]
    if boundaries.num_rows:
        sliced = _assign_slices(grouped, boundaries)
        slice_key = ["_group", "_slice"]
        grouped = sliced.join(
            broadcast(_compute_slice_prefixes(sliced, measures)), slice_key, "left"
        )

    preceding_in_slice = (
        Window.partitionBy(xxhash64(*slice_key), *slice_key)
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_columns = []
    for name, measure in measures.items():
        prefix_agg = col(f"_carry_{name}") if boundaries.num_rows else lit(None)
        slice_agg = measure.of_sorted_rows(measure.value).over(preceding_in_slice)
        result_columns.append(measure.combine(prefix_agg, slice_agg).alias(name))
    return grouped.select(*rows.columns, *result_columns)


def _draw_cuts(rows: DataFrame) -> pa.Table:
    """Sample the ascending slice boundaries (``_cuts``) for each large ``_group``.

    They are collected once, so a task retried after executor loss sees the same boundaries.
    The task that selects the sample receives no more rows than one slice holds.
    """
    num_slices = min(
        SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows), MAX_SLICES
    )
    rows_per_sample = max(MIN_ROWS_PER_SLICE // SAMPLES_PER_SLICE, num_slices)
    row_hash = xxhash64("_order", "_group")
    samples = sort_array(collect_list("_order"))
    boundaries = F.filter(
        samples, lambda _order, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    return (
        rows.filter(is_sampled(row_hash, rows_per_sample))
        .orderBy(row_hash)
        .limit(num_slices * SAMPLES_PER_SLICE)
        .groupBy("_group")
        .agg(boundaries.alias("_cuts"))
        .filter(size("_cuts") > 0)
        .toArrow()
    )


def _assign_slices(rows: DataFrame, boundaries: pa.Table) -> DataFrame:
    """Add ``_is_cut`` (the group is split) and ``_slice`` (boundaries at or before the row)."""
    rows = rows.join(
        broadcast(rows.sparkSession.createDataFrame(boundaries)), "_group", "left"
    )
    rows = rows.withColumns({"_is_cut": isnotnull("_cuts"), "_slice": lit(0)})
    # Binary search with one projection per step, which stays within whole-stage codegen.
    slice_index = col("_slice")
    sort_key = col("_order")
    for bit in reversed(range(max(map(len, boundaries["_cuts"])).bit_length())):
        can_advance = get("_cuts", slice_index + (2**bit - 1)) <= sort_key
        rows = rows.withColumn(
            "_slice", when(can_advance, slice_index + 2**bit).otherwise(slice_index)
        )
    # Catalyst pushes filters and join keys down through projections, which would triple their size
    # at every step here. The generator acts as an optimisation barrier.
    return rows.drop("_cuts").withColumn("_slice", explode(array("_slice")))


def _compute_slice_prefixes(
    sliced: DataFrame, measures: dict[str, Measure]
) -> DataFrame:
    """Aggregate the slices preceding each slice of a split group; at most two rows per boundary."""
    preceding_slices = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggs, prefix_aggs = [], []
    for name, measure in measures.items():
        prefix_name = f"_carry_{name}"
        slice_aggs.append(measure.of_unsorted_rows(measure.value).alias(prefix_name))
        prefix_aggs.append(
            measure.of_sorted_rows(col(prefix_name))
            .over(preceding_slices)
            .alias(prefix_name)
        )
    return (
        sliced.filter("_is_cut")
        .groupBy("_slice", "_group")
        .agg(*slice_aggs)
        .select("_group", "_slice", *prefix_aggs)
    )
