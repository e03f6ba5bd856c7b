"""Approximate aggregations with bounded memory use."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# 2^15 registers give a standard error of about 0.6% for distinct counts.
SKETCH_PRECISION = 15


def percentiles(value: Column, **quantiles: float) -> list[Column]:
    """Return one named aggregate per quantile, all computed from a single sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), PERCENTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def distinct_sketch(value: Column | str) -> Column:
    """Build a mergeable HyperLogLog sketch for approximate distinct counts."""
    return hll_sketch_agg(value, SKETCH_PRECISION)
