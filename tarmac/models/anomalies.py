"""Anomaly detection for load runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    broadcast,
    col,
    get,
    greatest,
    least,
    lit,
    ln,
    max_by,
    percentile,
    sqrt,
    struct,
    when,
)

from tarmac.functions.text import split_names, map_constants
from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import union_all
from tarmac.runtime.scratch import materialise
from tarmac.sources.store import read_tables
from tarmac.tables import LOAD_RUNS, REJECTED_EVENTS

# The conventional outlier threshold for a robust (median-based) z-score.
ANOMALY_THRESHOLD = 3.5

# Lower bound on each signal's spread, so that small deviations are not flagged when the other
# runs are nearly identical.
MINIMUM_SPREAD = {
    "volume": 0.25,
    "duplicates": 1.0,
    "rejections": 1.0,
    "reason_mix": 1.0,
}

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def run_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run for anomalies in its volume, duplicates and rejections.

    Each signal is converted to a robust z-score using its median and spread over all loaded runs,
    so outliers do not shift the baseline. ``anomaly_score`` is the run's largest absolute z-score
    and ``main_signal`` is the signal that produced it. A run that never loaded has no counts and
    scores 0.
    """
    runs, rejected_events = read_tables(spark, data_dir, LOAD_RUNS, REJECTED_EVENTS)
    loaded_runs = runs.filter(col("raw_count") > 0)
    signals = materialise(
        union_all(
            [
                _compute_count_signals(loaded_runs),
                _compute_reason_mix_signal(loaded_runs, rejected_events),
            ]
        )
    )

    signal, z_score = col("signal"), col("z")
    scores = (
        _with_z_scores(signals)
        .groupBy("run_id")
        .agg(
            *(
                F.max(when(signal == name, z_score)).alias(f"{name}_z")
                for name in MINIMUM_SPREAD
            ),
            F.max(F.abs(z_score)).alias("anomaly_score"),
            max_by(signal, struct(F.abs(z_score), signal)).alias("main_signal"),
        )
    )
    return (
        runs.select(
            "run_id", "status", "raw_count", "duplicate_count", "rejected_count"
        )
        .join(scores, "run_id", "left")
        .fillna(0)
        .withColumn("is_anomaly", col("anomaly_score") > ANOMALY_THRESHOLD)
    )


def _with_z_scores(signals: DataFrame) -> DataFrame:
    """Add the robust z-score ``z``. Exact quartiles use rounded values to bound memory usage."""
    quartiles = signals.groupBy("signal").agg(
        percentile(F.round("value", 2), [0.25, 0.5, 0.75]).alias("quartiles")
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    spread = greatest((q3 - q1) / NORMAL_IQR, map_constants("signal", MINIMUM_SPREAD))
    z_score = F.round((col("value") - median) / spread, 4)
    return signals.join(broadcast(quartiles), "signal").withColumn("z", z_score)


def _compute_count_signals(loaded_runs: DataFrame) -> DataFrame:
    """Compute log volume, and duplicate and rejection rates in standard errors from the median.

    The arcsine transform makes a rate's standard error depend only on the run's size, so one
    bad record in a run of five scores lower than the same rate in a large run.
    """
    signals = {"volume": ln("raw_count")}
    for name, count_col in (
        ("duplicates", "duplicate_count"),
        ("rejections", "rejected_count"),
    ):
        rate = least(greatest(count_col, lit(0)) / col("raw_count"), lit(1))
        arcsine_rate = asin(sqrt(rate))
        median = loaded_runs.agg(F.median(F.round(arcsine_rate, 3))).scalar()
        signals[name] = (arcsine_rate - median) * 2 * sqrt("raw_count")
    return loaded_runs.withColumns(signals).unpivot(
        "run_id", list(signals), "signal", "value"
    )


def _compute_reason_mix_signal(
    loaded_runs: DataFrame, rejected_events: DataFrame
) -> DataFrame:
    """Score each run's most over-represented rejection reason against its share across all runs."""
    reasons = rejected_events.select(
        "run_id", get(split_names("reason"), 0).alias("reason")
    )
    counts = reasons.dropna().groupBy("run_id", "reason").count()
    reason_totals = counts.groupBy("reason").agg(F.sum("count").alias("of_reason"))
    run_totals = counts.groupBy("run_id").agg(F.sum("count").alias("of_run"))
    expected = col("of_run") * (col("of_reason") / counts.agg(F.sum("count")).scalar())
    return (
        lookup_join(
            lookup_join(counts, reason_totals, ["reason"]), run_totals, ["run_id"]
        )
        .withColumn("excess", 2 * (sqrt("count") - sqrt(expected)))
        .groupBy("run_id")
        .agg(lit("reason_mix").alias("signal"), F.max("excess").alias("value"))
        .join(loaded_runs, "run_id", "left_semi")
    )
