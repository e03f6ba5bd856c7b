"""Predict departure delays from features available before departure.

Both models train on flights scheduled before a cutoff and score the remaining flights. Airports
and carriers are hashed into a fixed number of features, so the models do not grow with the data
and can handle unseen categories.
"""

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofweek,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    substring,
    to_timestamp,
    when,
    zeroifnull,
)

from tarmac.functions.events import MAX_DELAY_MINUTES
from tarmac.functions.text import is_true
from tarmac.functions.times import minutes_between, utc_date, utc_hour
from tarmac.operators.flights import (
    ON_TIME_THRESHOLD_MINUTES,
    departure_delay_minutes,
    with_latest_delay,
)
from tarmac.operators.joins import salted_lookup_join
from tarmac.runtime.scratch import materialise
from tarmac.sources.store import read_table, read_tables
from tarmac.tables import DELAYS, FLIGHTS

DEFAULT_CUTOFF = "2026-02-23T00:00:00Z"
PREDICTION_LEAD_MINUTES = 10
MIN_VALID_DELAY_MINUTES = -60
NUM_HASHED_FEATURES = 2**14

# The L2 penalty in units of flights: an airport needs more than about this many flights for its
# data to outweigh the shrinkage.
REGULARIZATION_STRENGTH = 2.0

# Partial sums are merged in nondeterministic order; fits are reproducible to this many decimals.
ROUNDING_DECIMALS = 6


def late_departure_classifier(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the late-departure probability of each flight scheduled at or after ``cutoff``.

    Fits a logistic regression on schedule features only. Training flights are grouped by features
    and label, and each group is weighted by its count.
    """
    features = _build_schedule_features()
    is_late = col("is_late")
    flights = read_table(spark, data_dir, FLIGHTS).withColumns(
        {**features, "is_late": departure_delay_minutes() >= ON_TIME_THRESHOLD_MINUTES}
    )
    train_df = materialise(
        flights.filter(_is_before_cutoff(cutoff) & is_late.isNotNull())
        .groupBy(*features, is_late.cast("double").alias("label"))
        .count()
    )
    totals = train_df.agg(F.sum("count"), F.sum(col("count") * col("label")))
    train_count, late_count = totals.fillna(0).first()

    scoring_df = flights.filter(~_is_before_cutoff(cutoff))
    if 0 < late_count < train_count:
        hash_features = _build_feature_hasher(features).transform
        estimator = LogisticRegression(
            weightCol="count",
            regParam=REGULARIZATION_STRENGTH / train_count,
            standardization=False,
            tol=1e-4,
        )
        scoring_df = estimator.fit(hash_features(train_df)).transform(
            hash_features(scoring_df)
        )
        probability = F.round(vector_to_array("probability")[1], ROUNDING_DECIMALS)
    else:
        probability = lit((late_count + 1) / (train_count + 2))
    return scoring_df.select(
        "flight_id", is_late, probability.alias("late_probability")
    )


def departure_delay_regression(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the departure delay of each flight scheduled at or after ``cutoff``.

    A ridge regression predicts the mean from the schedule and the delay reports available ten
    minutes before scheduled departure. Delays are long-tailed, so predictions are then adjusted by
    the median training residual, separately for flights with and without a valid report.
    """
    features = {**_build_schedule_features(), **_build_report_features()}
    flights = materialise(
        _with_known_delay(*read_tables(spark, data_dir, FLIGHTS, DELAYS))
    )
    flights = flights.withColumns(features)
    # Clip the label so that a single outlier cannot distort the fit.
    floored_delay = greatest("late_min", lit(MIN_VALID_DELAY_MINUTES))
    label = least(floored_delay, lit(MAX_DELAY_MINUTES))
    train_df = flights.filter(
        _is_before_cutoff(cutoff) & isnotnull("late_min")
    ).withColumn("label", label)
    train_count = train_df.count()

    scoring_df = flights.filter(~_is_before_cutoff(cutoff))
    if train_count:
        hash_features = _build_feature_hasher(features).transform
        estimator = LinearRegression(
            regParam=REGULARIZATION_STRENGTH / train_count,
            standardization=False,
            solver="l-bfgs",
            tol=1e-4,
        )
        model = estimator.fit(hash_features(train_df))
        median_residuals = (
            model.transform(hash_features(train_df))
            .groupBy("has_report")
            .agg(median(F.round(col("label") - col("prediction"), 1)).alias("shift"))
        )
        scoring_df = model.transform(hash_features(scoring_df)).join(
            broadcast(median_residuals), "has_report", "left"
        )
        predicted = F.round(col("prediction") + zeroifnull("shift"), ROUNDING_DECIMALS)
    else:
        predicted = 60 * col("announced_hours")
    return scoring_df.select(
        "flight_id", "late_min", "known_delay_min", predicted.alias("predicted_min")
    )


def _build_schedule_features() -> dict[str, Column]:
    return {
        "carrier": substring("flight_number", 1, 3),
        "airport": col("origin"),
        "weekday": dayofweek(utc_date("scheduled_dep")).cast("string"),
        "time_of_day": (utc_hour("scheduled_dep") - 12) / 12,
    }


def _build_report_features() -> dict[str, Column]:
    """Build delay report features, ignoring out-of-range delays (which remain in the output)."""
    minutes = col("known_delay_min")
    is_valid = is_true(minutes.between(0, MAX_DELAY_MINUTES))
    return {
        "has_report": is_valid,
        "announced_hours": when(is_valid, minutes).otherwise(0) / 60,
    }


def _with_known_delay(flights: DataFrame, delays: DataFrame) -> DataFrame:
    """Return each flight's schedule, actual delay and latest report as of prediction time."""
    schedules = flights.select("flight_id", "scheduled_dep")
    reports = salted_lookup_join(delays, schedules, ["flight_id"], "delay_id", "inner")
    known_reports = reports.filter(
        minutes_between("occurred_at", "scheduled_dep") >= PREDICTION_LEAD_MINUTES
    )
    return with_latest_delay(flights, known_reports).select(
        "flight_id",
        "flight_number",
        "origin",
        "scheduled_dep",
        departure_delay_minutes().alias("late_min"),
        col("delay_min").alias("known_delay_min"),
    )


def _is_before_cutoff(cutoff: str) -> Column:
    return col("scheduled_dep") < to_timestamp(lit(cutoff))


def _build_feature_hasher(features: Iterable[str]) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
