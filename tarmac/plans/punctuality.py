"""Reports on punctuality, delay reasons, check-in timing and airport congestion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    desc,
    floor,
    get,
    greatest,
    grouping_id,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tarmac.functions.estimates import percentiles
from tarmac.functions.text import is_true
from tarmac.functions.times import MICROS_PER_MINUTE, micros_between
from tarmac.operators.flights import (
    ON_TIME_THRESHOLD_MINUTES,
    build_board_rows,
    departure_delay_minutes,
    get_latest_delays,
    with_latest_delay,
)
from tarmac.operators.joins import salted_lookup_join
from tarmac.operators.keyed import union_all
from tarmac.operators.ordered import (
    latest,
    with_preceding_aggregates,
    total,
    with_row_number,
)
from tarmac.runtime.scratch import materialise
from tarmac.sources.store import read_table, read_tables
from tarmac.tables import DELAYS, FLIGHTS, PASSENGERS

LEAD_BUCKET_MINUTES = 30
MAX_LEAD_MINUTES = 1440
CONGESTION_WINDOW_MICROS = 60 * MICROS_PER_MINUTE


def route_punctuality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up on-time performance by route and day, with route, origin and overall totals."""
    rollup_cols = ("origin", "dest", "flight_date")
    daily_stats = (
        read_table(spark, data_dir, FLIGHTS)
        .groupBy(*rollup_cols)
        .agg(
            F.count("*").alias("flights"),
            F.count("actual_dep").alias("departed"),
            count_if(departure_delay_minutes() < ON_TIME_THRESHOLD_MINUTES).alias(
                "on_time"
            ),
            F.sum(_departure_delay_micros()).alias("late_micros"),
            F.max(departure_delay_minutes()).alias("worst"),
        )
    )
    level_names = lit(["day", "route", "origin", "all"])
    departed_count = F.sum("departed")
    rolled_up = daily_stats.rollup(*rollup_cols).agg(
        get(level_names, bit_count(grouping_id())).alias("level_name"),
        F.sum("flights").alias("flight_count"),
        departed_count.alias("departed_count"),
        F.sum("on_time").alias("on_time_count"),
        try_divide(F.sum("on_time"), departed_count).alias("on_time_rate"),
        _mean_minutes(F.sum("late_micros"), departed_count).alias("avg_late_min"),
        F.max("worst").alias("max_late_min"),
    )
    return rolled_up.select("level_name", *rolled_up.drop("level_name").columns)


def delay_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each airport's delay reasons by total minutes, using each flight's latest report."""
    totals = materialise(
        build_board_rows(*read_tables(spark, data_dir, FLIGHTS, DELAYS, PASSENGERS))
        .filter(isnotnull("delay_min"))
        .groupBy("origin", col("delay_reason").alias("reason"))
        .agg(
            F.count("*").alias("flight_count"),
            F.sum("delay_min").alias("delay_minutes"),
            F.sum(col("delay_min") * col("passenger_count")).alias("passenger_minutes"),
        )
    )
    ranked = with_row_number(
        totals, ["origin"], [-col("delay_minutes"), "reason"], "reason_rank"
    )
    return ranked.withColumn("reason_rank", col("reason_rank").cast("int"))


def delay_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delay report with the previous report and the actual departure delay."""
    delays, flights = read_tables(spark, data_dir, DELAYS, FLIGHTS)
    is_report = isnotnull("delay_id")
    delay_minutes = col("delay_min")
    # The flight row has a null occurred_at, so it sorts before all of its delay reports.
    reports = with_preceding_aggregates(
        union_all(
            [
                delays,
                flights.select(
                    "flight_id", departure_delay_minutes().alias("late_min")
                ),
            ]
        ),
        ["flight_id"],
        ["occurred_at", "delay_id"],
        earlier=total(is_report.cast("int")),
        previous=latest(when(is_report, struct("delay_min", "reason"))),
        lateness=latest("late_min"),
    )
    return reports.filter(is_report).select(
        "flight_id",
        "occurred_at",
        (col("earlier") + 1).alias("report_no"),
        "delay_min",
        (delay_minutes.cast("bigint") - col("previous.delay_min")).alias("change_min"),
        (col("reason") != col("previous.reason")).alias("reason_changed"),
        (delay_minutes - col("lateness")).alias("error_min"),
    )


def checkin_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of the time from check-in to scheduled departure, per airport.

    The final window functions process one row per half-hour bucket, at most 50 per airport.
    """
    passengers, flights = read_tables(spark, data_dir, PASSENGERS, FLIGHTS)
    lead_micros = micros_between("checkin_time", "scheduled_dep")
    floored = (
        floor(lead_micros / (LEAD_BUCKET_MINUTES * MICROS_PER_MINUTE))
        * LEAD_BUCKET_MINUTES
    )
    bucket = least(greatest(floored, lit(-LEAD_BUCKET_MINUTES)), lit(MAX_LEAD_MINUTES))
    origin_window = Window.partitionBy("origin")
    bookings = F.sum("booking_count")
    running_window = origin_window.orderBy(desc("lead_bucket_min"))
    schedules = flights.select("flight_id", "origin", "scheduled_dep")
    return (
        salted_lookup_join(passengers, schedules, ["flight_id"], "pax_id", "inner")
        .groupBy("origin", bucket.cast("int").alias("lead_bucket_min"))
        .agg(F.count("*").alias("booking_count"))
        .withColumn(
            "checked_in_share",
            bookings.over(running_window) / bookings.over(origin_window),
        )
    )


def delay_known_at_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's reported delay as of check-in and the delay added afterwards.

    The as-of join uses a time-ordered union to avoid joining each booking to every report.
    """
    passengers, delays = read_tables(spark, data_dir, PASSENGERS, DELAYS)
    checkins = passengers.withColumn("moment", col("checkin_time"))
    reports = delays.select(
        "flight_id",
        "delay_id",
        col("occurred_at").alias("moment"),
        struct("delay_min", "occurred_at").alias("report"),
    )
    final_delays = get_latest_delays(delays).select("flight_id", "delay_min")
    # Nulls sort first, so the final delay is each flight's first row, and a report precedes a
    # check-in with the same timestamp.
    bookings = with_preceding_aggregates(
        union_all([checkins, reports, materialise(final_delays)]),
        ["flight_id"],
        ["moment", "pax_id", "delay_id"],
        known=latest("report"),
        final_delay_min=latest("delay_min"),
    ).filter(isnotnull("pax_id"))
    added_minutes = zeroifnull("final_delay_min").cast("bigint") - zeroifnull(
        "known.delay_min"
    )
    return bookings.select(
        *PASSENGERS.columns,
        col("known.delay_min").alias("known_delay_min"),
        col("known.occurred_at").alias("known_since"),
        "final_delay_min",
        added_minutes.alias("added_min"),
    )


def airport_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute origin traffic and mean delay in the hour before each scheduled departure.

    Each scheduled or actual departure is added to a running total just after it occurs and
    subtracted an hour later, which gives a sliding window without a self-join.
    """
    delay_micros = col("late")
    window_totals = with_preceding_aggregates(
        _build_window_deltas(read_table(spark, data_dir, FLIGHTS)),
        ["origin"],
        ["moment", "step", "flight_id"],
        scheduled_before=total("scheduled"),
        all_departed=total("departed"),
        all_late=total(col("departed") * delay_micros),
    ).filter(col("step") == 0)

    # A flight that departed early can fall within its own window, so exclude it from the totals.
    in_own_window = is_true(
        (delay_micros < 0) & (delay_micros >= -CONGESTION_WINDOW_MICROS)
    )
    departed_before = col("all_departed") - in_own_window.cast("int")
    total_delay_micros = col("all_late") - when(in_own_window, delay_micros).otherwise(
        0
    )
    return window_totals.select(
        "flight_id",
        "origin",
        timestamp_micros("moment").alias("scheduled_dep"),
        "scheduled_before",
        departed_before.alias("departed_before"),
        _mean_minutes(total_delay_micros, departed_before).alias("avg_late_min"),
    )


def _build_window_deltas(flights: DataFrame) -> DataFrame:
    """Explode each flight into window entry and exit deltas, plus a step 0 row to read totals."""

    def build_delta(
        time_micros: Column, scheduled: int = 0, departed: int = 0
    ) -> Column:
        delta_cols = lit(scheduled).alias("scheduled"), lit(departed).alias("departed")
        return struct(time_micros.alias("moment"), *delta_cols)

    scheduled_micros = unix_micros("scheduled_dep")
    actual_micros = unix_micros("actual_dep")
    deltas = array(
        build_delta(scheduled_micros),
        build_delta(scheduled_micros, scheduled=1),
        build_delta(scheduled_micros + CONGESTION_WINDOW_MICROS, scheduled=-1),
        build_delta(actual_micros, departed=1),
        build_delta(actual_micros + CONGESTION_WINDOW_MICROS, departed=-1),
    )
    return (
        flights.select("*", posexplode(deltas).alias("step", "change"))
        .select(
            "flight_id",
            "origin",
            _departure_delay_micros().alias("late"),
            "step",
            "change.*",
        )
        .filter(isnotnull("moment"))
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of the latest delay per origin, treating missing reports as 0."""
    return (
        with_latest_delay(*read_tables(spark, data_dir, FLIGHTS, DELAYS))
        .groupBy("origin")
        .agg(
            F.count("*").alias("flight_count"),
            *percentiles(
                zeroifnull("delay_min"), p50_min=0.5, p90_min=0.9, p99_min=0.99
            ),
        )
    )


def _departure_delay_micros() -> Column:
    """Return the delay as a decimal, so sums are independent of row order and do not overflow."""
    return micros_between("scheduled_dep", "actual_dep").cast("decimal(20, 0)")


def _mean_minutes(total_micros: Column, count: Column) -> Column:
    return try_divide(total_micros.cast("double") / MICROS_PER_MINUTE, count)
