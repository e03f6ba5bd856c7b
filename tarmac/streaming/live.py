"""Provisional views of the live stream, available before any manifest exists.

Only row-level validation applies here; schedule and booking checks require a complete run. No view
uses a watermark: each converges to the same result despite late, duplicate or out-of-order records.
Views built on min/max aggregates are idempotent under redelivery and keep their state in Spark.
Views that count or list records deduplicate redeliveries by lake key lookup instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    transform,
    unix_date,
    unix_millis,
    when,
)

from tarmac.functions.events import FIELDS, TIMESTAMP_FIELDS, is_event_type
from tarmac.functions.text import sha256
from tarmac.functions.times import minutes_between, utc_date, utc_hour_start
from tarmac.operators.folding import fold_flights
from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import aggregate_by, first_by_key, union_all
from tarmac.operators.landing import to_distinct_envelopes, to_envelopes
from tarmac.operators.parsing import validate_records
from tarmac.operators.screening import (
    CONTENT_ORDER,
    EVENT_ID_KEY,
    EVENT_ORDER,
    FLIGHT_KEY,
)
from tarmac.runtime.scratch import materialise
from tarmac.sources.lake import filter_new_rows
from tarmac.sources.store import Snapshot, mark_inserts, mark_upserts
from tarmac.streaming.runner import StreamJob
from tarmac.tables import BY_KEY_DATE, FLIGHTS, Layout, Table

LATE_THRESHOLD_MILLIS = 10 * 60 * 1000
WRITERS_PER_DAY = 8

BY_SERVICE_DAY = Layout(
    folders=lambda: {"service_day": unix_date("flight_date")},
    block=lambda: struct("flight_date", pmod(F.hash("pax_id"), lit(WRITERS_PER_DAY))),
)

LIVE_RECORDS = Table(
    "live_records",
    key=("raw_key",),
    columns={
        "raw_key": "string",
        **dict.fromkeys(FIELDS, "string"),
        **dict.fromkeys(TIMESTAMP_FIELDS.values(), "timestamp"),
        "delay_min": "int",
    },
    layout=BY_KEY_DATE,
)
LIVE_QUARANTINE = Table(
    "live_quarantine",
    key=("raw_key",),
    columns={
        "raw_key": "string",
        "run_id": "string",
        "reasons": "string",
        "payload": "string",
    },
    layout=BY_KEY_DATE,
)
LIVE_EVENTS = Table(
    "live_events",
    key=EVENT_ID_KEY,
    columns={
        "run_id": "string",
        "event_id": "string",
        "raw_key": "string",
        "event_type": "string",
        "flight_id": "string",
        "event_at": "timestamp",
    },
)
LIVE_FLIGHTS = Table("live_flights", FLIGHTS.key, FLIGHTS.columns)
LIVE_BOOKINGS = Table(
    "live_bookings",
    key=("flight_id", "pax_id"),
    columns={
        "flight_id": "string",
        "pax_id": "string",
        "checkin_time": "timestamp",
        "flight_date": "date",
    },
    layout=BY_SERVICE_DAY,
)
LIVE_CHECKIN_COUNTS = Table(
    "live_checkin_counts",
    key=("flight_id",),
    columns={
        "flight_id": "string",
        "passenger_count": "bigint",
        "first_checkin": "timestamp",
        "last_checkin": "timestamp",
    },
)
LIVE_EVENT_RATES = Table(
    "live_event_rates",
    key=("window_start", "origin", "event_type"),
    columns={
        "window_start": "timestamp",
        "origin": "string",
        "event_type": "string",
        "record_count": "bigint",
        "late_count": "bigint",
    },
)
LIVE_COUNTED_KEYS = Table(
    "live_counted_keys",
    key=("raw_key",),
    columns={"raw_key": "string"},
    layout=BY_KEY_DATE,
)
LIVE_DEPARTURE_MATCHES = Table(
    "live_departure_matches",
    key=FLIGHT_KEY,
    columns={
        "run_id": "string",
        "flight_id": "string",
        "match_state": "string",
        "scheduled_dep": "timestamp",
        "actual_dep": "timestamp",
        "late_min": "double",
    },
)


def _parse_valid_records(records: DataFrame) -> DataFrame:
    return validate_records(to_envelopes(records)).filter(col("reasons") == "")


def _build_aggregate_job(
    table: Table, aggregate: Callable[[DataFrame], DataFrame]
) -> StreamJob:
    """Build a job that upserts a streaming aggregate of valid records without reading it back."""
    return StreamJob(
        [table],
        changes=lambda _state, changed: {table: mark_upserts(changed)},
        prepare=lambda records: aggregate(_parse_valid_records(records)),
    )


def _split_by_validity(state: Snapshot, records: DataFrame) -> dict[Table, DataFrame]:
    validated = materialise(validate_records(to_distinct_envelopes(records)))
    is_valid = col("reasons") == ""
    rows_by_table = {
        LIVE_RECORDS: validated.filter(is_valid),
        LIVE_QUARANTINE: validated.filter(~is_valid),
    }
    return {
        table: mark_inserts(filter_new_rows(state, table, df))
        for table, df in rows_by_table.items()
    }


def _deduplicate_events(valid: DataFrame) -> DataFrame:
    hashed = valid.select(*LIVE_EVENTS.columns, sha256("payload").alias("payload_hash"))
    return first_by_key(hashed, EVENT_ID_KEY, CONTENT_ORDER)


def _aggregate_bookings(records: DataFrame) -> DataFrame:
    """Return each booking's earliest check-in and the service dates in its events.

    An extra row per flight, with a null ``pax_id``, lists all of the flight's service dates. These
    identify the partitions that contain its bookings.
    """
    pax_id_with_rollup = explode(array("pax_id", lit(None)))
    return (
        _parse_valid_records(records)
        .filter(is_event_type("passenger_checkin"))
        .withColumn("pax_id", pax_id_with_rollup)
        .groupBy(*LIVE_BOOKINGS.key)
        .agg(
            F.min("event_at").alias("checkin_time"),
            collect_set(utc_date("scheduled_at")).alias("dates"),
        )
    )


def _recompute_checkin_counts(
    state: Snapshot, changed: DataFrame
) -> dict[Table, DataFrame]:
    """Recompute check-in counts for the affected flights.

    Recomputation is needed because a late-arriving, earlier check-in can move ``last_checkin``
    back. Only those flights' service day partitions are read, so cost does not grow with history.
    """
    changed = materialise(changed)
    flights = changed.filter(isnull("pax_id"))
    bookings = changed.filter(isnotnull("pax_id")).withColumn(
        "flight_date", array_min("dates")
    )
    service_days = (
        flights.select(explode(transform("dates", unix_date))).distinct().collect()
    )
    stored_bookings = state.read(
        LIVE_BOOKINGS, {f"service_day={day}" for (day,) in service_days}
    )
    counts = (
        union_all(
            [
                lookup_join(stored_bookings, flights, ["flight_id"], "left_semi"),
                bookings,
            ]
        )
        .groupBy(*LIVE_BOOKINGS.key)
        .agg(F.min("checkin_time").alias("checkin_time"))
        .groupBy("flight_id")
        .agg(
            count("*").alias("passenger_count"),
            F.min("checkin_time").alias("first_checkin"),
            F.max("checkin_time").alias("last_checkin"),
        )
    )
    return {
        LIVE_BOOKINGS: mark_upserts(bookings),
        LIVE_CHECKIN_COUNTS: mark_upserts(counts),
    }


def _update_event_rates(state: Snapshot, records: DataFrame) -> dict[Table, DataFrame]:
    """Add uncounted records to the hourly counts. Keys and counts are committed atomically."""
    sent_ms = col("timestamp_ms")
    is_late = (sent_ms >= 0) & (
        sent_ms > unix_millis("event_at") + LATE_THRESHOLD_MILLIS
    )
    increments = _parse_valid_records(records).select(
        "raw_key",
        utc_hour_start("event_at").alias("window_start"),
        "origin",
        "event_type",
        lit(1).alias("record_count"),
        is_late.cast("int").alias("late_count"),
    )
    uncounted = materialise(
        filter_new_rows(state, LIVE_COUNTED_KEYS, increments.distinct())
    )
    key_cols = LIVE_EVENT_RATES.key
    affected_keys = uncounted.select(*key_cols).distinct()
    rates = (
        union_all(
            [
                lookup_join(
                    state.read(LIVE_EVENT_RATES), affected_keys, key_cols, "left_semi"
                ),
                uncounted,
            ]
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sum("late_count").alias("late_count"),
        )
    )
    return {
        LIVE_EVENT_RATES: mark_upserts(rates),
        LIVE_COUNTED_KEYS: mark_inserts(uncounted),
    }


def _match_departures(valid: DataFrame) -> DataFrame:
    """Match schedules to departures in one aggregation, so they can arrive any time apart."""
    is_schedule = is_event_type("flight_scheduled")
    is_departure = is_event_type("flight_departed")
    first_schedule = F.min(when(is_schedule, struct(*EVENT_ORDER, "scheduled_at")))
    departure_times = aggregate_by(
        valid.filter(is_schedule | is_departure),
        FLIGHT_KEY,
        scheduled_dep=first_schedule["scheduled_at"],
        actual_dep=F.max(when(is_departure, col("event_at"))),
    )
    match_state = (
        when(isnull("scheduled_dep"), "unscheduled")
        .when(isnull("actual_dep"), "waiting")
        .otherwise("matched")
    )
    late_min = minutes_between("scheduled_dep", "actual_dep")
    return departure_times.withColumns(
        {"match_state": match_state, "late_min": late_min}
    )


QUARANTINE_JOB = StreamJob([LIVE_QUARANTINE, LIVE_RECORDS], _split_by_validity)
UNIQUE_EVENTS_JOB = _build_aggregate_job(LIVE_EVENTS, _deduplicate_events)
FLIGHT_STATE_JOB = _build_aggregate_job(
    LIVE_FLIGHTS, lambda valid: fold_flights(valid, FLIGHTS.key)
)
CHECKIN_COUNTS_JOB = StreamJob(
    [LIVE_CHECKIN_COUNTS, LIVE_BOOKINGS], _recompute_checkin_counts, _aggregate_bookings
)
EVENT_RATES_JOB = StreamJob([LIVE_EVENT_RATES, LIVE_COUNTED_KEYS], _update_event_rates)
DEPARTURE_MATCHES_JOB = _build_aggregate_job(LIVE_DEPARTURE_MATCHES, _match_departures)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming messages into valid and invalid, and return the quarantined ones."""
    return QUARANTINE_JOB.rehearse(spark, data_dir)


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by run and event id, keeping the same record as the batch load."""
    return UNIQUE_EVENTS_JOB.rehearse(spark, data_dir)


def stream_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each flight's provisional status and gate across runs, ordered by event time."""
    return FLIGHT_STATE_JOB.rehearse(spark, data_dir)


def stream_checkin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exact count of checked-in bookings per flight, ignoring duplicate events."""
    return CHECKIN_COUNTS_JOB.rehearse(spark, data_dir)


def stream_event_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of all records and of late-sent ones, per airport and event type."""
    return EVENT_RATES_JOB.rehearse(spark, data_dir)


def stream_schedule_departure_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match schedules to departures, labelling each flight as matched, waiting or unscheduled."""
    return DEPARTURE_MATCHES_JOB.rehearse(spark, data_dir)
