"""The event schema: fields, types and validation rules."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, length, trim, when

from tarmac.functions.text import matches_fully, map_constants
from tarmac.functions.times import parse_zoned_timestamp

# Top-level JSON keys of an event, schema version 1.
PAYLOAD_KEYS = (
    "schema_version",
    "run_id",
    "event_id",
    "event_type",
    "flight_id",
    "flight_number",
    "timestamp",
    "origin",
    "dest",
    "scheduled_dep",
    "actual_dep",
    "delay_min",
    "reason",
    "gate",
    "pax_id",
)

# Allowed ``event_type`` values, and the flight statuses set by three of them.
EVENT_TYPES = (
    "flight_scheduled",
    "flight_delay",
    "gate_change",
    "passenger_checkin",
    "flight_departed",
)
STATUS_BY_EVENT_TYPE = {
    "flight_scheduled": "scheduled",
    "flight_delay": "delayed",
    "flight_departed": "departed",
}

# Formats and limits for event fields.
AIRPORT_CODE_PATTERN = "[A-Z]{3}"
LOWERCASE_UUID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
MAX_ID_LENGTH = 128
MAX_BOOKING_ID_LENGTH = 200
MAX_DELAY_MINUTES = 1440

# Typed fields are named after their payload keys, except for the three timestamps.
TIMESTAMP_FIELDS = {
    "timestamp": "event_at",
    "scheduled_dep": "scheduled_at",
    "actual_dep": "actual_at",
}
PAYLOAD_KEY_BY_FIELD = {TIMESTAMP_FIELDS.get(key, key): key for key in PAYLOAD_KEYS}
FIELDS = tuple(PAYLOAD_KEY_BY_FIELD)


def typed(member: str, text: Column) -> Column:
    """Trim a payload value and cast it to its field's type, returning null if empty or invalid."""
    trimmed = trim(text)
    if member in TIMESTAMP_FIELDS:
        return parse_zoned_timestamp(trimmed)
    if member == "delay_min":
        return when(matches_fully(trimmed, "[0-9]+"), trimmed.try_cast("int"))
    return when(trimmed != "", trimmed)


def is_event_type(*event_types: str) -> Column:
    """Check whether an event has one of the given types."""
    return col("event_type").isin(*event_types)


def sets_status() -> Column:
    """Check whether an event sets the flight status (a schedule, delay or departure)."""
    return is_event_type(*STATUS_BY_EVENT_TYPE)


def status_for_event_type(event_type: Column | str) -> Column:
    """Return the flight status set by an event type, or null if it does not set one."""
    return map_constants(event_type, STATUS_BY_EVENT_TYPE)


def has_airport_codes() -> Column:
    """Check whether ``origin`` and ``dest`` are both well-formed airport codes."""
    return matches_fully("origin", AIRPORT_CODE_PATTERN) & matches_fully(
        "dest", AIRPORT_CODE_PATTERN
    )


def row_validation_rules(expected_run_id_column: str) -> dict[str, Column]:
    """Map rejection reasons, in reporting order, to the conditions a parsed record must meet."""

    def require_for_type(event_type: str, condition: Column) -> Column:
        return ~is_event_type(event_type) | condition

    def within_max_length(field: str, max_length: int) -> Column:
        return length(field) <= max_length

    return {
        "malformed_json": ~col("malformed"),
        "unsupported_schema": col("schema_version") == "1",
        "run_id_mismatch": col("run_id") == col(expected_run_id_column),
        "invalid_event_id": within_max_length("event_id", MAX_ID_LENGTH),
        "invalid_flight_id": within_max_length("flight_id", MAX_ID_LENGTH),
        "invalid_flight_number": within_max_length("flight_number", MAX_ID_LENGTH),
        "unknown_event_type": is_event_type(*EVENT_TYPES),
        "invalid_route": has_airport_codes() & (col("origin") != col("dest")),
        "invalid_timestamp": isnotnull("event_at"),
        "invalid_scheduled_dep": isnotnull("scheduled_at"),
        "invalid_delay_min": require_for_type(
            "flight_delay", col("delay_min") <= MAX_DELAY_MINUTES
        ),
        "invalid_actual_dep": require_for_type(
            "flight_departed", col("actual_at") == col("event_at")
        ),
        "invalid_pax_id": require_for_type(
            "passenger_checkin", within_max_length("pax_id", MAX_BOOKING_ID_LENGTH)
        ),
        "missing_gate": require_for_type("gate_change", isnotnull("gate")),
    }
