"""Display labels and text formatting for the dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    lit,
    lpad,
    substring,
    substring_index,
    translate,
    when,
)

from tarmac.functions.text import map_constants
from tarmac.functions.times import utc_date, utc_hour, utc_minute

RUN_LABEL_LENGTH = 8

# Timeline label for each event type.
EVENT_LABELS = {
    "flight_scheduled": "Flight scheduled",
    "flight_delay": "Delay reported",
    "gate_change": "Gate updated",
    "passenger_checkin": "Passenger checked in",
    "flight_departed": "Flight departed",
}

# Bar labels for the event distribution chart, in display order.
DISTRIBUTION_LABELS = {
    "passenger_checkin": "Check-ins",
    "flight_delay": "Delays",
    "flight_scheduled": "Scheduled",
    "gate_change": "Gate changes",
    "flight_departed": "Departures",
}

# Title overrides for checks whose short names are unsuitable for display.
CHECK_TITLES = {
    "row_counts": "Relational row counts",
    "no_orphans": "No orphan records",
    "event_accounting": "Balanced event accounting",
    "replay_unchanged": "Replay safety",
}

# Descriptions of what each check verifies.
CHECK_DESCRIPTIONS = {
    "delivery": "The lake holds each listed record with the bytes that the broker has.",
    "row_counts": "The run has as many flights, delays and bookings as its producer announced.",
    "no_orphans": "No delay or booking in the warehouse lacks its flight.",
    "unique_flights": "No two flights of the run share a number and a date.",
    "event_accounting": "Kept, duplicate and rejected records add up, and agree with the manifest.",
    "final_state": "All announced flights are stored and have ended as expected.",
    "replay_unchanged": "A second load of the run would change no row.",
    "foreign_key_enforced": "Publishing refuses a delay of an unknown flight.",
    "negative_delay_refused": "Publishing refuses a delay of less than zero minutes.",
    "atomic_rollback": "A batch with one bad row leaves its flight as it was.",
}


def run_label(run_id: Column | str) -> Column:
    """Truncate a run ID for display."""
    return substring(run_id, 1, RUN_LABEL_LENGTH)


def underscores_to_spaces(identifier: Column | str) -> Column:
    """Replace the underscores in an identifier with spaces."""
    return translate(identifier, "_", " ")


def or_placeholder(text: Column, placeholder: Column | str) -> Column:
    """Return the text, or the placeholder if the text is null or empty."""
    return when(text != "", text).otherwise(placeholder)


def date_label(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC date, e.g. ``Mar 5, 2026``."""
    return date_format(utc_date(timestamp), "MMM d, yyyy")


def format_utc_time(timestamp: Column | str) -> Column:
    """Format a timestamp as a UTC time of day, e.g. ``07:05``."""
    hour, minute = (
        lpad(extract(timestamp).cast("string"), 2, "0")
        for extract in (utc_hour, utc_minute)
    )
    return concat(hour, lit(":"), minute)


def delay_label(minutes: Column, unit: str) -> Column:
    """Format a delay, e.g. ``+15 min``."""
    return concat(lit("+"), minutes.cast("string"), lit(f" {unit}"))


def event_label(event_type: Column | str) -> Column:
    """Return the display label for an event type, leaving unknown types unchanged."""
    return coalesce(map_constants(event_type, EVENT_LABELS), event_type)


def detail_label() -> Column:
    """Format the first available event detail: gate, then delay, then booking."""
    minutes = col("delay_min")
    return coalesce(
        concat(lit("Gate "), "gate"),
        when(minutes > 0, delay_label(minutes, "minutes")),
        concat(lit("Booking "), substring_index("pax_id", "-", -1)),
        lit("Operational event"),
    )


def check_short_name(test_name: Column) -> Column:
    """Strip the path prefix from a check name, up to and including the last ``::``."""
    return or_placeholder(substring_index(test_name, "::", -1), test_name)


def check_title(short_name: Column) -> Column:
    """Return the display title for a check."""
    return coalesce(
        map_constants(short_name, CHECK_TITLES), underscores_to_spaces(short_name)
    )


def check_description(short_name: Column) -> Column:
    """Return a one-sentence description of what a check verifies."""
    return coalesce(
        map_constants(short_name, CHECK_DESCRIPTIONS), lit("An externally run check.")
    )
