"""Per-flight metrics shared by several reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tarmac.functions.times import minutes_between
from tarmac.operators.joins import broadcast_if_small, lookup_join, salted_lookup_join
from tarmac.operators.keyed import last_by_key
from tarmac.tables import Table

ON_TIME_THRESHOLD_MINUTES = 15


def departure_delay_minutes() -> Column:
    """Return the departure delay in minutes: negative if early, null if not yet departed."""
    return minutes_between("scheduled_dep", "actual_dep")


def get_latest_delays(delays: DataFrame) -> DataFrame:
    """Return each flight's latest delay report, which supersedes rather than adds to prior ones."""
    latest = last_by_key(delays, ["flight_id"], ["occurred_at", "delay_id"])
    return latest.select("flight_id", "delay_min", col("reason").alias("delay_reason"))


def with_latest_delay(flights: DataFrame, delays: DataFrame) -> DataFrame:
    """Add ``delay_min`` and ``delay_reason``, null for a flight without a report."""
    return flights.join(get_latest_delays(delays), "flight_id", "left")


def with_child_count(
    flights: DataFrame, children: DataFrame, count_col: str
) -> DataFrame:
    """Add the number of ``children`` rows per flight, aggregated before the join."""
    counts = children.groupBy("flight_id").agg(count("*").alias(count_col))
    return flights.join(counts, "flight_id", "left").fillna(0, [count_col])


def filter_child_rows(
    flights: DataFrame, children: DataFrame, table: Table
) -> DataFrame:
    """Filter a child table to rows whose ``flight_id`` exists in the stored ``flights``."""
    return salted_lookup_join(
        children, flights, ["flight_id"], table.id_column, "left_semi"
    )


def build_board_rows(
    flights: DataFrame, delays: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Enrich flights with their ``passenger_count`` and latest delay."""
    return with_latest_delay(
        with_child_count(flights, passengers, "passenger_count"), delays
    )


def with_airports(
    df: DataFrame, airports: DataFrame, airport_cols: Sequence[str]
) -> DataFrame:
    """Add airport columns such as ``origin_city`` and ``dest_city``, null for unknown codes."""
    columns = df.columns
    airports = broadcast_if_small(airports)
    for endpoint in ("origin", "dest"):
        prefixed_cols = [f"{endpoint}_{name}" for name in airport_cols]
        df = lookup_join(
            df,
            airports.select("code", *airport_cols).toDF(endpoint, *prefixed_cols),
            [endpoint],
        )
        columns += prefixed_cols
    return df.select(*columns)
