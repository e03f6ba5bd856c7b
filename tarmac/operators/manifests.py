"""Operators for manifests, in which a producer lists the records that belong to a run."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    from_json,
    greatest,
    inline,
    json_object_keys,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from tarmac.functions.events import LOWERCASE_UUID_PATTERN, is_event_type
from tarmac.functions.text import is_true, matches_fully, join_names_where
from tarmac.operators.joins import broadcast_if_small, lookup_join
from tarmac.operators.parsing import (
    JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    with_typed_fields,
)
from tarmac.tables import RUN_MANIFESTS

LOAD_ORDER = ("created_at", "run_id")
KEYS_PER_SLICE = 10_000


@dataclass(frozen=True)
class RunSizes:
    """Size statistics: the number of ``runs``, total ``records`` and size of the ``largest`` run."""

    runs: int
    records: int
    largest: int

    @classmethod
    def of(cls, manifests: DataFrame) -> "RunSizes":
        """Compute size statistics, which are upper bounds for any subset of the manifests."""
        key_count = size("raw_keys")
        stats = manifests.agg(count("*"), F.sum(key_count), F.max(key_count)).first()
        return cls(*(stat or 0 for stat in stats))


def distinct_raw_keys() -> Column:
    """Return a manifest's ``raw_keys`` with nulls and duplicates removed."""
    return array_distinct(array_compact("raw_keys"))


def manifest_validation_errors() -> Column:
    """Return a manifest's validation errors joined by ``;``, or an empty string if it is valid."""
    key_count = size("raw_keys")
    return join_names_where(
        {
            "bad_run_id": ~matches_fully("run_id", f"(?i){LOWERCASE_UUID_PATTERN}"),
            "no_keys": key_count == 0,
            "repeated_keys": size(distinct_raw_keys()) < key_count,
            "count_mismatch": key_count != col("producer_count"),
        }
    )


def filter_valid_manifests(manifests: DataFrame) -> DataFrame:
    """Return the manifests that have a UUID run id and list each of their records exactly once."""
    return manifests.filter(manifest_validation_errors() == "")


def explode_manifest_keys(manifests: DataFrame) -> DataFrame:
    """Return one ``(run_id, raw_key)`` row for each distinct key of each manifest.

    The key arrays compress into very few input partitions, and a single array can be very large,
    so they are sliced and repartitioned before being exploded.
    """
    starts = sequence(lit(1), greatest(size("keys"), lit(1)), lit(KEYS_PER_SLICE))
    slices = transform(starts, lambda start: F.slice("keys", start, KEYS_PER_SLICE))
    return (
        manifests.select("run_id", distinct_raw_keys().alias("keys"))
        .select("run_id", posexplode(slices).alias("place", "slice"))
        .repartition("run_id", "place")
        .select("run_id", explode("slice").alias("raw_key"))
    )


def join_manifest_records(
    manifests: DataFrame, envelopes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each manifest's keys to their envelopes on ``raw_key``.

    Both sides grow with the lake and are far larger than their file sizes suggest, so neither is
    ever broadcast. The sort-merge join keeps adjacent keys together, which shrinks a later shuffle.
    """
    return explode_manifest_keys(manifests).join(
        envelopes.hint("merge"), "raw_key", how
    )


def filter_pending_manifests(manifests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the manifests whose runs still need loading, with their ``ledger_status``."""
    statuses = ledger.select("run_id", col("status").alias("ledger_status"))
    runs = manifests.join(statuses, "run_id", "left")
    return runs.filter(~col("ledger_status").eqNullSafe("completed"))


def with_manifest_fields(ledger: DataFrame, *fields: str) -> DataFrame:
    """Replace the ledger's manifest JSON with the given fields, null if missing or unparseable."""

    def null_if_malformed(document: Column) -> Column:
        # A type mismatch in one field also sets the corrupt record column, but the rest are usable.
        is_json = (
            document[CORRUPT_RECORD_COLUMN].isNull()
            | json_object_keys("manifest").isNotNull()
        )
        return when(is_json, document)

    schema = ", ".join(f"{field} {RUN_MANIFESTS.columns[field]}" for field in fields)
    parsed = from_json(
        "manifest", f"{schema}, {CORRUPT_RECORD_COLUMN} string", JSON_OPTIONS
    )
    flattened = ledger.select("*", inline(transform(array(parsed), null_if_malformed)))
    return flattened.drop("manifest", CORRUPT_RECORD_COLUMN)


def mismatch_count(expected_by_actual: Mapping[str, str]) -> Column:
    """Count the columns that differ from their manifest field; a null counts as a mismatch."""
    pairs = expected_by_actual.items()
    return sum(
        (~is_true(col(actual) == col(expected))).cast("int")
        for actual, expected in pairs
    )


def build_draft_manifests(envelopes: DataFrame, existing: DataFrame) -> DataFrame:
    """Build a manifest, without ``created_at``, for each run in the envelopes that has none.

    Every aggregate uses distinct values, so duplicate envelopes do not affect the result.
    Deduplication is distributed; only the two arrays that a manifest must contain are collected
    per run.
    """
    fields = ["run_id", "event_id", "event_type", "flight_id", "pax_id"]
    records = with_typed_fields(envelopes, fields).filter(
        matches_fully("run_id", LOWERCASE_UUID_PATTERN)
    )
    existing_run_ids = broadcast_if_small(existing.select("run_id"))
    unmatched_records = lookup_join(records, existing_run_ids, ["run_id"], "left_anti")
    value_by_kind = {
        "key": col("raw_key"),
        "event": col("event_id"),
        "flight": col("flight_id"),
        "delay": when(is_event_type("flight_delay"), col("event_id")),
        "booking": when(is_event_type("passenger_checkin"), col("pax_id")),
    }
    unpivoted = unmatched_records.withColumns(value_by_kind).unpivot(
        "run_id", list(value_by_kind), "kind", "value"
    )
    keys, events, flights, delays, bookings = (
        when(col("kind") == kind, col("value")) for kind in value_by_kind
    )
    return (
        unpivoted.dropna()
        .distinct()
        .groupBy("run_id")
        .agg(
            count(keys).alias("producer_count"),
            count(events).alias("unique_event_count"),
            (count(keys) - count(events)).alias("expected_duplicates"),
            lit(0).cast("bigint").alias("expected_rejected"),
            count(flights).alias("expected_flights"),
            count(delays).alias("expected_delays"),
            count(bookings).alias("expected_passengers"),
            sort_array(collect_list(keys)).alias("raw_keys"),
            sort_array(collect_list(flights)).alias("flight_ids"),
        )
    )
