"""Integrity checks for loaded runs. Each counts ``findings`` per ``run_id`` and passes at zero."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from tarmac.operators import quality
from tarmac.operators.constraints import orphans
from tarmac.operators.keyed import repeated_keys, union_all
from tarmac.operators.ledger import (
    UnknownRun,
    is_completed,
    latest_completed,
    reconciled,
)
from tarmac.operators.manifests import mismatch_count, with_manifest_fields
from tarmac.plans.states import compute_replay_effects
from tarmac.sources.broker import Broker
from tarmac.sources.store import Snapshot
from tarmac.tables import DELAYS, FLIGHTS, LOAD_RUNS, PASSENGERS, RAW_ENVELOPES


@dataclass(frozen=True)
class CheckContext:
    """The ledger entries to validate (``runs``), and the snapshot and broker to check against."""

    state: Snapshot
    broker: Broker
    runs: DataFrame


@dataclass(frozen=True)
class Check:
    """An integrity check, with the ``name`` used in results and a description of its findings."""

    name: str
    count_findings: Callable[[CheckContext], DataFrame]
    findings_are: str


def select_runs_to_check(
    snapshot: Snapshot, run_id: str | None = None, latest: bool = False
) -> DataFrame:
    """Return ledger entries for the given run, the latest completed run, or all completed runs."""
    ledger_df = snapshot.read(LOAD_RUNS)
    if run_id is None:
        return (
            latest_completed(ledger_df) if latest else ledger_df.filter(is_completed())
        )
    run_df = ledger_df.filter(col("run_id") == run_id)
    if run_df.isEmpty():
        raise UnknownRun(f"Run {run_id} is not in the ledger")
    return run_df


def _check_delivery(subject: CheckContext) -> DataFrame:
    envelopes_df = subject.state.read(RAW_ENVELOPES)
    messages_df = subject.broker.retained(subject.state.spark)
    return _count_findings_per_run(
        subject, quality.undelivered_keys(subject.runs, envelopes_df, messages_df)
    )


def _check_row_counts(subject: CheckContext) -> DataFrame:
    runs_df = with_manifest_fields(subject.runs, *quality.EXPECTED_AS.values())
    counts_df = quality.with_row_counts(
        runs_df, *map(subject.state.read, (FLIGHTS, DELAYS, PASSENGERS))
    )
    return counts_df.select(
        "run_id", mismatch_count(quality.EXPECTED_AS).alias("findings")
    )


def _check_no_orphans(subject: CheckContext) -> DataFrame:
    read = subject.state.read
    orphans_df = union_all(
        orphans(read(table), table, read(FLIGHTS)) for table in (DELAYS, PASSENGERS)
    )
    return subject.runs.select(
        "run_id", orphans_df.agg(count("*")).scalar().alias("findings")
    )


def _check_unique_flights(subject: CheckContext) -> DataFrame:
    duplicates_df = repeated_keys(subject.state.read(FLIGHTS), FLIGHTS.also_unique)
    return _count_findings_per_run(
        subject, duplicates_df.withColumnRenamed("source_run_id", "run_id")
    )


def _check_event_accounting(subject: CheckContext) -> DataFrame:
    finding_count = (~col("balanced")).cast("int") + (~col("matches_manifest")).cast(
        "int"
    )
    return reconciled(subject.runs).select("run_id", finding_count.alias("findings"))


def _check_final_state(subject: CheckContext) -> DataFrame:
    counts_df = (
        subject.state.read(FLIGHTS)
        .groupBy(col("source_run_id").alias("run_id"))
        .agg(
            count("*").alias("flight_count"),
            count_if(quality.final_state_problems() != "").alias("exceptions"),
        )
    )
    finding_count = col("exceptions") + mismatch_count(
        {"flight_count": "expected_flights"}
    )
    return (
        with_manifest_fields(subject.runs, "expected_flights")
        .join(counts_df, "run_id", "left")
        .fillna(0, ["flight_count", "exceptions"])
        .select("run_id", finding_count.alias("findings"))
    )


def _check_replay_unchanged(subject: CheckContext) -> DataFrame:
    finding_count = (
        col("inserted_rows") + col("updated_rows") + isnotnull("failure").cast("int")
    )
    return compute_replay_effects(subject.state, subject.runs).select(
        "run_id", finding_count.alias("findings")
    )


def _count_findings_per_run(subject: CheckContext, findings_df: DataFrame) -> DataFrame:
    counts_df = findings_df.groupBy("run_id").agg(count("*").alias("findings"))
    return subject.runs.select("run_id").join(counts_df, "run_id", "left").fillna(0)


DELIVERY = Check(
    "delivery", _check_delivery, "listed records that the broker does not confirm"
)
ROW_COUNTS = Check(
    "row_counts", _check_row_counts, "row counts that differ from the manifest"
)
NO_ORPHANS = Check(
    "no_orphans", _check_no_orphans, "delays and bookings of any run without a flight"
)
UNIQUE_FLIGHTS = Check(
    "unique_flights", _check_unique_flights, "flight numbers repeated on one date"
)
EVENT_ACCOUNTING = Check(
    "event_accounting", _check_event_accounting, "ways in which the counts are off"
)
FINAL_STATE = Check(
    "final_state", _check_final_state, "flights that are missing or ended unexpectedly"
)
REPLAY_UNCHANGED = Check(
    "replay_unchanged", _check_replay_unchanged, "changes that a replay would make"
)

# The replay check is opt-in because it is as expensive as a load.
ROUTINE_CHECKS = (
    DELIVERY,
    ROW_COUNTS,
    NO_ORPHANS,
    UNIQUE_FLIGHTS,
    EVENT_ACCOUNTING,
    FINAL_STATE,
)
