"""Verify that publishing rejects invalid rows, using a temporary copy of one flight."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    struct,
    timestamp_seconds,
)

from tarmac.functions.text import any_of
from tarmac.jobs.publish import STAGE_RESULTS, publish_staged
from tarmac.operators.constraints import failed_row_checks
from tarmac.operators.keyed import union_all
from tarmac.runtime import scratch
from tarmac.sources.layers import empty_table
from tarmac.sources.store import Snapshot, Store, mark_inserts
from tarmac.tables import FLIGHTS, LOAD_RUNS, STAGED_ROWS

# Stage IDs for the valid control batch and for each probe's invalid batch.
VALID_BATCH_ID = 0
PROBE_BATCH_IDS = {
    "foreign_key_enforced": 1,
    "negative_delay_refused": 2,
    "atomic_rollback": 3,
}

# A valid flight for probing a warehouse that has none. It is never published to the warehouse.
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
PLACEHOLDER_FLIGHT = {
    "flight_id": "probe",
    "source_run_id": "probe",
    "flight_number": "PRB1",
    "flight_date": EPOCH.date(),
    "origin": "AAA",
    "dest": "BBB",
    "scheduled_dep": EPOCH,
    "status": "scheduled",
    "last_event_at": EPOCH,
    "last_event_id": "probe",
}


def probe_publishing(snapshot: Snapshot) -> dict[str, bool]:
    """Stage invalid batches for one flight and return whether each probe's batch was rejected.

    A valid control batch must also commit, confirming that the invalid rows caused the rejections.
    Uses a placeholder flight if the warehouse has no valid one.
    """
    with scratch.scope(snapshot.spark):
        flight = _get_valid_flight(snapshot)
        run = flight.select(col("source_run_id").alias("run_id"))
        ledger_entry = union_all([empty_table(snapshot.spark, LOAD_RUNS), run])
        temp_store = Store.temporary(snapshot.spark)
        temp_store.commit(
            temp_store.snapshot(),
            {FLIGHTS: mark_inserts(flight), LOAD_RUNS: mark_inserts(ledger_entry)},
        )

        result_snapshot = publish_staged(temp_store, _build_probe_batches(flight))
        committed = dict(
            result_snapshot.read(STAGE_RESULTS)
            .select("stage_id", "is_committed")
            .collect()
        )
        rejected = {
            probe: committed[VALID_BATCH_ID] and not committed[stage_id]
            for probe, stage_id in PROBE_BATCH_IDS.items()
        }
        rejected["atomic_rollback"] &= (
            result_snapshot.read(FLIGHTS).first() == flight.first()
        )
    return rejected


def _get_valid_flight(snapshot: Snapshot) -> DataFrame:
    valid_flights = snapshot.read(FLIGHTS).filter(
        ~any_of(failed_row_checks(FLIGHTS).values())
    )
    if valid_flights.isEmpty():
        valid_flights = snapshot.spark.createDataFrame(
            [PLACEHOLDER_FLIGHT], valid_flights.schema
        )
    return scratch.materialise(valid_flights.limit(1))


def _build_probe_batches(flight: DataFrame) -> DataFrame:
    """Build the four batches as ``staged_rows``. The last one also updates the flight's gate."""

    def build_batch(
        stage_id: int, flight_id: Column, delay_minutes: int, *extra_structs: Column
    ) -> DataFrame:
        delay = struct(
            lit(f"probe-{stage_id}").alias("delay_id"),
            flight_id.alias("flight_id"),
            lit(delay_minutes).alias("delay_min"),
            lit("probe").alias("reason"),
            timestamp_seconds(lit(stage_id)).alias("occurred_at"),
        )
        return flight.select(
            lit(stage_id).alias("stage_id"), delay.alias("delay"), *extra_structs
        )

    flight_id = col("flight_id")
    gate_update = (
        struct(*FLIGHTS.columns).withField("gate", lit("PROBE")).alias("flight")
    )
    batches = [
        build_batch(VALID_BATCH_ID, flight_id, 10),
        build_batch(
            PROBE_BATCH_IDS["foreign_key_enforced"],
            concat(flight_id, lit("-absent")),
            10,
        ),
        build_batch(PROBE_BATCH_IDS["negative_delay_refused"], flight_id, -1),
        build_batch(PROBE_BATCH_IDS["atomic_rollback"], flight_id, -1, gate_update),
    ]
    staged_rows = union_all([empty_table(flight.sparkSession, STAGED_ROWS), *batches])
    return staged_rows.withColumn("staged_at", current_timestamp())
