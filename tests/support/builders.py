"""Test data builders. All flights, bookings and payloads are synthetic."""

import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tarmac import tables
from tarmac.tables import BROKER_RECORDS, RAW_ENVELOPES, RUN_MANIFESTS, Table

BASE_TIME = datetime(2026, 3, 8, 12, tzinfo=UTC)
BASE_TIME_MS = int(BASE_TIME.timestamp() * 1000)

ALL_TABLES = [table for table in vars(tables).values() if isinstance(table, Table)]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def read_parquet_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def run_id(number: int) -> str:
    return f"{number:08x}-0000-4000-8000-000000000000"


def timestamp_at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def event(event_type: str, flight_id: str, minutes: float, **overrides) -> dict:
    """Build a valid event, offset by ``minutes`` from the flight's scheduled noon departure."""
    defaults_by_type = {
        "flight_delay": {"delay_min": 10},
        "gate_change": {"gate": "B1"},
        "passenger_checkin": {"pax_id": f"{flight_id}-P1"},
        "flight_departed": {"actual_dep": timestamp_at(minutes).isoformat()},
    }
    return {
        "schema_version": 1,
        "event_id": f"{flight_id}/{event_type}/{minutes}",
        "event_type": event_type,
        "flight_id": flight_id,
        "flight_number": f"ZQX-{flight_id}",
        "timestamp": timestamp_at(minutes).isoformat(),
        "origin": "QWZ",
        "dest": "QBF",
        "scheduled_dep": BASE_TIME.isoformat(),
        **defaults_by_type.get(event_type, {}),
        **overrides,
    }


def flight_events(
    flight_id: str, num_bookings: int = 2, delay_min: int = 10, gate: str = "B1"
) -> list[dict]:
    """Build a flight's full event sequence, from scheduling to departure."""
    return [
        event("flight_scheduled", flight_id, -120, gate="A1"),
        event("gate_change", flight_id, -90, gate=gate),
        *(
            event("passenger_checkin", flight_id, -60 + n, pax_id=f"{flight_id}-P{n}")
            for n in range(num_bookings)
        ),
        event("flight_delay", flight_id, -20, delay_min=delay_min),
        event("flight_departed", flight_id, delay_min),
    ]


def build_object_key(record: dict) -> str:
    partition_date = datetime.fromtimestamp(
        max(record["timestamp_ms"], 0) // 1000, UTC
    ).date()
    offset_path = (
        "topic={topic}/partition={partition_no}/offset={offset_no:020d}".format(
            **record
        )
    )
    return f"raw/date={partition_date}/{offset_path}.json"


def make_broker_record(offset: int, value: bytes | None, **columns) -> dict:
    defaults = {
        "topic": "flight-events",
        "partition_no": 0,
        "timestamp_ms": BASE_TIME_MS,
    }
    return {**defaults, "offset_no": offset, "message_value": value, **columns}


def flight(flight_id: str, run: str, **columns) -> dict:
    """Build a warehouse flight row whose defaults satisfy all constraints."""
    return {
        "flight_id": flight_id,
        "source_run_id": run,
        "flight_number": f"ZQX-{flight_id}",
        "flight_date": BASE_TIME.date(),
        "origin": "QWZ",
        "dest": "QBF",
        "scheduled_dep": BASE_TIME,
        "actual_dep": None,
        "status": "scheduled",
        "gate": "A1",
        "last_event_at": timestamp_at(-120),
        "last_event_id": "e",
        **columns,
    }


def delay(flight_id: str, minutes: float, **columns) -> dict:
    defaults = {"delay_id": f"{flight_id}@{minutes}", "delay_min": 10, "reason": "crew"}
    return {
        **defaults,
        "flight_id": flight_id,
        "occurred_at": timestamp_at(minutes),
        **columns,
    }


def make_ledger_entry(run: str, **columns) -> dict:
    count_columns = (
        "producer_count",
        "raw_count",
        "valid_count",
        "rejected_count",
        "duplicate_count",
    )
    defaults = {
        "created_at": BASE_TIME,
        "status": "completed",
        "manifest": "{}",
    } | dict.fromkeys(count_columns, 0)
    return {**defaults, "run_id": run, **columns}


class FakeProducer:
    """In-memory producer that captures each run's broker records, envelopes and manifest."""

    def __init__(self):
        self.tables = defaultdict(list)

    def send(self, payload: str | None, landed: bool = True, **columns) -> str:
        value = None if payload is None else payload.encode()
        record = make_broker_record(len(self.tables[BROKER_RECORDS]), value, **columns)
        self.tables[BROKER_RECORDS].append(record)
        if landed:
            self.tables[RAW_ENVELOPES].append(
                {
                    **record,
                    "raw_key": build_object_key(record),
                    "kafka_timestamp_ms": max(record["timestamp_ms"], 0),
                    "payload": payload,
                    "ingested_at": timestamp_at(1).isoformat(),
                }
            )
        return build_object_key(record)

    def run(
        self, number: int, events: list, landed: bool = True, **manifest_overrides
    ) -> str:
        """Send events, given as dicts or serialized payloads, and record the run's manifest."""
        run = run_id(number)
        payloads = [
            json.dumps({"run_id": run, **e}) if isinstance(e, dict) else e
            for e in events
        ]
        self.close(
            run,
            [self.send(payload, landed) for payload in payloads],
            **manifest_overrides,
        )
        return run

    def close(self, run: str, raw_keys: list[str], **manifest_overrides) -> None:
        expected_count_columns = [
            name for name in RUN_MANIFESTS.columns if name.startswith("expected_")
        ]
        self.tables[RUN_MANIFESTS].append(
            {
                "run_id": run,
                "created_at": timestamp_at(len(self.tables[RUN_MANIFESTS])).isoformat(),
                "producer_count": len(raw_keys),
                "unique_event_count": len(raw_keys),
                **dict.fromkeys(expected_count_columns, 0),
                "raw_keys": raw_keys,
                "flight_ids": [],
                **manifest_overrides,
            }
        )
