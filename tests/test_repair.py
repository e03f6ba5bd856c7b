"""Repair quarantines rows that violate constraints, loses no data and commits atomically."""

from dataclasses import replace

import pytest
from tarmac.jobs import repair
from tarmac.jobs.repair import QUARANTINE_TABLES, repair_warehouse
from tarmac.plans.integrity import warehouse_constraint_audit
from tarmac.sources.store import Store
from tarmac.tables import (
    FLIGHTS,
    LOAD_RUNS,
    WAREHOUSE_TABLES,
)
from tests.support.builders import (
    BASE_TIME,
    flight,
    make_ledger_entry,
    read_parquet_rows,
)
from tests.support.comparing import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side

TABLES_WITH_ONE_ORPHAN = {
    LOAD_RUNS: [make_ledger_entry("r")],
    FLIGHTS: [flight("A", "r"), flight("B", "gone")],
}


def booking(pax_id: str, flight_id: str | None) -> dict:
    return {"pax_id": pax_id, "flight_id": flight_id, "checkin_time": BASE_TIME}


def rejection(rejection_id: str, run: str, raw_key: str) -> dict:
    defaults = {"reason": "malformed_json", "payload": "{", "rejected_at": BASE_TIME}
    return {**defaults, "rejection_id": rejection_id, "run_id": run, "raw_key": raw_key}


def report(report_id: int, run: str) -> dict:
    defaults = {"validation_id": "v", "test_name": "t", "passed": True, "details": ""}
    return {**defaults, "report_id": report_id, "run_id": run, "checked_at": BASE_TIME}


def test_repair_is_lossless_and_idempotent(spark, supplied):
    store = Store.fork(spark, supplied)
    assert repair_warehouse(store).count()
    repaired = store.snapshot()
    for table in WAREHOUSE_TABLES:
        quarantined_df = repaired.read(QUARANTINE_TABLES[table]).select(*table.columns)
        assert_same_rows(
            repaired.read(table).union(quarantined_df),
            read_parquet_rows(supplied, table),
        )
    assert all(
        row["passed"]
        for row in collect_rows(warehouse_constraint_audit(spark, str(store.root)))
    )
    assert repair_warehouse(store).isEmpty()
    assert store.snapshot().listed == repaired.listed
