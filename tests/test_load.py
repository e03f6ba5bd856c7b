"""Loading runs in bulk produces the same result as loading them sequentially."""

import json
import threading
import time

import pytest

from tarmac.jobs import load
from tarmac.plans.states import replay_changes
from tarmac.sources.store import Store
from tarmac.tables import (
    LOADED_TABLES,
    RUN_MANIFESTS,
)
from tests.support.builders import (
    timestamp_at,
    read_parquet_rows,
    run_id,
)
from tests.support.comparing import assert_same_rows, index_by_key
from tests.support.one_by_one import ReferenceWarehouse

pytestmark = pytest.mark.side_by_side


def assert_same_tables(store: Store, expected: ReferenceWarehouse) -> None:
    for table in LOADED_TABLES:
        columns = list(table.without("rejected_at").columns)
        rows = [
            {name: row[name] for name in columns}
            for row in expected.tables[table].values()
        ]
        assert_same_rows(store.snapshot().read(table).select(columns), rows)


def get_child_rows(warehouse: ReferenceWarehouse, table, flight_ids) -> list[dict]:
    return [
        row
        for row in warehouse.tables[table].values()
        if row["flight_id"] in flight_ids
    ]


def test_replay_report_counts_inserted_and_updated_rows(spark, supplied):
    before = ReferenceWarehouse(supplied)
    after = ReferenceWarehouse(supplied)
    report = index_by_key(replay_changes(spark, supplied), "run_id")
    manifests = read_parquet_rows(supplied, RUN_MANIFESTS)
    for _, run in sorted((m["created_at"], m["run_id"]) for m in manifests):
        if run in report:
            assert after.load(only=run)[0]["failure"] == report[run]["failure"]
    update_flags = [
        key in before.tables[table]
        for table, rows in after.tables.items()
        for key, row in rows.items()
        if row != before.tables[table].get(key)
    ]
    assert (
        sum(row["inserted_rows"] for row in report.values())
        == update_flags.count(False)
        > 0
    )
    assert (
        sum(row["updated_rows"] for row in report.values())
        == update_flags.count(True)
        > 0
    )
