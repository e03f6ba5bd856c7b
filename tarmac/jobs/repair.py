"""Repair constraint violations in the warehouse without data loss."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarmac.operators.keyed import union_all
from tarmac.operators.repair import QuarantineSplit, split_rows
from tarmac.plans.integrity import audit_keys, audit_rules
from tarmac.runtime import scratch
from tarmac.runtime.concurrency import run_concurrently
from tarmac.runtime.lease import lease
from tarmac.sources.store import Snapshot, Store, mark_inserts
from tarmac.tables import LOAD_RUNS, WAREHOUSE_TABLES, Table

LOG = logging.getLogger(__name__)

# The quarantine table for each warehouse table. Repairs only ever append to these.
QUARANTINE_TABLES = {
    table: Table(
        f"quarantined_{table.name}",
        key=("repair_id", table.id_column),
        columns={
            **table.columns,
            "cause": "string",
            "repair_id": "string",
            "quarantined_at": "timestamp",
        },
    )
    for table in WAREHOUSE_TABLES
}


class RepairValidationError(RuntimeError):
    """The repaired tables failed validation and were not published."""


def repair_warehouse(store: Store) -> DataFrame:
    """Quarantine rows that violate a constraint, along with their dependents, and publish the rest.

    Repaired and quarantine tables are written as new files, read back, validated and then committed
    atomically. Tables with no quarantined rows are not rewritten, and earlier versions remain
    readable. An interrupted repair publishes nothing. Duplicate IDs among otherwise valid rows
    raise ``RepairValidationError``, because their child rows could belong to any of the duplicates.

    Returns the ``table_name``, ``row_id``, ``cause`` and ``parent_id`` of each row quarantined by
    this repair. The result is empty for a warehouse that has just been repaired.
    """
    repair_id = str(uuid4())
    audit_columns = {
        "repair_id": lit(repair_id),
        "quarantined_at": lit(datetime.now(UTC)),
    }
    with lease(store.root, "load"), scratch.scope(store.spark):
        base_snapshot = store.create_missing(WAREHOUSE_TABLES)
        splits = _split_with_dependents(base_snapshot, LOAD_RUNS)
        quarantine_counts = _count_rows(
            {table.name: split.quarantined for table, split in splits.items()}
        )
        LOG.info("Repair %s quarantines %s", repair_id, quarantine_counts)
        affected_tables = [table for table in splits if quarantine_counts[table.name]]
        changes = {}
        for table, split in splits.items():
            # Include unaffected tables so that a concurrent write to them fails the commit.
            changes[table] = mark_inserts(
                split.kept if table in affected_tables else split.given.limit(0)
            )
            changes[QUARANTINE_TABLES[table]] = mark_inserts(
                split.quarantined.withColumns(audit_columns)
            )
        verify = partial(_validate_repair, base_snapshot, repair_id)
        published = store.commit(
            base_snapshot, changes, anew=affected_tables, verify=verify
        )
    return union_all(
        _build_quarantine_report(published, table, repair_id)
        for table in WAREHOUSE_TABLES
    )


def _split_with_dependents(
    state: Snapshot, table: Table, parents: QuarantineSplit | None = None
) -> dict[Table, QuarantineSplit]:
    """Split a table into valid and quarantined rows, then split its child tables concurrently."""
    splits = {table: split_rows(state.read(table), table, parents)}
    child_tasks = {
        child: partial(_split_with_dependents, state, child, splits[table])
        for child in WAREHOUSE_TABLES
        if child.foreign_key and child.foreign_key.parent is table
    }
    for child_splits in run_concurrently(state.spark, child_tasks).values():
        splits |= child_splits
    return splits


def _validate_repair(start: Snapshot, repair_id: str, draft: Snapshot) -> None:
    """Raise ``RepairValidationError`` unless row counts reconcile and all constraints hold."""

    def get_failures(audit: DataFrame, *columns: str) -> list[str]:
        return sorted(
            map(" ".join, audit.filter(~col("passed")).select(*columns).collect())
        )

    checks = {
        "rows do not add up": lambda: _find_row_count_mismatches(
            start, repair_id, draft
        ),
        "rules are broken": lambda: get_failures(audit_rules(draft), "rule_name"),
        "keys are broken": lambda: get_failures(
            audit_keys(draft), "table_name", "rule_name"
        ),
    }
    findings = run_concurrently(draft.spark, checks).items()
    if errors := [f"{kind}: {', '.join(names)}" for kind, names in findings if names]:
        raise RepairValidationError(
            f"Nothing was published, because {'; '.join(errors)}"
        )


def _find_row_count_mismatches(
    start: Snapshot, repair_id: str, draft: Snapshot
) -> list[str]:
    """Return the names of tables whose valid and quarantined rows do not sum to the input count."""
    input_counts = _count_rows(
        {table.name: start.read(table) for table in WAREHOUSE_TABLES}
    )
    output_dfs = {
        table.name: union_all(
            [draft.read(table), _read_quarantined_rows(draft, table, repair_id)]
        )
        for table in WAREHOUSE_TABLES
    }
    return [
        name
        for name, row_count in _count_rows(output_dfs).items()
        if row_count != input_counts[name]
    ]


def _count_rows(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each DataFrame in a single job."""
    names = union_all(df.select(lit(name).alias("name")) for name, df in dfs.items())
    return dict.fromkeys(dfs, 0) | dict(names.groupBy("name").count().collect())


def _read_quarantined_rows(state: Snapshot, table: Table, repair_id: str) -> DataFrame:
    return state.read(QUARANTINE_TABLES[table]).filter(col("repair_id") == repair_id)


def _build_quarantine_report(
    state: Snapshot, table: Table, repair_id: str
) -> DataFrame:
    parent_id = col(table.foreign_key.column) if table.foreign_key else lit(None)
    return _read_quarantined_rows(state, table, repair_id).select(
        lit(table.name).alias("table_name"),
        col(table.id_column).cast("string").alias("row_id"),
        "cause",
        parent_id.cast("string").alias("parent_id"),
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a warehouse repair and return the quarantined rows with their causes."""
    return repair_warehouse(Store.fork(spark, data_dir))
