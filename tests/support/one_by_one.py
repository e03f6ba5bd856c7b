"""In-memory reference warehouse that upserts batches sequentially, row by row."""

from collections import Counter, defaultdict
from datetime import UTC
from operator import itemgetter

from tarmac.tables import (
    DELAYS,
    FLIGHTS,
    LOAD_RUNS,
    LOADED_TABLES,
    PASSENGERS,
    REJECTED_EVENTS,
    RUN_MANIFESTS,
    STAGED_ROWS,
)
from tests.support.builders import read_parquet_rows
from tests.support.comparing import index_by_key, stated

COUNTS = ("raw_count", "valid_count", "duplicate_count", "rejected_count")
STRUCT_COLUMNS = dict(zip(LOADED_TABLES, ("flight", "delay", "passenger", "rejection")))
OWNER_COLUMNS = {
    "flight": (FLIGHTS, "source_run_id"),
    "booking": (PASSENGERS, "flight_id"),
}
SECONDARY_KEYS = {
    FLIGHTS: ("source_run_id", "flight_number", "flight_date"),
    DELAYS: ("delay_id",),
    REJECTED_EVENTS: ("run_id", "raw_key"),
}


def values(row: dict, columns) -> tuple:
    return tuple(row[name] for name in columns)


def merge_row(table, existing: dict | None, incoming: dict) -> dict:
    if existing is None:
        return {name: incoming.get(name) for name in table.columns}
    if table is FLIGHTS:
        version_columns = ("last_event_at", "last_event_id")
        immutable_fields = {name: existing[name] for name in SECONDARY_KEYS[FLIGHTS]}
        is_stale = values(incoming, version_columns) < values(existing, version_columns)
        return (
            existing
            if is_stale
            else merge_row(table, None, incoming) | immutable_fields
        )
    if table is PASSENGERS:
        return existing | {
            "checkin_time": min(existing["checkin_time"], incoming["checkin_time"])
        }
    if table is DELAYS:
        return existing | {
            "delay_min": incoming["delay_min"],
            "reason": incoming["reason"],
        }
    return existing | {"reason": incoming["reason"]}


class ReferenceWarehouse:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.tables = {
            table: {
                values(row, table.key): row
                for row in read_parquet_rows(data_dir, table)
            }
            for table in LOADED_TABLES
        }

    def stored(self, table, row: dict) -> dict | None:
        return self.tables[table].get(values(row, table.key))

    def collision(self, batch: dict) -> str | None:
        for entity, (table, owner_column) in OWNER_COLUMNS.items():
            for row in batch[table]:
                existing = self.stored(table, row)
                if existing and row[owner_column] not in (None, existing[owner_column]):
                    return f"{entity}_collision"
        return None

    def repeats_a_key(self, batch: dict, table) -> bool:
        inserts = [row for row in batch[table] if not self.stored(table, row)]
        new_key_counts = Counter(values(row, SECONDARY_KEYS[table]) for row in inserts)
        existing_keys = {
            values(row, SECONDARY_KEYS[table]) for row in self.tables[table].values()
        }
        return any(
            count > 1 or key in existing_keys for key, count in new_key_counts.items()
        )

    def apply(self, batch: dict) -> None:
        for table, rows in batch.items():
            for row in rows:
                existing = self.stored(table, row)
                self.tables[table][values(row, table.key)] = merge_row(
                    table, existing, row
                )

    def publish_staged(self) -> list[dict]:
        batches = defaultdict(lambda: {table: {} for table in LOADED_TABLES})
        for staged in sorted(
            read_parquet_rows(self.data_dir, STAGED_ROWS), key=itemgetter("staged_at")
        ):
            batch = batches[staged["stage_id"]]
            for table, struct_column in STRUCT_COLUMNS.items():
                if row := staged[struct_column]:
                    timestamped_row = row | {"rejected_at": staged["staged_at"]}
                    batch[table].setdefault(tuple(row.values()), timestamped_row)
        invalid_stage_ids = {
            row["stage_id"]
            for row in stated(self.data_dir, "staged_constraint_violations")
        }

        results = []
        for stage_id in sorted(batches):
            batch = {
                table: list(rows.values()) for table, rows in batches[stage_id].items()
            }
            has_violation = stage_id in invalid_stage_ids or any(
                self.repeats_a_key(batch, t) for t in SECONDARY_KEYS
            )
            failure = self.collision(batch) or ("constraint" if has_violation else None)
            counts_before = {table: len(rows) for table, rows in self.tables.items()}
            if not failure:
                self.apply(batch)
            insert_counts = {
                f"{STRUCT_COLUMNS[t]}s_added": len(self.tables[t]) - counts_before[t]
                for t in counts_before
            }
            result = {
                "stage_id": stage_id,
                "is_committed": not failure,
                "failure": failure,
            }
            results.append(result | insert_counts)
        return results

    def run_breaks_a_rule(self, batch: dict) -> bool:
        flight_ids = {
            row["flight_id"]
            for row in [*batch[FLIGHTS], *self.tables[FLIGHTS].values()]
        }
        pairs = [(self.stored(FLIGHTS, row), row) for row in batch[FLIGHTS]]
        upserts = [
            merged
            for existing, row in pairs
            if (merged := merge_row(FLIGHTS, existing, row)) is not existing
        ]
        return (
            self.repeats_a_key(batch, FLIGHTS)
            or self.repeats_a_key(batch, DELAYS)
            or any(row["flight_id"] not in flight_ids for row in batch[PASSENGERS])
            or any(
                r["scheduled_dep"].astimezone(UTC).date() != r["flight_date"]
                for r in upserts
            )
        )

    def load(self, replay: bool = False, only: str | None = None) -> list[dict]:
        statement_names = (
            "flight_state_fold",
            "delay_observations",
            "passenger_checkins",
            "reject_quarantine",
        )
        batches = defaultdict(lambda: {table: [] for table in LOADED_TABLES})
        for table, statement_name in zip(LOADED_TABLES, statement_names):
            for row in stated(self.data_dir, statement_name):
                batches[row.get("run_id") or row["source_run_id"]][table].append(row)
        validation, landing, run_counts = (
            index_by_key(stated(self.data_dir, name), "run_id")
            for name in (
                "manifest_validation",
                "landing_completeness",
                "run_accounting",
            )
        )
        ledger = index_by_key(read_parquet_rows(self.data_dir, LOAD_RUNS), "run_id")

        results = []
        manifests = read_parquet_rows(self.data_dir, RUN_MANIFESTS)
        for _, run in sorted(
            values(manifest, ("created_at", "run_id")) for manifest in manifests
        ):
            entry = ledger.get(run, {})
            should_load = (
                run == only if only else replay or entry.get("status") != "completed"
            )
            if not should_load:
                continue
            if not validation[run]["is_valid"]:
                failure = "invalid_manifest"
            elif not landing[run]["is_complete"]:
                failure = "landing_incomplete"
            else:
                has_violation = self.run_breaks_a_rule(batches[run])
                failure = self.collision(batches[run]) or (
                    "constraint" if has_violation else None
                )
            if not failure:
                self.apply(batches[run])
            counts = {
                name: (entry if failure else run_counts[run]).get(name, 0)
                for name in COUNTS
            }
            status = "failed" if failure else "completed"
            results.append(
                {"run_id": run, "status": status, "failure": failure} | counts
            )
        return results
