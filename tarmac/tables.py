"""Table definitions and constraints. Schemas are explicit, never inferred from data."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

from tarmac.functions.envelopes import key_block_prefix, key_date


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioned by ``folders``, with each ``block`` in a single file.

    Block size is bounded, so writes to a hot partition are spread across many tasks.
    """

    folders: Callable[[], dict[str, Column]]
    block: Callable[[], Column]


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``column`` references the id of a row in ``parent``."""

    name: str
    column: str
    parent: "Table"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns, layout and constraints.

    ``key`` identifies a row for upserts. The fields after ``layout`` are the constraints of a
    warehouse table: its first column is a unique id, only ``optional`` columns are nullable, and
    ``checks`` are row-level SQL check constraints.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    layout: Layout | None = None
    optional: tuple[str, ...] = ()
    also_unique: tuple[str, ...] = ()
    foreign_key: ForeignKey | None = None
    checks: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def id_column(self) -> str:
        """The name of the table's unique id column."""
        return next(iter(self.columns))

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The column sets that have a unique constraint."""
        return [key for key in ((self.id_column,), self.also_unique) if key]

    @property
    def required(self) -> list[str]:
        """The non-nullable columns."""
        return [name for name in self.columns if name not in self.optional]

    def without(self, *names: str) -> "Table":
        """Return a copy of this table definition without the given columns."""
        return replace(
            self, columns={n: t for n, t in self.columns.items() if n not in names}
        )


BY_KEY_DATE = Layout(
    folders=lambda: {"raw_date": key_date("raw_key")},
    block=lambda: key_block_prefix("raw_key"),
)

# Topic and partition are also stored in the files, because directory names do not preserve types.
BY_DATE_TOPIC_AND_PARTITION = Layout(
    folders=lambda: {
        **BY_KEY_DATE.folders(),
        "raw_topic": col("topic"),
        "raw_partition": col("partition_no"),
    },
    block=BY_KEY_DATE.block,
)

BROKER_RECORDS = Table(
    "broker_records",
    key=("topic", "partition_no", "offset_no"),
    columns={
        "topic": "string",
        "partition_no": "int",
        "offset_no": "bigint",
        "timestamp_ms": "bigint",
        "message_key": "binary",
        "message_value": "binary",
    },
)

RAW_ENVELOPES = Table(
    "raw_envelopes",
    key=("raw_key",),
    columns={
        "raw_key": "string",
        "topic": "string",
        "partition_no": "int",
        "offset_no": "bigint",
        "kafka_timestamp_ms": "bigint",
        "payload": "string",
        "payload_base64": "string",
        "ingested_at": "string",
    },
    layout=BY_DATE_TOPIC_AND_PARTITION,
)

RUN_MANIFESTS = Table(
    "run_manifests",
    key=("run_id",),
    columns={
        "run_id": "string",
        "created_at": "string",
        "producer_count": "bigint",
        "unique_event_count": "bigint",
        "expected_duplicates": "bigint",
        "expected_rejected": "bigint",
        "expected_flights": "bigint",
        "expected_delays": "bigint",
        "expected_passengers": "bigint",
        "raw_keys": "array<string>",
        "flight_ids": "array<string>",
    },
)

LOAD_RUNS = Table(
    "load_runs",
    key=("run_id",),
    columns={
        "run_id": "string",
        "created_at": "timestamp",
        "transformed_at": "timestamp",
        "producer_count": "bigint",
        "raw_count": "bigint",
        "valid_count": "bigint",
        "rejected_count": "bigint",
        "duplicate_count": "bigint",
        "status": "string",
        "error_text": "string",
        "manifest": "string",
    },
    optional=("transformed_at", "error_text"),
    checks={
        "run_status": "status IN ('pending', 'completed', 'failed')",
        "run_counts": """producer_count >= 0 AND raw_count >= 0 AND valid_count >= 0
            AND rejected_count >= 0 AND duplicate_count >= 0""",
    },
)

FLIGHTS = Table(
    "flights",
    key=("flight_id",),
    columns={
        "flight_id": "string",
        "source_run_id": "string",
        "flight_number": "string",
        "flight_date": "date",
        "origin": "string",
        "dest": "string",
        "scheduled_dep": "timestamp",
        "actual_dep": "timestamp",
        "status": "string",
        "gate": "string",
        "last_event_at": "timestamp",
        "last_event_id": "string",
    },
    optional=("actual_dep", "gate"),
    also_unique=("source_run_id", "flight_number", "flight_date"),
    foreign_key=ForeignKey("flight_run", "source_run_id", LOAD_RUNS),
    checks={
        "status": "status IN ('scheduled', 'delayed', 'departed')",
        "airport_code": r"origin RLIKE r'\A[A-Z]{3}\z' AND dest RLIKE r'\A[A-Z]{3}\z'",
        "same_airport": "origin <> dest",
        "service_date": "unix_date(flight_date) = floor(unix_seconds(scheduled_dep) / 86400)",
        "departure": "(status = 'departed') = (actual_dep IS NOT NULL)",
    },
)

DELAYS = Table(
    "delays",
    key=("flight_id", "occurred_at"),
    columns={
        "delay_id": "string",
        "flight_id": "string",
        "delay_min": "int",
        "reason": "string",
        "occurred_at": "timestamp",
    },
    also_unique=("flight_id", "occurred_at"),
    foreign_key=ForeignKey("delay_flight", "flight_id", FLIGHTS),
    checks={"delay_range": "delay_min BETWEEN 0 AND 1440"},
)

PASSENGERS = Table(
    "passengers",
    key=("pax_id",),
    columns={"pax_id": "string", "flight_id": "string", "checkin_time": "timestamp"},
    foreign_key=ForeignKey("passenger_flight", "flight_id", FLIGHTS),
)

REJECTED_EVENTS = Table(
    "rejected_events",
    key=("rejection_id",),
    columns={
        "rejection_id": "string",
        "run_id": "string",
        "raw_key": "string",
        "reason": "string",
        "payload": "string",
        "rejected_at": "timestamp",
    },
    optional=("payload",),
    also_unique=("run_id", "raw_key"),
    foreign_key=ForeignKey("rejection_run", "run_id", LOAD_RUNS),
)

QUALITY_REPORTS = Table(
    "quality_reports",
    key=("report_id",),
    columns={
        "report_id": "bigint",
        "validation_id": "string",
        "run_id": "string",
        "test_name": "string",
        "passed": "boolean",
        "details": "string",
        "checked_at": "timestamp",
    },
    also_unique=("validation_id", "run_id", "test_name"),
    foreign_key=ForeignKey("report_run", "run_id", LOAD_RUNS),
)

STAGED_ROWS = Table(
    "staged_rows",
    key=(),
    columns={
        "stage_id": "bigint",
        "staged_at": "timestamp",
        "flight": f"struct<{FLIGHTS.ddl}>",
        "delay": f"struct<{DELAYS.ddl}>",
        "passenger": f"struct<{PASSENGERS.ddl}>",
        "rejection": f"struct<{REJECTED_EVENTS.without('rejected_at').ddl}>",
    },
)

CHECK_OUTCOMES = Table(
    "check_outcomes",
    key=("outcome_id",),
    columns={
        "outcome_id": "bigint",
        "validation_id": "string",
        "run_id": "string",
        "test_name": "string",
        "phase": "string",
        "outcome": "string",
        "failure_text": "string",
        "reported_at": "timestamp",
    },
)

AIRPORTS = Table(
    "airports",
    key=("code",),
    columns={
        "code": "string",
        "airport_name": "string",
        "city": "string",
        "lon": "double",
        "lat": "double",
    },
)

LOADED_TABLES = (FLIGHTS, DELAYS, PASSENGERS, REJECTED_EVENTS)
WAREHOUSE_TABLES = (LOAD_RUNS, *LOADED_TABLES, QUALITY_REPORTS)
