"""Export dashboard data as a single JSON document."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get_json_object,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    substr,
    zeroifnull,
)

from tarmac.functions.labels import check_description
from tarmac.functions.times import utc_now_iso
from tarmac.operators.browsing import PAGE_SIZE, build_first_page, get_first_page_keys
from tarmac.operators.flights import build_board_rows, filter_child_rows
from tarmac.operators.keyed import union_all
from tarmac.operators.ledger import newest_runs
from tarmac.operators.manifests import with_manifest_fields
from tarmac.operators.quality import latest_checks
from tarmac.runtime import scratch
from tarmac.runtime.concurrency import run_concurrently
from tarmac.sources.documents import JsonArray, as_json, write_document
from tarmac.sources.lake import read_by_key_ranges
from tarmac.sources.store import Snapshot, Store
from tarmac.tables import (
    DELAYS,
    FLIGHTS,
    LOAD_RUNS,
    PASSENGERS,
    QUALITY_REPORTS,
    RAW_ENVELOPES,
)

EXPORTED_RUNS = 12

# Warning messages keyed by flag column, in the order they are reported for a run.
WARNINGS = {
    "raw_unavailable": "Some raw events are no longer in the lake; warehouse rows are complete.",
    "truncated": f"Only the first {PAGE_SIZE} raw events of a run are included.",
}


@dataclass(frozen=True)
class Bundle:
    """The most recent runs with their flights, latest checks and first page of raw records."""

    runs: DataFrame
    flights: DataFrame
    checks: DataFrame
    page: DataFrame

    @classmethod
    def gather(cls, snapshot: Snapshot, run_count: int = EXPORTED_RUNS) -> "Bundle":
        """Build the bundle from a single snapshot."""
        latest_runs = with_manifest_fields(
            newest_runs(snapshot.read(LOAD_RUNS), run_count), "raw_keys"
        )
        runs = scratch.materialise(latest_runs)
        tasks = {
            "flights": lambda: scratch.materialise(_get_run_flights(snapshot, runs)),
            "checks": lambda: scratch.materialise(_get_run_checks(snapshot, runs)),
            "page": lambda: scratch.materialise(_get_first_event_page(snapshot, runs)),
        }
        return cls(runs, **run_concurrently(snapshot.spark, tasks))

    def summary(self) -> DataFrame:
        """Return the totals and warning flags for each run in the bundle."""
        flights = self.flights.withColumnRenamed("source_run_id", "run_id")
        combined = union_all(
            [
                flights.select("run_id", "flight_id", "passenger_count", "delay_min"),
                self.checks.select("run_id", "report_id"),
                self.page.select("run_id", "shown", *WARNINGS),
            ]
        )
        return (
            self.runs.join(combined, "run_id", "left")
            .groupBy("run_id", "recency", "status")
            .agg(
                count("flight_id").alias("flight_count"),
                zeroifnull(F.sum("passenger_count")).alias("passenger_count"),
                zeroifnull(F.sum("delay_min")).alias("delay_minutes"),
                count("report_id").alias("check_count"),
                count_if("shown").alias("event_count"),
                *((count_if(flag) > 0).alias(flag) for flag in WARNINGS),
            )
        )

    def write(self, folder: str) -> None:
        """Write the bundle as a JSON document into a new folder."""
        run_json = as_json(*LOAD_RUNS.without("manifest").columns)
        arrays = {
            "runs": JsonArray(self.runs, run_json, ["recency"]),
            "flights": JsonArray(
                self.flights, as_json("*"), ["flight_number", "flight_id"]
            ),
            "checks": JsonArray(self.checks, as_json("*"), ["report_id"]),
            "events": JsonArray(
                self.page.filter("shown"),
                _format_event_json(),
                ["recency", "list_position"],
            ),
            "warnings": JsonArray(self._warnings(), col("text"), ["recency", "place"]),
        }
        write_document(
            folder, {"mode": "snapshot", "generated_at": utc_now_iso()}, arrays
        )

    def _warnings(self) -> DataFrame:
        """Return each warning as JSON ``text`` with the lowest ``recency`` of the affected runs."""
        warnings = union_all(
            self.page.filter(flag).agg(
                F.min("recency").alias("recency"),
                lit(position).alias("place"),
                lit(json.dumps(message)).alias("text"),
            )
            for position, (flag, message) in enumerate(WARNINGS.items())
        )
        return warnings.filter(isnotnull("recency"))


def _get_run_flights(snapshot: Snapshot, runs: DataFrame) -> DataFrame:
    """Return the runs' board rows, filtering flights first to aggregate only their child rows."""
    run_ids = runs.select(col("run_id").alias("source_run_id"))
    run_flights = snapshot.read(FLIGHTS).join(
        broadcast(run_ids), "source_run_id", "left_semi"
    )
    flights = scratch.materialise(run_flights)
    delays, passengers = (
        filter_child_rows(flights, snapshot.read(t), t) for t in (DELAYS, PASSENGERS)
    )
    return build_board_rows(flights, delays, passengers)


def _get_run_checks(snapshot: Snapshot, runs: DataFrame) -> DataFrame:
    checks = latest_checks(snapshot.read(QUALITY_REPORTS))
    with_description = checks.withColumn(
        "description", check_description(col("short_name"))
    )
    return with_description.join(broadcast(runs), "run_id", "left_semi")


def _get_first_event_page(snapshot: Snapshot, runs: DataFrame) -> DataFrame:
    keys = get_first_page_keys(runs)
    return (
        build_first_page(
            keys, read_by_key_ranges(snapshot, RAW_ENVELOPES, keys), members=[]
        )
        .withColumn("raw_unavailable", ~col("landed"))
        .join(runs.select("run_id", "recency"), "run_id")
    )


def _format_event_json() -> Column:
    """Format the payload as single-line JSON with ``raw_key`` appended as the last field."""
    payload_fields = regexp_replace(get_json_object("payload", "$"), r"\A\{|\}\z", "")
    raw_key_suffix = substr(as_json("raw_key"), lit(2))
    return concat(
        lit("{"), concat_ws(",", nullif(payload_fields, lit("")), raw_key_suffix)
    )


def export_dashboard(
    store: Store, folder: str, run_count: int = EXPORTED_RUNS
) -> DataFrame:
    """Export the most recent runs to a new folder and return a per-run summary."""
    bundle = Bundle.gather(store.snapshot(), run_count)
    bundle.write(folder)
    return bundle.summary()


def dashboard_snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the export, writing to a scratch folder."""
    return export_dashboard(
        Store(spark, data_dir), str(scratch.new_scratch_folder(spark, "export"))
    )
