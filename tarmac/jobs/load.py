"""Main load job: transform manifests and raw envelopes into published warehouse rows."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, max_by, size, struct

from tarmac.operators import ledger
from tarmac.operators.folding import quarantined
from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import union_all
from tarmac.operators.loading import LoadPlan, plan_load
from tarmac.operators.manifests import (
    RunSizes,
    explode_manifest_keys,
    filter_pending_manifests,
    filter_valid_manifests,
)
from tarmac.operators.screening import screen_runs
from tarmac.runtime import scratch
from tarmac.runtime.concurrency import run_concurrently
from tarmac.runtime.lease import lease
from tarmac.sources.lake import DEFAULT_RUN_SOURCE, RunSource, read_manifests, read_runs
from tarmac.sources.layers import empty_table
from tarmac.sources.store import (
    ConcurrentModificationError,
    Snapshot,
    Store,
    mark_inserts,
    mark_upserts,
)
from tarmac.tables import (
    DELAYS,
    FLIGHTS,
    LOAD_RUNS,
    LOADED_TABLES,
    PASSENGERS,
    RAW_ENVELOPES,
    REJECTED_EVENTS,
    WAREHOUSE_TABLES,
)

LOG = logging.getLogger(__name__)

LANDING_TIMEOUT_SECONDS = 120.0
INITIAL_BACKOFF_SECONDS = 1.0
MAX_BACKOFF_SECONDS = 15.0


def load_runs(
    store: Store,
    run_id: str | None = None,
    replay: bool = False,
    timeout: float = LANDING_TIMEOUT_SECONDS,
    source: RunSource = DEFAULT_RUN_SOURCE,
) -> DataFrame:
    """Load incomplete runs (the default), all runs (``replay``), or a single run (``run_id``).

    The runs are first marked pending. Rows from successful runs and the final ledger entries of all
    runs are then committed atomically. An interrupted load publishes no rows, and the next load
    retries its runs. Waits up to ``timeout`` seconds for missing records to land. Loads with
    different explicit run IDs can run concurrently; any other concurrent load is rejected.

    Returns each run's ``status``, ``failure`` and ledger counts, or no rows if none needed loading.
    """
    with lease(store.root, "load", run_id), scratch.scope(store.spark):
        snapshot = store.create_missing([*WAREHOUSE_TABLES, RAW_ENVELOPES])
        selected = _select_runs(
            source.manifests(snapshot), snapshot.read(LOAD_RUNS), run_id, replay
        )
        # Selecting pending runs shuffles their key lists; materialise to avoid repeating that.
        manifests = selected if replay or run_id else scratch.materialise(selected)
        sizes = RunSizes.of(manifests)
        if run_id is not None and not sizes.runs:
            raise ledger.UnknownRun(f"Run {run_id} has no manifest")
        if sizes.runs:
            LOG.info(
                "Loading %d runs of %d records into %s",
                sizes.runs,
                sizes.records,
                store.root,
            )
            with _mark_failed_on_error(store, manifests):
                snapshot = _load_with_retry(store, source, manifests, sizes, timeout)
    return ledger.load_results(
        snapshot.read(LOAD_RUNS).join(selected, "run_id", "left_semi")
    )


def _select_runs(
    manifests: DataFrame, entries: DataFrame, run_id: str | None, replay: bool
) -> DataFrame:
    if run_id is not None:
        return manifests.filter(col("run_id") == run_id)
    return manifests if replay else filter_pending_manifests(manifests, entries)


def _await_landing(
    store: Store,
    source: RunSource,
    manifests: DataFrame,
    key_count: int,
    timeout: float,
) -> None:
    """Poll until the manifests' records have landed or ``timeout`` seconds have elapsed."""
    deadline = time.monotonic() + timeout
    backoff = INITIAL_BACKOFF_SECONDS
    missing = explode_manifest_keys(manifests)
    while time.monotonic() < deadline:
        lake = source.envelopes(store.snapshot(), missing, key_count)
        missing = scratch.materialise(
            lookup_join(missing, lake, ["raw_key"], "left_anti")
        )
        key_count = missing.count()
        if not key_count:
            return
        LOG.info("Waiting for %d records to land", key_count)
        time.sleep(max(0.0, min(backoff, deadline - time.monotonic())))
        backoff = min(2 * backoff, MAX_BACKOFF_SECONDS)


@contextmanager
def _mark_failed_on_error(store: Store, manifests: DataFrame) -> Iterator[None]:
    """If the block raises, mark the runs as failed with that error and re-raise it."""
    try:
        yield
    except Exception as error:
        _publish_ledger_entries(
            store,
            ledger.crashed_entries(store.snapshot().read(LOAD_RUNS), manifests, error),
        )
        raise


def _publish_ledger_entries(store: Store, entries: DataFrame) -> Snapshot:
    """Upsert ledger entries. Retrying on conflict is safe, as this load holds the runs' lease."""
    while True:
        with suppress(ConcurrentModificationError):
            return store.commit(store.snapshot(), {LOAD_RUNS: mark_upserts(entries)})


def _load_with_retry(
    store: Store,
    source: RunSource,
    manifests: DataFrame,
    sizes: RunSizes,
    timeout: float,
) -> Snapshot:
    """Plan and commit the load, replanning on a new snapshot if another load commits rows first."""
    pending = ledger.pending_entries(manifests, store.snapshot().read(LOAD_RUNS))

    def build_plan(landing_timeout: float) -> tuple[Snapshot, LoadPlan]:
        _await_landing(
            store,
            source,
            filter_valid_manifests(manifests),
            sizes.records,
            landing_timeout,
        )
        base_snapshot = store.snapshot()
        envelopes = source.envelopes(
            base_snapshot, explode_manifest_keys(manifests), sizes.records
        )
        existing = {table: base_snapshot.read(table) for table in LOADED_TABLES}
        return base_snapshot, plan_load(manifests, envelopes, existing, sizes)

    tasks = {
        "mark": partial(_publish_ledger_entries, store, pending),
        "plan": partial(build_plan, timeout),
    }
    base_snapshot, plan = run_concurrently(store.spark, tasks)["plan"]
    while True:
        snapshot = store.snapshot()
        if any(
            snapshot.contents(table) != base_snapshot.contents(table)
            for table in LOADED_TABLES
        ):
            base_snapshot, plan = build_plan(landing_timeout=0)
            continue
        final_entries = ledger.closed_entries(pending, plan.verdicts)
        with suppress(ConcurrentModificationError):
            return store.commit(
                snapshot, {**plan.changes(), LOAD_RUNS: mark_upserts(final_entries)}
            )


def transform_pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run loading all incomplete runs and return the result of each."""
    return load_runs(Store.fork(spark, data_dir), timeout=0)


def transform_single_run(
    spark: SparkSession, data_dir: str, run_id: str | None = None, timeout: float = 0
) -> DataFrame:
    """Dry-run loading one run and return each table's row count before and after.

    Without a ``run_id``, reloads the completed run with the most records. Waits up to ``timeout``
    seconds for missing records. A fork does not see later commits, so unlike ``load_runs`` this
    does not wait by default.
    """
    store = Store.fork(spark, data_dir)
    base_snapshot = store.snapshot()
    run_id = run_id or _get_largest_completed_run_id(base_snapshot)
    if run_id is None:
        result = ledger.load_results(empty_table(spark, LOAD_RUNS))
    else:
        result = load_runs(store, run_id, timeout=timeout)
    snapshots = {"rows_before": base_snapshot, "rows_after": store.snapshot()}
    counts = union_all(
        snapshot.read(table).agg(
            lit(table.name).alias("table_name"), count("*").alias(column)
        )
        for column, snapshot in snapshots.items()
        for table in LOADED_TABLES
    )
    table_counts = counts.groupBy("table_name").agg(
        *(F.sum(column).alias(column) for column in snapshots)
    )
    table_names = lit([table.name for table in LOADED_TABLES])
    per_table = result.drop(*ledger.COUNTS).withColumn(
        "table_name", explode(table_names)
    )
    return per_table.join(table_counts, "table_name")


def _get_largest_completed_run_id(snapshot: Snapshot) -> str | None:
    completed = snapshot.read(LOAD_RUNS).filter(ledger.is_completed())
    manifests = read_manifests(snapshot).join(completed, "run_id", "left_semi")
    largest = (
        manifests.orderBy(size("raw_keys").desc(), "run_id").select("run_id").first()
    )
    return largest.run_id if largest else None


def transform_replay_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full replay and return the flights with their delay and passenger aggregates."""
    store = Store.fork(spark, data_dir)
    load_runs(store, replay=True, timeout=0)
    flights, delays, passengers = map(
        store.snapshot().read, (FLIGHTS, DELAYS, PASSENGERS)
    )
    delay_stats = delays.groupBy("flight_id").agg(
        count("*").alias("delay_count"),
        max_by("delay_min", struct("occurred_at", "delay_id")).alias(
            "latest_delay_min"
        ),
    )
    passenger_stats = passengers.groupBy("flight_id").agg(
        count("*").alias("passenger_count"),
        F.min("checkin_time").alias("first_checkin"),
    )
    count_columns = ["delay_count", "passenger_count"]
    return (
        flights.join(delay_stats, "flight_id", "left")
        .join(passenger_stats, "flight_id", "left")
        .fillna(0, count_columns)
        .select(*FLIGHTS.columns, *count_columns, "latest_delay_min", "first_checkin")
    )


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected records of all runs to a new quarantine table and return them."""
    rejected = quarantined(screen_runs(*read_runs(spark, data_dir), keep_payloads=True))
    store = Store.temporary(spark)
    snapshot = store.commit(store.snapshot(), {REJECTED_EVENTS: mark_inserts(rejected)})
    return snapshot.read(REJECTED_EVENTS).drop("rejected_at")
