"""CLI command handlers. Each handler's name and docstring become its command name and help text."""

import inspect
from argparse import Namespace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit, when
from pyspark.sql.streaming import StreamingQuery

from tarmac.catalog import discover_reports
from tarmac.jobs import checks, quality, relational
from tarmac.jobs import manifests as manifest_job
from tarmac.jobs.end_to_end import land_load_verify
from tarmac.jobs.export import export_dashboard
from tarmac.jobs.lake import compact_json, recover_lake
from tarmac.jobs.load import load_runs
from tarmac.jobs.publish import STAGE_RESULTS, publish_staged
from tarmac.jobs.repair import repair_warehouse
from tarmac.operators.ledger import UnknownRun, load_results, newest_runs
from tarmac.sources.broker import Broker, CapturedBroker, KafkaBroker
from tarmac.sources.database import Database
from tarmac.sources.documents import as_json
from tarmac.sources.lake import RunSource, read_manifests, stream_arrivals
from tarmac.sources.store import Store
from tarmac.streaming import live
from tarmac.streaming.landing import LANDING_JOB
from tarmac.streaming.runs import READY_RUNS_JOB
from tarmac.tables import (
    LOAD_RUNS,
    RAW_ENVELOPES,
    RUN_MANIFESTS,
    STAGED_ROWS,
    WAREHOUSE_TABLES,
)

SUCCEEDED, FOUND_FAILURES, REFUSED = range(3)

LIVE_VIEWS = {
    "quarantine": live.QUARANTINE_JOB,
    "events": live.UNIQUE_EVENTS_JOB,
    "flights": live.FLIGHT_STATE_JOB,
    "checkins": live.CHECKIN_COUNTS_JOB,
    "rates": live.EVENT_RATES_JOB,
    "departures": live.DEPARTURE_MATCHES_JOB,
}


class UsageError(ValueError):
    """Raised when an option does not apply to the selected report."""


def init(store: Store, _options: Namespace) -> None:
    """Create the tables that the store lacks."""
    store.create_missing([RAW_ENVELOPES, RUN_MANIFESTS, *WAREHOUSE_TABLES])


def land(store: Store, options: Namespace) -> None:
    """Land broker messages in the raw lake."""
    _await_termination(
        LANDING_JOB.start(
            _create_broker(options).stream(store.spark), store, options.drain
        )
    )


def recover(store: Store, options: Namespace) -> None:
    """Fill gaps in the lake and repair it from the messages that the broker retains."""
    _print_counts(recover_lake(store, _create_broker(options)), col("change_kind"))


def compact(store: Store, options: Namespace) -> None:
    """Add a folder of JSON envelopes to the columnar lake."""
    compact_json(store, options.folder).orderBy(desc("raw_date")).show()


def consolidate(store: Store, _options: Namespace) -> None:
    """Rewrite each warehouse table in one piece, which makes it quicker to read."""
    store.consolidate(WAREHOUSE_TABLES)


def close_runs(store: Store, options: Namespace) -> None:
    """Write a manifest for each run on the broker that has none."""
    print(
        f"Closed {manifest_job.close_runs(store, _create_broker(options), options.run_id).count()} runs"
    )


def manifest(store: Store, options: Namespace) -> None:
    """Print the manifest of one run as JSON."""
    manifest_df = read_manifests(store.snapshot()).filter(
        col("run_id") == options.run_id
    )
    json_row = manifest_df.select(as_json("*")).first()
    if json_row is None:
        raise UnknownRun(f"Run {options.run_id} has no manifest")
    print(json_row[0])


def load(store: Store, options: Namespace) -> int:
    """Load pending runs into the warehouse."""
    source = RunSource(options.json_manifests, options.json_envelopes)
    results_df = load_runs(
        store, options.run_id, options.replay, options.timeout, source
    )
    return _report_problems(results_df, col("failure"), "No pending runs")


def load_database(store: Store, options: Namespace) -> int:
    """Load pending runs into a relational database."""
    database = Database(store.spark, options.url, connections=options.connections)
    relational.load_database(store.snapshot(), database, options.replay)
    return _report_problems(
        load_results(database.read(LOAD_RUNS)), col("failure"), "No runs"
    )


def publish(store: Store, _options: Namespace) -> int:
    """Merge the waiting batches of staged_rows into the warehouse."""
    before = store.create_missing([STAGE_RESULTS])
    after = publish_staged(store, before.read(STAGED_ROWS))
    new_results_df = after.read(STAGE_RESULTS).join(
        before.read(STAGE_RESULTS), "stage_id", "left_anti"
    )
    return _report_problems(new_results_df, col("failure"), "No waiting batches")


def check(store: Store, options: Namespace) -> int:
    """Run the integrity checks and store their results."""
    snapshot = store.snapshot()
    runs_df = checks.select_runs_to_check(snapshot, options.run_id, options.latest)
    selected_checks = [
        *checks.ROUTINE_CHECKS,
        *([checks.REPLAY_UNCHANGED] if options.replay else []),
    ]
    results_df = quality.validate_runs(
        store,
        checks.CheckContext(snapshot, _create_broker(options), runs_df),
        selected_checks,
    )
    return _report_problems(
        results_df, when(~col("passed"), col("test_name")), "No completed runs"
    )


def repair(store: Store, _options: Namespace) -> None:
    """Quarantine the warehouse rows that break a table rule, with all that depends on them."""
    if not _print_counts(
        repair_warehouse(store), concat_ws(", ", "table_name", "cause")
    ):
        print("No row breaks a rule")


def record_outcomes(store: Store, _options: Namespace) -> None:
    """Store the results that an external check runner left in check_outcomes."""
    quality.record_outcomes(store)


def export(store: Store, options: Namespace) -> None:
    """Write the dashboard bundle as JSON."""
    export_dashboard(store, options.folder).orderBy("recency").show(truncate=False)


def run_all(store: Store, options: Namespace) -> int:
    """Land, load and verify in one go."""
    is_verified = col("row_counts_ok") & col("accounting_ok")
    verification_failure = when(~is_verified, "differs_from_manifest").when(
        is_verified.isNull(), "unchecked"
    )
    results_df = land_load_verify(store, _create_broker(options))
    return _report_problems(
        results_df, coalesce("failure", verification_failure), "No pending runs"
    )


def watch(store: Store, options: Namespace) -> None:
    """Keep a live view of the broker up to date."""
    view = LIVE_VIEWS[options.view]
    _await_termination(
        view.start(_create_broker(options).stream(store.spark), store, options.drain)
    )


def watch_runs(store: Store, options: Namespace) -> None:
    """Stage each run as soon as all its records have landed."""
    _await_termination(
        READY_RUNS_JOB.start(stream_arrivals(store.snapshot()), store, options.drain)
    )


def report(store: Store, options: Namespace) -> None:
    """Print the start of a report, or write all of it as Parquet."""
    query = discover_reports()[options.name]
    query_kwargs = {
        name: value for name in ("terms", "cutoff") if (value := getattr(options, name))
    }
    parameters = inspect.signature(query).parameters.keys()
    if unsupported_options := query_kwargs.keys() - parameters:
        raise UsageError(
            f"{options.name} takes no {' or '.join(sorted(unsupported_options))}"
        )
    run_id = _get_latest_run_id(store) if options.newest_run else options.run_id
    if "run_id" in parameters:
        query_kwargs["run_id"] = run_id
    report_df = query(store.spark, str(store.root), **query_kwargs).filter(
        options.where
    )
    if run_id is not None:
        report_df = _filter_by_run(report_df, run_id)
    if options.order_by:
        report_df = report_df.orderBy(*options.order_by)
    if options.output:
        report_df.write.parquet(options.output)
    else:
        report_df.show(options.rows, truncate=False)


def _get_latest_run_id(store: Store) -> str:
    latest_run = (
        newest_runs(store.snapshot().read(LOAD_RUNS), 1).select("run_id").first()
    )
    if latest_run is None:
        raise UnknownRun("No run has been loaded yet")
    return latest_run.run_id


def _filter_by_run(df: DataFrame, run_id: str) -> DataFrame:
    run_id_column = next(
        (name for name in ("run_id", "source_run_id") if name in df.columns), None
    )
    if run_id_column is None:
        raise UsageError("This report is not divided by run")
    return df.filter(col(run_id_column) == run_id)


def _create_broker(options: Namespace) -> Broker:
    if options.kafka:
        return KafkaBroker(options.kafka, options.topics)
    if options.capture:
        return CapturedBroker(options.capture)
    return CapturedBroker.within(options.store)


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()


def _print_counts(df: DataFrame, group_key: Column) -> dict[str, int]:
    """Print and return row counts grouped by a low-cardinality key."""
    counts = dict(df.groupBy(group_key).count().collect())
    for name, count in sorted(counts.items()):
        print(f"{name}: {count}")
    return counts


def _report_problems(df: DataFrame, failure_reason: Column, empty_message: str) -> int:
    """Print row counts by failure reason and return the exit code."""
    counts = _print_counts(df, coalesce(failure_reason, lit("ok")))
    if not counts:
        print(empty_message)
    return FOUND_FAILURES if counts.keys() - {"ok"} else SUCCEEDED
