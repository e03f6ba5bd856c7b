"""Run data quality checks on loaded runs and store the results."""

import logging
from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    format_string,
    lit,
    when,
)

from tarmac.functions.text import is_true
from tarmac.jobs.checks import ROUTINE_CHECKS, Check, CheckContext, select_runs_to_check
from tarmac.jobs.probes import PROBE_BATCH_IDS, probe_publishing
from tarmac.operators.keyed import union_all
from tarmac.operators.quality import details, final_results, report_changes
from tarmac.runtime import scratch
from tarmac.runtime.concurrency import run_concurrently
from tarmac.sources.broker import CapturedBroker
from tarmac.sources.store import Snapshot, Store
from tarmac.tables import CHECK_OUTCOMES, QUALITY_REPORTS

LOG = logging.getLogger(__name__)


def validate_runs(
    store: Store,
    subject: CheckContext,
    checks: Iterable[Check] = ROUTINE_CHECKS,
    probe: bool = True,
) -> DataFrame:
    """Run the checks concurrently and store all results under one new ``validation_id``.

    A check that raises is recorded as failed with its error and does not stop the others.
    With ``probe``, also verifies that publishing rejects invalid rows. Returns the results, where
    ``findings`` is null for any check that could not run.
    """
    tasks = {check.name: partial(_run_check, check, subject) for check in checks}
    if probe:
        tasks["probes"] = partial(_run_probes, subject)
    validation_id = str(uuid4())
    passed = is_true(col("findings") == 0)
    results = union_all(run_concurrently(store.spark, tasks).values()).select(
        lit(validation_id).alias("validation_id"),
        "run_id",
        "test_name",
        passed.alias("passed"),
        col("findings").cast("bigint"),
        details(passed, "failure_text").alias("details"),
    )
    audit_columns = {"checked_at": current_timestamp(), "sequence_no": lit(0)}
    record_results(store, results.withColumns(audit_columns))
    LOG.info("Stored validation %s", validation_id)
    return results


def _run_check(check: Check, subject: CheckContext) -> DataFrame:
    try:
        finding_counts = scratch.materialise(check.count_findings(subject))
    except Exception as error:
        return _build_error_results(subject.runs, [check.name], error)
    failure_text = format_string(f"%d {check.findings_are}", "findings")
    return finding_counts.withColumns(
        {"test_name": lit(check.name), "failure_text": failure_text}
    )


def _run_probes(subject: CheckContext) -> DataFrame:
    try:
        rejected = probe_publishing(subject.state)
    except Exception as error:
        return _build_error_results(subject.runs, PROBE_BATCH_IDS, error)
    probe_failed = col("test_name").isin(
        [name for name in rejected if not rejected[name]]
    )
    return _build_results_per_run(
        subject.runs, rejected, probe_failed, "A faulty batch was not refused"
    )


def _build_error_results(
    runs: DataFrame, check_names: Iterable[str], error: Exception
) -> DataFrame:
    LOG.error("Could not carry out %s", ", ".join(check_names), exc_info=error)
    return _build_results_per_run(
        runs, check_names, lit(None), f"{type(error).__name__}: {error}"
    )


def _build_results_per_run(
    runs: DataFrame, check_names: Iterable[str], findings: Column, failure_text: str
) -> DataFrame:
    test_name = explode(lit(list(check_names)).cast("array<string>")).alias("test_name")
    return runs.select("run_id", test_name).withColumns(
        {"findings": findings.cast("int"), "failure_text": lit(failure_text)}
    )


def record_results(store: Store, results: DataFrame) -> Snapshot:
    """Upsert check results into ``quality_reports``, preserving earlier validations."""
    with scratch.scope(store.spark):
        snapshot = store.create_missing([QUALITY_REPORTS])
        changes = report_changes(results, snapshot.read(QUALITY_REPORTS))
        return store.commit(snapshot, {QUALITY_REPORTS: changes})


def record_outcomes(store: Store) -> Snapshot:
    """Store the final result of each check that an external runner wrote to ``check_outcomes``."""
    return record_results(store, final_results(store.snapshot().read(CHECK_OUTCOMES)))


def quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run validating every completed run and return the findings of its six checks."""
    store = Store.fork(spark, data_dir)
    snapshot = store.snapshot()
    return (
        validate_runs(
            store,
            CheckContext(
                snapshot,
                CapturedBroker.within(data_dir),
                select_runs_to_check(snapshot),
            ),
        )
        .filter(~col("test_name").isin(*PROBE_BATCH_IDS))
        .select("run_id", "test_name", "passed", "findings")
    )


def quality_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run recording the runner's outcomes and return the resulting report table.

    ``stored_report_id`` is null for newly inserted rows.
    """
    store = Store.fork(spark, data_dir)
    report_id = col("report_id")
    max_stored_id = (
        store.snapshot().read(QUALITY_REPORTS).agg(F.max(report_id)).scalar()
    )
    return (
        record_outcomes(store)
        .read(QUALITY_REPORTS)
        .withColumn("stored_report_id", when(report_id <= max_stored_id, report_id))
        .drop("report_id")
    )
