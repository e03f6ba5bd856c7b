"""End-to-end job that lands messages, loads runs and verifies the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, every, struct, to_json, when

from tarmac.functions.text import is_true
from tarmac.jobs.checks import (
    EVENT_ACCOUNTING,
    ROW_COUNTS,
    CheckContext,
    select_runs_to_check,
)
from tarmac.jobs.lake import recover_lake
from tarmac.jobs.load import load_runs
from tarmac.jobs.quality import validate_runs
from tarmac.operators.joins import flag_matches
from tarmac.runtime.scratch import materialise
from tarmac.sources.broker import Broker, CapturedBroker
from tarmac.sources.lake import read_manifests
from tarmac.sources.store import Snapshot, Store
from tarmac.tables import QUALITY_REPORTS

VERIFICATION_CHECKS = {"row_counts_ok": ROW_COUNTS, "accounting_ok": EVENT_ACCOUNTING}


def land_load_verify(store: Store, broker: Broker) -> DataFrame:
    """Land outstanding messages, load all pending runs, and check them against their manifests.

    Each step is idempotent, so the job can be rerun after an interruption. A failed verification
    is recorded and does not roll back the load. Returns one row per attempted run; a check result
    is null if the run failed or the check could not be executed.
    """
    recover_lake(store, broker)
    load_results_df = load_runs(store, timeout=0)
    snapshot = store.snapshot()
    context = CheckContext(
        snapshot, broker, materialise(_get_unverified_runs(snapshot, load_results_df))
    )
    check_results_df = validate_runs(
        store, context, VERIFICATION_CHECKS.values(), probe=False
    )
    pass_flags = (
        every(when(col("test_name") == check.name, col("findings") == 0)).alias(column)
        for column, check in VERIFICATION_CHECKS.items()
    )
    return load_results_df.join(
        check_results_df.groupBy("run_id").agg(*pass_flags), "run_id", "left"
    )


def _get_unverified_runs(snapshot: Snapshot, load_results_df: DataFrame) -> DataFrame:
    """Return ledger entries for newly completed runs and any left unchecked by an interruption.

    Each entry uses the published manifest, since the ledger's copy may be from an earlier attempt.
    """
    reports_df = snapshot.read(QUALITY_REPORTS)
    latest_checks_df = reports_df.groupBy("run_id").agg(
        F.max("checked_at").alias("checked_at")
    )
    manifests_df = read_manifests(snapshot).drop("raw_keys", "flight_ids")
    return (
        flag_matches(
            select_runs_to_check(snapshot).drop("manifest"),
            load_results_df,
            ["run_id"],
            "just_loaded",
        )
        .join(latest_checks_df, "run_id", "left")
        .filter(
            col("just_loaded") | ~is_true(col("checked_at") >= col("transformed_at"))
        )
        .join(
            manifests_df.select("run_id", to_json(struct("*")).alias("manifest")),
            "run_id",
        )
    )


def land_transform_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the full pipeline, from broker messages to verified warehouse rows."""
    return land_load_verify(
        Store.fork(spark, data_dir), CapturedBroker.within(data_dir)
    )
