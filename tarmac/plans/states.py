"""Flight, delay and booking state rebuilt from each run's raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, struct, when

from tarmac.operators import folding
from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import union_all
from tarmac.operators.ledger import is_completed
from tarmac.operators.loading import plan_load
from tarmac.operators.screening import kept, get_deduplicated_events, screen_runs
from tarmac.sources.lake import read_lake_for_runs, read_manifests, read_runs
from tarmac.sources.store import Snapshot, Store
from tarmac.tables import FLIGHTS, LOAD_RUNS, LOADED_TABLES


def flight_state_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each run's flights, by event time rather than arrival order."""
    return folding.fold_flights(get_deduplicated_events(*read_runs(spark, data_dir)))


def delay_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's deduplicated delay reports, with stable ids."""
    return folding.fold_delays(get_deduplicated_events(*read_runs(spark, data_dir)))


def passenger_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid check-in for each booking in each run."""
    return folding.fold_passengers(get_deduplicated_events(*read_runs(spark, data_dir)))


def flight_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validity intervals for each flight's status and gate, for point-in-time queries."""
    return folding.fold_history(get_deduplicated_events(*read_runs(spark, data_dir)))


def replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights in completed runs whose stored state differs from a rebuild from raw records."""
    snapshot = Store(spark, data_dir).snapshot()
    completed = snapshot.read(LOAD_RUNS).filter(is_completed())
    manifests = read_manifests(snapshot).join(completed, "run_id", "left_semi")
    run_ids = manifests.select(col("run_id").alias("source_run_id"))
    events = kept(screen_runs(manifests, *read_lake_for_runs(snapshot, manifests)))
    sides = {
        "stored": lookup_join(
            snapshot.read(FLIGHTS), run_ids, ["source_run_id"], "left_semi"
        ),
        "rebuilt": folding.fold_flights(events),
    }
    join_keys = ["source_run_id", "flight_id"]
    state_cols = ["status", "actual_dep", "gate"]
    stored, rebuilt = (
        df.select(*join_keys, struct(*state_cols).alias(side))
        for side, df in sides.items()
    )
    finding = (
        when(isnull("stored"), "not_stored")
        .when(isnull("rebuilt"), "not_rebuilt")
        .when(col("stored") != col("rebuilt"), "changed")
    )
    diff_cols = (
        col(side)[name].alias(f"{side}_{name}") for name in state_cols for side in sides
    )
    return (
        stored.join(rebuilt, join_keys, "full")
        .select(*join_keys, finding.alias("finding"), *diff_cols)
        .filter(isnotnull("finding"))
    )


def replay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows that a replay would insert and update, per completed run.

    Nothing is published. A run is ``replay_safe`` if it would reload successfully with no changes.
    """
    snapshot = Store(spark, data_dir).snapshot()
    return compute_replay_effects(
        snapshot, snapshot.read(LOAD_RUNS).filter(is_completed())
    )


def compute_replay_effects(snapshot: Snapshot, runs: DataFrame) -> DataFrame:
    """Dry-run a replay of the given ``runs``, skipping any that no longer have a manifest."""
    manifests = read_manifests(snapshot).join(runs, "run_id", "left_semi")
    stored = {table: snapshot.read(table) for table in LOADED_TABLES}
    envelopes, sizes = read_lake_for_runs(snapshot, manifests)
    plan = plan_load(manifests, envelopes, stored, sizes)
    counts = (
        union_all(
            df.select("first_batch", "replaces") for df in plan.changes().values()
        )
        .groupBy(col("first_batch").alias("run_id"))
        .agg(
            count_if(~col("replaces")).alias("inserted_rows"),
            count_if("replaces").alias("updated_rows"),
        )
    )
    changed_rows = col("inserted_rows") + col("updated_rows")
    return (
        plan.verdicts.select("run_id", "failure")
        .join(counts, "run_id", "left")
        .fillna(0)
        .withColumn("replay_safe", isnull("failure") & (changed_rows == 0))
    )
