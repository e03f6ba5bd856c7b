"""Reports on run manifests, the load queue and ledger entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    size,
    when,
    zeroifnull,
)

from tarmac.functions.events import sets_status
from tarmac.functions.labels import run_label
from tarmac.operators import ledger
from tarmac.operators.graph import connected_components, build_star_edges
from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import aggregate_by
from tarmac.operators.manifests import (
    LOAD_ORDER,
    distinct_raw_keys,
    join_manifest_records,
    manifest_validation_errors,
    mismatch_count,
    filter_pending_manifests,
    with_manifest_fields,
)
from tarmac.operators.ordered import with_row_number
from tarmac.operators.quality import EXPECTED_AS, with_row_counts
from tarmac.operators.screening import get_deduplicated_events
from tarmac.runtime.scratch import materialise
from tarmac.sources.lake import read_manifests, read_runs
from tarmac.sources.store import Store, read_table, read_tables
from tarmac.tables import DELAYS, FLIGHTS, LOAD_RUNS, PASSENGERS


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each manifest has a UUID and lists each of its records exactly once."""
    results = read_manifests(Store(spark, data_dir).snapshot()).select(
        "run_id",
        size("raw_keys").cast("bigint").alias("key_count"),
        size(distinct_raw_keys()).cast("bigint").alias("distinct_key_count"),
        manifest_validation_errors().alias("problems"),
    )
    return results.withColumn("is_valid", col("problems") == "")


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that still need loading, numbered in load order."""
    snapshot = Store(spark, data_dir).snapshot()
    pending = filter_pending_manifests(
        read_manifests(snapshot), snapshot.read(LOAD_RUNS)
    )
    return with_row_number(pending, [], LOAD_ORDER, "queue_position").select(
        "run_id", "queue_position", "created_at", "producer_count", "ledger_status"
    )


def landing_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all records listed in each manifest have landed in the lake."""
    manifests, envelopes = read_runs(spark, data_dir)
    missing = (
        join_manifest_records(manifests, envelopes, "left_anti")
        .groupBy("run_id")
        .agg(
            count("*").alias("missing_count"),
            F.min("raw_key").alias("first_missing_key"),
        )
    )
    runs = manifests.select(
        "run_id", size(distinct_raw_keys()).cast("bigint").alias("listed_count")
    )
    missing_count = zeroifnull("missing_count")
    return runs.join(missing, "run_id", "left").select(
        "run_id",
        "listed_count",
        (col("listed_count") - missing_count).alias("landed_count"),
        missing_count.alias("missing_count"),
        "first_missing_key",
        (missing_count == 0).alias("is_complete"),
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ledger entries ranked newest first, flagging the latest completed run."""
    entries = read_table(spark, data_dir, LOAD_RUNS)
    latest_completed_id = ledger.latest_completed(entries).select("run_id").scalar()
    return with_row_number(entries, [], ledger.newest_first(), "recency").select(
        "run_id",
        "recency",
        run_label("run_id").alias("run_label"),
        "created_at",
        "transformed_at",
        "status",
        "error_text",
        "producer_count",
        *ledger.COUNTS,
        col("run_id").eqNullSafe(latest_completed_id).alias("is_latest_completed"),
    )


def recent_run_errors(
    spark: SparkSession, data_dir: str, run_count: int = 5
) -> DataFrame:
    """Return the status and error of the most recent runs, for troubleshooting loads."""
    recent = ledger.newest_runs(
        read_table(spark, data_dir, LOAD_RUNS).drop("manifest"), run_count
    )
    return recent.select("run_id", "recency", "created_at", "status", "error_text")


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ledger entry's counts are consistent and match its manifest."""
    return ledger.reconciled(read_table(spark, data_dir, LOAD_RUNS))


def row_counts_vs_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's stored flight, delay and booking counts with its manifest."""
    entries, *stored = read_tables(
        spark, data_dir, LOAD_RUNS, FLIGHTS, DELAYS, PASSENGERS
    )
    runs = with_manifest_fields(entries, *EXPECTED_AS.values())
    return (
        with_row_counts(runs, *stored)
        .select("run_id", *EXPECTED_AS, *EXPECTED_AS.values())
        .withColumn("counts_match", mismatch_count(EXPECTED_AS) == 0)
    )


def run_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs that share flight or booking ids, directly or transitively.

    Runs in different groups can be loaded independently.
    """
    manifests, envelopes = read_runs(spark, data_dir)
    run_items = get_deduplicated_events(manifests, envelopes).select(
        "run_id",
        sets_status().alias("is_flight"),
        when(sets_status(), col("flight_id")).otherwise(col("pax_id")).alias("item_id"),
    )
    run_items = materialise(run_items.filter(isnotnull("item_id")))
    components = connected_components(
        build_star_edges(run_items, "run_id", ["is_flight", "item_id"])
    )
    groups = aggregate_by(
        components, ["component"], group_id=F.min("node"), group_size=count("*")
    )
    members = lookup_join(components, groups, ["component"]).withColumnRenamed(
        "node", "run_id"
    )
    runs = manifests.join(members, "run_id", "left").select(
        *LOAD_ORDER,
        coalesce("group_id", "run_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
    ranked = with_row_number(
        materialise(runs), ["group_id"], LOAD_ORDER, "load_position"
    )
    return ranked.drop("created_at")
