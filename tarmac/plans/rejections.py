"""Reports that list, profile and revalidate quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    size,
    when,
)

from tarmac.functions.text import split_names
from tarmac.operators.joins import lookup_join, salted_lookup_join
from tarmac.operators.screening import screen_runs
from tarmac.sources.lake import read_lake_for_runs, read_manifests
from tarmac.sources.store import Store, read_table, read_tables
from tarmac.tables import LOAD_RUNS, REJECTED_EVENTS


def rejected_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quarantined records with their rejection reasons, full payload and run status."""
    rejected, ledger = read_tables(spark, data_dir, REJECTED_EVENTS, LOAD_RUNS)
    return salted_lookup_join(
        rejected, ledger.select("run_id", "status"), ["run_id"], "raw_key"
    ).select(
        "run_id",
        "raw_key",
        "reason",
        split_names("reason").alias("reason_list"),
        "payload",
        col("status").alias("run_status"),
    )


def rejection_reason_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the quarantined records rejected by each rule, alone or with other rules."""
    rejected = read_table(spark, data_dir, REJECTED_EVENTS)
    total_count = rejected.agg(count("*")).scalar()
    per_rule = (
        rejected.withColumn("rules", array_distinct(split_names("reason")))
        .withColumn("rule_name", explode("rules"))
        .groupBy("rule_name")
        .agg(
            count("*").alias("record_count"),
            count_if(size("rules") == 1).alias("sole_count"),
            count_distinct("run_id").alias("run_count"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )
    return per_rule.select(
        "rule_name",
        "record_count",
        "sole_count",
        "run_count",
        (col("record_count") / total_count).alias("record_share"),
        "first_rejected_at",
        "last_rejected_at",
    )


def stale_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether quarantined records would still be rejected, since replays never clear them.

    Only runs with a stored rejection are revalidated.
    """
    snapshot = Store(spark, data_dir).snapshot()
    stored = snapshot.read(REJECTED_EVENTS)
    run_ids = stored.select("run_id").distinct()
    manifests = read_manifests(snapshot).join(run_ids, "run_id", "left_semi")
    join_keys = ["run_id", "raw_key"]
    envelopes, sizes = read_lake_for_runs(snapshot, manifests)
    revalidated = screen_runs(manifests, envelopes, sizes).select(
        *join_keys, "rejection"
    )
    verdict = (
        when(isnull("rejection"), "cleared")
        .when(col("rejection") == col("reason"), "same")
        .otherwise("reason_changed")
    )
    return lookup_join(stored, revalidated, join_keys, "inner").select(
        "rejection_id",
        *join_keys,
        col("reason").alias("stored_reason"),
        col("rejection").alias("current_reason"),
        verdict.alias("verdict"),
    )
