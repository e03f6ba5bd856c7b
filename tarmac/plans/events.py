"""Reports on the parsing, validation and deduplication of raw records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
    to_json,
)

from tarmac.functions.events import FIELDS
from tarmac.operators import screening
from tarmac.operators.graph import connected_components, build_star_edges
from tarmac.operators.joins import lookup_join, salted_lookup_join
from tarmac.operators.keyed import aggregate_by
from tarmac.operators.ledger import COUNTS
from tarmac.operators.parsing import with_typed_fields
from tarmac.operators.screening import (
    BOOKING_KEY,
    CONTENT_ORDER,
    EVENT_ID_KEY,
    NATURAL_KEY,
    screen_runs,
)
from tarmac.runtime.scratch import materialise
from tarmac.sources.lake import read_runs
from tarmac.sources.store import read_table
from tarmac.tables import RAW_ENVELOPES


def event_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw payloads into typed fields; unparseable values are null and no rows are dropped."""
    envelopes = read_table(spark, data_dir, RAW_ENVELOPES)
    return with_typed_fields(envelopes).select("raw_key", "malformed", *FIELDS)


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed manifest record with all the row validation rules it fails."""
    is_eligible = (col("reasons") == "").alias("eligible")
    validated = screening.validate_manifest_records(*read_runs(spark, data_dir))
    return validated.select("run_id", "raw_key", is_eligible, "reasons")


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eligible records that have no schedule in their run or conflict with the earliest."""
    return (
        screen_runs(*read_runs(spark, data_dir))
        .filter(col("differing") != "")
        .select("run_id", "raw_key", "flight_id", "parent_raw_key", "differing")
    )


def booking_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all check-ins for bookings that appear on more than one flight in a run."""
    checkins = materialise(
        screen_runs(*read_runs(spark, data_dir))
        .filter(col("rejection") == screening.BOOKING_CONFLICT)
        .select("run_id", "raw_key", "pax_id", "flight_id")
    )
    bookings = checkins.groupBy(*BOOKING_KEY).agg(
        count_distinct("flight_id").alias("flight_count")
    )
    return lookup_join(checkins, bookings, BOOKING_KEY, "inner").select(
        *checkins.columns, "flight_count"
    )


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's events, deduplicated by event id and then by natural key."""
    return screening.get_deduplicated_events(*read_runs(spark, data_dir)).select(
        "run_id",
        "event_id",
        "raw_key",
        "event_type",
        "flight_id",
        "flight_number",
        "event_at",
        "origin",
        "dest",
        "scheduled_at",
        "delay_min",
        "reason",
        "gate",
        "pax_id",
    )


def run_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manifest's landed records as valid, duplicate or rejected."""
    manifests, envelopes = read_runs(spark, data_dir)
    return (
        manifests.select("run_id", "producer_count")
        .join(screening.run_counts(screen_runs(manifests, envelopes)), "run_id", "left")
        .fillna(0, list(COUNTS))
        .withColumn("matches_producer", col("raw_count") == col("producer_count"))
    )


def record_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's disposition, with its rejection reason or the record it duplicates."""
    return screen_runs(*read_runs(spark, data_dir)).select(
        "run_id",
        "raw_key",
        "disposition",
        col("rejection").alias("reason"),
        "beaten_by",
    )


def conflicting_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event ids with conflicting payloads, where deduplication chose the lowest hash."""
    per_payload = aggregate_by(
        screening.filter_accepted(screen_runs(*read_runs(spark, data_dir))),
        [*NATURAL_KEY, "event_id", "payload_hash"],
        record_count=count("*"),
        raw_key=F.min("raw_key"),
    )
    per_id = aggregate_by(
        per_payload,
        EVENT_ID_KEY,
        record_count=F.sum("record_count"),
        payload_count=count("*"),
        natural_key_count=count_distinct(struct(*NATURAL_KEY)),
        winner_raw_key=min_by("raw_key", struct(*CONTENT_ORDER)),
        winner_hash=F.min("payload_hash"),
    )
    return per_id.filter(col("payload_count") > 1)


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accepted records linked by event id or natural key, flagging those that were kept.

    The graph's nodes are a run's event ids, so only natural-key duplicates create edges.
    """
    records = materialise(
        screening.filter_accepted(screen_runs(*read_runs(spark, data_dir))).select(
            *NATURAL_KEY,
            "raw_key",
            to_json(array(*EVENT_ID_KEY)).alias("node"),
            (col("disposition") == "kept").alias("is_kept"),
        )
    )
    by_natural_key = records.withColumn("natural_key", struct(*NATURAL_KEY))
    components = connected_components(
        build_star_edges(by_natural_key, "node", ["natural_key"])
    )
    records = salted_lookup_join(records, components, ["node"], "raw_key")
    records = records.withColumn("cluster", coalesce("component", "node"))
    clusters = aggregate_by(
        records,
        ["cluster"],
        cluster_key=F.min("raw_key"),
        cluster_size=count("*"),
        kept_count=count_if("is_kept"),
    )
    multi_record_clusters = materialise(clusters.filter(col("cluster_size") > 1))
    return salted_lookup_join(
        records, multi_record_clusters, ["cluster"], "raw_key", "inner"
    ).select(
        "run_id", "raw_key", "cluster_key", "cluster_size", "kept_count", "is_kept"
    )
