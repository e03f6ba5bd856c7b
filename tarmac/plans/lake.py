"""Completeness and object key audits for the raw lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
)

from tarmac.functions.envelopes import (
    envelope_digest,
    lake_key,
    message_digest,
    text_digests,
)
from tarmac.functions.text import is_true
from tarmac.operators.joins import (
    broadcast_if_small,
    flag_matches,
    lookup_join,
    prefilter,
)
from tarmac.operators.keyed import aggregate_by, union_all
from tarmac.operators.landing import PARTITION, filter_within_retention
from tarmac.operators.manifests import explode_manifest_keys
from tarmac.operators.ordered import latest, with_preceding_aggregates
from tarmac.operators.parsing import with_typed_fields
from tarmac.runtime.scratch import materialise
from tarmac.sources.lake import read_manifests, read_by_key_ranges
from tarmac.sources.store import Store, read_table, read_tables
from tarmac.tables import BROKER_RECORDS, RAW_ENVELOPES

POSITION_KEY = BROKER_RECORDS.key
WORD_BITS = 64


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retained offsets where the lake and broker disagree: missing, different or extra."""
    broker, envelopes = read_tables(spark, data_dir, BROKER_RECORDS, RAW_ENVELOPES)
    retained = filter_within_retention(envelopes, broker)
    landed_digest = envelope_digest(col("payload"), col("payload_base64"))
    digests = union_all(
        [
            broker.select(
                *POSITION_KEY, message_digest(col("message_value")).alias("sent")
            ),
            retained.select(*POSITION_KEY, "raw_key", landed_digest.alias("landed")),
        ]
    )
    sent_digest = F.min("sent")
    finding = (
        when(count("landed") == 0, "missing")
        .when(sent_digest.isNull(), "extra")
        .when(
            (F.min("landed") != sent_digest) | (F.max("landed") != sent_digest),
            "different",
        )
    )
    reconciled = aggregate_by(
        digests,
        POSITION_KEY,
        finding=finding,
        envelope_count=count("landed"),
        raw_key=F.min("raw_key"),
    )
    return reconciled.filter(isnotnull("finding"))


def unlisted_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise raw records not listed in any manifest, by topic and payload run id."""
    snapshot = Store(spark, data_dir).snapshot()
    manifests = read_manifests(snapshot)
    landed_keys = snapshot.read(RAW_ENVELOPES).select("raw_key")
    manifest_keys = explode_manifest_keys(manifests).select("raw_key").hint("merge")
    keys = materialise(
        lookup_join(landed_keys, manifest_keys, ["raw_key"], "left_anti")
    )
    unlisted = read_by_key_ranges(snapshot, RAW_ENVELOPES, keys).join(
        keys, "raw_key", "left_semi"
    )
    summary = (
        with_typed_fields(unlisted, ["run_id", "flight_id"])
        .groupBy("topic", coalesce("run_id", lit("")).alias("claimed_run_id"))
        .agg(
            count("*").alias("record_count"),
            count_if("malformed").alias("malformed_count"),
            count_distinct("flight_id").alias("flight_count"),
            F.min("kafka_timestamp_ms").alias("first_ms"),
            F.max("kafka_timestamp_ms").alias("last_ms"),
        )
    )
    manifest_run_ids = manifests.select(col("run_id").alias("claimed_run_id"))
    flagged = flag_matches(
        summary, manifest_run_ids, ["claimed_run_id"], "has_manifest"
    )
    return flagged.select(*summary.columns, "has_manifest")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's pending record count and oldest pending timestamp.

    Offsets may have gaps, so lag is computed by counting records instead of subtracting offsets.
    """
    broker, envelopes = read_tables(spark, data_dir, BROKER_RECORDS, RAW_ENVELOPES)
    offset = col("offset_no")
    sent_ms = col("timestamp_ms")
    next_offset = F.max(offset) + 1
    landed = materialise(
        envelopes.groupBy(*PARTITION).agg(next_offset.alias("landed_offset"))
    )
    is_pending = ~is_true(offset < col("landed_offset"))
    partition_lag = (
        lookup_join(broker, broadcast_if_small(landed), PARTITION)
        .groupBy(*PARTITION)
        .agg(
            next_offset.alias("end_offset"),
            count_distinct(when(is_pending, offset)).alias("lag_records"),
            F.min(when(is_pending & (sent_ms >= 0), sent_ms)).alias(
                "oldest_waiting_ms"
            ),
        )
    )
    return (
        partition_lag.join(landed, PARTITION, "full")
        .fillna(0, ["lag_records"])
        .select(
            *PARTITION,
            "end_offset",
            "landed_offset",
            "lag_records",
            "oldest_waiting_ms",
        )
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each partition's landed offsets to detect data loss even past retention."""
    ranges = materialise(
        _find_offset_ranges(read_table(spark, data_dir, RAW_ENVELOPES))
    )
    gap_start = col("previous") + 1
    gap_end = col("first_offset") - 1
    return (
        with_preceding_aggregates(
            ranges, PARTITION, ["first_offset"], previous=latest("last_offset")
        )
        .filter(gap_start <= gap_end)
        .select(
            *PARTITION,
            gap_start.alias("gap_start"),
            gap_end.alias("gap_end"),
            (gap_end - gap_start + 1).alias("missing_count"),
        )
    )


def _find_offset_ranges(envelopes: DataFrame) -> DataFrame:
    """Return contiguous offset ranges (``first_offset`` to ``last_offset``), possibly adjacent.

    Offsets are packed into 64-bit bitmaps on the map side, so far fewer rows than envelopes are
    shuffled. Within a bitmap, a range starts and ends at a set bit whose neighbour is unset.
    """
    base = col("offset_no").bitwiseAND(-WORD_BITS)
    mask = call_function("shiftleft", lit(1).cast("bigint"), col("offset_no") - base)
    bitmaps = envelopes.groupBy(*PARTITION, base.alias("base")).agg(
        bit_or(mask).alias("bits")
    )

    def find_boundary_offsets(neighbour_bits: Column) -> Column:
        boundary_bits = col("bits").bitwiseAND(bitwise_not(neighbour_bits))
        bit_positions = sequence(lit(0), lit(WORD_BITS - 1))
        boundary_positions = F.filter(
            bit_positions, lambda pos: getbit(boundary_bits, pos) == 1
        )
        return transform(boundary_positions, lambda pos: col("base") + pos)

    bounds = {
        "first_offset": find_boundary_offsets(shiftleft("bits", 1)),
        "last_offset": find_boundary_offsets(shiftrightunsigned("bits", 1)),
    }
    return bitmaps.withColumns(bounds).select(*PARTITION, inline(arrays_zip(*bounds)))


def raw_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects stored under the wrong key, which a redelivery would not overwrite."""
    envelopes = read_table(spark, data_dir, RAW_ENVELOPES)
    keyed = envelopes.select(
        col("raw_key").alias("actual_key"),
        lake_key("kafka_timestamp_ms").alias("raw_key"),
        text_digests().alias("content"),
    )
    mismatched = materialise(keyed.filter(col("actual_key") != col("raw_key")))
    candidates = prefilter(envelopes, mismatched, ["raw_key"], mismatched.count())
    expected_key_digests = candidates.select(
        "raw_key", text_digests().alias("rightful")
    )
    verdict = (
        when(isnull("rightful"), "misplaced")
        .when(col("rightful") == col("content"), "redundant")
        .otherwise("conflicting")
    )
    return lookup_join(mismatched, expected_key_digests, ["raw_key"]).select(
        col("actual_key").alias("raw_key"),
        col("raw_key").alias("expected_key"),
        verdict.alias("verdict"),
    )
