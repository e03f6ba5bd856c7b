"""Convert broker records to envelopes for the raw data lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from tarmac.functions.envelopes import (
    lake_key,
    payload_base64,
    payload_text,
    send_date,
    text_digests,
)
from tarmac.functions.times import utc_now_iso
from tarmac.operators.joins import broadcast_if_small, lookup_join
from tarmac.runtime.scratch import materialise
from tarmac.tables import BROKER_RECORDS, RAW_ENVELOPES

PARTITION = ["topic", "partition_no"]


def to_envelopes(records: DataFrame) -> DataFrame:
    """Wrap every broker record in an envelope, preserving any message value losslessly."""
    value = col("message_value")
    return records.select(
        lake_key("timestamp_ms").alias("raw_key"),
        *BROKER_RECORDS.key,
        "timestamp_ms",
        greatest("timestamp_ms", lit(0)).alias("kafka_timestamp_ms"),
        payload_text(value).alias("payload"),
        payload_base64(value).alias("payload_base64"),
    )


def to_distinct_envelopes(records: DataFrame) -> DataFrame:
    """Deduplicate redeliveries into one envelope per broker position and add ``ingested_at``.

    The result is partitioned by ``raw_key``, so a join on that key does not reshuffle payloads.
    """
    envelopes = to_envelopes(records)
    contents = collect_set(struct(*envelopes.drop("raw_key").columns))
    per_key = envelopes.groupBy("raw_key").agg(contents.alias("contents"))
    return per_key.select(
        "raw_key", inline("contents"), lit(utc_now_iso()).alias("ingested_at")
    )


def filter_within_retention(envelopes: DataFrame, records: DataFrame) -> DataFrame:
    """Filter envelopes to the offset range that the broker still retains for each partition."""
    offset = col("offset_no")
    offset_ranges = records.groupBy(*PARTITION).agg(
        F.min(offset).alias("low"), F.max(offset).alias("high")
    )
    return (
        lookup_join(
            envelopes,
            broadcast_if_small(materialise(offset_ranges)),
            PARTITION,
            "inner",
        )
        .filter(offset.between(col("low"), col("high")))
        .drop("low", "high")
    )


def compare_with_lake(incoming: DataFrame, lake: DataFrame) -> DataFrame:
    """Add ``change_kind`` to incoming envelopes: ``added``, ``same`` or ``repaired``.

    ``change_kind`` compares content only; ``differs`` also compares broker position and send time.
    """
    broker_metadata = struct(*BROKER_RECORDS.key, "kafka_timestamp_ms")
    existing = lake.select(
        "raw_key", broker_metadata.alias("origin"), text_digests().alias("content")
    )
    change_kind = (
        when(isnull("content"), "added")
        .when(col("content") == text_digests(), "same")
        .otherwise("repaired")
    )
    return (
        incoming.join(existing.hint("merge"), "raw_key", "left")
        .withColumn("change_kind", change_kind)
        .withColumn(
            "differs",
            (col("change_kind") != "same") | (col("origin") != broker_metadata),
        )
        .select(*RAW_ENVELOPES.columns, "change_kind", "differs")
    )


def describe_lake(envelopes: DataFrame) -> DataFrame:
    """Summarise the lake's volume and offset range by send date, topic and partition."""
    raw_date = send_date("kafka_timestamp_ms").alias("raw_date")
    return envelopes.groupBy(raw_date, "topic", "partition_no").agg(
        count("*").alias("record_count"),
        F.min("offset_no").alias("min_offset"),
        F.max("offset_no").alias("max_offset"),
        count_if(isnull("payload")).alias("null_payloads"),
        zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
    )
