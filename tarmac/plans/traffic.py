"""Schema, volume, ordering and latency profiles of producer traffic, including invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    schema_of_variant,
    substring_index,
    try_parse_json,
    unix_millis,
    zeroifnull,
)

from tarmac.functions.envelopes import send_date
from tarmac.functions.estimates import distinct_sketch, percentiles
from tarmac.functions.events import PAYLOAD_KEYS
from tarmac.functions.text import map_constants
from tarmac.functions.times import micros_between, parse_zoned_timestamp
from tarmac.operators.keyed import first_by_key
from tarmac.operators.ordered import highest, with_preceding_aggregates
from tarmac.operators.parsing import with_typed_fields
from tarmac.runtime.scratch import materialise
from tarmac.sources.store import read_table
from tarmac.tables import BROKER_RECORDS, RAW_ENVELOPES

# Maps Spark variant type names to JSON types. Any unlisted type is a number.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Maps each output column to the field whose distinct count it estimates.
APPROX_DISTINCT_FIELDS = {
    "approx_events": "event_id",
    "approx_flights": "flight_id",
    "approx_bookings": "pax_id",
}


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level payload fields and their JSON types, including fields the load ignores.

    Payloads are grouped by inferred schema first, so only one sample per schema is exploded.
    """
    payloads = read_table(spark, data_dir, RAW_ENVELOPES).select(
        "raw_key",
        "payload",
        schema_of_variant(try_parse_json("payload")).alias("shape"),
    )
    schema_samples = first_by_key(
        payloads, ["shape"], ["raw_key"], record_count=count("*")
    )
    fields = spark.tvf.variant_explode(try_parse_json(col("payload").outer()))
    spark_type = substring_index(schema_of_variant("value"), "<", 1)
    json_type = coalesce(map_constants(spark_type, JSON_TYPES), lit("number"))
    return (
        schema_samples.lateralJoin(fields)
        .filter(isnotnull("key"))
        .groupBy(col("key").alias("member_name"), json_type.alias("json_type"))
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("raw_key").alias("first_raw_key"),
        )
        .withColumn("is_known", col("member_name").isin(*PAYLOAD_KEYS))
    )


def out_of_order_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-order event count and maximum lateness for each flight."""
    key_cols = BROKER_RECORDS.key
    fields = ["flight_id", "event_at"]
    records = with_typed_fields(read_table(spark, data_dir, RAW_ENVELOPES), fields)
    deduplicated = first_by_key(
        records.select(*key_cols, "raw_key", *fields), key_cols, ["raw_key"]
    )
    with_running_max = with_preceding_aggregates(
        materialise(deduplicated.drop("raw_key").dropna(subset=fields)),
        ["flight_id", "topic", "partition_no"],
        ["offset_no"],
        newest_so_far=highest("event_at"),
    )
    lateness = micros_between("event_at", "newest_so_far")
    return with_running_max.groupBy("flight_id").agg(
        count("*").alias("record_count"),
        count_if(lateness > 0).alias("late_count"),
        greatest(F.max(lateness), lit(0)).alias("max_lateness_us"),
    )


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event, flight and booking counts per send date and for the whole lake.

    The lake is read once: the overall row is the union of the daily HyperLogLog sketches.
    """
    envelopes = read_table(spark, data_dir, RAW_ENVELOPES)
    daily_sketches = (
        with_typed_fields(envelopes, list(APPROX_DISTINCT_FIELDS.values()))
        .groupBy(send_date("kafka_timestamp_ms").alias("day"))
        .agg(
            count("*").alias("record_count"),
            *(
                distinct_sketch(field).alias(name)
                for name, field in APPROX_DISTINCT_FIELDS.items()
            ),
        )
    )
    overall = daily_sketches.agg(
        zeroifnull(F.sum("record_count")).alias("record_count"),
        *(hll_union_agg(name, True).alias(name) for name in APPROX_DISTINCT_FIELDS),
    )
    return daily_sketches.unionByName(overall, allowMissingColumns=True).select(
        coalesce(col("day").cast("string"), lit("all")).alias("day_label"),
        "record_count",
        *(hll_sketch_estimate(name).alias(name) for name in APPROX_DISTINCT_FIELDS),
    )


def approx_landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate broker-to-lake latency percentiles per partition."""
    sent_ms = col("kafka_timestamp_ms")
    latency = col("latency")
    return (
        read_table(spark, data_dir, RAW_ENVELOPES)
        .filter(sent_ms > 0)
        .withColumn(
            "latency", unix_millis(parse_zoned_timestamp(col("ingested_at"))) - sent_ms
        )
        .groupBy("topic", "partition_no")
        .agg(
            count(latency).alias("record_count"),
            F.max(latency).alias("max_ms"),
            *percentiles(latency, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99),
        )
        .filter(col("record_count") > 0)
    )


def hot_flight_keys(spark: SparkSession, data_dir: str, one_in: int = 200) -> DataFrame:
    """Find flight ids that account for at least ``1 / one_in`` of the records with a flight id.

    Counts are exact and use map-side partial aggregation.
    """
    records = with_typed_fields(
        read_table(spark, data_dir, RAW_ENVELOPES), ["flight_id"]
    )
    counts = records.filter(isnotnull("flight_id")).groupBy("flight_id").count()
    return (
        counts.withColumn("total_count", counts.agg(F.sum("count")).scalar())
        .filter(col("count") * one_in >= col("total_count"))
        .withColumnRenamed("count", "approx_count")
    )
