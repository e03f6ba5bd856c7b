"""Streaming ingestion of broker messages into the raw lake."""

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.landing import to_distinct_envelopes
from tarmac.sources.lake import filter_new_rows
from tarmac.sources.store import Snapshot, mark_inserts
from tarmac.streaming.runner import StreamJob
from tarmac.tables import RAW_ENVELOPES, Table


def _land_new_envelopes(state: Snapshot, records: DataFrame) -> dict[Table, DataFrame]:
    """Return new envelopes as inserts, deduplicating against the lake to avoid streaming state."""
    new_envelopes = filter_new_rows(
        state, RAW_ENVELOPES, to_distinct_envelopes(records)
    )
    return {RAW_ENVELOPES: mark_inserts(new_envelopes)}


LANDING_JOB = StreamJob([RAW_ENVELOPES], _land_new_envelopes)


def raw_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the broker capture in ``data_dir`` into an empty lake and return its envelopes."""
    return LANDING_JOB.rehearse(spark, data_dir).drop("ingested_at")
