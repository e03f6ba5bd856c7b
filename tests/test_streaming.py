"""Tests that streaming output is unaffected by batching, input order, duplicates or restarts."""

import re
from dataclasses import replace
from random import Random

import pytest
from tarmac.jobs.manifests import close_runs
from tarmac.sources.broker import KafkaBroker, from_kafka
from tarmac.sources.store import Store
from tarmac.streaming import live, runs
from tarmac.streaming.landing import LANDING_JOB
from tests.support.builders import (
    BASE_TIME,
    timestamp_at,
    make_broker_record,
)
from tests.support.comparing import collect_rows

pytestmark = pytest.mark.side_by_side

BROKER_STREAMS = {
    "raw_landing_stream": LANDING_JOB,
    "stream_quarantine": live.QUARANTINE_JOB,
    "stream_event_dedup": live.UNIQUE_EVENTS_JOB,
    "stream_flight_state": live.FLIGHT_STATE_JOB,
    "stream_checkin_counts": live.CHECKIN_COUNTS_JOB,
    "stream_event_rates": live.EVENT_RATES_JOB,
    "stream_schedule_departure_match": live.DEPARTURE_MATCHES_JOB,
}


class FaultInjectingStore(Store):
    """Fails the stream just before the commit, or after it but before progress is checkpointed."""

    def __init__(self, store: Store, fail_after_commit: bool):
        super().__init__(store.spark, str(store.root))
        self.commits = fail_after_commit

    def commit(self, *args, **kwargs):
        if self.commits:
            super().commit(*args, **kwargs)
        raise OSError("power cut")


def split_into_overlapping_batches(rows: list[dict]) -> list[list[dict]]:
    shuffled = Random(1).sample(rows, len(rows))
    return [shuffled[start::3] + shuffled[:40] for start in range(3)]


def test_from_kafka_converts_rows_to_broker_records(spark):
    kafka_df = spark.createDataFrame(
        [(b"k", b"v", "t", 3, 2**40, BASE_TIME)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp",
    )
    expected = make_broker_record(
        2**40, b"v", topic="t", partition_no=3, message_key=b"k"
    )
    assert collect_rows(from_kafka(kafka_df)) == [expected]
    assert KafkaBroker("host:9092", "t").options(spark)["startingOffsets"] == "earliest"
