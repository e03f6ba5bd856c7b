"""Raw lake maintenance: recovery from the broker and compaction of JSON files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tarmac.functions.envelopes import key_date
from tarmac.operators.keyed import union_all
from tarmac.operators.landing import (
    compare_with_lake,
    describe_lake,
    to_distinct_envelopes,
    to_envelopes,
)
from tarmac.runtime import scratch
from tarmac.sources.broker import Broker, CapturedBroker
from tarmac.sources.lake import filter_new_rows, read_json_envelopes, read_by_key_ranges
from tarmac.sources.store import Store, mark_inserts
from tarmac.tables import RAW_ENVELOPES


def recover_lake(store: Store, broker: Broker) -> DataFrame:
    """Re-ingest all retained messages to backfill missing envelopes and repair corrupt ones.

    Only new or changed rows are written, and the landing stream's progress is unaffected. Returns
    the ``change_kind`` of each retained ``raw_key``.
    """
    snapshot = store.create_missing([RAW_ENVELOPES])
    # Read the broker only once, since a live broker's contents can change between reads.
    retained = scratch.materialise(
        broker.retained(store.spark).drop("message_key"), packed=True
    )
    lake = read_by_key_ranges(snapshot, RAW_ENVELOPES, to_envelopes(retained))
    changed_payloads = {
        name: when(col("differs"), col(name)) for name in ("payload", "payload_base64")
    }
    compared = compare_with_lake(to_distinct_envelopes(retained), lake).withColumns(
        changed_payloads
    )
    compared = scratch.materialise(compared, packed=True)
    changes = compared.filter("differs").withColumn(
        "replaces", col("change_kind") != "added"
    )
    store.commit(snapshot, {RAW_ENVELOPES: changes})
    return compared.select("raw_key", "change_kind")


def compact_json(store: Store, folder: str) -> DataFrame:
    """Compact a directory tree of small JSON envelope files into the store's columnar lake.

    Existing keys are skipped, so the job is idempotent. The JSON files are not deleted.
    Returns the lake's volume per date, topic and partition, read from the committed snapshot.
    """
    snapshot = store.create_missing([RAW_ENVELOPES])
    with scratch.scope(store.spark):
        new_envelopes = filter_new_rows(
            snapshot, RAW_ENVELOPES, read_json_envelopes(store.spark, folder)
        )
        snapshot = store.commit(snapshot, {RAW_ENVELOPES: mark_inserts(new_envelopes)})
    return describe_lake(snapshot.read(RAW_ENVELOPES))


def landing_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a recovery and return the full resulting lake with each key's ``change_kind``.

    The join is limited to the few dates that the broker retains.
    """
    store = Store.fork(spark, data_dir)
    change_kinds = recover_lake(store, CapturedBroker.within(data_dir))
    lake = store.snapshot().read(RAW_ENVELOPES).drop("ingested_at")
    retained_dates = [
        row[0] for row in change_kinds.select(key_date("raw_key")).distinct().collect()
    ]
    is_retained_date = key_date("raw_key").isin(retained_dates)
    compared = lake.filter(is_retained_date).join(change_kinds, "raw_key", "left")
    return union_all([compared, lake.filter(~is_retained_date)]).fillna(
        "kept", ["change_kind"]
    )
