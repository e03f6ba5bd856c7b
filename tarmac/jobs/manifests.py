"""Close producer runs by writing their manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tarmac.functions.times import utc_now_iso
from tarmac.operators.landing import to_envelopes
from tarmac.operators.manifests import build_draft_manifests
from tarmac.runtime.lease import lease
from tarmac.runtime.scratch import materialise
from tarmac.sources.broker import Broker, CapturedBroker
from tarmac.sources.lake import MANIFEST_FOLDER, read_manifests
from tarmac.sources.store import Store
from tarmac.tables import RUN_MANIFESTS


def close_runs(store: Store, broker: Broker, run_id: str | None = None) -> DataFrame:
    """Write a manifest for every run on the broker that lacks one and return the new manifests.

    Manifests are immutable, so pass a ``run_id`` if other producers are still sending. They are
    written as JSON Lines to the store's ``manifests`` folder.
    """
    with lease(store.root, "manifest"):
        existing = read_manifests(store.create_missing([RUN_MANIFESTS]))
        drafts = build_draft_manifests(
            to_envelopes(broker.retained(store.spark)), existing
        )
        if run_id is not None:
            drafts = drafts.filter(col("run_id") == run_id)
        timestamped = drafts.withColumn("created_at", lit(utc_now_iso()))
        manifests = materialise(timestamped.select(*RUN_MANIFESTS.columns))
        manifests.write.json(str(store.root / MANIFEST_FOLDER), mode="append")
    return manifests


def manifest_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run closing the open runs and return their manifests without ``created_at``."""
    store = Store.fork(spark, data_dir)
    return close_runs(store, CapturedBroker.within(data_dir)).drop("created_at")
