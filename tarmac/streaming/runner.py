"""Runner for Structured Streaming jobs that write to a store.

Spark checkpoints a micro-batch only after its handler returns, so batches are processed at least
once. Every handler here is idempotent: replaying a batch produces the same tables.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.runtime import scratch
from tarmac.sources.broker import CapturedBroker
from tarmac.sources.store import ConcurrentModificationError, Snapshot, Store
from tarmac.tables import Table

LOG = logging.getLogger(__name__)

# Late records must not be dropped, so state is never evicted. Use RocksDB to keep it on disk.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains ``tables``, the first of which is its main output.

    ``prepare`` is the streaming part of the plan; if it aggregates, each micro-batch contains the
    updated groups. ``changes`` maps a micro-batch to the table changes for one commit. The commit
    is skipped if that mapping is empty.
    """

    tables: Sequence[Table]
    changes: Callable[[Snapshot, DataFrame], Mapping[Table, DataFrame]]
    prepare: Callable[[DataFrame], DataFrame] = lambda source: source

    def start(
        self, source: DataFrame, store: Store, drain: bool = False
    ) -> StreamingQuery:
        """Start the query from its checkpoint in the store. With ``drain``, stop once caught up."""
        store.create_missing(self.tables)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            while True:
                snapshot = store.snapshot()
                try:
                    with scratch.scope(store.spark):
                        if changes := self.changes(snapshot, batch_df):
                            store.commit(snapshot, changes)
                    return
                except ConcurrentModificationError as conflict:
                    LOG.warning(
                        "%s; working out micro-batch %d again", conflict, batch_id
                    )

        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .foreachBatch(commit_batch)
        )
        if drain:
            writer = writer.trigger(availableNow=True)
        checkpoint_dir = store.root / "_progress" / self.tables[0].name
        with _apply_default_settings(source.sparkSession, STATE_STORE_SETTINGS):
            return writer.start(checkpointLocation=str(checkpoint_dir))

    def drain(self, source: DataFrame, store: Store) -> DataFrame:
        """Process all currently available data and return the main output table."""
        self.start(source, store, drain=True).awaitTermination()
        return store.snapshot().read(self.tables[0])

    def rehearse(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Replay the broker capture in ``data_dir`` into an empty temporary store."""
        return self.drain(
            CapturedBroker.within(data_dir).stream(spark), Store.temporary(spark)
        )


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set. A streaming query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
