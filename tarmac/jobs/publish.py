"""Merge rows staged by other loads into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from tarmac.operators.admission import admit
from tarmac.operators.joins import broadcast_if_small, lookup_join, prefilter
from tarmac.operators.keyed import union_all
from tarmac.operators.merging import (
    STAGED_STRUCTS,
    beside_stored,
    distinct_staged,
    merge_changes,
    mergeable_staged,
)
from tarmac.operators.staging import Stage, first_refusals
from tarmac.runtime import scratch
from tarmac.runtime.lease import lease
from tarmac.sources.store import Snapshot, Store, mark_inserts
from tarmac.tables import (
    DELAYS,
    FLIGHTS,
    LOAD_RUNS,
    LOADED_TABLES,
    PASSENGERS,
    REJECTED_EVENTS,
    STAGED_ROWS,
    WAREHOUSE_TABLES,
    Table,
)

ADDED_COLUMNS = {table: f"{struct}s_added" for table, struct in STAGED_STRUCTS.items()}

STAGE_RESULTS = Table(
    "stage_verdicts",
    key=("stage_id",),
    columns={
        "stage_id": "bigint",
        "is_committed": "boolean",
        "failure": "string",
        **dict.fromkeys(ADDED_COLUMNS.values(), "bigint"),
    },
)


def publish_staged(store: Store, staged_rows: DataFrame) -> Snapshot:
    """Merge each staged batch atomically, in ``stage_id`` order.

    A batch is rejected if it conflicts with published rows or violates a table constraint. Batch
    results are written to ``stage_verdicts`` in the same commit as the rows, and batches that
    already have a result are skipped.
    """
    with lease(store.root, "load"), scratch.scope(store.spark):
        snapshot = store.create_missing([*WAREHOUSE_TABLES, STAGE_RESULTS])
        processed_ids = snapshot.read(STAGE_RESULTS).select("stage_id")
        pending = lookup_join(
            staged_rows, broadcast_if_small(processed_ids), ["stage_id"], "left_anti"
        )
        stage = Stage.write(
            {table: distinct_staged(pending, table) for table in LOADED_TABLES},
            {table: snapshot.read(table) for table in LOADED_TABLES},
            pending.count(),
        )
        rejections = first_refusals(
            stage.collisions(), stage.broken_rules(snapshot.read(LOAD_RUNS))
        )
        batch_ids = pending.select("stage_id").distinct().toDF("batch")
        batches = batch_ids.withColumn("position", col("batch")).join(
            rejections, "batch", "left"
        )
        batch_results = scratch.materialise(
            admit(batches, stage.insert_claims(LOADED_TABLES))
        )
        report = mark_inserts(_with_added_keys(batch_results, stage))
        changes = {
            table: merge_changes(
                stage.admitted(table, batch_results), table, owners_agree=True
            )
            for table in LOADED_TABLES
        }
        return store.commit(snapshot, {**changes, STAGE_RESULTS: report})


def _with_added_keys(batch_results: DataFrame, stage: Stage) -> DataFrame:
    """Build ``stage_verdicts`` rows, counting each new key in the first batch that inserts it."""
    new_keys = union_all(
        stage.admitted(table, batch_results)
        .filter(isnull("stored"))
        .groupBy(*table.key)
        .agg(F.min("batch").alias("batch"))
        .select("batch", lit(True).alias(name))
        for table, name in ADDED_COLUMNS.items()
    )
    added_counts = new_keys.groupBy("batch").agg(
        *(count(name).alias(name) for name in ADDED_COLUMNS.values())
    )
    return (
        batch_results.join(added_counts, "batch", "left")
        .fillna(0)
        .withColumns({"stage_id": col("batch"), "is_committed": isnull("failure")})
    )


def merge_staged(store: Store, table: Table) -> DataFrame:
    """Upsert one table's rows from ``staged_rows`` and return the merged table.

    Unlike ``publish_staged``, this skips rows that cannot be merged and never rejects a batch.
    """
    snapshot = store.create_missing([table])
    staged_rows = snapshot.read(STAGED_ROWS)
    incoming = staged_rows.select(f"{STAGED_STRUCTS[table]}.*")
    existing = prefilter(snapshot.read(table), incoming, table.key, staged_rows.count())
    matched = beside_stored(mergeable_staged(staged_rows, table), existing, table)
    return store.commit(snapshot, {table: merge_changes(matched, table)}).read(table)


def publish_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run publishing ``staged_rows`` and return each batch's result and insert counts."""
    store = Store.fork(spark, data_dir)
    return publish_staged(store, store.snapshot().read(STAGED_ROWS)).read(STAGE_RESULTS)


def merge_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run merging staged flights. An older state never overwrites a newer one."""
    return merge_staged(Store.fork(spark, data_dir), FLIGHTS)


def merge_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run merging staged delay reports, taking minutes and reason from the latest batch."""
    return merge_staged(Store.fork(spark, data_dir), DELAYS)


def merge_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run merging staged bookings, keeping the earliest check-in and the original flight."""
    return merge_staged(Store.fork(spark, data_dir), PASSENGERS)


def merge_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run merging staged rejections. For existing rows, only the reason is updated."""
    return merge_staged(Store.fork(spark, data_dir), REJECTED_EVENTS)
