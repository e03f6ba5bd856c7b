"""Incremental staging of each run once all records in its manifest have arrived.

A run is checked for completeness when its manifest arrives. The keys of any missing records are
stored, and the run is rechecked only when one of them arrives. Payloads remain in the lake until
their run is complete. A manifest may be published before or after its records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tarmac.operators.folding import screen_for_loading, table_rows
from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import last_by_key, repeated_keys, union_all
from tarmac.operators.ledger import COUNTS
from tarmac.operators.manifests import (
    explode_manifest_keys,
    join_manifest_records,
    filter_valid_manifests,
)
from tarmac.operators.screening import run_counts
from tarmac.runtime.scratch import materialise
from tarmac.sources.lake import (
    read_arrivals,
    read_lake_for_runs,
    filter_new_rows,
    read_manifests,
    read_by_key_ranges,
    stream_arrivals,
)
from tarmac.sources.store import Snapshot, Store, mark_inserts
from tarmac.streaming.runner import StreamJob
from tarmac.tables import (
    BY_KEY_DATE,
    DELAYS,
    FLIGHTS,
    LOADED_TABLES,
    PASSENGERS,
    RAW_ENVELOPES,
    Table,
)

ROW_COUNT_COLUMNS = {
    FLIGHTS: "flight_count",
    DELAYS: "delay_count",
    PASSENGERS: "passenger_count",
}

FINISHED_RUNS = Table(
    "finished_runs",
    key=("run_id",),
    columns={
        "run_id": "string",
        **dict.fromkeys([*COUNTS, *ROW_COUNT_COLUMNS.values()], "bigint"),
    },
)
AWAITED_KEYS = Table(
    "awaited_keys",
    key=("raw_key", "run_id"),
    columns={"raw_key": "string", "run_id": "string"},
    layout=BY_KEY_DATE,
)
STAGED_TABLES = {
    table: Table(
        f"run_{table.name}",
        ("run_id", *table.key),
        {"run_id": "string", **table.columns},
    )
    for table in LOADED_TABLES
}


def _stage_ready_runs(state: Snapshot, notices: DataFrame) -> dict[Table, DataFrame]:
    """Stage each complete run exactly once by putting its rows and ledger entry in one commit."""
    affected_runs = materialise(
        _find_affected_runs(state, *read_arrivals(state, notices))
    )
    if affected_runs.isEmpty():
        return {}
    manifests = filter_valid_manifests(
        read_manifests(state).join(affected_runs, "run_id", "left_semi")
    )
    pending_runs = materialise(manifests.select("run_id", "raw_keys"))
    if not state.contents(RAW_ENVELOPES):
        return {
            AWAITED_KEYS: mark_inserts(
                filter_new_rows(
                    state, AWAITED_KEYS, explode_manifest_keys(pending_runs)
                )
            )
        }
    envelopes, sizes = read_lake_for_runs(state, pending_runs)
    missing_keys = materialise(
        join_manifest_records(pending_runs, envelopes, "left_anti")
    )

    ready_runs = pending_runs.join(
        missing_keys.select("run_id").distinct(), "run_id", "left_anti"
    )
    records = screen_for_loading(ready_runs, _deduplicate_envelopes(envelopes), sizes)
    rows_by_table = table_rows(records)
    return {
        FINISHED_RUNS: mark_inserts(_build_ledger_entries(records, rows_by_table)),
        AWAITED_KEYS: mark_inserts(filter_new_rows(state, AWAITED_KEYS, missing_keys)),
        **{
            STAGED_TABLES[table]: mark_inserts(df)
            for table, df in rows_by_table.items()
        },
    }


def _find_affected_runs(
    state: Snapshot, new_keys: DataFrame, new_runs: DataFrame
) -> DataFrame:
    """Return unfinished runs whose manifest or a previously missing record has just arrived."""
    if not state.is_empty(AWAITED_KEYS):
        awaited_keys = read_by_key_ranges(state, AWAITED_KEYS, new_keys)
        arrived_keys = lookup_join(awaited_keys, new_keys, ["raw_key"], "left_semi")
        new_runs = new_runs.union(arrived_keys.select("run_id"))
    return new_runs.distinct().join(state.read(FINISHED_RUNS), "run_id", "left_anti")


def _deduplicate_envelopes(envelopes: DataFrame) -> DataFrame:
    """Keep the latest envelope per key, since externally written lake files may overlap.

    Payloads are shuffled only if there are duplicate keys.
    """
    if repeated_keys(envelopes, RAW_ENVELOPES.key).isEmpty():
        return envelopes
    return last_by_key(envelopes, RAW_ENVELOPES.key, ["ingested_at"])


def _build_ledger_entries(
    records: DataFrame, rows_by_table: dict[Table, DataFrame]
) -> DataFrame:
    row_flags = union_all(
        rows_by_table[table].select("run_id", lit(True).alias(name))
        for table, name in ROW_COUNT_COLUMNS.items()
    )
    count_exprs = (count(name).alias(name) for name in ROW_COUNT_COLUMNS.values())
    row_counts = row_flags.groupBy("run_id").agg(*count_exprs)
    return run_counts(records).join(row_counts, "run_id", "left").fillna(0)


READY_RUNS_JOB = StreamJob(
    [FINISHED_RUNS, AWAITED_KEYS, *STAGED_TABLES.values()], _stage_ready_runs
)


def stream_incremental_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake in ``data_dir``, stage runs as they complete, and return the run ledger."""
    store = Store.fork(spark, data_dir)
    return READY_RUNS_JOB.drain(stream_arrivals(store.snapshot()), store)
