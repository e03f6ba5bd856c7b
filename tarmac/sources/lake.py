"""Readers for the raw data lake and run manifests."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    from_json,
    inline,
    isnotnull,
    regexp_extract,
    substring_index,
    trim,
)

from tarmac.functions.envelopes import key_date
from tarmac.functions.text import any_of
from tarmac.operators.joins import is_worth_filtering, prefilter
from tarmac.operators.keyed import last_by_key, union_all
from tarmac.operators.manifests import RunSizes, explode_manifest_keys
from tarmac.runtime.files import Location
from tarmac.runtime.scratch import materialise
from tarmac.sources.broker import stream_files
from tarmac.sources.store import VERSION_FOLDER, Snapshot, Store
from tarmac.tables import RAW_ENVELOPES, RUN_MANIFESTS, Table

MANIFEST_FOLDER = "manifests"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
MAX_KEY_RANGES = 10_000
MAX_PUSHED_KEY_RANGES = 64


@dataclass(frozen=True)
class RunSource:
    """The input source for a load: the store, unless a folder of JSON documents is specified."""

    manifest_folder: str | None = None
    envelope_folder: str | None = None

    def manifests(self, snapshot: Snapshot) -> DataFrame:
        """Read all manifests."""
        if self.manifest_folder:
            return read_json_manifests(snapshot.spark, self.manifest_folder)
        return read_manifests(snapshot)

    def envelopes(
        self, snapshot: Snapshot, keys_df: DataFrame, key_count: int
    ) -> DataFrame:
        """Read a superset of the envelopes matching ``keys_df`` (at most ``key_count`` keys)."""
        if self.envelope_folder:
            envelopes_df = read_json_envelopes(snapshot.spark, self.envelope_folder)
            return prefilter(envelopes_df, keys_df, ["raw_key"], key_count)
        envelopes_df = snapshot.read(RAW_ENVELOPES)
        if is_worth_filtering(envelopes_df, key_count):
            return read_by_key_ranges(snapshot, RAW_ENVELOPES, keys_df)
        return envelopes_df


DEFAULT_RUN_SOURCE = RunSource()


def read_manifests(snapshot: Snapshot) -> DataFrame:
    """Read a store's manifests from its table and from the JSON documents in ``manifests/``."""
    spark = snapshot.spark
    folders = (f"{origin}/{MANIFEST_FOLDER}" for origin in snapshot.origins)
    dfs = [
        read_json_manifests(spark, f) for f in folders if Location.of(spark, f).exists()
    ]
    if not dfs or snapshot.contents(RUN_MANIFESTS):
        dfs.append(snapshot.read(RUN_MANIFESTS))
    return union_all(dfs)


def read_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the manifests and raw envelopes in ``data_dir``."""
    snapshot = Store(spark, data_dir).snapshot()
    return read_manifests(snapshot), snapshot.read(RAW_ENVELOPES)


def read_lake_for_runs(
    snapshot: Snapshot, manifests_df: DataFrame
) -> tuple[DataFrame, RunSizes]:
    """Return a superset of the given runs' envelopes, along with the run sizes."""
    sizes = RunSizes.of(manifests_df)
    return (
        DEFAULT_RUN_SOURCE.envelopes(
            snapshot, explode_manifest_keys(manifests_df), sizes.records
        ),
        sizes,
    )


def stream_arrivals(snapshot: Snapshot) -> DataFrame:
    """Stream at-least-once notifications of a store's new data, for ``read_arrivals`` to resolve.

    Data published by jobs is identified by its commit ``version``, so uncommitted data is never
    visible and the lake's layers are never listed. Plain files are picked up as soon as they
    exist, and are identified by each envelope's ``raw_key`` or each manifest's ``run_id``.
    """
    spark, origins = snapshot.spark, snapshot.origins
    commits_df = stream_files(
        spark, BINARY_FILE_SCHEMA, origins[-1], VERSION_FOLDER, "binaryFile"
    )
    version = regexp_extract("path", r"(\d+)\.json$", 1).cast("long")
    streams = [commits_df.select(version.alias("version"))]
    for table in RAW_ENVELOPES, RUN_MANIFESTS:
        table_df = stream_files(spark, table.ddl, origins[0], f"{table.name}.parquet")
        streams.append(table_df.select(*table.key))
    for origin in origins:
        streams.append(
            stream_files(spark, "run_id string", origin, MANIFEST_FOLDER, "json")
        )
    return union_all(streams)


def read_arrivals(
    snapshot: Snapshot, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Resolve a batch of notifications to envelope ``raw_key`` and manifest ``run_id`` values."""
    store, batch_df = Store(snapshot.spark, snapshot.origins[-1]), materialise(batch_df)
    min_version, max_version = batch_df.agg(F.min("version"), F.max("version")).first()

    def read_keys(table: Table) -> DataFrame:
        keys_df = batch_df.select(*table.key).dropna()
        if min_version is None:
            return keys_df
        return keys_df.union(
            store.written_by(table, range(min_version, max_version + 1)).select(
                *table.key
            )
        )

    return read_keys(RAW_ENVELOPES), read_keys(RUN_MANIFESTS)


def read_json_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Read manifests from JSON Lines files, failing on malformed records.

    The files are read as text because Spark's JSON reader fails on some pushed-down filters.
    """
    lines_df = spark.read.text(folder, recursiveFileLookup=True).filter(
        trim("value") != ""
    )
    manifest = from_json("value", RUN_MANIFESTS.ddl, {"mode": "FAILFAST"})
    return lines_df.select(inline(array(manifest)))


def read_json_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read envelopes from the JSON Lines files under ``folder``.

    Also accepts the ``partition`` and ``offset`` field names that Kafka consumers write. Records
    are deduplicated by key, keeping the latest by ``ingested_at``.
    """
    reader = spark.read.schema(f"{RAW_ENVELOPES.ddl}, partition int, offset bigint")
    json_df = reader.json(folder, mode="FAILFAST", recursiveFileLookup=True)
    position_cols = {
        "partition_no": coalesce("partition_no", "partition"),
        "offset_no": coalesce("offset_no", "offset"),
    }
    envelopes_df = json_df.withColumns(position_cols).select(*RAW_ENVELOPES.columns)
    return last_by_key(envelopes_df, RAW_ENVELOPES.key, ["ingested_at"])


def read_by_key_ranges(
    snapshot: Snapshot, table: Table, keys_df: DataFrame
) -> DataFrame:
    """Read a superset of the table's rows whose ``raw_key`` is in ``keys_df``.

    The keys of a run or micro-batch form a few ranges on a few dates. The dates prune partitions
    and the ranges prune row groups, so the cost scales with the keys rather than the lake size.
    Falls back to a full table scan if the keys span too many ranges.
    """
    date_col = key_date("raw_key").cast("string")
    key_prefix = substring_index("raw_key", "/", 4)
    key_ranges = (
        keys_df.filter(isnotnull("raw_key"))
        .groupBy(date_col.alias("day"), key_prefix)
        .agg(
            F.min("raw_key").alias("low"),
            F.max("raw_key").alias("high"),
            count("*").alias("size"),
        )
        .take(MAX_KEY_RANGES + 1)
    )
    if len(key_ranges) > MAX_KEY_RANGES:
        return snapshot.read(table)
    dates = sorted({row.day for row in key_ranges})
    key_count = sum(row.size for row in key_ranges)
    df = snapshot.read(table, {f"raw_date={date}" for date in dates})
    key_col = col("raw_key")
    if len(key_ranges) <= MAX_PUSHED_KEY_RANGES and is_worth_filtering(df, key_count):
        predicate = any_of(key_col.between(row.low, row.high) for row in key_ranges)
    else:
        predicate = date_col.isin(dates)
    return prefilter(df.filter(predicate), keys_df, ["raw_key"], key_count)


def filter_new_rows(snapshot: Snapshot, table: Table, df: DataFrame) -> DataFrame:
    """Return rows whose key (which includes ``raw_key``) is not stored, computing ``df`` once."""
    if snapshot.is_empty(table):
        return df
    df = materialise(df)
    existing_keys_df = read_by_key_ranges(snapshot, table, df).select(*table.key)
    return df.join(existing_keys_df, list(table.key), "left_anti")
