"""Versioned Parquet tables with atomic multi-table commits.

A job writes its changed rows as a new layer of each table, then publishes a small version file,
such as ``_versions/000000000007.json``, that lists the layers of all tables.

Readers pin one version, so they never see a partial commit, and an interrupted job leaves only
unreferenced files. A table not listed in any version is read from ``<table>.parquet``, so any
directory of such files is a valid store. Published files are never modified or deleted.
"""

import json
import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarmac.runtime import scratch
from tarmac.runtime.concurrency import run_concurrently
from tarmac.runtime.files import Location
from tarmac.sources.layers import (
    Contents,
    Layer,
    read_current_rows,
    compact_all_layers,
    write_changes,
)
from tarmac.tables import Table

LOG = logging.getLogger(__name__)

VERSION_FOLDER = "_versions"


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table between this job's read and its commit."""


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of all tables in a store at one version.

    ``origins`` holds the root paths of the stores this one was forked from, followed by its own.
    """

    spark: SparkSession
    version: int
    origins: tuple[str, ...]
    listed: Mapping[str, Contents]

    def contents(self, table: Table) -> Contents | None:
        """Return the table's file listing, or ``None`` if the table does not exist."""
        if table.name in self.listed:
            return self.listed[table.name]
        plain_path = f"{self.origins[0]}/{table.name}.parquet"
        return (
            Contents(plain_path)
            if Location.of(self.spark, plain_path).exists()
            else None
        )

    def is_empty(self, table: Table) -> bool:
        """Return whether the table was created but has never had rows written to it."""
        return self.listed.get(table.name) == Contents()

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table. If ``partitions`` is given, rows in other partitions may be pruned."""
        contents = self.contents(table)
        if contents is None:
            raise FileNotFoundError(
                f"There is no table {table.name} in {self.origins[-1]}"
            )
        if partitions is not None:
            contents = contents.within(partitions)
        if contents.plain and not contents.layers:
            return self.spark.read.schema(table.ddl).parquet(contents.plain)
        return read_current_rows(self.spark, table, contents).select(*table.columns)


def mark_inserts(df: DataFrame) -> DataFrame:
    """Mark rows as inserts for ``Store.commit``. Their keys must not already exist."""
    return df.withColumn("replaces", lit(False))


def mark_upserts(df: DataFrame) -> DataFrame:
    """Mark rows as upserts for ``Store.commit``, replacing any stored row with the same key."""
    return df.withColumn("replaces", lit(True))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from the same snapshot of ``data_dir``."""
    snapshot = Store(spark, data_dir).snapshot()
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the latest version of a table in ``data_dir``."""
    return Store(spark, data_dir).snapshot().read(table)


class Store:
    """A directory of tables. Writes require a file system that supports exclusive file creation."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location.of(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in scratch space."""
        return cls(spark, str(scratch.new_scratch_folder(spark, "store")))

    @classmethod
    def fork(
        cls, spark: SparkSession, source_root: str, root: str | None = None
    ) -> "Store":
        """Create a shallow clone of the store at ``source_root`` that never writes to the source.

        No data is copied. The fork is created in scratch space unless ``root`` is given.
        """
        store = cls(spark, root) if root else cls.temporary(spark)
        snapshot = cls(spark, source_root).snapshot()
        if not store._write_version(
            1, (*snapshot.origins, str(store.root)), snapshot.listed
        ):
            raise FileExistsError(f"{store.root} already holds a store")
        return store

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        if version is None:
            version = self._newest_version()
        if version == 0:
            return Snapshot(self.spark, 0, (str(self.root),), {})
        metadata = json.loads(self._version_file(version).read_text())
        table_contents = {
            name: Contents(
                entry["plain"], tuple(Layer(**layer) for layer in entry["layers"])
            )
            for name, entry in metadata["tables"].items()
        }
        return Snapshot(self.spark, version, tuple(metadata["origins"]), table_contents)

    def written_by(self, table: Table, versions: range) -> DataFrame:
        """Return the rows written by the given commits, including older rows they rewrote."""
        old_layers, new_layers = (
            self.snapshot(version).listed.get(table.name, Contents()).layers
            for version in (versions[0] - 1, versions[-1])
        )
        added = Contents(
            layers=tuple(layer for layer in new_layers if layer not in old_layers)
        )
        return read_current_rows(self.spark, table, added).select(*table.columns)

    def create_missing(self, tables: Sequence[Table]) -> Snapshot:
        """Create any tables that do not exist, leaving existing ones unchanged."""
        while True:
            current = self.snapshot()
            missing = {
                table.name: Contents()
                for table in tables
                if not current.contents(table)
            }
            if not missing:
                return current
            self._write_version(
                current.version + 1, current.origins, {**current.listed, **missing}
            )

    def commit(
        self,
        base: Snapshot,
        changes: Mapping[Table, DataFrame],
        anew: Collection[Table] = (),
        verify: Callable[[Snapshot], None] | None = None,
    ) -> Snapshot:
        """Atomically commit changes to several tables and return the new snapshot.

        Each DataFrame must have its table's columns, at most one row per key, and a boolean
        ``replaces`` column that is true if the key may already exist. ``base`` is the snapshot the
        changes were computed from. If any target table has changed since, nothing is published.
        Tables in ``anew`` are overwritten with the given rows. ``verify`` receives the pending
        snapshot before it is visible to readers and can abort the commit by raising an error.
        """
        self.root.require_exclusive_creation()

        def write_table(table: Table) -> Contents:
            existing = None if table in anew else base.contents(table)
            return write_changes(
                self.root / table.name, table, existing or Contents(), changes[table]
            )

        write_tasks = {table.name: partial(write_table, table) for table in changes}
        updates = run_concurrently(self.spark, write_tasks)
        if verify:
            verify(replace(base, listed={**base.listed, **updates}))
        return self._publish(base, updates)

    def consolidate(self, tables: Iterable[Table]) -> Snapshot:
        """Compact any of the given tables that are fragmented, without changing their rows."""
        base, updates = self.snapshot(), {}
        for table in tables:
            existing = base.contents(table)
            if existing and len(existing.layers) + bool(existing.plain) > 1:
                updates[table.name] = compact_all_layers(
                    self.spark, self.root / table.name, table, existing
                )
        return self._publish(base, updates)

    def _publish(self, base: Snapshot, updates: Mapping[str, Contents]) -> Snapshot:
        """Publish on top of the latest version; fail if an updated table changed since ``base``."""
        current = base
        while True:
            version = current.version + 1
            table_contents = {**current.listed, **updates}
            if self._write_version(version, current.origins, table_contents):
                LOG.info("Published version %d with %s", version, ", ".join(updates))
                return Snapshot(self.spark, version, current.origins, table_contents)
            current = self.snapshot()
            conflicts = [
                name
                for name in updates
                if current.listed.get(name) != base.listed.get(name)
            ]
            if conflicts:
                raise ConcurrentModificationError(
                    f"Another job has changed {', '.join(conflicts)}"
                )

    def _version_file(self, version: int) -> Location:
        return self.root / f"{VERSION_FOLDER}/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by binary search. Versions have no gaps, so no listing is needed."""
        low, high = 0, 1
        while self._version_file(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._version_file(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def _write_version(
        self,
        version: int,
        origins: Sequence[str],
        table_contents: Mapping[str, Contents],
    ) -> bool:
        """Atomically create a version file. Return False if another job created it first."""
        tables = {name: asdict(contents) for name, contents in table_contents.items()}
        metadata_json = json.dumps({"origins": origins, "tables": tables}, indent=1)
        return self._version_file(version).create_atomically(self.spark, metadata_json)
