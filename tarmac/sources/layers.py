"""Merge-on-read tables stored as Parquet layers, each holding the rows that one commit changed.

::

    flights/layer=000000000003-<id>/change=insert/part-*.parquet
    flights/layer=000000000003-<id>/change=update/part-*.parquet

A job writes only its changes instead of rewriting the table. A read scans all layers and drops rows
whose key is updated in a later layer; an insert-only table needs no join.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.keyed import get_shuffle_partitions, union_all
from tarmac.runtime.files import Location
from tarmac.tables import Table

COMPACTION_LAYER_THRESHOLD = 8

# Prevents the rewrite of a large table from stalling a commit and any stream waiting on it.
MAX_COMPACTION_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Layer:
    """One commit's rows. ``parts`` lists its paths down to the table's first partition column."""

    table_folder: str
    name: str
    size: int
    parts: Sequence[str]


@dataclass(frozen=True)
class Contents:
    """A table's files: an optional plain Parquet base table plus its layers, oldest first."""

    plain: str | None = None
    layers: tuple[Layer, ...] = ()

    def within(self, partitions: Collection[str]) -> "Contents":
        """Prune each layer to the given partitions, avoiding file listing for the rest."""
        layers = _prune_partitions(
            self.layers, lambda path: path.rpartition("/")[2] in partitions
        )
        return Contents(self.plain, layers)


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return spark.range(0).limit(0).select().to(StructType.fromDDL(table.ddl))


def read_current_rows(
    spark: SparkSession, table: Table, contents: Contents
) -> DataFrame:
    """Read the rows not superseded by a later layer, with ``layer`` and ``change`` columns."""
    scans = _scan_layers(spark, table, contents.layers)
    if contents.plain or not scans:
        reader = spark.read.schema(table.ddl)
        base_df = (
            reader.parquet(contents.plain)
            if contents.plain
            else empty_table(spark, table)
        )
        scans.append(base_df.withColumns({"layer": lit(""), "change": lit("insert")}))
    df = union_all(scans)

    delta_layers = contents.layers if contents.plain else contents.layers[1:]
    update_layers = _prune_partitions(
        delta_layers, lambda path: path.startswith("change=update")
    )
    if not update_layers:
        return df
    keys_df = union_all(_scan_layers(spark, table, update_layers)).select(
        *table.key, "layer"
    )
    updates_df = broadcast_if_small(keys_df)
    join_conditions = [
        col(f"stored.{column}") == col(f"newer.{column}") for column in table.key
    ]
    join_conditions.append(col("stored.layer") < col("newer.layer"))
    return df.alias("stored").join(
        updates_df.alias("newer"), join_conditions, "left_anti"
    )


def write_changes(
    folder: Location, table: Table, contents: Contents, df: DataFrame
) -> Contents:
    """Write ``df`` as a new layer, and compact small layers once enough have accumulated."""
    change_type = when(col("replaces"), "update").otherwise("insert")
    layers = (*contents.layers, *_write_layer(folder, table, contents, df, change_type))
    start = _find_compaction_start(layers)
    if start is not None:
        merged_df = read_current_rows(
            df.sparkSession, table, Contents(layers=layers[start:])
        )
        change_type = col("change") if start or contents.plain else lit("insert")
        layers = (
            *layers[:start],
            *_write_layer(folder, table, contents, merged_df, change_type),
        )
    return Contents(contents.plain, layers)


def compact_all_layers(
    spark: SparkSession, folder: Location, table: Table, contents: Contents
) -> Contents:
    """Rewrite the whole table as one layer, leaving no superseded rows to filter on read."""
    df = read_current_rows(spark, table, contents)
    return Contents(layers=_write_layer(folder, table, contents, df, lit("insert")))


def _write_layer(
    folder: Location,
    table: Table,
    contents: Contents,
    df: DataFrame,
    change_type: Column,
) -> tuple[Layer, ...]:
    """Write a layer named to sort after those in ``contents``; return ``()`` if ``df`` is empty."""
    sequence_no = (
        int(contents.layers[-1].name.partition("-")[0]) + 1 if contents.layers else 1
    )
    name = f"{sequence_no:012d}-{uuid4().hex}"
    target = folder / f"layer={name}"
    partition_cols = table.layout.folders() if table.layout else {}

    df = df.select(*table.columns, change_type.alias("change"))
    df = df.to(StructType.fromDDL(f"{table.ddl}, change string"))
    if partition_cols:
        df = df.repartition(get_shuffle_partitions(df), table.layout.block())
        df = df.withColumns(partition_cols).sortWithinPartitions(
            "change", *partition_cols, *table.key
        )
    df.write.partitionBy("change", *partition_cols).parquet(
        str(target), compression="zstd"
    )

    paths = sorted(child for child in target.children() if child.startswith("change="))
    if not paths:
        target.delete()
        return ()
    if partition_cols:
        paths = sorted(
            f"{path}/{child}" for path in paths for child in (target / path).children()
        )
    return (Layer(str(folder), name, target.size(), paths),)


def _find_compaction_start(layers: Sequence[Layer]) -> int | None:
    """Return the index of the first layer to compact, or None if no layers qualify.

    A layer is rewritten only once the newer layers' total size reaches its own, so each row is
    rewritten a logarithmic number of times.
    """
    for start in range(len(layers) - COMPACTION_LAYER_THRESHOLD + 1):
        size = layers[start].size
        newer_size = sum(layer.size for layer in layers[start + 1 :])
        if size <= newer_size and size + newer_size <= MAX_COMPACTION_BYTES:
            return start
    return None


def _prune_partitions(
    layers: Sequence[Layer], predicate: Callable[[str], bool]
) -> tuple[Layer, ...]:
    pruned = (
        replace(layer, parts=list(filter(predicate, layer.parts))) for layer in layers
    )
    return tuple(layer for layer in pruned if layer.parts)


def _scan_layers(
    spark: SparkSession, table: Table, layers: Sequence[Layer]
) -> list[DataFrame]:
    """Return one scan per table folder; a fork has layers in its source's folder and its own."""
    return [
        spark.read.schema(f"{table.ddl}, layer string, change string")
        .option("basePath", base)
        .parquet(
            *(
                f"{base}/layer={layer.name}/{path}"
                for layer in group
                for path in layer.parts
            )
        )
        for base, group in groupby(layers, key=lambda layer: layer.table_folder)
    ]
