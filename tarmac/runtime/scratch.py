"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet rather than cached: they outlive lost executors, every reader scans
only its own columns, and Spark plans the next joins from their real size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tarmac.runtime.concurrency import run_concurrently
from tarmac.runtime.files import Location

_current_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Return a unique folder path, deleted when the enclosing ``scope`` or application ends."""
    parent = _current_scope.get()
    if parent is None:
        parent = _make_folder(spark)
        parent.delete_on_exit()
    return parent / f"{prefix}-{uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block when the block exits."""
    folder = _make_folder(spark)
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.delete()


def materialise(
    rows: DataFrame, folder: Location | None = None, packed: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, truncating their lineage.

    If the result must outlive a ``scope``, pass a ``folder`` allocated before entering it.
    ``packed`` uses zstd, roughly halving the size; use it for large data that is never broadcast.
    """
    spark = rows.sparkSession
    path = str(folder or new_scratch_folder(spark, "rows"))
    # Disabling dictionary encoding speeds up the write and makes file size a better estimate of
    # whether the data is small enough to broadcast.
    writer = rows.write.option("parquet.enable.dictionary", "false")
    writer.parquet(path, compression="zstd" if packed else None)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialise independent DataFrames concurrently."""
    actions = {index: partial(materialise, df) for index, df in enumerate(dfs)}
    return list(run_concurrently(dfs[0].sparkSession, actions).values())


def _make_folder(spark: SparkSession) -> Location:
    folder = Location.of(spark, get_checkpoint_folder(spark)) / f"tarmac-{uuid4().hex}"
    folder.make_folder()
    return folder
