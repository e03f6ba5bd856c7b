"""Tests for atomic commits and snapshot isolation."""

import os
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tarmac.runtime import scratch
from tarmac.runtime.files import Location
from tarmac.sources.store import Store
from tarmac.tables import Layout, Table
from tests.support.comparing import index_by_key

LEFT_TABLE = Table("left_side", ("id",), {"id": "int", "value": "int"})
PARITY_LAYOUT = Layout(
    folders=lambda: {"parity": col("id") % 2}, block=lambda: col("id") < 20
)
RIGHT_TABLE = Table("right_side", ("id",), LEFT_TABLE.columns, PARITY_LAYOUT)


def read_values_by_id(snapshot, table) -> dict:
    return index_by_key(snapshot.read(table), "id", "value")


def test_concurrent_atomic_create_succeeds_for_exactly_one_writer(spark, tmp_path):
    barrier = threading.Barrier(2)
    files = [Location.of(spark, tmp_path / str(i)) for i in range(400)]

    def create_files(text: str) -> list[bool]:
        return [
            barrier.wait(30) >= 0 and file.create_atomically(spark, text)
            for file in files
        ]

    with ThreadPoolExecutor() as pool:
        short_results, long_results = pool.map(create_files, ["short", "rather longer"])
    assert short_results == [not created for created in long_results]
    assert [file.read_text() == "short" for file in files] == short_results
    assert len(list(tmp_path.iterdir())) == len(files)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="left_side"):
        Store(spark, str(tmp_path)).snapshot().read(LEFT_TABLE)


def test_scope_removes_only_its_own_scratch_data(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_folder = scratch.new_scratch_folder(spark, "kept")
    with scratch.scope(spark):
        [scoped_df] = scratch.materialise_all(spark.range(3))
        unscoped_df = scratch.materialise(scoped_df, unscoped_folder)
    assert not any(file.exists() for file in get_input_paths(scoped_df))
    assert unscoped_df.count() == 3
    assert get_input_paths(unscoped_df)[0].is_relative_to(
        scratch.get_checkpoint_folder(spark).removeprefix("file:")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)
