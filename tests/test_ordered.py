"""Sliced window operators match plain Spark window functions."""

import time

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array, struct

from tarmac.operators import ordered
from tarmac.operators.ordered import (
    highest,
    latest,
    with_preceding_aggregates,
    total,
    with_row_number,
)
from tests.support.comparing import assert_same_rows, get_final_plan


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_ROWS_PER_SLICE", 100)


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed rows: a third share one key, a sixth have a null key, most values are null."""
    return spark.range(6000).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 500) END AS key",
        "IF(id % 11 = 0, NULL, string(pmod(hash(id), 40))) AS moment",
        "IF(pmod(hash(id, 1), 200) = 0, hash(id, 2), NULL) AS value",
    )


@pytest.mark.parametrize(
    "keys", [["key"], [], ["key", "moment"]], ids=["hot", "overall", "even"]
)
def test_preceding_aggregates_match_plain_window(rows, keys):
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    frame_clause = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window = f"OVER ({partition_clause} ORDER BY moment, id {frame_clause})"
    expected_df = rows.selectExpr(
        "*",
        f"coalesce(sum(value) {window}, 0) AS so_far",
        f"max(value) {window} AS peak",
        f"last(value, true) {window} AS previous",
    )
    aggregates = {
        "so_far": total("value"),
        "peak": highest("value"),
        "previous": latest("value"),
    }
    assert_same_rows(
        with_preceding_aggregates(rows, keys, ["moment", "id"], **aggregates),
        expected_df,
    )


@pytest.mark.parametrize("partitions", [1, 300])
def test_row_numbers_are_contiguous_for_any_shuffle_partition_count(
    spark, configured, partitions
):
    configured({"spark.sql.shuffle.partitions": partitions})
    numbered_df = with_row_number(spark.range(100_000), [], [-col("id")], "place")
    assert numbered_df.filter("place = 100000 - id").count() == 100_000


def test_planning_scales_to_thousands_of_slice_boundaries(spark, monkeypatch):
    boundaries_df = spark.range(0, 50_000, 10).select(struct("id").alias("cut"))
    boundary_array_df = boundaries_df.agg(
        lit(0).alias("_group"), sort_array(collect_list("cut"))
    )
    monkeypatch.setattr(
        ordered,
        "_draw_cuts",
        lambda _df: boundary_array_df.toDF("_group", "_cuts").toArrow(),
    )
    mismatched_df = with_row_number(spark.range(50_000), [], ["id"], "place").filter(
        "place != id + 1"
    )
    start_time = time.monotonic()
    assert mismatched_df.isEmpty()
    assert get_final_plan(mismatched_df).count("CASE WHEN") < 50
    assert time.monotonic() - start_time < 90


def test_only_hot_keys_are_split_into_small_slices(rows):
    keyed_df = rows.selectExpr("key", "struct(key) AS _group", "struct(id) AS _order")
    sliced_df = ordered._assign_slices(keyed_df, ordered._draw_cuts(keyed_df))
    slices = sliced_df.filter("_is_cut").groupBy("key", "_slice").count().collect()
    assert {row.key for row in slices} == {"hot", None}
    slice_sizes = [row["count"] for row in slices if row.key == "hot"]
    assert sum(slice_sizes) == 2000
    assert len(slice_sizes) > 5 and max(slice_sizes) < 500
