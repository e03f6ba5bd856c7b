"""Skew-aware joins match plain joins without sending all rows of a hot key to one task."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tarmac.operators import joins
from tarmac.operators.keyed import aggregate_by
from tests.support.comparing import assert_same_rows, get_final_plan

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
}
AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame: a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id END AS key"
    return spark.range(30_000).selectExpr(key_expr, "md5(string(id)) AS row_id")


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_lookup_join_allows_skew_optimization_between_aggregations(
    rows, configured, how
):
    configured(NO_BROADCAST_CONF | AGGRESSIVE_SKEW_JOIN_CONF)
    joined_df = joins.lookup_join(
        rows, aggregate_by(rows, ["key"], size=count("*")), ["key"], how
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(*map(F.max, joined_df.columns))
    )


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_balances_partitions_and_matches_plain_join(
    spark, rows, configured, monkeypatch, how
):
    configured(NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": False})
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 0)
    lookup_df = spark.range(0, 30_000, 4).selectExpr("id AS key", "-id AS value")

    joined_df = joins.salted_lookup_join(rows, lookup_df, ["key"], "row_id", how)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_lookup_join_rejects_mismatched_key_types(spark, rows):
    with pytest.raises(TypeError, match="key is both bigint and int"):
        joins.lookup_join(rows, spark.range(3).selectExpr("int(id) AS key"), ["key"])


def test_prefilter_applies_only_to_large_tables_within_broadcast_key_limit(spark):
    small_df, large_df, huge_df, keys_df = map(spark.range, (100, 10**5, 10**12, 3))
    assert joins.prefilter(large_df, keys_df, ["id"], 3).count() == 3
    assert joins.prefilter(small_df, keys_df, ["id"], 3) is small_df
    assert (
        joins.prefilter(huge_df, keys_df, ["id"], joins.BROADCAST_KEY_LIMIT)
        is not huge_df
    )
    assert (
        joins.prefilter(huge_df, keys_df, ["id"], joins.BROADCAST_KEY_LIMIT + 1)
        is huge_df
    )


def test_broadcast_hint_applies_only_to_small_tables(spark):
    small_df = spark.range(100)
    huge_df = spark.range(10**12)
    assert joins.broadcast_if_small(small_df) is not small_df
    assert joins.broadcast_if_small(huge_df) is huge_df


def test_table_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    compressible_df = spark.range(40_000).selectExpr(
        "sha2(string(id), 256) AS id", "repeat('x', 2000) AS x"
    )
    compressible_df.write.parquet(str(tmp_path / "wordy"))
    lookup_df = spark.read.parquet(str(tmp_path / "wordy"))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*"))
        < joins.BROADCAST_BYTE_LIMIT
    )
    assert not joins.is_broadcastable(lookup_df)
    assert joins.is_broadcastable(lookup_df.select("id"))

    left_df = spark.range(10).selectExpr("sha2(string(id), 256) AS id")
    assert "Broadcast" in get_final_plan(left_df.join(lookup_df, "id", "left"))
    assert "Broadcast" not in get_final_plan(
        left_df.join(joins.broadcast_if_small(lookup_df), "id", "left")
    )
    assert "Broadcast" not in get_final_plan(
        joins.salted_lookup_join(left_df, lookup_df, ["id"], "id")
    )
