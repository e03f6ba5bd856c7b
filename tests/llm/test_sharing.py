"""Shared key detection is exact for both hot and non-hot keys."""

import random
from collections import Counter

import numpy as np
import pytest

from tarmac.llm.support.frames import (
    SHUFFLE_CLEANUP_CONF,
    collect_most_frequent,
    stored,
)
from tarmac.llm.support.sharing import MAX_FAN_OUT, find_shared_keys
from tests.llm.corpus import create_df


@pytest.mark.parametrize(
    ("hot_count", "fan_out"),
    [(10**6, MAX_FAN_OUT), (50, MAX_FAN_OUT), (10**6, 3), (50, 2)],
)
def test_finds_exactly_the_shared_keys_per_owner(spark, hot_count, fan_out):
    def extract_keys(batch):
        pairs = [
            (row, int(n))
            for row, text in enumerate(batch.to_pylist())
            for n in text.split()
        ]
        return tuple(np.array(pairs, np.int64).reshape(-1, 2).T)

    rng = random.Random(1)
    pool = [rng.randint(-(2**63), 2**63 - 1) for _ in range(3000)]
    keys_by_owner = {
        owner: rng.sample(pool, rng.randint(0, 5)) + [7] * (owner % 3)
        for owner in range(900)
    }
    counts = Counter(key for keys in keys_by_owner.values() for key in keys)
    texts = [(owner, " ".join(map(str, keys))) for owner, keys in keys_by_owner.items()]
    texts = create_df(spark, texts, "owner long, text string")
    rows = find_shared_keys(texts, extract_keys, hot_count, fan_out).collect()

    expected = {
        owner: sorted({k for k in keys if counts[k] > 1})
        for owner, keys in keys_by_owner.items()
    }
    assert {row.owner: sorted(key for key, _ in row.shared) for row in rows} == {
        owner: keys for owner, keys in expected.items() if keys
    }
    reported_counts = {tuple(entry) for row in rows for entry in row.shared}
    assert len(reported_counts) == len(dict(reported_counts))
    estimated_keys = [key for key, count in reported_counts if count != counts[key]]
    assert estimated_keys == ([7] if hot_count == 50 else [])


def test_collect_most_frequent_respects_limit(spark):
    counts_df = create_df(
        spark, enumerate([1] * 50 + [10] * 5 + [1000]), "key long, count long"
    )
    row_counts = [
        collect_most_frequent(counts_df, limit).num_rows for limit in (0, 5, 6, 55, 56)
    ]
    assert row_counts == [0, 1, 6, 6, 56]


def test_stored_preserves_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert stored(spark.range(5).repartition(2)).count() == 5
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_value


def test_stored_coalesces_output_files_unless_bulky(spark, configured):
    cores = spark.sparkContext.defaultParallelism
    configured({"spark.sql.shuffle.partitions": 8 * cores})
    configured({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(10_000).repartition("id")
    coalesced_df = stored(df)
    bulky_df = stored(df, bulky=True)
    assert (len(coalesced_df.inputFiles()), len(bulky_df.inputFiles())) == (
        cores,
        8 * cores,
    )
    assert sorted(coalesced_df.collect()) == sorted(bulky_df.collect())
