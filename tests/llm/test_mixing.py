"""Tests that source mixing meets its target sizes and samples with the expected probabilities."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length, lit, log

from tarmac.llm.mixing import mix_sources, repeat_rows
from tarmac.llm.queries import source_mix
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_clashing_columns_preserved,
    create_df,
    run_duckdb_query,
    with_clashing_columns,
)
from tests.support.comparing import get_final_plan

pytestmark = pytest.mark.side_by_side
DOC_SIZE_SCHEMA = "doc_id long, source string, words long"


def compute_reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        size_per_weight = Fraction(
            sizes.total() - sum(targets.values()), sum(weights.values())
        )
        if not (
            capped_sources := [
                source
                for source in weights
                if size_per_weight * weights[source] > 3 * sizes[source]
            ]
        ):
            break
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets | {
        source: float(size_per_weight * weight) for source, weight in weights.items()
    }


def assert_matches_targets(docs: list[tuple], rows: list) -> None:
    source_by_doc_id = {d: s for d, s, _ in docs}
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, source, size in docs:
        sizes[source] += size or 0
    for row in rows:
        rows_by_source[source_by_doc_id[row.doc_id]].append(row)
    assert Counter((r.doc_id, r.size) for r in rows) == Counter(
        (d, n or 0) for d, _, n in docs
    )
    for source, target in compute_reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        abs_error = abs(sum(row.size * row.copies for row in source_rows) - target)
        assert abs_error <= max(row.size for row in source_rows) / 2 + 1e-6
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    rng = random.Random(1)
    counts = {
        "B": 2,
        "a": 28,
        "b": 400,
        "z": 80,
        "é": 60,
        "Ａ": 1,
        "𝄞": 90,
        "": 3,
        None: 50,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = [
        (d, source, rng.choice([None, 0, 5, 40, 300]))
        for d, source in enumerate(sources)
    ]
    docs += [docs[40]] * 5 + [(None, "b", 7), (-1, "hollow", 0), (-2, "b", 20_000)]
    mixed_df = mix_sources(
        create_df(spark, docs, DOC_SIZE_SCHEMA), col("words"), [5, 2, 1]
    )
    assert_matches_targets(docs, mixed_df.collect())


def test_mix_of_skewed_sources_is_independent_of_partitioning(spark):
    docs = [(d, "hot" if d % 3 else f"s{d % 7}", 1 + d * d % 97) for d in range(30_000)]
    baseline_rows, repartitioned_rows = (
        sorted(
            mix_sources(df, col("words"), [5, 2, 1], preference=log("words")).collect()
        )
        for df in (
            create_df(spark, docs, DOC_SIZE_SCHEMA),
            create_df(spark, docs[::-1], DOC_SIZE_SCHEMA).repartition(7),
        )
    )
    assert baseline_rows == repartitioned_rows
    assert_matches_targets(docs, baseline_rows)


def test_sampling_probability_is_proportional_to_preference(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id as doc_id", "'s' as source", "1 + id % 4 as merit"
    )
    mixed_df = mix_sources(docs_df, lit(10), [1], share=1.5, preference=col("merit"))
    sampling_rates = dict(mixed_df.groupBy("merit").agg(avg("copies") - 1).collect())
    assert sampling_rates == pytest.approx({1: 0.2, 2: 0.4, 3: 0.6, 4: 0.8}, abs=0.015)
    assert mixed_df.agg(F.sum("copies")).first()[0] == 60_000


def test_accepts_weights_table_and_repeats_rows(spark):
    docs_df = create_df(
        spark, [(1, "a", 10), (2, None, 10), (3, "unlisted", 10)], DOC_SIZE_SCHEMA
    )
    weight_rows = [("a", 0.5), (None, 0.25), ("absent", 9.0)]
    weights_df = create_df(spark, weight_rows, "source string, weight double")
    mixed_df = mix_sources(with_clashing_columns(docs_df), col("words"), weights_df)
    rows = repeat_rows(mixed_df, col("copies")).collect()
    assert sorted(row.doc_id for row in rows) == [1, 1, 2]
    assert_clashing_columns_preserved(rows, replaced=["size"])


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            create_df(spark, [], DOC_SIZE_SCHEMA), col("words"), [5, 2, 1]
        ).collect()
        == []
    )


def test_meets_targets_on_sample_documents(spark, supplied):
    docs = run_duckdb_query(supplied, "SELECT doc_id, source, text FROM documents")
    rows = source_mix(spark, supplied).collect()
    assert_matches_targets(
        [(d, source, len(WORD_PATTERN.findall(text))) for d, source, text in docs], rows
    )
    assert all(row.taken == row.size * row.copies for row in rows)


def test_computes_copy_counts_without_shuffling_texts(spark):
    docs = [(doc_id, f"s{doc_id % 3}", "word " * doc_id) for doc_id in range(100)]
    docs = create_df(spark, docs, "doc_id long, source string, text string")
    plan = get_final_plan(mix_sources(docs, length("text"), [5, 2, 1]))
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
