"""Tests that substring deduplication matches a brute-force sliding-window search."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tarmac.llm.queries import repeated_passages
from tarmac.llm.repeats import longest_previous_factors, remove_repeated_substrings
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_df,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side


def deduplicate_brute_force(
    docs: list[tuple], min_length: int
) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def assert_matches_brute_force(spark, texts: list, min_length: int, **options) -> None:
    docs = list(enumerate(texts, start=-3))
    random.Random(0).shuffle(docs)
    rows = remove_repeated_substrings(
        create_df(spark, docs), min_length, **options
    ).collect()
    actual = {row.doc_id: (list(map(tuple, row.spans)), row.kept) for row in rows}
    assert actual == deduplicate_brute_force(docs, min_length)


@pytest.mark.parametrize("at_least", [1, 3, 6])
def test_longest_previous_factors_match_brute_force(at_least):
    rng = np.random.default_rng(at_least)
    for count in 1, 2, 3, 17, 200:
        suffixes = rng.integers(0, 2, (count, 6), np.uint8)
        positions = rng.permutation(count)
        expected = []
        for suffix, position in zip(suffixes, positions):
            earlier_suffixes = suffixes[positions < position]
            prefix_lengths = (
                len(os.path.commonprefix([bytes(suffix), bytes(e)]))
                for e in earlier_suffixes
            )
            expected.append(
                longest
                if (longest := max(prefix_lengths, default=0)) >= at_least
                else 0
            )
        assert (
            longest_previous_factors(suffixes, positions, at_least).tolist() == expected
        )


def test_keeps_99_byte_match_and_removes_100_byte_match(spark):
    passage = generate_text(random.Random(1), 40)[:100]
    docs = [(1, f"<{passage}>"), (2, f"[{passage[:99]}]"), (3, f"({passage})")]
    rows = (
        remove_repeated_substrings(create_df(spark, docs)).orderBy("doc_id").collect()
    )
    assert [row.kept.decode() for row in rows] == [docs[0][1], docs[1][1], "()"]
    assert [row.spans for row in rows] == [[], [], [(1, 101)]]


@pytest.mark.parametrize("hot_count", [4096, 3])
def test_handles_duplicates_shared_passages_and_edge_cases(spark, hot_count):
    rng = random.Random(2)
    passage = generate_text(rng, 60)
    short_passage = generate_text(rng, 14)[:60]
    texts = [
        f"{generate_text(rng, rng.randint(0, 50))} {passage} {generate_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += [texts[5]] * 30 + [
        None,
        "",
        "short",
        short_passage,
        short_passage,
        short_passage + short_passage,
        "\0" * 250,
    ]
    texts += [
        "ab" * 51,
        "abc" * 400,
        "é" * 50,
        "xé" + "é" * 70,
        "日本語" * 40,
        "a" * 100,
        "a" * 101,
    ]
    assert_matches_brute_force(spark, texts, 100, hot_count=hot_count)


@pytest.mark.parametrize("length", [1, 2, 7, 12, 30])
def test_handles_dense_matches_across_minimum_lengths(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randint(0, 150))) for _ in range(40)
    ]
    assert_matches_brute_force(spark, texts, length, hot_count=20)


def test_removes_distant_repeats_within_long_text(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 3000)
    assert_matches_brute_force(
        spark,
        [f"{passage} {generate_text(rng, 60_000)} {passage}", "ha " * 40_000],
        100,
    )


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    text = generate_text(random.Random(4), 50)
    docs_df = create_df(
        spark, [(7, text), (7, text), (None, text), (9, text + "!"), (9, None)]
    )
    rows = remove_repeated_substrings(
        with_clashing_columns(docs_df).withColumn("kept", lit(1))
    ).collect()
    assert sorted(((row.doc_id or 99), row.kept) for row in rows) == [
        (7, text.encode()),
        (7, text.encode()),
        (9, b""),
        (9, b"!"),
        (99, b""),
    ]
    assert_clashing_columns_preserved(rows)


def test_treats_heavily_duplicated_row_as_one_document(spark):
    text = generate_text(random.Random(5), 50)
    docs_df = spark.range(50_000).select(
        lit(1).alias("doc_id"), lit(text + text).alias("text")
    )
    assert remove_repeated_substrings(docs_df).groupBy("kept").count().collect() == [
        (text.encode(), 50_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_df(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = run_duckdb_query(data_dir, "SELECT doc_id, text FROM documents")
    expected = []
    for doc_id, (spans, retained_bytes) in deduplicate_brute_force(docs, 100).items():
        num_removed = sum(stop - start for start, stop in spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc_id, len(retained_bytes) + num_removed, num_removed, len(spans), digest)
        )
    assert sorted(repeated_passages(spark, data_dir).collect()) == expected
