"""Tests that the Jaccard join yields the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tarmac.llm import jaccard
from tarmac.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tarmac.llm.queries import near_duplicate_documents
from tarmac.llm.statements import NEAR_DUPLICATE_DOCUMENTS_SQL
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_df,
    lowered_words,
    generate_text,
    reference_components,
    run_duckdb_query,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side


def build_shingle_sets(texts: list, width: int) -> list[set]:
    return [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(lowered_words, texts)
    ]


def links_among(shingle_sets: list[set], threshold: float) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and len(shingle_sets[a] & shingle_sets[b])
        >= Fraction(str(threshold)) * len(shingle_sets[a] | shingle_sets[b])
    ]


def assert_matches_brute_force(
    spark, texts: list, threshold: float = 0.8, width: int = 5, num_orderings: int = 3
):
    shingle_sets = build_shingle_sets(texts, width)
    edges = links_among(shingle_sets, threshold)
    expected = reference_components(range(len(texts)), edges)
    actual_df = cluster_near_duplicates(
        create_df(spark, enumerate(texts)), threshold, width, num_orderings
    )
    expected_rows = [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in expected.items()
    ]
    assert sorted(actual_df.drop("text").collect()) == expected_rows
    return expected


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 2)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[: size + 4]) for size in (125, 100, 80, 63)]
    assert assert_matches_brute_force(spark, texts) == {0: 0, 1: 0, 2: 0, 3: 3}


def test_handles_short_and_empty_texts_and_case_and_whitespace_variants(spark):
    texts = [None, "", " \n", "", "a b", "A\tb ", "a b c", "b a", "É", "é", "a\xa0b"]
    components = assert_matches_brute_force(spark, [*texts, "x " * 9, "x " * 5])
    assert {
        doc_id: component_id
        for doc_id, component_id in components.items()
        if doc_id != component_id
    } == {5: 4, 12: 11}


@pytest.mark.parametrize(
    ("threshold", "width", "orders"), [(0.8, 5, 3), (0.8, 5, 1), (0.5, 2, 4), (1, 3, 2)]
)
def test_clusters_edited_copies_with_shared_passage(spark, threshold, width, orders):
    rng = random.Random(width + orders)
    passage, texts = generate_text(rng, 60), []
    for _ in range(12):
        variants = [f"{generate_text(rng, rng.randint(3, 90))} {passage}"]
        for _ in range(rng.randint(0, 25)):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 5))
            )
        texts += variants
    rng.shuffle(texts)
    assert_matches_brute_force(spark, texts, threshold, width, orders)


def test_handles_dense_overlaps_from_small_vocabulary(spark):
    rng = random.Random(7)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(5, 11)))
        for _ in range(500)
    ]
    assert (
        50 < len(set(assert_matches_brute_force(spark, texts, width=1).values())) < 480
    )


def test_finds_all_similar_pairs_among_distinct_texts(spark):
    rng = random.Random(11)
    originals = [generate_text(rng, 120) for _ in range(3)]
    texts = sorted(
        {apply_random_edits(rng, text, rng.randint(0, 4)) for text in originals * 120}
    )
    shingle_sets = build_shingle_sets(texts, 5)
    duplicate_id = len(texts)
    pairs_df, members_df = find_similar_pairs(
        create_df(spark, enumerate([*texts, texts[3], None]))
    )
    assert sorted(pairs_df.collect()) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in links_among(shingle_sets, 0.8)
    ]
    assert dict(members_df.collect()) == {
        doc_id: doc_id for doc_id in range(duplicate_id)
    } | {duplicate_id: 3}


def test_long_texts_are_not_truncated(spark):
    rng = random.Random(8)
    prefix = generate_text(rng, 30_000)
    texts = [f"{prefix} {generate_text(rng, size)}" for size in (100, 200, 10_000)]
    assert assert_matches_brute_force(spark, texts) == {0: 0, 1: 0, 2: 2}


def track_candidate_pair_counts(monkeypatch) -> list[int]:
    """Return a list that records the distinct candidate pair count of each verification call."""
    original_verify = jaccard._verified
    pair_counts = []

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.select("a.node", "b.node").distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    return pair_counts


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = track_candidate_pair_counts(monkeypatch)
    rng = random.Random(9)
    original = generate_text(rng, 200)
    docs_df = create_df(
        spark, enumerate(apply_random_edits(rng, original, 1) for _ in range(2000))
    )
    assert cluster_near_duplicates(docs_df).agg(F.max("component_id")).first()[0] == 0
    assert sum(pair_counts) < 5 * 2000


def test_sparse_cluster_without_original_needs_few_comparisons(spark, monkeypatch):
    pair_counts = track_candidate_pair_counts(monkeypatch)
    rng = random.Random(13)
    words = generate_text(rng, 70).split()
    positions = (rng.randrange(len(words)) for _ in range(1200))
    texts = [
        " ".join([*words[:p], f"edit{n}", *words[p + 1 :]])
        for n, p in enumerate(positions)
    ]
    assert_matches_brute_force(spark, texts)
    assert sum(pair_counts) < 15 * len(texts)


def test_skips_pair_generation_for_pages_sharing_only_a_template(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard, "_pairs_with_strays", lambda *_: pytest.fail("Pages were paired")
    )
    rng = random.Random(12)
    template = generate_text(rng, 200)
    page_bodies = [
        f"page{i} {generate_text(rng, rng.randint(20, 45))}" for i in range(300)
    ]
    components = assert_matches_brute_force(
        spark, [f"{template} {text}" for text in page_bodies]
    )
    assert 100 < len(set(components.values())) < 290


def test_handles_null_and_duplicate_ids_and_clashing_columns(spark):
    rng = random.Random(10)
    text_a, text_b, text_c = (generate_text(rng, 100) for _ in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (6, text_a + " x"),
        (None, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
    ]
    docs_df = with_clashing_columns(create_df(spark, rows))
    clustered_rows = (
        cluster_near_duplicates(docs_df)
        .select("doc_id", "text", "component_id")
        .collect()
    )
    expected_components = [5, 5, 5, 5, 5, None, 8]
    assert sorted(map(tuple, clustered_rows), key=str) == sorted(
        ((*row, component_id) for row, component_id in zip(rows, expected_components)),
        key=str,
    )
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted((row[:2] for row in deduplicated_rows), key=str) == sorted(
        [rows[0], *rows[4:]], key=str
    )
    assert_clashing_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_df(spark, [])).collect() == []


def test_matches_reference_sql_on_sample_documents(spark, supplied):
    expected = run_duckdb_query(supplied, NEAR_DUPLICATE_DOCUMENTS_SQL)
    assert sorted(near_duplicate_documents(spark, supplied).collect()) == sorted(
        expected
    )
