"""Tests that pruned top-k search matches brute force while scoring far fewer pairs."""

import numpy as np
import pytest

from tarmac.llm.inner_products import PrunedSearch, quantise, top_inner_products
from tarmac.llm.queries import top_neighbours
from tarmac.llm.statements import TOP_NEIGHBOURS_SQL
from tests.llm.corpus import create_df, run_duckdb_query, with_clashing_columns

pytestmark = pytest.mark.side_by_side
VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, v, -s) for rank, (s, v) in enumerate(scored[:k], start=1)
        ]
    return results


def collect_top_k(
    spark, queries: list[tuple], candidates: list[tuple], k: int, **options
) -> list[tuple]:
    dfs = (
        with_clashing_columns(create_df(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    )
    return sorted(top_inner_products(*dfs, k, **options).collect())


@pytest.mark.parametrize(
    ("dimension", "spread", "block_numbers"),
    [(2, 2, 2**21), (16, 100, 2**21), (8, 3, 100)],
)
def test_handles_ties_and_varying_norms_across_block_sizes(
    spark, dimension, spread, block_numbers
):
    rng = np.random.default_rng(dimension)
    vectors = rng.integers(-spread, spread + 1, (900, dimension)) * rng.integers(
        0, 5, (900, 1)
    )
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist()))
    result = collect_top_k(spark, rows[:30], rows, 5, block_numbers=block_numbers)
    assert result == brute_force_top_k(rows[:30], rows, 5)


def test_pruning_skips_most_pairs():
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((20_000, 32)) * 300 * 0.8 ** np.arange(32)).astype(
        np.int64
    )
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    queries = vectors[::200]
    search = PrunedSearch(-1 - np.arange(100), queries, vectors, k=5)
    search.offer(np.arange(20_000), vectors)
    expected_scores = -np.sort(-(queries @ vectors.T), axis=1)[:, :5]
    assert search.best()["score"].to_pylist() == expected_scores.ravel().tolist()
    assert search.scored_pairs < 0.02 * 100 * 20_000


def test_finds_high_norm_vector_after_low_norm_vectors():
    vectors = np.array([[5, 0], [1, 0], [1, 0], [9, 0]])
    search = PrunedSearch(np.array([-1]), np.array([[1, 0]]), vectors, k=1)
    search.offer(np.arange(4), vectors)
    assert search.best().to_pylist() == [{"query_id": -1, "vec_id": 3, "score": 9}]


def test_handles_nulls_duplicates_and_mixed_dimensions(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-3, -4]),
        (2, [-3, -4]),
        (3, []),
        (4, [0, 0]),
        (5, [2, 0, 9]),
    ]
    rows = [*valid_rows, (6, None), (7, [1, None]), (None, [9, 9])]
    assert collect_top_k(spark, rows, rows, 9) == brute_force_top_k(
        list(dict(valid_rows).items()), valid_rows, 9
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(1, [2**60, 0]), (2, [2**60, 1]), (3, [2**60, -1]), (4, [-(2**62), 2**62])]
    assert collect_top_k(spark, [(0, [4, 1]), (9, [0, 4])], rows, 1) == [
        (0, 1, 2, 2**62 + 1),
        (9, 1, 4, 2**63 - 1),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row = [(1, [1])]
    for queries, candidates in (
        ([], []),
        (single_row, []),
        ([], single_row),
        (single_row, single_row),
    ):
        assert collect_top_k(spark, queries, candidates, 5) == []


def test_quantise_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [
        ([0.999, -0.001, 0.0],),
        ([float("nan")],),
        ([float("-inf")],),
        ([None],),
        (None,),
    ]
    result = (
        create_df(spark, rows, "e array<float>").select(quantise("e", 256)).collect()
    )
    assert [row[0] for row in result] == [[255, -1, 0], None, None, None, None]


def test_matches_reference_sql_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = run_duckdb_query(data_dir, TOP_NEIGHBOURS_SQL)
    assert sorted(top_neighbours(spark, data_dir).collect()) == sorted(expected)
