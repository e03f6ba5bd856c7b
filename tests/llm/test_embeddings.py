"""Tests of LSH near-duplicate search against brute-force pairwise cosine similarity."""

import numpy as np
import pytest

from tarmac.llm import embeddings
from tarmac.llm.embeddings import cluster_near_duplicate_vectors
from tarmac.llm.polytope import CrossPolytopeHash, normalise_vectors
from tarmac.llm.queries import near_duplicate_embeddings
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_df,
    reference_components,
    run_duckdb_query,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side
EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_near_duplicates(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), component_id)
        for vec_id, component_id in components.items()
    ]


def collect_near_duplicates(
    spark, vectors: np.ndarray, labels: np.ndarray, **options
) -> list[tuple]:
    df = create_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )
    return sorted(
        cluster_near_duplicate_vectors(df, **options)
        .drop("embedding", "label")
        .collect()
    )


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(
    ("dimension", "tile_side"), [(64, 512), (64, 8), (3, 16), (100, 512)]
)
def test_counts_each_link_in_clusters_once(spark, dimension, tile_side):
    rng = np.random.default_rng(dimension)
    centres = np.repeat(rng.standard_normal((40, dimension)), [400, *[4] * 39], axis=0)
    vectors = centres + rng.uniform(0, 0.35, (len(centres), 1)) * rng.standard_normal(
        centres.shape
    )
    vectors = np.vstack([vectors, vectors[:20], 3 * vectors[10:30]])
    labels = rng.integers(0, 2, len(vectors))
    result = collect_near_duplicates(
        spark, vectors, labels, recall=1 - 1e-6, tile_side=tile_side
    )
    assert result == brute_force_near_duplicates(vectors, labels)


def test_counts_large_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    original_tiles, row_counts = embeddings._tiles, []

    def spy_on_tiles(*args):
        row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(embeddings, "_tiles", spy_on_tiles)
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(64) + 0.08 * rng.standard_normal((4000, 64))
    vectors = np.vstack([cluster, rng.standard_normal((500, 64))])
    result = collect_near_duplicates(
        spark, vectors, np.zeros(len(vectors), int), tile_side=64
    )
    assert result == [(n, 3999, 0) if n < 4000 else (n, 0, n) for n in range(4500)]
    # Cluster members are only compared with unrelated vectors that happen to share their bucket.
    assert sum(row_counts) < 4 * len(vectors)


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    unit_vectors = normalise_vectors(rng.standard_normal((1000, 64)))
    vectors = np.vstack(
        [
            unit_vectors,
            make_vectors_at_cosine(rng, unit_vectors, 0.930001),
            make_vectors_at_cosine(rng, unit_vectors, 0.929999),
        ]
    )
    link_counts = np.array(
        [
            row.n_links
            for row in collect_near_duplicates(spark, vectors, np.zeros(3000, int))
        ]
    )
    assert link_counts[1000:2000].mean() >= 0.99
    assert link_counts.max() == 1 and not link_counts[2000:].any()


@pytest.mark.parametrize("population", [100, 10**6, 10**10])
def test_lsh_has_high_recall_and_low_collision_rate_at_any_scale(population):
    rng = np.random.default_rng(2)
    lsh = CrossPolytopeHash.tuned(64, population, 0.93, 0.99, probes=6, seed=0)
    unit_vectors = normalise_vectors(rng.standard_normal((1000, 64)))
    codes = lsh.codes(unit_vectors)
    neighbour_codes = lsh.codes(make_vectors_at_cosine(rng, unit_vectors, 0.93))
    assert (
        (codes == neighbour_codes[..., :1]) | (neighbour_codes == codes[..., :1])
    ).any(axis=(1, 2)).mean() > 0.97
    assert np.mean(codes[1:, :, 0] == codes[:-1, :, 0]) < 1 / population


def test_handles_edge_case_vectors_and_ids(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    rows = [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=100)
    ]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id) for vec_id, _, _ in rows]
    near_duplicates = [
        (5, [1.0, 0.0]),
        (5, [1.0, -0.0]),
        (None, [1e300, 1.0]),
        (7, [1e-300, 0.0]),
    ]
    df = create_df(
        spark, rows + [(*row, 1) for row in near_duplicates], EMBEDDING_SCHEMA
    )
    result = cluster_near_duplicate_vectors(with_clashing_columns(df)).collect()
    assert sorted(
        ((r.vec_id, r.n_links, r.component_id) for r in result), key=str
    ) == sorted(singletons + [(vec_id, 3, 5) for vec_id, _ in near_duplicates], key=str)
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert (
        cluster_near_duplicate_vectors(create_df(spark, [], EMBEDDING_SCHEMA)).collect()
        == []
    )


def test_sample_embeddings_match_brute_force(spark, supplied):
    rows = run_duckdb_query(
        supplied, "SELECT embedding, label FROM embeddings ORDER BY vec_id"
    )
    expected = brute_force_near_duplicates(*map(np.array, zip(*rows)))
    result = near_duplicate_embeddings(spark, supplied).collect()
    assert sorted(result) == [(*row, row[0] == row[2]) for row in expected]
