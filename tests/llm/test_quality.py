"""Tests for the quality classifier's scoring formula and its accuracy on held-out labels."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tarmac.llm.quality import STATISTICS, fit_quality_model, text_statistics
from tarmac.llm.queries import quality_scores
from tests.llm.corpus import create_df, generate_text, run_duckdb_query

pytestmark = pytest.mark.side_by_side
EXAMPLE_SCHEMA = "statistics array<double>, label int"


def score_points(spark, model, points) -> list[float]:
    points_df = create_df(
        spark, [(list(map(float, point)), 0) for point in points], EXAMPLE_SCHEMA
    )
    return [
        row[0] for row in points_df.select(model.score(col("statistics"))).collect()
    ]


def test_unregularised_scores_match_gaussian_posteriors(spark):
    rng = np.random.default_rng(1)
    num_features = len(STATISTICS)
    class_samples = [
        rng.normal(0, 1.3, (300, num_features)),
        rng.normal(0.1, 1, (700, num_features)),
    ]
    examples = [
        (point.tolist(), label) for label in (0, 1) for point in class_samples[label]
    ]
    invalid_examples = [([9.0] * num_features, None), ([9.0] * num_features, 2)]
    model = fit_quality_model(
        create_df(spark, examples + invalid_examples, EXAMPLE_SCHEMA),
        poolings=[0],
        shrinkages=[0],
    )

    points = rng.normal(0, 1.15, (50, num_features))
    densities = []
    for samples in class_samples:
        covariance = np.cov(samples.T, bias=True)
        deviations = points - samples.mean(axis=0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(covariance), deviations
        )
        densities.append(
            len(samples)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert score_points(spark, model, points) == pytest.approx(
        densities[1] / sum(densities), abs=2e-3
    )


def test_cross_validation_avoids_pooling_when_only_covariances_differ(spark):
    rng = np.random.default_rng(2)
    num_features = len(STATISTICS)
    examples = [
        (rng.normal(0, 4 - 3 * label, num_features).tolist(), label)
        for label in (0, 1) * 200
    ]
    model = fit_quality_model(
        create_df(spark, examples, EXAMPLE_SCHEMA), poolings=[1, 0], shrinkages=[0.1]
    )
    assert score_points(
        spark, model, [[0] * num_features, [4] * num_features]
    ) == pytest.approx([1, 0], abs=1e-3)


def test_shrinkage_handles_fewer_examples_than_features(spark):
    low_quality = [0.0] * len(STATISTICS)
    high_quality = [1.0] + [0.0] * (len(STATISTICS) - 1)
    model = fit_quality_model(
        create_df(
            spark,
            [(low_quality, 0), (high_quality, 1), (high_quality, 1)],
            EXAMPLE_SCHEMA,
        )
    )
    assert score_points(spark, model, [low_quality, high_quality]) == pytest.approx(
        [0, 1]
    )


@pytest.mark.parametrize(
    ("labels", "score"), [((), 0.5), ((1, 1), 0.75), ((0,), 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    point = [0.5] * len(STATISTICS)
    model = fit_quality_model(
        create_df(spark, [(point, label) for label in labels], EXAMPLE_SCHEMA)
    )
    assert score_points(spark, model, [point]) == pytest.approx([score])


def test_statistics_handle_edge_cases_and_long_texts(spark):
    long_text = generate_text(random.Random(2), 100_000)
    texts = [
        None,
        "",
        " \n",
        "Go go GO go",
        "日本語。",
        long_text,
        long_text + " spam" * 100_000,
    ]
    rows = create_df(spark, enumerate(texts)).select(text_statistics()).collect()
    null_stats, empty_stats, _, mixed_case_stats, _, clean_stats, spam_stats = (
        dict(zip(STATISTICS, row[0])) for row in rows
    )
    assert np.isfinite([row[0] for row in rows]).all()
    assert null_stats == empty_stats == dict.fromkeys(STATISTICS, 0)
    expected_ratios = {
        "capitals": 3 / 11,
        "distinct_words": 1 / 4,
        "repeated_phrases": 1 / 2,
    }
    assert {
        name: np.sin(mixed_case_stats[name]) ** 2 for name in expected_ratios
    } == pytest.approx(expected_ratios)
    assert clean_stats["doubled_words"] < 0.1 < 0.7 < spam_stats["doubled_words"]


def test_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(run_duckdb_query(data_dir, "SELECT doc_id, quality FROM labels"))
    rows = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, supplied, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels_df = spark.read.parquet(f"{supplied}/labels.parquet").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{supplied}/documents.parquet")
    scores_before, scores_after = (
        dict(quality_scores(spark, data_dir).select("doc_id", "score").collect())
        for data_dir in (supplied, str(tmp_path))
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-6)
