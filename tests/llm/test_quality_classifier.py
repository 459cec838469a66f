"""Test kernel approximation, isotonic calibration and learning a non-linear decision boundary."""

import random

import numpy as np
import pytest

from ledgerlight.llm.arrays import matrix_to_list_array
from ledgerlight.llm.calibration import fit_isotonic
from ledgerlight.llm.quality_classifier import (
    FourierFeatures,
    QualityClassifier,
    compute_document_statistics,
    score_quality,
)
from ledgerlight.sources.figures import create_literal_df
from tests.comparing import column, collect_sorted_rows
from tests.llm.made_up import (
    create_documents_from_texts,
    create_labels_df,
    create_edge_case_documents,
    make_edge_case_rows,
    prose,
)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.zeros(3), bandwidths, 20_000, seed=0).of(
        matrix_to_list_array(points)
    )
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_calibration_matches_minimax_definition(spark):
    rng = random.Random(0)
    labels = [int(rng.random() < step / 32) for step in range(32)]
    scored = create_literal_df(
        spark,
        [(i / 32, label) for i, label in enumerate(labels)] * 2,
        "raw double, label int",
    )
    expected = [
        max(min(np.mean(labels[a : b + 1]) for b in range(i, 32)) for a in range(i + 1))
        for i in range(32)
    ]
    assert fit_isotonic(scored).apply(np.arange(32) / 32) == pytest.approx(expected)


def test_fit_matches_ridge_solution_and_learns_nonlinear_length_boundary(spark):
    lengths = [(8, 80, 800)[n % 3] + n % 7 for n in range(300)]
    statistics = compute_document_statistics(
        create_documents_from_texts(spark, map(prose, range(300), lengths))
    )
    labels = np.array([n % 3 == 1 for n in range(300)], int)
    classifier = QualityClassifier.fit(
        statistics, create_labels_df(spark, enumerate(labels[:200].tolist())), ridge=0.1
    )

    features = classifier.features.of(
        statistics.orderBy("doc_id").toArrow()["statistics"].combine_chunks()
    )[:200]
    centred_labels = labels[:200] - labels[:200].mean()
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(256), features.T @ centred_labels
    )
    assert classifier.weights == pytest.approx(expected_weights, abs=1e-8)
    assert [
        round(score) for _, score in collect_sorted_rows(classifier.score(statistics))
    ][200:] == labels[200:].tolist()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(100, 1), (0, 1), (1, None), (None, 0), (2, 7)], 1.0)],
)
def test_edge_case_rows_get_constant_score_with_uninformative_labels(
    spark, labels, score
):
    scores = score_quality(
        create_edge_case_documents(spark), create_labels_df(spark, labels)
    )
    assert column(scores, "score") == [score] * len(make_edge_case_rows())
