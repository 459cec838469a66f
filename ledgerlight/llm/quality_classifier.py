"""Supervised quality scoring with kernel ridge regression over document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves one
linear system whose size does not depend on the data. Tasks aggregate its normal equations over all
labelled documents. The sums are kept per fold, which gives every labelled document an out-of-fold
score, and the calibration is fitted on those scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from ledgerlight.llm.arrays import matrix_to_list_array
from ledgerlight.llm.calibration import Calibration, fit_isotonic
from ledgerlight.llm.documents import (
    Arrays,
    TextColumns,
    map_batches,
    map_texts,
    sum_vectors_by_key,
    with_label,
)
from ledgerlight.llm.text_statistics import LEADING_BYTES, SYMBOLS, TextStatistics
from ledgerlight.sources.scratch import pin

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = (
    ascii_lowercase.encode() + LEADING_BYTES,
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:",
    b"!?",
    SYMBOLS,
)
N_STATISTICS = len(CHARACTER_CLASSES) + 8
N_FOLDS = 4
# Floor on the standard deviation used for scaling, so that a rare digit does not make a text an outlier.
MIN_FEATURE_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosine features whose inner products approximate a Gaussian kernel over standardized statistics."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        frequencies = rng.normal(size=(len(centre), n_features)) / bandwidths[:, None]
        return cls(centre, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.ListArray) -> np.ndarray:
        centred = (
            statistics.flatten().to_numpy().reshape(-1, len(self.centre)) - self.centre
        )
        return np.sqrt(2 / len(self.phases)) * np.cos(
            centred @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityClassifier:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        n_features: int = 256,
        bandwidth: float = 4.0,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the rows of ``compute_document_statistics`` labelled 0 or 1 in ``labels`` (doc_id, label).

        The kernel's ``bandwidth`` is in standard deviations. A text far from all training examples is
        scored like an average one. Without labels every score is 0.5, and with a single class every
        score equals that class.
        """
        # Assign folds by content hash so that a text and its duplicates are held out together.
        fold = pmod(xxhash64("statistics"), lit(N_FOLDS)).alias("fold")
        training = pin(
            with_label(statistics, labels).select("statistics", "label", fold)
        )
        stat_cols = [col("statistics")[i] for i in range(N_STATISTICS)]
        label_mean, centre, scales = training.agg(
            zeroifnull(avg("label")),
            array(*(zeroifnull(avg(statistic)) for statistic in stat_cols)),
            array(
                *(
                    greatest(stddev_pop(statistic), lit(MIN_FEATURE_SCALE))
                    for statistic in stat_cols
                )
            ),
        ).first()
        features = FourierFeatures.draw(
            np.array(centre), bandwidth * np.array(scales), n_features, seed
        )
        equations = _build_normal_equations(training, features, label_mean)

        def solve_ridge(system: np.ndarray) -> np.ndarray:
            return np.linalg.solve(
                system[:, :-1] + ridge * np.eye(n_features), system[:, -1]
            )

        full_system = equations.sum(axis=0)
        out_of_fold_weights = np.array(
            [solve_ridge(full_system - fold_system) for fold_system in equations]
        )

        def score_out_of_fold(batch: pa.RecordBatch) -> Iterator[Arrays]:
            weights = out_of_fold_weights[batch["fold"].to_numpy()]
            yield _squash_scores(
                (features.of(batch["statistics"]) * weights).sum(axis=1)
            ), batch["label"]

        calibration = fit_isotonic(
            map_batches(training, score_out_of_fold, "raw double, label int")
        )
        return cls(features, solve_ridge(full_system), calibration)

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return the probability of label 1 as ``score`` for each row of ``compute_document_statistics``."""
        features = self.features
        weights = self.weights
        calibration = self.calibration

        def score_batch(batch: pa.RecordBatch) -> Iterator[Arrays]:
            yield batch["doc_id"], calibration.apply(
                _squash_scores(features.of(batch["statistics"]) @ weights)
            )

        return map_batches(statistics, score_batch, "doc_id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and score all rows, empty texts included, in one pass over the texts."""
    statistics = pin(compute_document_statistics(docs))
    return QualityClassifier.fit(statistics, labels).score(statistics)


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Compute length, character and repetition ``statistics`` for each row. Empty texts get all zeros."""
    return map_texts(docs, TextColumns("statistics array<float>", _compute_statistics))


def _compute_statistics(texts: pa.Array) -> Arrays:
    stats = TextStatistics(texts)
    n_chars, n_words, n_lines = (
        np.maximum(counts, 1)
        for counts in (stats.word_chars, stats.n_words, stats.n_lines)
    )
    lengths = [stats.n_words, stats.word_chars / n_words, stats.n_words / n_lines]
    ratios = [
        *(
            stats.n_bytes_among(char_class) / n_chars
            for char_class in CHARACTER_CLASSES
        ),
        stats.n_words_up_to(3) / n_words,
        stats.n_spelt_words / n_words,
        stats.n_distinct_words / n_words,
        stats.n_repeat_words / n_words,
        stats.n_dup_lines / n_lines,
    ]
    return [
        matrix_to_list_array(
            np.column_stack([*np.log1p(lengths), *ratios]).astype(np.float32)
        )
    ]


def _build_normal_equations(
    training: DataFrame, features: FourierFeatures, label_mean: float
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold."""
    dim = len(features.phases)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_FOLDS, dim, dim + 1))
        for batch in batches:
            rows = np.column_stack(
                [
                    features.of(batch["statistics"]),
                    batch["label"].to_numpy() - label_mean,
                ]
            )
            for fold in range(N_FOLDS):
                fold_rows = rows[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield pa.record_batch(
            {
                "row": np.arange(N_FOLDS * dim),
                "vector": matrix_to_list_array(sums.reshape(-1, dim + 1)),
            }
        )

    equations = np.zeros((N_FOLDS * dim, dim + 1))
    for row, vector in sum_vectors_by_key(
        training.mapInArrow(sum_partition, "row long, vector array<double>"), "row"
    ).collect():
        equations[row] = vector.toArray()
    return equations.reshape(N_FOLDS, dim, dim + 1)


def _squash_scores(ridge_scores: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(ridge_scores)) / 2
