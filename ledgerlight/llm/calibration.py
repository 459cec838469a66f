"""Isotonic calibration: a non-decreasing mapping from raw scores to the observed positive rate."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

# Raw scores are binned to bound the size of the histogram collected to the driver.
SCORE_BINS = 2**14


class Calibration(NamedTuple):
    """Knots of a piecewise linear calibration curve, which is constant outside their range."""

    raw: list[float]
    share: list[float]

    def apply(self, raw_scores: np.ndarray) -> np.ndarray:
        return np.interp(raw_scores, self.raw, self.share)


UNCALIBRATED = Calibration([0.0, 1.0], [0.0, 1.0])


class _Block(NamedTuple):
    first: int
    last: int
    positives: int
    rows: int


def fit_isotonic(scored: DataFrame) -> Calibration:
    """Fit on all rows (raw in [0, 1], label) by pooling adjacent violators. Empty input gives the identity mapping."""
    histogram = (
        scored.groupBy(F.round(col("raw") * SCORE_BINS).cast("int"))
        .agg(F.sum("label"), count("*"))
        .collect()
    )
    blocks: list[_Block] = []
    for score_bin, positives, n_rows in sorted(histogram):
        block = _Block(score_bin, score_bin, positives, n_rows)
        while (
            blocks
            and blocks[-1].positives * block.rows >= block.positives * blocks[-1].rows
        ):
            previous = blocks.pop()
            block = _Block(
                previous.first,
                block.last,
                previous.positives + block.positives,
                previous.rows + block.rows,
            )
        blocks.append(block)
    knots = {
        score_bin / SCORE_BINS: block.positives / block.rows
        for block in blocks
        for score_bin in (block.first, block.last)
    }
    return Calibration(list(knots), list(knots.values())) if knots else UNCALIBRATED
