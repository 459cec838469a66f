"""Initialize k-means centroids in a single scan.

K-means can converge to a poor local optimum, so it needs multiple restarts. Spark aggregates all
points into the weighted cells of a coarse grid, and the restarts run on those cells on the driver.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    log2,
    rint,
    when,
)

# Each grid cell is one standard deviation wide.
GRID_CELLS_PER_AXIS = 5
N_RESTARTS = 12
ITERATIONS_PER_RESTART = 25


def init_centroids(
    features_df: DataFrame, feature_cols: Sequence[str], k: int
) -> list[list[float]]:
    """Return ``k`` initial centroids for standardized features, or fewer if fewer grid cells are occupied."""
    cells = np.array(sorted(_aggregate_grid_cells(features_df, feature_cols).collect()))
    if len(cells) == 0:
        return []
    weights, means = cells[:, 0], cells[:, 1:]
    rng = np.random.default_rng(0)
    candidates = (
        _refine_centroids(
            _init_kmeans_plus_plus(means, weights, k, rng), means, weights
        )
        for _ in range(N_RESTARTS)
    )
    return min(
        candidates,
        key=lambda centroids: weights
        @ _squared_distances(means, centroids).min(axis=1),
    ).tolist()


def _aggregate_grid_cells(
    features_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Return each cell's count and mean. Six features yield fewer than 16,000 rows, regardless of table size.

    Points outside the grid are grouped by the axis, sign and log magnitude of their most extreme coordinate.
    """
    signed_coords = array(*feature_cols, *(-col(name) for name in feature_cols))
    max_abs_coord = array_max(signed_coords)
    on_grid = max_abs_coord < GRID_CELLS_PER_AXIS / 2
    cell_id = sum(
        rint(name) * GRID_CELLS_PER_AXIS**i for i, name in enumerate(feature_cols)
    )
    return (
        features_df.groupBy(
            when(on_grid, 0)
            .otherwise(array_position(signed_coords, max_abs_coord))
            .alias("direction"),
            when(on_grid, cell_id)
            .otherwise(log2(max_abs_coord))
            .cast("long")
            .alias("cell"),
        )
        .agg(count("*"), *map(avg, feature_cols))
        .drop("direction", "cell")
    )


def _init_kmeans_plus_plus(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample well-separated cell means using weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
    centroids = []
    min_sq_distances = np.inf
    sampling_weights = weights
    while len(centroids) < k and sampling_weights.sum() > 0:
        centroids.append(rng.choice(means, p=sampling_weights / sampling_weights.sum()))
        min_sq_distances = np.minimum(
            min_sq_distances, ((means - centroids[-1]) ** 2).sum(axis=1)
        )
        sampling_weights = weights * min_sq_distances
    return np.array(centroids)


def _refine_centroids(
    centroids: np.ndarray, means: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    for _ in range(ITERATIONS_PER_RESTART):
        assignments = _squared_distances(means, centroids).argmin(axis=1)
        member_weights = weights * (assignments == np.arange(len(centroids))[:, None])
        cluster_sizes = member_weights.sum(axis=1, keepdims=True)
        centroids = np.where(
            cluster_sizes > 0,
            member_weights @ means / np.maximum(cluster_sizes, 1),
            centroids,
        )
    return centroids


def _squared_distances(means: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (means**2).sum(axis=1)[:, None]
        - 2 * means @ centroids.T
        + (centroids**2).sum(axis=1)
    )
