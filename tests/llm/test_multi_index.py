"""Test the inverted multi-index against brute-force nearest neighbour search."""

import numpy as np
import pytest

from ledgerlight.llm.multi_index import Codebooks, IndexSettings, MultiIndex
from ledgerlight.sources.figures import create_literal_df
from tests.comparing import collect_sorted_rows

SMALL_BLOCK_SETTINGS = IndexSettings(
    training_rows=500, tuning_queries=60, block_rows=200, block_queries=25
)


def create_vectors_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<float>")


def find_exact_neighbours(vectors: dict, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    for query_id in sorted(query_ids):
        scores = np.cumsum(matrix * matrix[ids == query_id], axis=1)[:, -1]
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        )


def recall(result, true_neighbours):
    """Return the fraction of true neighbours retrieved with exact scores. Both inputs must be the same size."""
    actual, expected = (
        {(query_id, *hit) for query_id, _, *hit in rows}
        for rows in (collect_sorted_rows(result), true_neighbours)
    )
    assert len(actual) == len(expected)
    return len(actual & expected) / len(expected)


def test_walk_yields_each_cell_once_in_summed_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 3)))
    query = rng.normal(size=6)
    distances = -np.add.outer(codebooks.first @ query[:3], codebooks.second @ query[3:])
    assert list(codebooks.walk(query)) == np.argsort(distances, axis=None).tolist()


def test_clustered_vectors_with_varying_norms_need_few_candidates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(30, 16))[rng.integers(30, size=4000)] + 0.3 * rng.normal(
        size=(4000, 16)
    )
    vectors = dict(enumerate((matrix * rng.uniform(0.5, 2, (4000, 1))).tolist()))
    vectors_df = create_vectors_df(spark, vectors.items())
    index = MultiIndex.build(vectors_df, SMALL_BLOCK_SETTINGS)
    queries = vectors_df.where("vec_id % 20 = 0")
    assert (
        recall(
            index.search(queries, 10),
            find_exact_neighbours(vectors, range(0, 4000, 20), 10),
        )
        >= 0.9
    )
    assert index.candidates_for_recall(queries, 10) < 600


def test_breaks_ties_by_smaller_id_in_multi_block_cell(large_scale):
    matrix = np.random.default_rng(2).normal(size=(1500, 9))
    matrix[::3] = 3 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(large_scale, vectors.items())
    actual = MultiIndex.build(vectors_df, SMALL_BLOCK_SETTINGS).search(
        vectors_df.where("vec_id % 20 = 0"), 5, candidates=1500
    )
    assert collect_sorted_rows(actual) == list(
        find_exact_neighbours(vectors, range(0, 1500, 20), 5)
    )


def test_skips_invalid_vectors_and_returns_all_others_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = create_vectors_df(
        spark, rows + list(enumerate(invalid_vectors, 10))
    ).selectExpr("*", "1 AS cell", "2 AS block")
    assert collect_sorted_rows(MultiIndex.build(vectors_df).search(vectors_df, 20)) == [
        (0, 1, 1, 3.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 3.0),
        (1, 2, 2, -3.0),
        (2, 1, 0, -1.0),
        (2, 2, 1, -3.0),
    ]


@pytest.mark.parametrize(
    ("indexed", "asked"), [([], []), ([], [(0, [1.0])]), ([(0, [1.0])], [(0, [1.0])])]
)
def test_returns_no_neighbours_without_other_vectors(spark, indexed, asked):
    assert (
        collect_sorted_rows(
            MultiIndex.build(create_vectors_df(spark, indexed)).search(
                create_vectors_df(spark, asked), 3
            )
        )
        == []
    )
