"""Approximate nearest neighbour search by inner product, using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of each vector are quantised separately, and each pair of centroids defines a cell. A
query probes cells in order of summed distance, using a heap, until it has enough candidates. These are
then reranked using their original vectors. The distance between a query and a centroid is their
negative inner product, so the sum over both halves estimates the score of the cell's entries.

Cells are laid out contiguously and partitioned into equal-sized blocks, so a large cell spans many
blocks. A query is routed only to the blocks it probes, and hot blocks are replicated across tasks.

Vectors that are null, zero, or contain a null or non-finite component are dropped, as are rows with a
null id. Rows are deduplicated by id, keeping the greatest vector. Short vectors are zero-padded.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from ledgerlight.llm.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from ledgerlight.llm.documents import Arrays, map_batches, deduplicate_by_id
from ledgerlight.sources.scratch import broadcast_if_small, pin

# Limit per codebook. The sizes of all cells (up to MAX_CENTROIDS**2) are collected and broadcast.
MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 16
LLOYD_ITERATIONS = 12
QUERY_BATCH_SIZE = 256
HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Codebooks are trained on at most ``training_rows`` rows, sampled by id hash; all rows are indexed.
    The number of candidates per query is the smallest that achieves the target ``recall`` against exact
    search on a sample of ``tuning_queries`` queries. Each task reranks up to about ``block_rows``
    entries for about ``block_queries`` queries.
    """

    recall: float = 0.96
    training_rows: int = 16_384
    tuning_queries: int = 200
    block_rows: int = 8192
    block_queries: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> "Codebooks":
        return cls(
            *(
                _fit_kmeans(half, num_centroids, np.random.default_rng(seed))
                for half in np.hsplit(sample, 2)
            )
        )

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        return _to_matrix(vectors, 2 * self.first.shape[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.hsplit(vectors, 2)
        return _assign_centroids(first, self.first) * len(
            self.second
        ) + _assign_centroids(second, self.second)

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells in ascending order of summed distance. The heap holds only the search frontier."""
        (row_dists, rows), (column_dists, columns) = map(
            _rank_centroids, np.split(query, 2), (self.first, self.second)
        )
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(column_dists):
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(row_dists):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """Inverted multi-index. ``entries`` is the materialised table (vec_id, embedding, cell)."""

    codebooks: Codebooks
    entries: DataFrame
    cell_sizes: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "MultiIndex":
        """Build an index from (vec_id, embedding) rows."""
        vectors = _clean_vectors(vectors)
        row_count, max_dim = vectors.agg(
            count("*"), coalesce(F.max(size("embedding")), lit(1))
        ).first()
        sample = _sample_vectors(
            vectors, row_count, settings.training_rows, settings.seed
        )["embedding"]
        num_centroids = min(
            math.isqrt(row_count // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS
        )
        codebooks = Codebooks.fit(
            _to_matrix(sample, max_dim + max_dim % 2), num_centroids, settings.seed
        )

        def assign_cells(batch: pa.RecordBatch) -> Iterator[Arrays]:
            yield *batch.columns, codebooks.cells(codebooks.matrix(batch["embedding"]))

        entries = pin(
            map_batches(
                vectors, assign_cells, vectors.schema.toNullable().add("cell", "long")
            )
        )
        sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        counts = entries.groupBy("cell").count().toArrow()
        sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(codebooks, entries, sizes, settings)

    def search(
        self, queries: DataFrame, k: int, candidates: int | None = None
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours (query_id, rank, vec_id, score) of each (vec_id, embedding) query.

        The entry with the query's own id is excluded. The score is the double-precision inner product,
        summed in component order, and ties are broken by the smaller id. Each query reranks at least
        ``candidates`` entries, which by default is tuned to reach the target recall.
        """
        queries = pin(_clean_vectors(queries))
        probes = pin(
            self._visits(
                queries,
                max(candidates or self.candidates_for_recall(queries, k), k + 1),
            )
        )
        replica_counts = probes.groupBy("block").agg(
            ceil(count("*") / self.settings.block_queries).alias("copies")
        )
        replica_counts = broadcast_if_small(replica_counts)
        probes = probes.join(replica_counts, "block").withColumn(
            "copy", expr("pmod(xxhash64(vec_id), copies)")
        )
        blocks = (
            self._blocks()
            .join(replica_counts, "block")
            .withColumn("copy", expr("explode(sequence(0, copies - 1))"))
        )
        codebooks = self.codebooks

        def rerank(block_queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank_block(block_queries, entries.sort_by("cell"), codebooks, k)

        grouped_queries, grouped_entries = (
            df.drop("copies").groupBy("block", "copy") for df in (probes, blocks)
        )
        return _top_k_hits(
            grouped_queries.cogroup(grouped_entries).applyInArrow(rerank, HITS_SCHEMA),
            k,
        )

    def candidates_for_recall(self, queries: DataFrame, k: int) -> int:
        """Estimate the number of candidates needed to reach the target recall.

        Runs an exact search for a sample of queries and measures the probe depth of each true neighbour.
        """
        sample = _sample_vectors(
            queries, queries.count(), self.settings.tuning_queries, self.settings.seed
        )
        codebooks = self.codebooks
        query_ids = sample["vec_id"].to_numpy()
        matrix = codebooks.matrix(sample["embedding"])

        def search_exact(batch: pa.RecordBatch) -> Iterator[Arrays]:
            entries = codebooks.matrix(batch["embedding"])
            yield _select_nearest_hits(
                matrix @ entries.T,
                query_ids,
                matrix,
                batch["vec_id"].to_numpy(),
                entries,
                k,
            )

        ground_truth = _top_k_hits(
            map_batches(self.entries, search_exact, HITS_SCHEMA), k
        )
        true_cells = (
            self.entries.join(broadcast(ground_truth), "vec_id")
            .groupBy("query_id")
            .agg(collect_list("cell"))
        )
        true_cells = dict(true_cells.collect())
        sizes = self.cell_sizes.tolist()
        depths = []
        for query_id, query in zip(query_ids.tolist(), matrix):
            pending_cells, num_scanned, probe_order = (
                true_cells.get(query_id, []),
                0,
                codebooks.walk(query),
            )
            while pending_cells:
                cell = next(probe_order)
                depths += [num_scanned + 1] * pending_cells.count(cell)
                pending_cells, num_scanned = [
                    other for other in pending_cells if other != cell
                ], num_scanned + sizes[cell]
        return int(np.quantile(depths or [1], self.settings.recall, method="higher"))

    @cached_property
    def _block_rows(self) -> int:
        """Rows per block, chosen to give equal-sized blocks and at least one block per core."""
        row_count = max(int(self.cell_sizes.sum()), 1)
        num_cores = self.entries.sparkSession.sparkContext.defaultParallelism
        return math.ceil(
            row_count / max(math.ceil(row_count / self.settings.block_rows), num_cores)
        )

    def _blocks(self) -> DataFrame:
        starts = lengths_to_offsets(self.cell_sizes)[:-1]
        layout = pa.table(
            {
                "cell": np.arange(len(starts)),
                "start": starts,
                "entries": self.cell_sizes,
            }
        )
        block = expr(
            f"(start + pmod(xxhash64(vec_id), entries)) DIV {self._block_rows}"
        )
        joined = self.entries.join(
            broadcast(self.entries.sparkSession.createDataFrame(layout)), "cell"
        )
        return joined.select("vec_id", "embedding", "cell", block.alias("block"))

    def _visits(self, queries: DataFrame, candidates: int) -> DataFrame:
        """Return one row per query and probed block, with the ``cells`` to rerank in that block."""
        codebooks = self.codebooks
        sizes = self.cell_sizes
        block_rows = self._block_rows

        def route_queries(batch: pa.RecordBatch) -> Iterator[Arrays]:
            cell_offsets = lengths_to_offsets(sizes)
            cell_sizes = sizes.tolist()
            for row, query in enumerate(codebooks.matrix(batch["embedding"])):
                cells, remaining = [], candidates
                for cell in filter(cell_sizes.__getitem__, codebooks.walk(query)):
                    cells.append(cell)
                    if (remaining := remaining - cell_sizes[cell]) <= 0:
                        break
                cells = np.sort(np.array(cells, np.int32))
                first_blocks = cell_offsets[cells] // block_rows
                block_counts = (
                    (cell_offsets[cells + 1] - 1) // block_rows - first_blocks + 1
                )
                blocks = concat_ranges(first_blocks, block_counts)
                group_starts = np.flatnonzero(run_start_mask(blocks))
                cells_per_block = to_list_array(
                    np.repeat(cells, block_counts), np.append(group_starts, len(blocks))
                )
                yield *batch.take(np.full(len(group_starts), row)).columns, blocks[
                    group_starts
                ], cells_per_block

        schema = f"vec_id long, embedding {queries.dtypes[1][1]}, block long, cells array<int>"
        return map_batches(queries, route_queries, schema)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    projected = vectors.select(col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(projected.where(is_valid), "vec_id", "embedding")


def _sample_vectors(
    vectors: DataFrame, row_count: int, max_rows: int, seed: int
) -> pa.Table:
    sample_key = pmod(xxhash64("vec_id", lit(seed)), lit(2**52)) / 2**52
    return (
        vectors.where(sample_key * row_count < 2 * max_rows + 64)
        .orderBy(sample_key, "vec_id")
        .limit(max_rows)
        .toArrow()
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = (
        rng.permutation(np.unique(points, axis=0))[:num_centroids]
        if len(points)
        else np.zeros((1, points.shape[1]))
    )
    for _ in range(LLOYD_ITERATIONS):
        assignments = _assign_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _assign_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    scores = points @ centroids.T
    scores -= (centroids**2).sum(axis=1) / 2
    return scores.argmax(axis=1)


def _rank_centroids(
    half: np.ndarray, centroids: np.ndarray
) -> tuple[list[float], list[int]]:
    distances = -(centroids @ half)
    order = np.argsort(distances, kind="stable")
    return distances[order].tolist(), order.tolist()


def _rerank_block(
    block_queries: pa.Table, entries: pa.Table, codebooks: Codebooks, k: int
) -> pa.Table:
    """Return each query's top ``k`` entries from its probed cells in one block. ``entries`` must be sorted by cell."""
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    matrix = codebooks.matrix(entries["embedding"])
    hits = [(ids[:0], ids[:0], np.zeros(0))]
    for batch in (
        block_queries.combine_chunks().to_batches(QUERY_BATCH_SIZE)
        if len(entries)
        else ()
    ):
        queries, probed_cells = (
            codebooks.matrix(batch["embedding"]),
            batch["cells"].flatten().to_numpy(),
        )
        order = np.argsort(probed_cells)
        probed_cells, rows = (
            probed_cells[order],
            offsets_to_row_indices(lengths_to_offsets(batch["cells"].value_lengths()))[
                order
            ],
        )
        group_starts = np.flatnonzero(run_start_mask(probed_cells))
        starts, ends = (
            np.searchsorted(cells, probed_cells[group_starts], side)
            for side in ("left", "right")
        )
        scores = np.full((len(queries), len(ids)), -np.inf)
        for query_rows, start, end in zip(
            np.split(rows, group_starts[1:]), starts, ends
        ):
            scores[query_rows, start:end] = queries[query_rows] @ matrix[start:end].T
        hits.append(
            _select_nearest_hits(
                scores, batch["vec_id"].to_numpy(), queries, ids, matrix, k
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)],
        names=["query_id", "vec_id", "score"],
    )


def _select_nearest_hits(
    scores: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    entries: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's top ``k`` entries among those with a finite score.

    Matrix multiplication may round identical vectors differently, so its scores are only used to shortlist
    candidates, with a tolerance for rounding error. The shortlist is rescored in a fixed summation order.
    """
    scores[query_ids[:, None] == ids] = -np.inf
    kth = -min(k, len(ids))
    tolerance = (
        4
        * queries.shape[1]
        * np.finfo(float).eps
        * np.abs(queries).sum(axis=1)
        * np.abs(entries).max()
    )
    thresholds = np.maximum(
        np.partition(scores, kth, axis=1)[:, kth] - tolerance, np.finfo(float).min
    )
    rows, columns = np.nonzero(scores >= thresholds[:, None])
    exact_scores = np.zeros(len(rows))
    for query_values, entry_values in zip(queries.T, entries.T):
        exact_scores += query_values[rows] * entry_values[columns]
    order = np.lexsort((ids[columns], -exact_scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return query_ids[rows[top_k]], ids[columns[top_k]], exact_scores[top_k]
