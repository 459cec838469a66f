"""Partition-based signatures for set similarity joins (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hash-partitions the shingle universe into its own number
of segments. Within its band, a set is indexed by its subset in each segment and by each subset's
one-deletion neighbourhood (the subset with one shingle removed).

Suppose two matching sets differ in at most H shingles. The larger set assigns each segment a probe
level: 0 skips the segment, 1 finds sets with an identical subset, and 2 also finds sets whose subset
differs by one shingle. Any set not found differs in every segment by at least that segment's level.
Levels that sum to H + 1 therefore find every match, and can be allocated to the segments with the
shortest posting lists.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlight.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from ledgerlight.llm.documents import Arrays, map_batches
from ledgerlight.llm.jaccard.shingles import SimilarityRule

POSTINGS_SCHEMA = "signature long, doc_id long, size long, shared long"
BATCH_BYTES = 2**19


class SegmentedSets:
    """A batch of shingle sets, each segmented for its own size band or, if ``probing``, for every band it probes.

    Segments are numbered consecutively across all (set, band) pairs. Step ``2 * s`` raises segment
    ``s`` to probe level 1, and step ``2 * s + 1`` raises it from level 1 to level 2.
    """

    def __init__(self, texts: pa.Array, rule: SimilarityRule, probing: bool):
        hashes, offsets = rule.hashed_sets(texts)
        sizes = np.diff(offsets)
        min_band = _size_band(rule.smallest_partner(sizes) if probing else sizes)
        n_bands = _size_band(sizes) - min_band + 1
        band = concat_ranges(min_band, n_bands)
        row = offsets_to_row_indices(lengths_to_offsets(n_bands))
        size, band_max_size = sizes[row], 2**band - 1
        n_segments = (
            rule.most_differences(band_max_size, rule.largest_partner(band_max_size))
            + 1
        )

        self.needed_steps = (
            rule.most_differences(size, np.minimum(size, band_max_size)) + 1
        )
        self.segment_offsets = lengths_to_offsets(n_segments)
        self.first_step_of_row = (
            2 * self.segment_offsets[lengths_to_offsets(n_bands)[:-1]]
        )
        self.row_of_segment = np.repeat(row, n_segments)

        shingles = hashes[concat_ranges(offsets[row], size)]
        local_segment = (shingles % np.repeat(n_segments, size).view(np.uint64)).view(
            np.int64
        )
        self.segment_of_shingle = (
            np.repeat(self.segment_offsets[:-1], size) + local_segment
        )
        self.filling = np.bincount(
            self.segment_of_shingle, minlength=len(self.row_of_segment)
        )
        # Subset hashes are additive, so a shingle can be deleted by subtracting its hash.
        subset_hashes = mix64(concat_ranges(band << 48, n_segments))
        np.add.at(subset_hashes, self.segment_of_shingle, shingles)
        self.subsets = (subset_hashes >> 1).view(np.int64)
        self.deletions = (
            (subset_hashes[self.segment_of_shingle] - shingles) >> 1
        ).view(np.int64)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return index signatures and their row indices. One-deletion signatures are negative."""
        rows = np.concatenate(
            [self.row_of_segment, self.row_of_segment[self.segment_of_shingle]]
        )
        return np.concatenate([self.subsets, ~self.deletions]), rows

    def lookups(self) -> tuple[np.ndarray, np.ndarray]:
        """Return probe signatures and their steps: identical subsets, then those with one shingle added or removed."""
        first_steps = 2 * np.arange(len(self.subsets))
        steps = np.concatenate(
            [first_steps, first_steps + 1, 2 * self.segment_of_shingle + 1]
        )
        return np.concatenate([self.subsets, ~self.subsets, self.deletions]), steps

    def allocation(
        self, measured_costs: np.ndarray, short_list_limit: int
    ) -> np.ndarray:
        """Return a mask of the cheapest steps for each (set, band) pair.

        ``measured_costs`` is the total length of the long posting lists that each step reads. Any other
        list is estimated at one entry. Lists for the empty subset are estimated at ``short_list_limit``,
        since unrelated sets share that signature.
        """
        level1_costs = measured_costs[0::2] + 1 + short_list_limit * (self.filling == 0)
        level2_costs = (
            measured_costs[1::2]
            + 1
            + self.filling
            + short_list_limit * (self.filling <= 1)
        )
        costs = np.column_stack(
            [level1_costs, np.maximum(level1_costs, level2_costs)]
        ).ravel()
        steps_by_cost = np.lexsort(
            (costs, offsets_to_row_indices(2 * self.segment_offsets))
        )
        is_selected = np.zeros(len(costs), bool)
        is_selected[
            steps_by_cost[
                concat_ranges(2 * self.segment_offsets[:-1], self.needed_steps)
            ]
        ] = True
        return is_selected


def build_index_postings(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Build inverted index postings for the texts (doc_id, text, size, shared)."""

    def index_batch(batch: pa.RecordBatch) -> Iterator[Arrays]:
        yield _build_postings(
            batch, *SegmentedSets(batch["text"], rule, probing=False).entries()
        )

    return map_batches(texts, index_batch, POSTINGS_SCHEMA, ["text"], BATCH_BYTES)


def enumerate_probes(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return every ``signature`` that each text could probe, with the ``step`` it belongs to."""

    def enumerate_batch(batch: pa.RecordBatch) -> Iterator[Arrays]:
        segmented = SegmentedSets(batch["text"], rule, probing=True)
        signatures, steps = segmented.lookups()
        rows = segmented.row_of_segment[steps // 2]
        yield signatures, batch["doc_id"].take(
            rows
        ), steps - segmented.first_step_of_row[rows]

    return map_batches(
        texts,
        enumerate_batch,
        "signature long, doc_id long, step long",
        ["text"],
        BATCH_BYTES,
    )


def allocate_probes(
    texts_with_costs: DataFrame, rule: SimilarityRule, short_list_limit: int
) -> DataFrame:
    """Return postings for each text's selected probes. ``costs`` (step, length) lists the long posting lists it could read."""

    def select_probes(batch: pa.RecordBatch) -> Iterator[Arrays]:
        segmented = SegmentedSets(batch["text"], rule, probing=True)
        costs = batch["costs"].flatten()
        rows = offsets_to_row_indices(
            lengths_to_offsets(batch["costs"].value_lengths().fill_null(0))
        )
        steps = segmented.first_step_of_row[rows] + costs.field("step").to_numpy()
        measured_costs = np.bincount(
            steps, costs.field("length").to_numpy(), 2 * len(segmented.subsets)
        )
        signatures, steps = segmented.lookups()
        is_selected = segmented.allocation(measured_costs, short_list_limit)[steps]
        yield _build_postings(
            batch,
            signatures[is_selected],
            segmented.row_of_segment[steps[is_selected] // 2],
        )

    return map_batches(
        texts_with_costs, select_probes, POSTINGS_SCHEMA, ["text"], BATCH_BYTES
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each size. Band b covers sizes from 2 ** (b - 1) to 2 ** b - 1."""
    return np.frexp(sizes)[1].astype(np.int64)


def _build_postings(
    batch: pa.RecordBatch, signatures: np.ndarray, rows: np.ndarray
) -> Arrays:
    return signatures, *(
        batch[name].take(rows) for name in ("doc_id", "size", "shared")
    )
