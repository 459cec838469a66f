"""Prefix filtering for large candidate groups: use each text's rarest shingles to find possible matches.

Shingles are ordered globally by descending document frequency. The overlap of two texts is then at
most the number of shingles either one has up to their rarest common shingle. Shingles that occur in
only one component are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, zeroifnull

from ledgerlight.llm.arrays import (
    run_start_mask,
    to_list_array,
    row_sums,
    offsets_to_row_indices,
    concat_ranges,
)
from ledgerlight.llm.documents import Arrays, map_batches
from ledgerlight.llm.jaccard.shingles import SimilarityRule
from ledgerlight.llm.sorted_hashes import SortedHashMap
from ledgerlight.sources.scratch import pin

# Maximum number of frequent shingles whose ranks each task holds in memory. Only rarer ones need a shuffle to rank.
RESIDENT_SHINGLES = 2**21
SHINGLES_PER_BUCKET = 2**18
COUNT_COLUMNS = ("signature", "texts", "lowest", "highest")
POSTINGS_SCHEMA = (
    "signature long, doc_id long, component_id long, size long, shared long"
)


def build_prefix_postings(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Index texts (doc_id, text, size, component_id) by each shingle that could be the rarest shared with a match.

    ``shared`` is the number of the text's shingles up to and including that one in the global order.
    """
    counts = pin(_find_cross_component_shingles(texts, rule))
    total_freq, min_freq = counts.agg(
        zeroifnull(F.sum("texts")), F.min("texts")
    ).first()
    is_frequent = col("texts") * RESIDENT_SHINGLES >= total_freq
    has_rare_shingles = total_freq > 0 and min_freq * RESIDENT_SHINGLES < total_freq
    frequent = (
        counts.where(is_frequent)
        .toArrow()
        .sort_by([("texts", "descending"), ("signature", "ascending")])
    )
    rank_lookup = SortedHashMap(
        frequent["signature"].to_numpy(), np.arange(len(frequent))
    )

    def rank_shingles(batch: pa.RecordBatch) -> Iterator[Arrays]:
        """Yield postings in rank order. Rare shingles sort last, with ``shared`` set to the text's frequent shingle count."""
        hashes, offsets = rule.hashed_sets(batch["text"])
        (ranks, missing), rows, sizes = (
            rank_lookup.find(hashes),
            offsets_to_row_indices(offsets),
            np.diff(offsets),
        )
        ranks[missing] = RESIDENT_SHINGLES
        order = np.lexsort((ranks, rows))
        is_ranked = ranks[order] < RESIDENT_SHINGLES
        shared = np.minimum(concat_ranges(1, sizes), row_sums(is_ranked, offsets)[rows])
        keep_mask = np.where(
            is_ranked, shared >= rule.smallest_partner(sizes)[rows], has_rare_shingles
        )
        doc_columns = (
            batch[name].take(rows[keep_mask])
            for name in ("doc_id", "component_id", "size")
        )
        yield hashes[order[keep_mask]].view(np.int64), *doc_columns, shared[keep_mask]

    postings = pin(map_batches(texts, rank_shingles, POSTINGS_SCHEMA, ["text"]))
    if not has_rare_shingles:
        return postings
    running_rare_count = count_if(~is_frequent).over(
        Window.partitionBy("doc_id").orderBy(desc("texts"), "signature")
    )
    ranked_postings = postings.join(counts, "signature").withColumn(
        "shared", col("shared") + running_rare_count
    )
    return pin(ranked_postings.where(rule.could_link()).drop("texts"))


def _find_cross_component_shingles(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return shingles that occur in multiple components, with their document frequency in ``texts``.

    Most shingles are unique to one text, so counts are shuffled as one array per batch and bucket, and
    only cross-component shingles are expanded into rows.
    """
    n_buckets = (
        texts.agg(zeroifnull(F.sum("size"))).first()[0] // SHINGLES_PER_BUCKET + 1
    )

    def count_shingles(batch: pa.RecordBatch) -> Iterator[Arrays]:
        hashes, offsets = rule.hashed_sets(batch["text"])
        components = batch["component_id"].to_numpy()[offsets_to_row_indices(offsets)]
        counts = _merge_shingle_counts(
            hashes.view(np.int64), np.ones_like(components), components, components
        )
        bucket = (counts[0] >> 32) * n_buckets >> 32
        starts = np.flatnonzero(run_start_mask(bucket))
        yield bucket[starts], *(
            to_list_array(column, np.append(starts, len(bucket))) for column in counts
        )

    def merge_and_filter_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(0, np.int64)] * len(COUNT_COLUMNS)
        for batch in batches:
            counts = _merge_shingle_counts(
                *(
                    np.append(acc, batch[name].flatten())
                    for acc, name in zip(counts, COUNT_COLUMNS)
                )
            )
        signatures, doc_freqs, min_id, max_id = counts
        yield pa.record_batch(
            {
                "signature": signatures[min_id != max_id],
                "texts": doc_freqs[min_id != max_id],
            }
        )

    schema = ", ".join(
        ["bucket long", *(f"{name} array<long>" for name in COUNT_COLUMNS)]
    )
    partial_counts = map_batches(texts, count_shingles, schema, ["text"])
    return partial_counts.groupBy("bucket").applyInArrow(
        merge_and_filter_bucket, "signature long, texts long"
    )


def _merge_shingle_counts(
    signatures: np.ndarray, *counts: np.ndarray
) -> list[np.ndarray]:
    """Aggregate by shingle: sum the document counts and take the minimum and maximum component id."""
    order = np.argsort(signatures)
    starts = np.flatnonzero(run_start_mask(signatures[order]))
    aggregations = zip((np.add, np.minimum, np.maximum), counts)
    return [
        signatures[order[starts]],
        *(ufunc.reduceat(values[order], starts) for ufunc, values in aggregations),
    ]
