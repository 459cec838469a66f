"""An interpolated modified Kneser-Ney model over UTF-8 bytes (Chen and Goodman, 1998).

A byte-level model needs no vocabulary or word segmentation, so it works for every script. Spark counts
the n-grams of all texts and stores all their smoothed weights. Scoring tasks cache the most frequent
n-grams in sorted hash arrays of bounded size. Cache misses are resolved by a join with the stored
model, so the cache size affects the query plan but never the score.

Each n-gram is encoded as a big-endian integer, with the predicted byte last.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    rint,
    row_number,
    struct,
    when,
    zeroifnull,
)

from ledgerlight.llm.arrays import (
    row_value_counts,
    to_list_array,
    row_sums,
    concat_ranges,
)
from ledgerlight.llm.documents import (
    Arrays,
    TextColumns,
    map_batches,
    map_texts,
    repartition_small_input,
    sanitized_text,
)
from ledgerlight.llm.sorted_hashes import SortedHashMap
from ledgerlight.llm.texts import byte_windows, concat_texts
from ledgerlight.sources.scratch import broadcast_if_small, pin

# A 64-bit key must fit the n-gram's bytes plus a four-bit entry type tag.
MAX_ORDER = 7
# Start-of-text padding. This byte never occurs in valid UTF-8.
START_MARKER = b"\xff"
# Fixed-point scale for costs (negative log2 probabilities), so that sums are order-independent.
UNITS_PER_BIT = 2**16
# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
MAX_IN_MEMORY_ENTRIES = 2**21
COUNTING_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class KneserNey:
    """A fitted model. ``weights`` (key, weight, count) holds discounted n-gram probabilities and context back-off weights."""

    order: int
    weights: DataFrame

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5, min_count: int = 2) -> "KneserNey":
        """Fit the model on all texts. An empty corpus gives a uniform distribution over bytes.

        An n-gram seen fewer than ``min_count`` times is fully discounted and backs off to the shorter
        context. Otherwise the model would memorize gibberish and rate it as likely when scoring the
        training texts.
        """
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be between 1 and {MAX_ORDER}")
        counts = pin(_compute_adjusted_counts(docs, order))
        discounts = lit(_estimate_discounts(counts, order))
        n, ngram = col("n"), col("ngram")
        discount = discounts[n - 1][least("adjusted", lit(3)) - 1]
        entries = counts.select(
            "count",
            "adjusted",
            _probability_key(ngram, n).alias("key"),
            _context_key(ngram, n).alias("context"),
            when(col("count") < min_count, col("adjusted"))
            .otherwise(discount)
            .alias("discount"),
        )
        # A context has at most 256 continuations. Ordering them makes the sums deterministic.
        context_window = Window.partitionBy("context").orderBy("key")
        full_window = context_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total = F.sum("adjusted").over(full_window)
        discounted = struct(
            "key",
            ((col("adjusted") - col("discount")) / total).alias("weight"),
            "count",
        )
        back_off = struct(
            col("context").alias("key"),
            (F.sum("discount").over(full_window) / total).alias("weight"),
            F.sum("count").over(full_window).alias("count"),
        )
        row_entries = when(
            row_number().over(context_window) == 1, array(discounted, back_off)
        ).otherwise(array(discounted))
        return cls(
            order,
            pin(entries.select(row_entries.alias("entries")).select(inline("entries"))),
        )

    def score(
        self,
        docs: DataFrame,
        *extra_columns: TextColumns,
        keep: Sequence[str | Column] = ("doc_id",),
        resident_entries: int = MAX_IN_MEMORY_ENTRIES,
    ) -> DataFrame:
        """Return each document's negative log2 probability as ``bits``, or 0 for an empty text.

        ``extra_columns`` are computed in the same pass over the texts.
        """
        order = self.order
        cost_cache = self._resident(resident_entries)

        def look_up_cached_costs(texts: pa.Array) -> Arrays:
            ngrams, offsets = _extract_ngrams(texts, order)
            costs, miss_indices = cost_cache.find(ngrams)
            misses, miss_counts, miss_offsets = row_value_counts(
                ngrams[miss_indices], np.searchsorted(miss_indices, offsets)
            )
            return (
                row_sums(costs, offsets),
                to_list_array(misses, miss_offsets),
                to_list_array(miss_counts, miss_offsets),
            )

        cost_columns = TextColumns(
            "cost long, ngram array<long>, times array<long>", look_up_cached_costs
        )
        scored = pin(
            map_texts(docs, *extra_columns, cost_columns, keep=keep).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        misses = scored.select("row", inline(arrays_zip("ngram", "times")))
        cost = col("cost")
        if not misses.isEmpty():
            miss_costs = misses.join(
                broadcast_if_small(self._costs(misses.select("ngram").distinct())),
                "ngram",
            )
            miss_totals = miss_costs.groupBy("row").agg(
                F.sum(cost * col("times")).alias("rest")
            )
            scored = scored.join(miss_totals, "row", "left")
            cost = cost + zeroifnull("rest")
        return scored.withColumn("bits", cost / UNITS_PER_BIT).drop(
            "row", "cost", "rest", "ngram", "times"
        )

    def _resident(self, max_entries: int) -> SortedHashMap:
        """Build an in-memory cost cache for the most frequent n-grams from at most ``max_entries`` model entries.

        An n-gram's suffixes and contexts are at least as frequent as the n-gram, so they are always included.
        """
        count_bits = length(F.bin("count"))
        min_bits, total_entries = 64, 0
        for bits, n_entries in sorted(
            self.weights.groupBy(count_bits).count().collect(), reverse=True
        ):
            total_entries += n_entries
            min_bits = bits if total_entries <= max_entries else min_bits
        frequent = (
            self.weights.where(count_bits >= min_bits).select("key", "weight").toArrow()
        )
        keys = frequent["key"].to_numpy()
        weights = SortedHashMap(keys, frequent["weight"].to_numpy())
        ngrams = keys[keys % 16 == self.order] // 16
        probability = _interpolate_probability(
            [weights.find(key)[0] for key in _suffix_keys(ngrams, self.order)]
        )
        return SortedHashMap(
            ngrams, np.rint(-np.log2(probability) * UNITS_PER_BIT).astype(np.int32)
        )

    def _costs(self, ngrams: DataFrame) -> DataFrame:
        """Compute the cost of each n-gram, including unseen ones, by joining with the stored model."""
        keys = _suffix_keys(col("ngram"), self.order)
        lookup_keys = ngrams.select(
            "ngram", posexplode(array(*keys)).alias("slot", "key")
        )
        # Default to a discounted probability of 0 for unseen n-grams and a back-off weight of 1 for unseen contexts.
        weights = [
            coalesce(
                F.max(when(col("slot") == slot, col("weight"))), lit(float(slot % 2))
            )
            for slot in range(len(keys))
        ]
        cost = rint(-log2(_interpolate_probability(weights)) * UNITS_PER_BIT).cast(
            "long"
        )
        return (
            lookup_keys.join(self.weights, "key", "left")
            .groupBy("ngram")
            .agg(cost.alias("cost"))
        )


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of each text, and the per-text offsets."""
    data, offsets = concat_texts(texts, before=START_MARKER * (order - 1))
    is_ngram_start = np.ones(len(data), bool)
    is_ngram_start[
        concat_ranges(offsets[1:] - (order - 1), np.full(len(texts), order - 1))
    ] = False
    ngrams = (byte_windows(data, ">u8") >> (64 - 8 * order))[is_ngram_start]
    return ngrams.view(np.int64), offsets - (order - 1) * np.arange(len(offsets))


def _compute_adjusted_counts(docs: DataFrame, order: int) -> DataFrame:
    """Count n-grams of every order.

    ``adjusted`` is the raw count at the highest order and the continuation count (number of distinct
    preceding bytes) at lower orders.
    """

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Arrays]:
        yield np.unique(_extract_ngrams(batch["text"], order)[0], return_counts=True)

    partial_counts = map_batches(
        repartition_small_input(docs).select(sanitized_text()),
        count_ngrams,
        "ngram long, count long",
        ["text"],
        COUNTING_BATCH_BYTES,
    )
    occurrences = F.sum("count").alias("count")
    counts_by_order = {
        order: pin(partial_counts.groupBy("ngram").agg(occurrences)).withColumn(
            "adjusted", col("count")
        )
    }
    for n in range(order - 1, 0, -1):
        suffix = (col("ngram") % 256**n).alias("ngram")
        counts_by_order[n] = (
            counts_by_order[n + 1]
            .groupBy(suffix)
            .agg(occurrences, count("*").alias("adjusted"))
        )
    return reduce(
        DataFrame.union,
        (counts.withColumn("n", lit(n)) for n, counts in counts_by_order.items()),
    )


def _estimate_discounts(counts: DataFrame, order: int) -> list[list[float]]:
    """Estimate the discounts for adjusted counts of 1, 2 and 3+ at each n-gram order."""
    counts_of_counts = {
        (n, k): freq
        for n, k, freq in counts.where("adjusted <= 4")
        .groupBy("n", "adjusted")
        .count()
        .collect()
    }

    def estimate_for_order(n: int) -> list[float]:
        freqs = {k: counts_of_counts.get((n, k), 0) for k in range(1, 5)}
        if all(freqs.values()):
            ratio = freqs[1] / (freqs[1] + 2 * freqs[2])
            discounts = [
                k - (k + 1) * ratio * freqs[k + 1] / freqs[k] for k in range(1, 4)
            ]
            if min(discounts) > 0:
                return discounts
        return list(FALLBACK_DISCOUNTS)

    return [estimate_for_order(n) for n in range(1, order + 1)]


def _probability_key(
    ngram: np.ndarray | Column, n: int | Column
) -> np.ndarray | Column:
    return ngram * 16 + n


def _context_key(ngram: np.ndarray | Column, n: int | Column) -> np.ndarray | Column:
    return (ngram - ngram % 256) * 16 + 8 + n


def _suffix_keys(ngram: np.ndarray | Column, order: int) -> list:
    """Return the probability key and context key of each suffix, from the unigram to the full n-gram."""
    return [
        key_fn(ngram % 256**n, n)
        for n in range(1, order + 1)
        for key_fn in (_probability_key, _context_key)
    ]


def _interpolate_probability(weights: list) -> np.ndarray | Column:
    probability = 1 / 256
    for discounted, back_off in zip(weights[0::2], weights[1::2]):
        probability = discounted + back_off * probability
    return probability
