"""Jaccard similarity over word shingles, and the pruning bounds derived from its threshold."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ledgerlight.llm.arrays import row_value_counts
from ledgerlight.llm.documents import Arrays, map_batches
from ledgerlight.llm.texts import Words


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle, and a
    text with no words has an empty set, which never matches.
    """

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle has at least one word, and the percentage lies between 1 and 100"
            )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
        hashes, _, offsets = row_value_counts(
            *Words(pc.ascii_lower(texts)).windows(self.width, keep_short=True)
        )
        return hashes, offsets

    def exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[shift:] for shift in range(min(self.width, len(words)))))
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.percent // 100)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def could_link(self) -> Column:
        """Check whether a text meets the threshold in the best case: against a set of only its ``shared`` shingles."""
        return (col("size") > 0) & self.is_reached(
            col("shared"), col("size"), col("shared")
        )


def verified(pairs: DataFrame, texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the matching pairs (doc_id, other_id) with their exact ``similarity``, computed from unhashed shingles."""

    def compute_overlaps(batch: pa.RecordBatch) -> Iterator[Arrays]:
        get_shingles = lru_cache(maxsize=64)(rule.exact_set)
        shingle_sets = (
            map(get_shingles, batch[name].cast(pa.large_binary()).to_pylist())
            for name in ("text", "other_text")
        )
        counts = np.array(
            [
                (len(left & right), len(left), len(right))
                for left, right in zip(*shingle_sets)
            ]
        )
        yield batch["doc_id"], batch["other_id"], *counts.T

    other_texts = texts.select(
        col("doc_id").alias("other_id"), col("text").alias("other_text")
    )
    text_pairs = pairs.join(texts.select("doc_id", "text"), "doc_id").join(
        other_texts, "other_id"
    )
    schema = "doc_id long, other_id long, common long, size long, other_size long"
    overlap, size, other_size = map(col, ("common", "size", "other_size"))
    return (
        map_batches(text_pairs, compute_overlaps, schema, ["text", "other_text"])
        .where(rule.is_reached(overlap, size, other_size))
        .select(
            "doc_id",
            "other_id",
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )
    )
