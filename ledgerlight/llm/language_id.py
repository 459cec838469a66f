"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its letters'
vectors, each rotated by its position, and a text's profile is the sum of its trigrams' vectors. A
language's prototype is the profile of all its labelled text, and a document is assigned the language
whose prototype has the highest cosine similarity to its profile.

Vectors are derived by hashing code points, so any script works and there is no lookup table to
distribute. They stay bit-packed until they are summed, so multiplication is an XOR. Each trigram is
weighted by the square root of its count, so that a few repeated words cannot dominate the profile.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlight.llm.arrays import (
    row_value_counts,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerlight.llm.documents import (
    Arrays,
    TextColumns,
    map_batches,
    map_texts,
    repartition_small_input,
    sum_vectors_by_key,
    sanitized_text,
)
from ledgerlight.llm.texts import to_code_points, map_code_points

UNDETERMINED = "und"
# Limit on distinct labels, since every task holds all prototypes in memory.
MAX_LANGUAGES = 2000
CODE_POINT_BITS = 21
# Number of vectors unpacked at a time, sized to fit the CPU cache.
VECTOR_BATCH_SIZE = 128
# Weights are quantized to multiples of 1 / WEIGHT_STEPS, so that sums are order-independent.
WEIGHT_STEPS = 16
COUNTING_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class HypervectorEncoder:
    dimensions: int = 2048
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 192 or self.dimensions % 64:
            raise ValueError(
                "the dimensions must be a multiple of 64, and 192 at least"
            )

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit words per code point. A set bit represents -1."""
        return mix64(
            mix64(code_points + (self.seed << CODE_POINT_BITS))[:, None]
            + np.arange(self.dimensions // 64, dtype=np.uint64)
        )

    def profiles(
        self, trigrams: np.ndarray, counts: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each row's profile: the weighted sum of its trigram vectors."""
        alphabet: list[int] = []

        def add_to_alphabet(letter: str) -> int:
            alphabet.append(ord(letter))
            return len(alphabet) - 1

        letter_ids = map_code_points(
            np.array([trigrams >> pos * CODE_POINT_BITS for pos in range(3)])
            % 2**CODE_POINT_BITS,
            add_to_alphabet,
        )
        vectors = self.letter_vectors(np.array(alphabet, np.int64))
        last, middle, first = (np.roll(vectors, pos, axis=1) for pos in range(3))
        weights = (np.rint(np.sqrt(counts) * WEIGHT_STEPS) / WEIGHT_STEPS).astype(
            np.float32
        )
        for start, end in pairwise(offsets.tolist()):
            negative_weights = np.zeros(self.dimensions)
            for chunk_start in range(start, end, VECTOR_BATCH_SIZE):
                chunk = slice(chunk_start, min(chunk_start + VECTOR_BATCH_SIZE, end))
                trigram_vectors = (
                    last[letter_ids[0, chunk]]
                    ^ middle[letter_ids[1, chunk]]
                    ^ first[letter_ids[2, chunk]]
                )
                negative_weights += weights[chunk] @ np.unpackbits(
                    trigram_vectors.view(np.uint8), axis=1
                ).astype(np.float32)
            yield weights[start:end].sum(dtype=float) - 2 * negative_weights


@dataclass(frozen=True)
class LanguageProfiles:
    """A nearest-prototype classifier. ``prototypes`` has one L2-normalized row for each of the ``languages``."""

    space: HypervectorEncoder
    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, encoder: HypervectorEncoder = HypervectorEncoder()
    ) -> "LanguageProfiles":
        """Fit prototypes on the full ``text`` of every row with a non-null ``lang``."""

        def count_trigrams(batch: pa.RecordBatch) -> Iterator[Arrays]:
            for lang, group in _split_by_language(batch):
                trigrams, counts = np.unique(
                    _extract_trigrams(group["text"])[0], return_counts=True
                )
                yield pa.repeat(lang, len(counts)), trigrams, counts

        def encode_profiles(batch: pa.RecordBatch) -> Iterator[Arrays]:
            for lang, group in _split_by_language(batch):
                [profile] = encoder.profiles(
                    group["trigram"].to_numpy(),
                    group["count"].to_numpy(),
                    np.array([0, len(group)]),
                )
                yield [lang], matrix_to_list_array(profile[None])

        labelled = (
            repartition_small_input(docs)
            .where("lang IS NOT NULL")
            .select(col("lang").cast("string"), sanitized_text())
        )
        partial_counts = map_batches(
            labelled,
            count_trigrams,
            "lang string, trigram long, count long",
            ["text"],
            COUNTING_BATCH_BYTES,
        )
        counts = partial_counts.groupBy("lang", "trigram").agg(
            F.sum("count").alias("count")
        )
        profiles = sum_vectors_by_key(
            map_batches(counts, encode_profiles, "lang string, vector array<double>"),
            "lang",
        )
        profiles_by_lang = dict(profiles.orderBy("lang").take(MAX_LANGUAGES + 1))
        if len(profiles_by_lang) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        prototypes = np.array(
            [vector.toArray() / vector.norm(2) for vector in profiles_by_lang.values()]
        )
        return cls(encoder, list(profiles_by_lang), prototypes)

    def predict(
        self, docs: DataFrame, keep: Sequence[str | Column] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``lang_pred`` and ``score``, the cosine similarity to that prototype clipped to [0, 1].

        Ties go to the first language in code point order. A text with no letters is labelled ``und``
        with score 0, as is every text if the model has no languages.
        """
        encoder = self.space
        languages = self.languages
        prototypes = self.prototypes

        def find_nearest_language(profile: np.ndarray) -> tuple[str, float]:
            if not languages or not profile.any():
                return UNDETERMINED, 0.0
            similarities = prototypes @ profile / np.linalg.norm(profile)
            return languages[similarities.argmax()], min(
                max(float(similarities.max()), 0.0), 1.0
            )

        def predict_batch(texts: pa.Array) -> Arrays:
            profiles = encoder.profiles(*row_value_counts(*_extract_trigrams(texts)))
            return [
                list(column) for column in zip(*map(find_nearest_language, profiles))
            ]

        return map_texts(
            docs,
            TextColumns("lang_pred string, score double", predict_batch),
            keep=keep,
        )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase character trigrams and the per-text offsets.

    Each text is padded with spaces, and every run of non-letters is collapsed to a single space.
    """
    code_points, offsets = to_code_points([f" {text} " for text in texts.to_pylist()])
    letters = map_code_points(
        code_points, lambda char: ord(char.lower()[0] if char.isalpha() else " ")
    )
    is_letter = letters != ord(" ")
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    letters = letters[keep_indices].astype(np.int64)
    offsets = np.searchsorted(keep_indices, offsets)
    trigrams = (
        letters[:-2] << CODE_POINT_BITS | letters[1:-1]
    ) << CODE_POINT_BITS | letters[2:]
    counts = np.maximum(np.diff(offsets) - 2, 0)
    return trigrams[concat_ranges(offsets[:-1], counts)], lengths_to_offsets(counts)


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for lang in batch["lang"].unique().to_pylist():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))
