"""Lazily computed statistics for each text in a batch."""

from functools import cached_property
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa

from ledgerlight.llm.arrays import (
    row_value_counts,
    run_start_mask,
    row_sums,
    offsets_to_row_indices,
    concat_ranges,
)
from ledgerlight.llm.texts import WHITESPACE, Words, hash_spans

# Characters that are rare in prose and common in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"
# Continuation and leading bytes of multi-byte UTF-8 characters.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
LEADING_BYTES = bytes(range(0xC0, 0x100))
LETTER_OR_DIGIT = np.isin(
    np.arange(256), list((ascii_letters + digits).encode() + LEADING_BYTES)
)
REPEAT_WINDOW = 3


class TextStatistics:
    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.n_words = self.words.counts
        self.n_bytes = np.diff(self.words.byte_offsets) - 1

    def n_bytes_among(self, values: bytes) -> np.ndarray:
        return self._byte_counts[:, list(values)].sum(axis=1)

    def n_words_up_to(self, max_length: int) -> np.ndarray:
        return row_sums(
            self.words.ends - self.words.starts <= max_length, self.words.offsets
        )

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        return self.n_bytes - self.n_bytes_among(
            WHITESPACE.encode() + CONTINUATION_BYTES
        )

    @cached_property
    def n_spelt_words(self) -> np.ndarray:
        """Number of words that contain a letter, digit or non-ASCII character."""
        has_alnum = np.logical_or.reduceat(
            LETTER_OR_DIGIT.take(self.words.data), self.words.starts
        )
        return row_sums(has_alnum, self.words.offsets)

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return np.diff(row_value_counts(self.words.hashes, self.words.offsets)[2])

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return np.diff(self._lines[1])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - np.diff(row_value_counts(*self._lines)[2])

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by three-word shingles that repeat in the text, including the first occurrence."""
        hashes, offsets = self._windows
        salted_hashes = hashes + offsets_to_row_indices(offsets).view(np.uint64)
        order = np.argsort(salted_hashes)
        repeats = np.flatnonzero(~run_start_mask(salted_hashes[order]))
        first_words = concat_ranges(self.words.offsets[:-1], np.diff(offsets))[
            order[np.concatenate([repeats - 1, repeats])]
        ]
        is_repeated = np.zeros(len(self.words.starts), bool)
        for shift in range(REPEAT_WINDOW):
            is_repeated[first_words + shift] = True
        return row_sums(is_repeated, self.words.offsets)

    @cached_property
    def family(self) -> np.ndarray:
        """MinHash of the three-word shingles, or 0 if there are none. Shared by exact and most near duplicates."""
        hashes, offsets = self._windows
        min_hashes = np.zeros(len(self.n_words), np.int64)
        has_window = np.diff(offsets) > 0
        min_hashes[has_window] = np.minimum.reduceat(
            hashes.view(np.int64), offsets[:-1][has_window]
        )
        return min_hashes

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        bins = np.repeat(256 * np.arange(len(self.n_bytes)), self.n_bytes + 1)
        bins += self.words.data
        counts = np.bincount(bins, minlength=256 * len(self.n_bytes)).reshape(-1, 256)
        counts[:, ord("\n")] -= 1
        return counts

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        ends = np.flatnonzero(self.words.data == ord("\n"))
        starts = np.append(0, ends[:-1] + 1)
        has_word = np.diff(np.searchsorted(self.words.starts, ends), prepend=0) > 0
        starts, ends = starts[has_word], ends[has_word]
        return hash_spans(self.words.data, starts, ends), np.searchsorted(
            starts, self.words.byte_offsets
        )

    @cached_property
    def _windows(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words.windows(REPEAT_WINDOW)
