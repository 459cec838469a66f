"""Find every occurrence of many short patterns in one text."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerlight.llm.arrays import run_start_mask, concat_ranges


class SuffixArray:
    """Suffix array over a text's code points, sorted only to the depth of the longest pattern.

    Suffixes are sorted by as many characters as fit into an integer key, and each further level breaks ties
    on the next characters. Each level's sorted keys are kept for a vectorized binary search of all patterns.
    """

    def __init__(self, points: np.ndarray, depth: int):
        self.alphabet = np.flatnonzero(np.bincount(points))
        # Symbol 0 is end-of-text padding, and the last symbol represents characters that are not in the text.
        self.bits = (len(self.alphabet) + 1).bit_length()
        self.stride = min(depth, (62 - len(points).bit_length()) // self.bits)
        symbols = np.append(
            self._symbols(points), np.zeros(depth + self.stride, np.int64)
        )
        windows = self._numbers(sliding_window_view(symbols, self.stride))

        self.order = np.arange(len(points))
        self.levels = []
        ranks = np.zeros(len(points), np.int64)
        for offset in range(0, depth, self.stride):
            keys = ranks << self.bits * self.stride | windows[self.order + offset]
            key_order = np.argsort(keys, kind="stable" if offset else None)
            self.order = self.order[key_order]
            keys = keys[key_order]
            self.levels.append(keys)
            ranks = np.maximum.accumulate(np.arange(len(keys)) * run_start_mask(keys))

    def occurrences(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of each match. Patterns are padded rows of code points."""
        low = np.zeros(len(patterns), np.int64)
        high = np.full(len(patterns), len(self.order))
        for level, keys in enumerate(self.levels):
            offset = level * self.stride
            active = np.flatnonzero((lengths > offset) & (low < high))
            padding_bits = self.bits * np.maximum(
                offset + self.stride - lengths[active], 0
            )
            packed = self._numbers(
                self._symbols(patterns[active, offset : offset + self.stride])
            )
            prefixes = (low[active] << self.bits * self.stride | packed) >> padding_bits
            low[active] = np.searchsorted(keys, prefixes << padding_bits)
            high[active] = np.searchsorted(keys, (prefixes + 1) << padding_bits)
        return self.order[concat_ranges(low, high - low)], np.repeat(
            np.arange(len(patterns)), high - low
        )

    def _symbols(self, points: np.ndarray) -> np.ndarray:
        table = np.full(self.alphabet.max(initial=0) + 2, len(self.alphabet) + 1)
        table[self.alphabet] = np.arange(1, len(self.alphabet) + 1)
        return table.take(points, mode="clip")

    def _numbers(self, rows: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(rows), np.int64)
        for i, column in enumerate(rows.T):
            packed |= column << self.bits * (self.stride - 1 - i)
        return packed
