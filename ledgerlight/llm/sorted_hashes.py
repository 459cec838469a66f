"""A read-only hash map for vectorized key lookups inside tasks."""

from functools import cached_property

import numpy as np

from ledgerlight.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets


class SortedHashMap:
    """A map from integer keys to values, sorted by key hash.

    A directory indexed by the leading hash bits stores each bucket's start offset, so most lookups
    read a single entry instead of running a binary search.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = keys.view(np.uint64) * GOLDEN_GAMMA
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], ~np.uint64(0))
        self.values = np.append(values[order], values.dtype.type(0))
        self.bits = len(self.hashes).bit_length() + 1

    @cached_property
    def _directory(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bincount(self._slots(self.hashes), minlength=2**self.bits), np.int32
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key (0 if missing) and the indices of the missing keys."""
        key_hashes = keys.view(np.uint64) * GOLDEN_GAMMA
        positions = self._directory.take(self._slots(key_hashes)).astype(np.intp)
        probing = mismatched = np.flatnonzero(self.hashes.take(positions) != key_hashes)
        while len(
            probing := probing[self.hashes[positions[probing]] < key_hashes[probing]]
        ):
            positions[probing] += 1
        missing = mismatched[
            self.hashes[positions[mismatched]] != key_hashes[mismatched]
        ]
        values = self.values.take(positions)
        values[missing] = 0
        return values, missing
