"""Represent a batch of texts as flat arrays of bytes, words or code points."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlight.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    row_sums,
    offsets_to_row_indices,
    concat_ranges,
)

WHITESPACE = " \t\n\x0b\x0c\r"
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def concat_texts(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in ``before`` and ``after``, and return the concatenated bytes with per-text offsets."""
    prefix, suffix, empty = (
        pa.scalar(value, pa.large_binary()) for value in (before, after, b"")
    )
    return to_buffers(
        pc.binary_join_element_wise(
            prefix, texts.cast(empty.type).fill_null(empty), suffix, empty
        )
    )


def to_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of an Arrow array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def dictionary_encode_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the distinct strings between consecutive offsets and the dictionary index of each span."""
    encoded = from_buffers(data, offsets).dictionary_encode()
    return encoded.dictionary.cast(pa.large_string()), encoded.indices.to_numpy()


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))


def byte_windows(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return the eight-byte sliding window starting at each position as a single integer."""
    return np.ndarray(
        len(data), dtype, np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    windows = byte_windows(data)
    lengths = ends - starts
    hashes = mix64(
        windows[starts] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    span_idx = np.repeat(long_spans, n_tail_blocks)
    tail = windows[starts[span_idx] + offsets] & LOW_BYTE_MASKS.take(
        lengths[span_idx] - offsets, mode="clip"
    )
    hashes[long_spans] += row_sums(
        mix64(tail + offsets.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(n_tail_blocks),
        np.uint64,
    )
    return mix64(hashes)


class Words:
    """The words of a batch of texts, stored as spans of ``data``. ``offsets`` indexes each text's first word."""

    def __init__(self, texts: pa.Array):
        self.data, self.byte_offsets = concat_texts(texts, after=b"\n")
        boundaries = np.flatnonzero(np.diff(is_whitespace(self.data), prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles, with per-text offsets.

        A shorter text has no shingles, unless ``keep_short`` is set, in which case its words form one.
        """
        padding = width - 1
        padded = np.zeros(
            len(self.starts) + padding * (len(self.counts) + 1), np.uint64
        )
        padded[
            np.arange(len(self.starts)) + padding * offsets_to_row_indices(self.offsets)
        ] = self.hashes
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        counts = np.maximum(self.counts - padding, (self.counts > 0) & keep_short)
        return mix64(
            hashes[
                concat_ranges(
                    self.offsets[:-1] + padding * np.arange(len(counts)), counts
                )
            ]
        ), lengths_to_offsets(counts)


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, with per-string offsets."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<i4"
    ), lengths_to_offsets(lengths)


def from_code_points(points: np.ndarray) -> str:
    return points.astype("<i4", copy=False).tobytes().decode("utf-32-le")


def map_code_points(
    points: np.ndarray, char_to_int: Callable[[str], int]
) -> np.ndarray:
    """Map each character to an integer, calling ``char_to_int`` once per distinct character."""
    table = np.zeros(points.max(initial=0) + 1, np.int32)
    table[points] = 1
    distinct_points = np.flatnonzero(table)
    table[distinct_points] = [char_to_int(chr(point)) for point in distinct_points]
    return table.take(points)
