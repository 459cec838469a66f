"""Count tokens exactly as a public tokenizer would, moving only lengths out of the tasks.

Texts are split at boundaries that no token can cross. That keeps a very long text from filling the
memory with its encoding, and lets a task encode each different stretch once. The stretches go to the
tokenizer's batch encoder in batches of about equal bytes.
"""

import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlight.llm.arrays import balanced_slices, row_sums
from ledgerlight.llm.documents import Arrays, TextColumns, map_texts
from ledgerlight.llm.texts import WHITESPACE, concat_texts, dictionary_encode_spans

SPLIT_BATCH_BYTES = 2**22
ENCODE_BATCH_BYTES = 2**16
# A task remembers the counts of this many stretches, each of at most this many characters.
MEMO_STRETCHES, MEMO_LENGTH = 2**19, 32
# Characters beyond ASCII that a tokenizer may take for white space: Unicode's own, and SentencePiece's mark.
UNICODE_SPACES = [
    chr(point) for point in range(0x80, 0x3001) if chr(point).isspace()
] + ["\u180e", "▁"]
# One character of each class that pre-tokenizers tell apart.
CHARACTER_CLASSES = "aZ7.'é中"


class JsonTokenizer:
    """A model of the ``tokenizers`` library."""

    def __init__(self, model: bytes):
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = self.tokenizer.get_added_tokens_decoder().values()
        # The text begins anew after an added token, so no stretch may begin there.
        self.restarts_after = {each.content.encode()[-1] for each in self.added}

    def lengths(self, strings: list[str]) -> list[int]:
        return [
            len(each)
            for each in self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    def breaks_before(self, space: str) -> bool:
        """Whether a token always ends where this white space follows another kind of character."""
        is_swallowed = any(
            each.rstrip or space in each.content.lstrip() for each in self.added
        )
        if is_swallowed or self.tokenizer.pre_tokenizer is None:
            return False
        return all(
            self._first_part(left + space + right) == self._first_part(left)
            for left in CHARACTER_CLASSES
            for right in ("", space, *CHARACTER_CLASSES)
        )

    def _first_part(self, text: str) -> list:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )[:1]


class SentencePieceTokenizer:
    """A model of the ``sentencepiece`` library."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.restarts_after = set()

    def lengths(self, strings: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(strings, num_threads=1)]

    def breaks_before(self, space: str) -> bool:
        ids = list(range(self.processor.vocab_size()))
        return space == " " and not any(
            "▁" in piece.lstrip("▁") for piece in self.processor.id_to_piece(ids)
        )


TOKENIZERS = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}


def count_tokens(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Per row ``n_bytes`` of UTF-8 and ``n_tokens``, both 0 for a null or empty text.

    The file, a ``.json`` of ``tokenizers`` or a ``.model`` of ``sentencepiece``, is read where the job
    is submitted. No begin or end token is added, nothing is truncated or padded, and a special string
    inside a text counts as the library counts it by default. A text without any safe boundary is
    encoded in one piece.
    """
    file = Path(tokenizer_file)
    if file.suffix not in TOKENIZERS:
        raise ValueError(f"a tokenizer's file name ends in {' or '.join(TOKENIZERS)}")
    columns = TextColumns(
        "n_bytes long, n_tokens long",
        _TokenCounter(TOKENIZERS[file.suffix], file.read_bytes()).count,
    )
    return map_texts(docs, columns, keep=keep, batch_bytes=SPLIT_BATCH_BYTES)


class _TokenCounter:
    """One task's tokenizer, loaded on first use, and the counts that it has found so far."""

    def __init__(self, kind: type, model: bytes):
        self.kind, self.model = kind, model
        self.memo: dict[str, int] = {}

    @cached_property
    def tokenizer(self) -> JsonTokenizer | SentencePieceTokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self.kind(self.model)

    @cached_property
    def separators(self) -> list[int]:
        return [
            ord(space) for space in WHITESPACE if self.tokenizer.breaks_before(space)
        ]

    @cached_property
    def lead_in(self) -> str:
        """A word to put before a stretch from the middle of a text, if the tokenizer treats beginnings specially."""
        probes = [
            "a",
            *(
                chr(space) + right
                for space in self.separators
                for right in ("", *CHARACTER_CLASSES)
            ),
        ]
        word, *alone = self.tokenizer.lengths(probes)
        after_word = self.tokenizer.lengths(["a" + probe for probe in probes[1:]])
        return "" if after_word == [word + length for length in alone] else "a"

    def count(self, texts: pa.Array) -> Arrays:
        data, offsets = concat_texts(texts)
        cuts = self._safe_cuts(data, offsets)
        stretches, which = dictionary_encode_spans(data, cuts)
        counts = self._remembered(stretches)[which]
        stretch_offsets = np.searchsorted(cuts, offsets)
        if self.lead_in:
            openings = stretch_offsets[:-1][np.diff(offsets) > 0]
            counts[openings] = self._encoded(stretches.take(which[openings]), "")
        return np.diff(offsets), row_sums(counts, stretch_offsets)

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The texts' offsets, and each separator that follows a character which is surely not white space."""
        is_cut = np.zeros(len(data) + 1, bool)
        for separator in self.separators:
            is_cut[:-1] |= data == separator
        is_cut[1:] &= data > ord(" ")
        for byte in self.tokenizer.restarts_after:
            is_cut[1:] &= data != byte
        doubtful = np.flatnonzero(is_cut[1:] & (data >= 0x80)) + 1
        last_bytes = sum(
            data.take(doubtful - 1 - back, mode="clip").astype(np.int64) << 8 * back
            for back in range(3)
        )
        spaces = [int.from_bytes(space.encode()) for space in UNICODE_SPACES]
        is_cut[
            doubtful[np.isin(last_bytes, spaces) | np.isin(last_bytes & 0xFFFF, spaces)]
        ] = False
        is_cut[offsets] = True
        return np.flatnonzero(is_cut)

    def _remembered(self, stretches: pa.Array) -> np.ndarray:
        strings = stretches.to_numpy(zero_copy_only=False)
        counts = np.array([self.memo.get(string, -1) for string in strings], np.int64)
        new = np.flatnonzero(counts < 0)
        counts[new] = self._encoded(stretches.take(new), self.lead_in)
        if len(self.memo) + len(new) > MEMO_STRETCHES:
            self.memo, new = {}, slice(MEMO_STRETCHES)
        self.memo.update(
            each
            for each in zip(strings[new], counts[new].tolist())
            if len(each[0]) <= MEMO_LENGTH
        )
        return counts

    def _encoded(self, stretches: pa.Array, lead_in: str) -> np.ndarray:
        counts = np.zeros(len(stretches), np.int64)
        for part in balanced_slices(
            pc.binary_length(stretches).to_numpy(), ENCODE_BATCH_BYTES
        ):
            strings = stretches[part].to_numpy(zero_copy_only=False)
            counts[part] = self.tokenizer.lengths(
                [lead_in + string for string in strings]
            )
        return counts - self.tokenizer.lengths([lead_in])[0]
