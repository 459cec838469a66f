"""Encode texts to SentencePiece ids and decode ids back to text.

The distinct words in a batch are concatenated and indexed with a suffix array. Each piece is looked up
in the index, its occurrences become the edges of a lattice, and relaxing the edges in position order
gives each word's segmentation. The ``sentencepiece`` library is only used to parse the model and to
apply its normalisation rules, if any.

For BPE models, the ids match the library's. For unigram models, they form a maximum-likelihood path,
which can differ from the library's only when two paths tie within its rounding error.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerlight.llm.arrays import (
    balanced_slices,
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
)
from ledgerlight.llm.documents import Arrays, TextColumns, map_batches, map_texts
from ledgerlight.llm.pieces.gains import BpeScorer, UnigramScorer
from ledgerlight.llm.pieces.lattice import CHUNK_CHARACTERS, Lattice
from ledgerlight.llm.texts import (
    from_code_points,
    to_code_points,
    dictionary_encode_spans,
    from_buffers,
    to_buffers,
)

SPACE_MARK = "▁"
# Sentinel after each word in the indexed text. It is a surrogate, so it cannot occur in a text or piece.
WORD_END = 0xD800
# Score penalty that SentencePiece applies to an unknown character, relative to the rarest piece.
UNKNOWN_PENALTY = 10.0
ENCODE_BATCH_BYTES = 2**22
DECODE_BATCH_IDS = 2**19


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    keep: Sequence[str | Column] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Encode each row's text to token ``ids``, without BOS or EOS tokens. A null or empty text yields no ids.

    The model file is read on the driver. With ``verify``, the ids are decoded in the same task, and
    ``round_trip`` indicates whether the result equals the input. It is false if the model normalises
    the text or cannot represent a character, or if the text contains ``SPACE_MARK``.
    """
    model = load_model(Path(model_file).read_bytes())

    def encode_batch(texts: pa.Array) -> Arrays:
        ids = model.encode(texts)
        return [ids, pc.equal(model.decode(ids), texts)] if verify else [ids]

    schema = "ids array<int>, round_trip boolean" if verify else "ids array<int>"
    return map_texts(
        docs,
        TextColumns(schema, encode_batch),
        keep=keep,
        batch_bytes=ENCODE_BATCH_BYTES,
    )


def decode_pieces(
    encoded: DataFrame, model_file: str, keep: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` to ``text``. A null array decodes to an empty string.

    Control tokens are skipped. Null or out-of-vocabulary ids decode to the unknown piece, and each
    invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = load_model(Path(model_file).read_bytes())
    projected = encoded.select(*keep, "ids")

    def decode_batch(batch: pa.RecordBatch) -> Iterator[Arrays]:
        yield *batch.columns[:-1], model.decode(batch.columns[-1])

    return map_batches(
        projected,
        decode_batch,
        StructType(projected.schema.toNullable().fields[:-1]).add("text", "string"),
    )


def load_model(serialized: bytes) -> "PieceModel":
    """Parse a BPE or unigram model. Models with user-defined, unused or multi-word pieces are rejected."""
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    pieces, byte_ids, surfaces = {}, {}, []
    for piece_id, entry in enumerate(proto.pieces):
        surface = entry.piece.replace(SPACE_MARK, " ")
        if entry.type in (
            piece_types.USER_DEFINED,
            piece_types.UNUSED,
        ) or " " in surface.lstrip(" "):
            raise ValueError(f"the piece {entry.piece!r} is not supported")
        if entry.type == piece_types.NORMAL:
            pieces[surface] = piece_id
            surfaces.append(surface.encode())
        elif entry.type == piece_types.BYTE:
            byte_ids[value := int(entry.piece[1:-1], 16)] = piece_id
            surfaces.append(bytes([value]))
        else:
            surfaces.append(
                trainer.unk_surface.encode()
                if entry.type == piece_types.UNKNOWN
                else b""
            )

    scorer_class = {TrainerSpec.BPE: BpeScorer, TrainerSpec.UNIGRAM: UnigramScorer}.get(
        trainer.model_type
    )
    if (
        scorer_class is None
        or scorer_class is BpeScorer
        and not set("".join(pieces)) <= set(pieces)
    ):
        raise ValueError(
            "the model must be unigram, or byte-pair with a piece for each of its characters"
        )
    unknown_id = [entry.type for entry in proto.pieces].index(piece_types.UNKNOWN)
    scores = np.array([entry.score for entry in proto.pieces])
    scores[unknown_id] = scores[list(pieces.values())].min() - UNKNOWN_PENALTY
    return PieceModel(
        Lattice(pieces, scorer_class(pieces, scores), unknown_id),
        pa.array(surfaces, pa.large_binary()),
        np.array([byte_ids[value] for value in sorted(byte_ids)], np.int32),
        normalizer.add_dummy_prefix,
        (
            serialized
            if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            else None
        ),
    )


class PieceModel:
    """SentencePiece model for Arrow arrays. ``normalizing`` is the serialised model if it normalises text, else None."""

    def __init__(
        self,
        lattice: Lattice,
        surfaces: pa.Array,
        byte_ids: np.ndarray,
        adds_space: bool,
        normalizing: bytes | None,
    ):
        self.lattice = lattice
        self.surfaces = surfaces
        self.byte_ids = byte_ids
        self.adds_space = adds_space
        self.normalizing = normalizing

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, word_indices, word_offsets = self._words(texts)
        chunks = balanced_slices(pc.utf8_length(words).to_numpy(), CHUNK_CHARACTERS)
        encoded = pa.chunked_array(
            [self._encode_words(words[chunk]) for chunk in chunks], pa.list_(pa.int32())
        )
        ids_per_word = encoded.combine_chunks().take(word_indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        chunks = balanced_slices(
            ids.value_lengths().fill_null(0).to_numpy(), DECODE_BATCH_IDS
        )
        return pa.chunked_array(
            [self._decode_part(ids[chunk]) for chunk in chunks], pa.string()
        ).combine_chunks()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.normalizing)

    def _words(
        self, texts: pa.Array
    ) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
        """Return the distinct words (with leading spaces), each word's dictionary index and per-text word offsets."""
        data, offsets = to_buffers(self._normalized(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = data[1:] == ord(" ")
        is_boundary[1:] &= data != ord(" ")
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return *dictionary_encode_spans(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _normalized(self, texts: pa.Array) -> pa.LargeStringArray:
        strings = (text.as_py() for text in texts)
        if self.normalizing:
            strings = map(self._processor.normalize, strings)
        elif self.adds_space:
            strings = (string and " " + string for string in strings)
        return pa.array(
            [string.replace(SPACE_MARK, " ") for string in strings], pa.large_string()
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.ListArray:
        word_ends = lengths_to_offsets(pc.utf8_length(words).to_numpy())[1:]
        code_points = np.insert(
            to_code_points([to_buffers(words)[0].tobytes().decode()])[0],
            word_ends,
            WORD_END,
        )
        pieces, end_positions = self.lattice.best_path(code_points)

        is_unknown = pieces == self.lattice.unknown
        is_word_end = code_points[end_positions] == WORD_END
        oov_indices = np.flatnonzero(is_unknown & ~is_word_end)
        counts = (~is_unknown).astype(np.int64)
        if len(self.byte_ids):
            counts[oov_indices] = 1 + np.searchsorted(
                [0x7F, 0x7FF, 0xFFFF], code_points[end_positions[oov_indices]]
            )
        else:
            counts[oov_indices] = run_start_mask(
                oov_indices - np.arange(len(oov_indices))
            )
        ids = np.repeat(pieces, counts)
        if len(self.byte_ids):
            fallback_bytes = np.frombuffer(
                from_code_points(code_points[end_positions[oov_indices]]).encode(),
                np.uint8,
            )
            ids[ids == self.lattice.unknown] = self.byte_ids[fallback_bytes]
        return to_list_array(ids, np.append(0, np.cumsum(counts)[is_word_end]))

    def _decode_part(self, ids: pa.ListArray) -> pa.StringArray:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        row_offsets = lengths_to_offsets(ids.value_lengths().fill_null(0))
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self.surfaces)),
            self.lattice.unknown,
            flat_ids,
        )
        data, piece_offsets = to_buffers(self.surfaces.take(flat_ids))
        offsets = piece_offsets[row_offsets]
        if self.adds_space:
            text_starts = offsets[:-1][np.diff(offsets) > 0]
            first_pieces = flat_ids[
                np.searchsorted(piece_offsets, text_starts, side="right") - 1
            ]
            is_normal_piece = ~np.isin(
                first_pieces, [self.lattice.unknown, *self.byte_ids]
            )
            prefix_positions = text_starts[
                (data[text_starts] == ord(" ")) & is_normal_piece
            ]
            data = np.delete(data, prefix_positions)
            offsets = offsets - np.searchsorted(prefix_positions, offsets)
        texts = from_buffers(data, offsets)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped],
                pa.string(),
            )
