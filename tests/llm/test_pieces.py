"""Test encoding and decoding against the sentencepiece library."""

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from ledgerlight.llm.pieces.codec import decode_pieces, encode_pieces, load_model
from ledgerlight.llm.pieces.suffix_array import SuffixArray
from ledgerlight.llm.production import PIECE_MODEL, get_tokenizer_path
from ledgerlight.llm.texts import to_code_points
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_edge_case_documents,
    make_edge_case_rows,
)


@pytest.fixture(scope="module")
def serialized():
    return Path(get_tokenizer_path(PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def model(serialized):
    return load_model(serialized)


@pytest.fixture(scope="module")
def library(serialized):
    return SentencePieceProcessor(model_proto=serialized)


@pytest.fixture(scope="module")
def texts(library):
    """Return all vocabulary pieces, random concatenations, long runs of a few characters and the edge-case texts."""
    rng = random.Random(0)
    pieces = [
        piece.replace("▁", " ") for piece in library.id_to_piece(list(range(32_000)))
    ]
    concatenated = [
        "".join(rng.choices(pieces, k=6)).replace(" ", "", rng.randrange(6))
        for _ in range(5000)
    ]
    runs = [
        unit * repeats
        for unit in (" ", "-", "=", "a", "ha", " .", "▁ ", "\n")
        for repeats in (*range(40), 333)
    ]
    small_alphabet_texts = ["".join(rng.choices("ers  ", k=150)) for _ in range(200)]
    return [
        *pieces,
        *concatenated,
        *runs,
        *small_alphabet_texts,
        *filter(None, EDGE_CASE_TEXTS),
    ]


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.text("ab\U0001f600", min_size=1, max_size=200),
    st.lists(st.text("abc", min_size=1, max_size=6)),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    text, patterns = text * 2, [*patterns, text[:50], text[-30:]]
    padded_patterns = np.array(
        [to_code_points([pattern.ljust(50, "\0")])[0] for pattern in patterns]
    )
    actual = SuffixArray(to_code_points([text])[0], 50).occurrences(
        padded_patterns, np.array([len(pattern) for pattern in patterns])
    )
    expected = [
        (offset, i)
        for offset in range(len(text))
        for i, pattern in enumerate(patterns)
        if text.startswith(pattern, offset)
    ]
    assert sorted(zip(*actual)) == expected


def test_bpe_encoding_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_best_path_is_independent_of_chunk_boundaries(model, texts):
    code_points, _ = to_code_points([*texts[33_000:33_060], "-" * 500, " " * 300])
    assert np.array_equal(
        model.lattice.best_path(code_points, slab=97),
        model.lattice.best_path(code_points),
    )


def test_decoding_random_ids_matches_sentencepiece(model, library):
    rng = random.Random(1)
    id_ranges = [range(3, 300), range(3, 32_000), [0]]
    id_sequences = [
        [rng.choice(rng.choice(id_ranges)) for _ in range(n % 7)] for n in range(3000)
    ]
    id_sequences += [[1, *library.encode("begin and end"), 2]]
    assert model.decode(pa.array(id_sequences, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids) for ids in id_sequences
    ]


def test_decodes_null_and_out_of_range_ids(model, library):
    actual = model.decode(
        pa.array([None, [None], [-4], [32_000]], pa.list_(pa.int32()))
    )
    assert actual.to_pylist() == ["", *[library.decode([0])] * 3]


def test_unigram_model_with_whitespace_collapsing_and_no_byte_fallback():
    # Build a small synthetic model.
    rng, proto = random.Random(2), ModelProto()
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    proto.normalizer_spec.name = "identity"
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    random_pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcde", k=rng.randint(1, 4)))
        for _ in range(150)
    }
    for piece in sorted({*"▁abcd"} | random_pieces - {"e"}):
        proto.pieces.add(piece=piece, score=-rng.randrange(2**8, 2**12) / 2**8)
    serialized = proto.SerializeToString()
    texts = ["".join(rng.choices("aabbccdde  ?", k=n % 50)) for n in range(2000)] + [
        "abcd" * 100
    ]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert load_model(serialized).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, library):
    encoded = encode_pieces(
        create_edge_case_documents(spark), get_tokenizer_path(PIECE_MODEL), verify=True
    )
    expected = [(row[0], row[1] or "") for row in make_edge_case_rows()]
    actual = Counter(
        (doc_id, tuple(ids), round_trip)
        for doc_id, ids, round_trip in encoded.collect()
    )
    assert actual == Counter(
        (doc_id, tuple(library.encode(text)), True) for doc_id, text in expected
    )
    assert Counter(
        collect_sorted_rows(decode_pieces(encoded, get_tokenizer_path(PIECE_MODEL)))
    ) == Counter(expected)
