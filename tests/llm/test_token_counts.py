"""Test token counts computed from cached text segments against each reference tokenizer run on the full text."""

import json
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlight.llm import token_counts
from ledgerlight.llm.arrays import balanced_slices
from ledgerlight.llm.production import get_tokenizer_path
from ledgerlight.llm.token_counts import count_tokens
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    create_documents_from_texts,
    make_edge_case_rows,
    create_documents_from_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"    \n\n\t\r\x0b\x1c\x85\xa0 　▁;.'é中7",
    "'s",
    "'ll",
    "the",
    "Word",
    "́",
    "<|endoftext|>",
    "<s>",
]


def make_edge_case_texts(count=3000):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def load_reference_token_counter(tokenizer_path):
    if tokenizer_path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(token_counts, "SPLIT_BATCH_BYTES", 2000)
    monkeypatch.setattr(token_counts, "MEMO_STRETCHES", 500)
    rows = make_edge_case_rows() + [
        (200 + i, text, None, None) for i, text in enumerate(make_edge_case_texts())
    ]
    token_counter = load_reference_token_counter(get_tokenizer_path(name))
    actual = count_tokens(
        with_conflicting_columns(create_documents_from_rows(spark, rows)),
        get_tokenizer_path(name),
    )
    expected = [
        (doc_id, len((text or "").encode()), token_counter(text or ""))
        for doc_id, text, *_ in rows
    ]
    assert Counter(collect_sorted_rows(actual)) == Counter(expected)


@pytest.mark.parametrize("option", [{"add_prefix_space": True}, {"use_regex": False}])
def test_respects_pre_tokenizer_options_and_ignores_stored_truncation(
    spark, tmp_path, option
):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"] |= option
    config["truncation"] = {
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
        "direction": "Right",
    }
    tokenizer_path = tmp_path / "changed.json"
    tokenizer_path.write_text(json.dumps(config))
    texts = make_edge_case_texts(1000)
    token_counter = load_reference_token_counter(str(tokenizer_path))
    actual = count_tokens(
        create_documents_from_texts(spark, texts), str(tokenizer_path)
    ).select("doc_id", "n_tokens")
    assert collect_sorted_rows(actual) == list(enumerate(map(token_counter, texts)))


def test_invalid_utf8_bytes_count_as_replacement_character(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF') AS text")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    assert collect_sorted_rows(count_tokens(docs, tokenizer_path)) == [
        (1, 4, load_reference_token_counter(tokenizer_path)("a�"))
    ]


def test_batches_are_balanced_by_bytes():
    sizes = np.array([9] * 100 + [5000] + [0] * 50 + [99] * 30)
    batches = list(balanced_slices(sizes, 1000))
    assert [i for batch in batches for i in range(len(sizes))[batch]] == list(
        range(len(sizes))
    )
    assert len(batches) <= 10 and all(
        sizes[batch][:-1].sum() <= 1000 for batch in batches
    )
