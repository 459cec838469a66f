"""Test text normalization, lexicon matching and fitting. The toxic terms and their obfuscations are synthetic."""

import math
import random

import pytest

from ledgerlight.llm.folding import normalize_texts
from ledgerlight.llm.toxicity import Lexicon
from tests.comparing import column, collect_sorted_rows
from tests.llm.made_up import (
    create_documents_from_texts,
    apply_random_edits,
    create_labels_df,
    create_edge_case_documents,
    make_edge_case_rows,
    prose,
)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("SNOLLY, gaster!!", " snolly gaster "),
        ("5n0lly g4573r", " snolly gaster "),
        ("$nolly g@$ter$$$ f!b", " snolly gaster fib "),
        ("ѕnоllу ｇａｓｔｅｒ \U0001d41fib", " snolly gaster fib "),
        ("sno​lly\n\ngas\xadter", " snolly gaster "),
        ("Rée", " rée "),
        ("?! \0", " "),
    ],
)
def test_normalizes_obfuscated_text(text, folded):
    actual = normalize_texts(["", text, "last"])
    assert actual.text[actual.offsets[1] : actual.offsets[2]] == folded
    assert actual.n_words.tolist() == [0, len(folded.split()), 1]


def test_score_excludes_exceptions_and_normalizes_weights_by_length(spark):
    lexicon = Lexicon(
        {"gaster": 1, "snol*": 0.5, "snolly gaster": 3},
        exceptions=["Gaster Lane", "snoleum"],
    )
    weights = {
        "a G4STER": 1,
        "gaster gaster " + "word " * 200: 2,
        "flabbergaster and gasters": 0,
        "snolling snol": 1,
        "snolly, gaster": 4,
        "in gaster lane on snoleum": 0,
        "the gaster of gaster lane gaster": 2,
        "snolly": 0.5,
        "gaster": 1,
        "lane": 0,
    }
    expected = [
        -math.expm1(-100 * weight / (len(text.split()) + 100))
        for text, weight in weights.items()
    ]
    assert [
        score
        for _, score, _ in collect_sorted_rows(
            lexicon.score(create_documents_from_texts(spark, weights))
        )
    ] == pytest.approx(expected)


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_fit_learns_words_stems_and_exceptions_and_ignores_near_duplicates(
    request, session
):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    toxic = [
        f"{prose(seed, 30)} gaster snol{rng.choice('bcdfghjk')}{seed % 3 * 'y'}"
        for seed in range(60)
    ]
    toxic += [
        apply_random_edits(f"{prose(7, 150)} bystander gaster gaster gaster", 1, seed)
        for seed in range(30)
    ]
    clean = [
        prose(seed, 30) + " snoleum" * (seed % 40 == 0) for seed in range(100, 500)
    ]
    labels = create_labels_df(spark, enumerate([1] * len(toxic) + [0] * len(clean)))
    lexicon = Lexicon({"fib": 2.0}, exceptions=()).fit(
        create_documents_from_texts(spark, toxic + clean), labels
    )
    assert {
        term for term in lexicon.terms if not term.startswith("snol") or "*" in term
    } == {"gaster", "snol*", "fib"}
    assert list(lexicon.exceptions) == ["snoleum"]

    unseen = [
        f"{prose(900, 30)} 5nolzer SNOLWISE",
        f"{prose(901, 30)} bystander on snoleum",
    ]
    assert [
        round(score)
        for _, score, _ in collect_sorted_rows(
            lexicon.score(create_documents_from_texts(spark, unseen))
        )
    ] == [1, 0]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, 0), (100, 0), (None, 1), (2, None)]]
)
def test_edge_case_rows_score_zero_with_uninformative_labels(spark, labels):
    docs = create_edge_case_documents(spark)
    assert column(
        Lexicon().fit(docs, create_labels_df(spark, labels)).score(docs), "score"
    ) == [0.0] * len(make_edge_case_rows())
