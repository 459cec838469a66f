"""Test language profiles against a NumPy reference, and predictions on synthetic languages."""

import re
from collections import Counter

import numpy as np
import pytest

from ledgerlight.llm.language_id import (
    WEIGHT_STEPS,
    HypervectorEncoder,
    LanguageProfiles,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    SYLLABLES,
    create_documents_from_texts,
    create_edge_case_documents,
    make_edge_case_rows,
    prose,
    create_documents_from_rows,
)

TRAINING_ROWS = [
    (seed, prose(seed, 60, lang), lang, None)
    for lang in SYLLABLES
    for seed in range(20)
]


@pytest.fixture
def profiles(spark):
    return LanguageProfiles.fit(
        create_documents_from_rows(
            spark,
            [*TRAINING_ROWS, (1, "no label", None, None), (2, "42", "digits", None)],
        )
    )


def compute_reference_profile(*texts):
    def encode_letter(letter, shift):
        bits = np.unpackbits(
            HypervectorEncoder().letter_vectors(np.array([ord(letter)])).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * shift)

    normalized = (
        " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " " for text in texts
    )
    counts = Counter(
        trigram for text in normalized for trigram in zip(text, text[1:], text[2:])
    )
    weights = {
        trigram: round(count**0.5 * WEIGHT_STEPS) for trigram, count in counts.items()
    }
    profile = sum(
        weight * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for (a, b, c), weight in weights.items()
    )
    return profile / np.linalg.norm(profile)


def test_score_is_cosine_similarity_of_hypervector_profiles(spark, profiles):
    texts = {lang: f"  {prose(77, 300, lang).title()}, 12 -- x!" for lang in SYLLABLES}
    prototypes = {
        lang: compute_reference_profile(
            *(row[1] for row in TRAINING_ROWS if row[2] == lang)
        )
        for lang in texts
    }
    expected = [
        (
            lang,
            pytest.approx(prototypes[lang] @ compute_reference_profile(text), rel=1e-9),
        )
        for lang, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            profiles.predict(create_documents_from_texts(spark, texts.values())).drop(
                "doc_id"
            )
        )
        == expected
    )
    assert profiles.languages == list(SYLLABLES)


def test_predicts_language_of_short_texts_and_ignores_label(spark, profiles):
    rows = [
        (lang, prose(seed, 6, lang)) for lang in SYLLABLES for seed in range(100, 150)
    ]
    predictions = profiles.predict(
        create_documents_from_texts(spark, [text for _, text in rows], lang="bb")
    )
    assert [lang for _, lang, _ in collect_sorted_rows(predictions)] == [
        lang for lang, _ in rows
    ]


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    predictions = profiles.predict(create_edge_case_documents(spark)).collect()
    expected = Counter(
        (row[0], not any(map(str.isalpha, row[1] or "")))
        for row in make_edge_case_rows()
    )
    assert (
        Counter((row.doc_id, row.lang_pred == "und") for row in predictions) == expected
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)


def test_predicts_undetermined_without_labelled_training_data(spark):
    docs = create_documents_from_texts(spark, ["some words"], lang=None)
    assert collect_sorted_rows(LanguageProfiles.fit(docs).predict(docs)) == [
        (0, "und", 0.0)
    ]
