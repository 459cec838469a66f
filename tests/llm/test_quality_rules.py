"""Test counts and the language model against reference implementations, and filtering on synthetic low-quality text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlight.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNey
from ledgerlight.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    drop_rejected,
    evaluate_quality_rules,
)
from ledgerlight.llm.sorted_hashes import SortedHashMap
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_from_texts,
    apply_random_edits,
    create_edge_case_documents,
    make_edge_case_rows,
    prose,
    create_documents_from_rows,
    split_words,
)


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeated_positions = {
        i + offset
        for i in range(len(words))
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def fit_reference_kneser_ney(texts, order):
    """Fit a reference Kneser-Ney model and return a function that computes a text's negative log-likelihood in bits."""

    def extract_ngrams(text):
        padded = b"\xff" * (order - 1) + (text or "").encode()
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    occurrences = Counter(
        ngram[i:] for ngram in counts[order].elements() for i in range(order)
    )
    context_totals = Counter()
    backoff_mass = Counter()
    discounted_counts = defaultdict(float)
    for ngram_counts in counts.values():
        count_of_counts, discounts = Counter(ngram_counts.values()), FALLBACK_DISCOUNTS
        if all(count_of_counts[k] for k in (1, 2, 3, 4)):
            estimated = [
                k
                - (k + 1)
                * count_of_counts[1]
                / (count_of_counts[1] + 2 * count_of_counts[2])
                * count_of_counts[k + 1]
                / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            discounts = estimated if min(estimated) > 0 else discounts
        for ngram, count in ngram_counts.items():
            context_totals[ngram[:-1]] += count
            discounted_counts[ngram] = (
                count - discounts[min(count, 3) - 1] if occurrences[ngram] > 1 else 0
            )
            backoff_mass[ngram[:-1]] += count - discounted_counts[ngram]

    def compute_probability(ngram):
        lower_order_prob = compute_probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        return (
            (discounted_counts[ngram] + backoff_mass[ngram[:-1]] * lower_order_prob)
            / context_totals[ngram[:-1]]
            if context_totals[ngram[:-1]]
            else lower_order_prob
        )

    return lambda text: -sum(
        math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)
    )


@pytest.mark.parametrize("order", [1, 5])
def test_scores_match_reference_for_any_resident_entry_limit(
    spark, labelled_sample, order
):
    train_texts = [*labelled_sample.text[:25], *EDGE_CASE_TEXTS[:-1]]
    eval_texts = [*labelled_sample.text[20:30], *EDGE_CASE_TEXTS[:-1], "ωμέγα"]
    model = KneserNey.fit(create_documents_from_texts(spark, train_texts), order)
    reference_scorer = fit_reference_kneser_ney(train_texts, order)
    fully_resident, partly_resident, non_resident = (
        collect_sorted_rows(
            model.score(
                create_documents_from_texts(spark, eval_texts), resident_entries=n
            )
        )
        for n in (10**6, 3000, 0)
    )
    assert fully_resident == [
        (doc_id, pytest.approx(reference_scorer(text), rel=1e-5))
        for doc_id, text in enumerate(eval_texts)
    ]
    assert fully_resident == partly_resident == non_resident


def test_sorted_hash_map_finds_stored_keys_and_reports_missing_keys():
    keys = np.random.default_rng(0).permutation(50_000)[:20_000]
    values, missing = SortedHashMap(keys, keys + 1).find(np.arange(50_000))
    assert np.array_equal(values[keys], keys + 1)
    assert (
        np.array_equal(missing, np.setdiff1d(np.arange(50_000), keys))
        and not values[missing].any()
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    actual = (
        evaluate_quality_rules(create_edge_case_documents(spark))
        .select("doc_id", *COUNT_COLUMNS, "base_failed", "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (row[0], *compute_reference_counts(row[1])) for row in make_edge_case_rows()
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    rng = random.Random(0)
    # Synthetic low-quality text: random letters, and words too short to carry meaning.
    gibberish = " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80)
    )
    short_word_text = " ".join(
        rng.choices(["ka", "lo", "mi", "nu", "ta", "ri", "so", "ve"], k=60)
    )
    long_word_texts = [
        prose(seed, 240).replace(" ", "", 150) for seed in range(200, 230)
    ]
    rows = [(seed, prose(seed), "aa", None) for seed in range(200)]
    rows += [(200 + i, text, "long", None) for i, text in enumerate(long_word_texts)]
    rows += [
        (300, gibberish, "aa", None),
        (301, short_word_text, "long", None),
        (302, long_word_texts[0], "aa", None),
    ]
    assert collect_sorted_rows(
        evaluate_quality_rules(create_documents_from_rows(spark, rows))
        .where("NOT kept")
        .select("doc_id", "reason")
    ) == [
        (300, "too_surprising"),
        (301, "too_predictable"),
        (302, "too_surprising"),
    ]


def test_near_duplicate_majority_does_not_cause_rejection_of_other_texts(spark):
    texts = [prose(seed) for seed in range(100)] + [
        apply_random_edits(prose(999), 1, seed) for seed in range(400)
    ]
    assert (
        evaluate_quality_rules(create_documents_from_texts(spark, texts))
        .where("doc_id < 100 AND NOT kept")
        .isEmpty()
    )


def test_drop_rejected_preserves_columns_and_applies_configured_bounds(spark):
    docs = create_edge_case_documents(spark)
    accepted_df = drop_rejected(docs, QualityRules(bands={"aa": (0.0, 0.1)}))
    assert collect_sorted_rows(accepted_df) == collect_sorted_rows(
        docs.where("lang IS NULL AND text IS NOT NULL")
    )
