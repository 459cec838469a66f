"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlight.llm.jaccard.components import connected_components
from ledgerlight.llm.jaccard.join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from ledgerlight.llm.jaccard.segments import SegmentedSets
from ledgerlight.llm.jaccard.sharing import ShuffleConfig, count_shared_shingles
from ledgerlight.llm.jaccard.shingles import SimilarityRule, verified
from ledgerlight.sources.figures import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_from_texts,
    apply_random_edits,
    create_edge_case_documents,
    make_edge_case_rows,
    prose,
    split_words,
)


def shingles(text, width=5):
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in split_words(text)
    ]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def all_links(texts: dict, rule=SimilarityRule()):
    shingle_sets = sorted(
        (doc_id, shingles(text, rule.width)) for doc_id, text in texts.items()
    )
    pairs = (
        (a, b, len(set_a & set_b), len(set_a) + len(set_b))
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
    )
    return [
        (a, b, overlap / (size_sum - overlap))
        for a, b, overlap, size_sum in pairs
        if overlap and 100 * overlap >= rule.percent * (size_sum - overlap)
    ]


def find_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for a, b, *_ in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def compute_expected_groups(texts: dict, rule=SimilarityRule()):
    component_ids = find_connected_components(texts, all_links(texts, rule))
    return sorted(
        (doc_id, len(shingles(text, rule.width)), component_ids[doc_id])
        for doc_id, text in texts.items()
    )


@pytest.fixture(scope="module")
def hard_texts():
    """Return pairs on both sides of the threshold, a loose cluster, a transitive chain and texts with a shared prefix."""
    texts = [
        apply_random_edits(prose(n_words, n_words), seed * n_words // 60, seed)
        for n_words in range(4, 140, 5)
        for seed in range(4)
    ]
    texts += [
        apply_random_edits(prose(500, 66), 1 + seed % 4, seed) for seed in range(80)
    ]
    texts += [
        " ".join(prose(501, 400).split()[start : start + 70])
        for start in range(0, 300, 8)
    ]
    texts += [f"{prose(502, 55)} {prose(600 + seed, seed // 2)}" for seed in range(60)]
    texts += texts[::17] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("session", "resident"), [("spark", 10**6), ("large_scale", 300)]
)
def test_near_duplicate_groups_match_brute_force(
    request, monkeypatch, session, resident, hard_texts
):
    monkeypatch.setattr("ledgerlight.llm.jaccard.crowds.RESIDENT_SHINGLES", resident)
    monkeypatch.setattr("ledgerlight.llm.jaccard.crowds.SHINGLES_PER_BUCKET", resident)
    actual = find_near_duplicate_groups(
        create_documents_from_texts(request.getfixturevalue(session), hard_texts)
    )
    assert collect_sorted_rows(actual) == compute_expected_groups(
        dict(enumerate(hard_texts))
    )


def test_finds_all_similar_pairs_of_distinct_texts_with_custom_rule(spark, hard_texts):
    rule = SimilarityRule(width=2, percent=40)
    pairs, members = find_similar_pairs(
        create_documents_from_texts(spark, hard_texts), rule
    )
    texts = [text or "" for text in hard_texts]
    assert collect_sorted_rows(members) == [
        (doc_id, texts.index(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted_rows(pairs) == all_links(
        {texts.index(text): text for text in texts}, rule
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 300), st.integers(10, 100), st.floats(0, 1), st.integers(0, 10**6)
)
def test_any_allocation_finds_match_at_threshold(overlap, percent, size_skew, seed):
    n_differences = overlap * 100 // percent - overlap
    n_larger_only = round(n_differences * (1 + size_skew) / 2 + 0.01)
    words = [f"{seed}w{i}" for i in range(overlap + n_differences)]
    larger, smaller = (
        pa.array([" ".join(part)])
        for part in (words[: n_larger_only + overlap], words[n_larger_only:])
    )
    probe_sets = SegmentedSets(larger, SimilarityRule(1, percent), probing=True)
    signatures, steps = probe_sets.lookups()
    costs = np.repeat(
        np.random.default_rng(seed).integers(0, 1000, len(probe_sets.subsets)), 2
    )
    indexed_signatures, _ = SegmentedSets(
        smaller, SimilarityRule(1, percent), probing=False
    ).entries()
    assert np.isin(
        signatures[probe_sets.allocation(costs, 8)[steps]], indexed_signatures
    ).any()


def test_allocation_uses_second_level_to_avoid_long_posting_lists():
    probe_sets = SegmentedSets(
        pa.array([prose(1, 120)]), SimilarityRule(), probing=True
    )
    costs = np.repeat(1000 * (np.arange(len(probe_sets.subsets)) % 2), 2)
    selected = probe_sets.allocation(costs, 8)
    assert selected[1::2].any() and not costs[selected].any()


def test_dense_clusters_need_few_verifications_per_text(spark, monkeypatch):
    near_duplicates = [
        apply_random_edits(prose(1, 120), 1, seed) for seed in range(600)
    ]
    shared_prefix_texts = [
        f"{prose(2, 80)} {prose(1000 + seed, 18)}" for seed in range(600)
    ]
    candidate_counts = []

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return verified(candidates, *args)

    monkeypatch.setattr("ledgerlight.llm.jaccard.join.verified", count_and_verify)
    groups = find_near_duplicate_groups(
        create_documents_from_texts(spark, near_duplicates + shared_prefix_texts)
    )
    assert groups.select("component_id").distinct().count() == 601
    assert sum(candidate_counts) < 3 * 1200


def test_counts_shared_shingles_across_multiple_shuffles(spark, hard_texts):
    texts = sorted(set(filter(None, hard_texts)))
    doc_freq = Counter(shingle for text in texts for shingle in shingles(text))
    expected = [
        (
            doc_id,
            len(shingle_set),
            sum(doc_freq[shingle] > 1 for shingle in shingle_set),
        )
        for doc_id, shingle_set in enumerate(map(shingles, texts))
    ]
    actual = count_shared_shingles(
        create_documents_from_texts(spark, texts),
        20,
        SimilarityRule(),
        ShuffleConfig(group_bytes=1, fan_out_bits=2),
    )
    assert collect_sorted_rows(actual) == expected


def test_connected_components_on_long_path_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *(rng.sample(range(200, 500), 2) for _ in range(200)),
    ]
    expected = [
        pair
        for pair in find_connected_components(range(500), edges).items()
        if pair[0] != pair[1]
    ]
    assert (
        collect_sorted_rows(
            connected_components(
                create_literal_df(spark, edges + edges[:9], "a long, b long")
            )
        )
        == expected
    )


def test_groups_match_brute_force_on_edge_case_rows(spark):
    texts_by_id = {
        row[0]: row[1]
        for row in sorted(make_edge_case_rows(), key=lambda row: row[1] or "")
        if row[0] is not None
    }
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_edge_case_documents(spark))
    ) == compute_expected_groups(texts_by_id)


def test_keeps_one_row_per_group_with_all_columns(spark):
    docs = create_edge_case_documents(spark)
    dropped = {
        (EDGE_CASE_TEXTS.index("one two three"), "one two three"),
        (101, min(prose(101), prose(102))),
    }
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        row
        for row in dict.fromkeys(collect_sorted_rows(docs))
        if row[:2] not in dropped
    ]
