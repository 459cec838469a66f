"""Test source targets against iterative redistribution, and the mixed output against its word budgets."""

from collections import Counter

import pytest

from ledgerlight.llm.mixing import MixConfig, allocate_word_budgets, mix_sources
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    create_edge_case_documents,
    make_edge_case_rows,
    prose,
    create_documents_from_rows,
    split_words,
)

SOURCES = ["hot"] * 8 + ["Zed", "a", "é", "\U0001f600", "～", None]
ROWS = [
    (n, prose(n, 1 + n * 7 % 40), "aa", SOURCES[n % len(SOURCES)]) for n in range(700)
] + [(700, "", "aa", "void")]


def compute_redistributed_targets(sizes, config):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    if isinstance(config.weights, dict):
        weights = {source: config.weights.get(source, 0) for source in sorted_sources}
    else:
        weights = dict(zip(sorted_sources, config.weights * len(sorted_sources)))
    capped = {}
    while True:
        remaining = config.volume * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: remaining * weights[source] / (total_weight or 1)
            for source in sorted_sources
            if source not in capped
        }
        over_cap = [
            source
            for source, target in targets.items()
            if target > config.max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | capped
        capped |= {source: config.max_epochs * sizes[source] for source in over_cap}


@pytest.mark.parametrize(
    "recipe",
    [
        MixConfig((5, 2, 1), 1.5, 2),
        MixConfig((1,), 9, 2.5),
        MixConfig({"hot": 3, None: 1, "a": 0.01, "absent": 9}, 0.3, 1),
    ],
)
def test_allocates_target_word_count_to_each_source(spark, recipe):
    budgets = allocate_word_budgets(
        create_documents_from_rows(spark, ROWS), recipe
    ).collect()
    sizes, allocated = Counter(), Counter()
    for row in budgets:
        assert row.size == len(split_words(ROWS[row.doc_id][1]))
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= (epochs + 1) * row.size
        sizes[row.source] += row.size
        allocated[row.source] += row.taken
    targets = compute_redistributed_targets(sizes, recipe)
    assert (
        len(budgets) == len(ROWS)
        and {row.source: row.source_size for row in budgets} == sizes
    )
    assert {row.source: row.target for row in budgets} == pytest.approx(targets)
    assert dict(allocated) == pytest.approx(targets, abs=0.5)
    assert sum(row.taken % row.size > 0 for row in budgets if row.size) <= len(sizes)


def test_sampling_depends_on_seed_but_not_partitioning(spark, large_scale):
    baseline = collect_sorted_rows(
        allocate_word_budgets(
            create_documents_from_rows(spark, ROWS), MixConfig((1,), 0.5)
        )
    )
    assert baseline == collect_sorted_rows(
        allocate_word_budgets(
            create_documents_from_rows(large_scale, ROWS[::-1]).repartition(7),
            MixConfig((1,), 0.5),
        )
    )
    assert baseline != collect_sorted_rows(
        allocate_word_budgets(
            create_documents_from_rows(spark, ROWS), MixConfig((1,), 0.5, seed=1)
        )
    )


@pytest.mark.parametrize(
    "rows",
    [ROWS, [(1, "a b c d e f", None, None)] * 3],
    ids=["varied", "cut on equal rows"],
)
def test_mixed_word_counts_match_budgets(spark, rows):
    docs = create_documents_from_rows(spark, rows)
    config = MixConfig((5, 2, 1), 1.5, 2)
    word_counts = Counter()
    allocated = Counter()
    for row, epoch, text in mix_sources(docs, config).collect():
        assert epoch in (1, 2) and row.text.startswith(text)
        word_counts[row.doc_id] += len(split_words(text))
    for row in allocate_word_budgets(docs, config).collect():
        allocated[row.doc_id] += row.taken
    assert word_counts == allocated
    assert word_counts.total() == pytest.approx(
        1.5 * sum(len(split_words(row[1])) for row in rows), abs=3
    )


def test_edge_case_rows_with_words_appear_once_per_epoch(spark):
    actual = mix_sources(
        create_edge_case_documents(spark), MixConfig((1,), 2, 2)
    ).collect()
    assert Counter(record.row[:4] for record in actual) == Counter(
        row for row in make_edge_case_rows() * 2 if split_words(row[1])
    )
    assert {record.row[5:] for record in actual} == {tuple(CONFLICTING_COLUMN_NAMES)}
