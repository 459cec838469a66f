"""Test winnowing-based line deduplication against a brute-force search of all runs of lines."""

import random
import re

import pytest

from ledgerlight.llm import line_dedup
from ledgerlight.llm.line_dedup import RunThreshold, dedup_lines, find_repeated_runs
from ledgerlight.sources.scratch import pin
from tests.comparing import assert_dataframes_equal, collect_sorted_rows
from tests.llm.made_up import (
    create_documents_from_texts,
    create_edge_case_documents,
    prose,
)


def remove_duplicate_lines(texts, threshold):
    seen = set()
    for text in texts:
        lines, deleted = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        for first in range(len(non_blank)):
            for last in range(first, len(non_blank)):
                run = tuple(line for _, line in non_blank[first : last + 1])
                if run in seen and (
                    len(run) >= threshold.min_lines
                    or len("".join(run).encode()) >= threshold.min_bytes
                ):
                    deleted.update(range(non_blank[first][0], non_blank[last][0] + 1))
                seen.add(run)
        yield "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in deleted
        )


@pytest.mark.parametrize(
    ("session", "length"),
    [
        ("spark", RunThreshold()),
        ("spark", RunThreshold(5, 10**6)),
        ("large_scale", RunThreshold(2, 90)),
    ],
)
def test_removes_only_later_occurrences_of_long_runs(request, session, length):
    rng = random.Random(0)
    lines = ["", "  ", "a", " a\r", "a", "b", "b", "é" * 60, prose(1, 15), prose(2, 60)]
    texts = [
        "\n".join(rng.choices([*lines, f"own {n}"], k=rng.randrange(25)))
        for n in range(120)
    ]
    actual = dedup_lines(
        create_documents_from_texts(request.getfixturevalue(session), texts), length
    )
    assert collect_sorted_rows(actual.select("row.doc_id", "text")) == list(
        enumerate(remove_duplicate_lines(texts, length))
    )


def test_run_extends_in_both_directions_and_references_first_occurrence(spark):
    passage = f"Title\n{prose(1, 60)}\n\nSigned\nDated"
    docs = create_documents_from_texts(
        spark, [f"Menu\n{passage}", "Menu\nNews", f"Intro\n{passage}\nOutro", passage]
    )
    result = dedup_lines(docs).orderBy("row.doc_id").select("text", "removed").collect()
    assert result == [
        (f"Menu\n{passage}", []),
        ("Menu\nNews", []),
        ("Intro\nOutro", [(1, 5)]),
        ("", [(0, 4)]),
    ]
    assert collect_sorted_rows(
        find_repeated_runs(docs).select("earliest.document.doc_id").distinct()
    ) == [(0,)]


def test_deduplicates_long_text_in_linear_time(spark):
    text = "\n".join(map(str, range(40_000)))
    actual = dedup_lines(create_documents_from_texts(spark, [text, f"{text}\nend"]))
    assert collect_sorted_rows(actual.select("row.doc_id", "text")) == [
        (0, text),
        (1, "end"),
    ]


def test_preserves_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    actual = dedup_lines(docs)
    assert_dataframes_equal(actual.select("row.*"), pin(docs))
    assert collect_sorted_rows(
        actual.where("NOT text <=> row.text").select("text")
    ) == [("same line",)]


def test_plans_have_no_python_udfs_or_cartesian_products(spark, monkeypatch, capsys):
    def explain_and_pin(df, *args):
        df.explain()
        return pin(df, *args)

    monkeypatch.setattr(line_dedup, "pin", explain_and_pin)
    dedup_lines(create_documents_from_texts(spark, ["a\nb\nc"] * 2)).explain()
    assert not re.search("Python|Pandas|Arrow|Cartesian", capsys.readouterr().out)
