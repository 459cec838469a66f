"""Test the five pipeline stages on a small corpus with one targeted case per stage."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from ledgerlight.llm.production import PIECE_MODEL, get_tokenizer_path
from ledgerlight.sources.scratch import pin
from tests.llm.made_up import (
    create_documents_from_texts,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    create_documents_from_rows,
    with_conflicting_columns,
    split_words,
)


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_each_stage_processes_previous_stage_output(request, session):
    spark = request.getfixturevalue(session)
    shared_passage = prose(1, 70)
    cases = {
        200: f"{prose(2)}\n{shared_passage}",
        201: f"{shared_passage}\n{prose(3)}",
        202: f"{prose(2)}\n{shared_passage}",
        203: prose(4, 200),
        204: apply_random_edits(prose(4, 200), 1, seed=0) + " end",
        205: "buy now " * 60,
    }
    rows = make_edge_case_rows() + [
        (doc_id, text, "aa", "web") for doc_id, text in cases.items()
    ]
    rows += [(seed, prose(seed), "aa", f"source{seed % 4}") for seed in range(300, 400)]
    input_df = docs_df = pin(
        with_conflicting_columns(create_documents_from_rows(spark, rows))
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = pin(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())
    filtered, line_deduped, near_deduped, mixed, encoded = results

    def get_remaining_cases(stage_rows):
        assert {row.doc_id for row in stage_rows} >= {None, 100, 101, *range(300, 400)}
        return {row.doc_id: row.text for row in stage_rows if row.doc_id in cases}

    assert set(get_remaining_cases(filtered)) == {200, 201, 202, 203, 204}
    assert get_remaining_cases(line_deduped) == {
        200: cases[200],
        201: prose(3),
        203: cases[203],
        204: cases[204],
    }
    assert set(get_remaining_cases(near_deduped)) == {200, 201, 203}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=4) and all(
        row.n_chars == len(row.text) for row in mixed
    )
    decode = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL)).decode
    assert Counter((row.doc_id, decode(row.ids)) for row in encoded) == Counter(
        row[:2] for row in mixed
    )


@pytest.mark.parametrize(
    ("texts", "uses"),
    [([], 0), ([prose(1), prose(1), "short"], 2)],
    ids=["empty", "one text"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, texts, uses):
    create_documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "round_trip")
        .collect()
        == [(0, True)] * uses
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    def run_with_suffixes(first_suffix, second_suffix):
        def make_append_stage(suffix_expr):
            return lambda _spark, docs_df, _folder: docs_df.selectExpr(
                "doc_id", f"concat(text, {suffix_expr}) AS text"
            )

        stages = [
            ("first", make_append_stage(first_suffix)),
            ("second", make_append_stage(second_suffix)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "work")
        )

    input_path = str(tmp_path / "documents.parquet")
    failing_expr = "raise_error('stopped')"
    create_documents_from_texts(spark, ["a", "b"]).write.parquet(input_path)
    with pytest.raises(Exception, match="stopped"):
        run_with_suffixes("'1'", failing_expr)
    assert sorted(run_with_suffixes(failing_expr, "'2'").collect()) == [
        (0, "a12"),
        (1, "b12"),
    ]

    create_documents_from_texts(spark, ["c"]).write.mode("append").parquet(input_path)
    with pytest.raises(ValueError, match="another input"):
        run_with_suffixes("'1'", "'2'")
