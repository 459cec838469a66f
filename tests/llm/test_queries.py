"""Test the built-in queries on the sample tables against reference SQL, brute force and held-out labels."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlight.llm import queries
from ledgerlight.llm.production import (
    COUNTING_TOKENIZER,
    PIECE_MODEL,
    read_table,
    get_tokenizer_path,
)
from tests.comparing import assert_arrow_tables_equal, collect_sorted_rows
from tests.llm.test_multi_index import recall, find_exact_neighbours
from tests.llm.test_token_counts import load_reference_token_counter

SCORES_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicates, queries.NEAR_DUPLICATES_SQL, id="near duplicates"
        ),
        pytest.param(
            queries.deduplicated_lines, queries.DEDUPLICATED_LINES_SQL, id="lines"
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(sample_dir, "documents.parquet"))
        )
        assert_arrow_tables_equal(
            query(spark, sample_dir).toArrow(), pa.table(connection.sql(sql))
        )


def test_perplexity_rejects_low_quality_texts_missed_by_base_rules_and_keeps_clean_texts(
    spark, sample_dir, labelled_sample
):
    result = (
        queries.quality_verdicts(spark, sample_dir).toPandas().merge(labelled_sample)
    )
    pass_rate = result[~result.base_failed].groupby("quality").kept.mean()
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.2


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels(spark, sample_dir, labelled_sample, query, label):
    result = query(spark, sample_dir).toPandas().merge(labelled_sample)
    assert len(result) == len(labelled_sample) and result.score.between(0, 1).all()
    positive_rate = result[result.held_out].groupby(label).predicted.mean()
    assert positive_rate[1] >= 0.8 and positive_rate[0] <= 0.1


@pytest.mark.parametrize(
    "query", [queries.quality_scores, queries.toxicity_scores, queries.languages]
)
def test_held_out_labels_do_not_leak_into_results(spark, sample_dir, tmp_path, query):
    is_held_out = "crc32(string(doc_id)) % 4 = 2"
    flipped_labels = (
        f"if({is_held_out}, 1 - {name}, {name}) AS {name}"
        for name in ("quality", "toxic")
    )
    projections = {
        "labels": ["doc_id", *flipped_labels],
        "documents": ["doc_id", "text", f"if({is_held_out}, 'xx', lang) AS lang"],
    }
    for name, columns in projections.items():
        read_table(spark, sample_dir, name).selectExpr(*columns).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    original, relabelled = (
        collect_sorted_rows(query(spark, data_dir))
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert original == [pytest.approx(row, abs=1e-9) for row in relabelled]


def test_identifies_held_out_languages(spark, sample_dir, labelled_sample):
    result = (
        queries.languages(spark, sample_dir)
        .where("held_out")
        .toPandas()
        .merge(labelled_sample)
    )
    assert (result.lang == result.lang_pred).mean() > 0.98


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, sample_dir):
    vectors = dict(
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    true_neighbours = find_exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert recall(queries.nearest_neighbours(spark, sample_dir), true_neighbours) >= 0.9


def test_token_counts_and_ids_match_reference_tokenizers(
    spark, sample_dir, labelled_sample
):
    texts = sorted(zip(labelled_sample.doc_id, labelled_sample.text))
    token_counter = load_reference_token_counter(get_tokenizer_path(COUNTING_TOKENIZER))
    expected_counts = [
        (doc_id, len(text.encode()), token_counter(text), token_counter(text) > 1024)
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(queries.token_counts(spark, sample_dir)) == expected_counts
    )
    encode = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL)).encode
    expected_encodings = [
        (doc_id, encode(text), True, len(encode(text))) for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(queries.piece_ids(spark, sample_dir)) == expected_encodings
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (
            queries.near_duplicates,
            "doc_id:bigint,n_shingles:bigint,component_id:bigint",
        ),
        (
            queries.quality_verdicts,
            "n_dup_lines:bigint,n_repeat_words:bigint,base_failed:boolean,kept:boolean",
        ),
        (
            queries.nearest_neighbours,
            "query_id:bigint,rank:int,vec_id:bigint,score:double",
        ),
        (
            queries.token_counts,
            "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
        ),
        (queries.quality_scores, SCORES_SCHEMA),
        (
            queries.source_mix,
            "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
        ),
        (
            queries.deduplicated_lines,
            "doc_id:bigint,text:string,n_removed_lines:bigint",
        ),
        (
            queries.languages,
            "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
        ),
        (queries.toxicity_scores, SCORES_SCHEMA),
        (
            queries.piece_ids,
            "doc_id:bigint,ids:array<int>,round_trip:boolean,n_tokens:bigint",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_empty_tables_return_empty_result_with_expected_schema(
    spark, sample_dir, tmp_path, query, columns
):
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(pq.read_table(Path(sample_dir, name))[:0], tmp_path / name)
    result = query(spark, str(tmp_path))
    assert columns in result.schema.simpleString() and result.collect() == []
