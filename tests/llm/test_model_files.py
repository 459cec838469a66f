"""Test that saved models give identical results after the scratch space used for fitting is deleted."""

import pytest

from ledgerlight.llm import model_files
from ledgerlight.llm.kneser_ney import KneserNey
from ledgerlight.llm.language_id import LanguageProfiles
from ledgerlight.llm.multi_index import MultiIndex
from ledgerlight.llm.quality_classifier import (
    QualityClassifier,
    compute_document_statistics,
)
from ledgerlight.llm.toxicity import Lexicon
from ledgerlight.sources.scratch import pin, short_lived_scratch
from tests.llm.made_up import prose, create_documents_from_rows

FIT_AND_APPLY = {
    "perplexity": (KneserNey.fit, KneserNey.score),
    "languages": (LanguageProfiles.fit, LanguageProfiles.predict),
    "no languages": (
        lambda docs: LanguageProfiles.fit(docs.limit(0)),
        LanguageProfiles.predict,
    ),
    "index": (
        MultiIndex.build,
        lambda index, vectors: index.search(vectors, 3, candidates=10),
    ),
    "lexicon": (lambda docs: Lexicon({"grüff*": 0.5}).fit(docs, docs), Lexicon.score),
    "classifier": (
        lambda docs: QualityClassifier.fit(compute_document_statistics(docs), docs),
        lambda classifier, docs: classifier.score(compute_document_statistics(docs)),
    ),
}


@pytest.mark.parametrize(("fit", "apply"), FIT_AND_APPLY.values(), ids=FIT_AND_APPLY)
def test_save_load_round_trip_preserves_results(spark, tmp_path, fit, apply):
    rows = [
        (seed, prose(seed) + " grüff" * (seed % 3), f"l{seed % 2}", "web")
        for seed in range(40)
    ]
    extra_columns = (
        "int(doc_id % 3 > 0) AS label",
        "doc_id AS vec_id",
        "array(sin(doc_id), cos(doc_id), 1) AS embedding",
    )
    docs = pin(
        create_documents_from_rows(spark, rows)
        .selectExpr("*", *extra_columns)
        .coalesce(1)
    )
    model_dir = str(tmp_path / "model[1]")
    with short_lived_scratch(spark):
        model = fit(docs)
        expected = sorted(apply(model, docs).collect())
        model_files.save(spark, model, model_dir)
    assert (
        sorted(apply(model_files.load(spark, type(model), model_dir), docs).collect())
        == expected
    )


def test_raises_on_missing_model_wrong_type_or_overwrite(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        model_files.load(spark, Lexicon, str(tmp_path))
    model_files.save(spark, Lexicon(), str(tmp_path))
    with pytest.raises(ValueError, match="holds a Lexicon"):
        model_files.load(spark, KneserNey, str(tmp_path))
    with pytest.raises(FileExistsError):
        model_files.save(spark, Lexicon(), str(tmp_path))
