"""Reject documents that are too short, repetitive, or perplexity outliers for their language."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    least,
    log1p,
    percentile,
    struct,
    when,
    xxhash64,
)

from ledgerlight.llm.documents import Arrays, TextColumns
from ledgerlight.llm.kneser_ney import KneserNey
from ledgerlight.llm.text_statistics import SYMBOLS, TextStatistics
from ledgerlight.operators.sparse_joins import sparse_join
from ledgerlight.sources.scratch import broadcast_if_small, pin

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Quartiles are computed from a log-scale histogram with a bin width of 1 / QUANTIZATION_STEPS.
QUANTIZATION_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Perplexity is on a log scale, in bits per word.

    A language's bounds extend ``fence`` interquartile ranges beyond its quartiles, and span at least
    ``narrowest[0]`` to ``narrowest[1]`` times its median, so that a low-variance language loses no documents.
    ``bands`` overrides the lower and upper bounds for languages where they are known.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    narrowest: tuple[float, float] = (0.5, 1.25)
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Return counts, ``base_failed``, ``kept`` and the rejection reason per row of ``docs`` (doc_id, text, lang).

    If no ``model`` is given, one is fitted on all of ``docs``. A null ``lang`` is treated as a separate language.
    Null and empty texts count as too short. Punctuation-only words add to a text's total bits but
    not to the word count in the denominator, so padding a text with them raises its perplexity.
    """
    counts = TextColumns(
        ", ".join(f"{name} long" for name in (*COUNT_COLUMNS, "n_spelt", "family")),
        _compute_text_counts,
    )
    too_short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    scored = (model or KneserNey.fit(docs)).score(
        docs, counts, keep=["doc_id", struct("lang").alias("language")]
    )
    scored = pin(
        scored.withColumns(
            {
                "base_failed": too_short | repetitive,
                "log_perplexity": col("bits") / col("n_spelt"),
            }
        )
    )
    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(col("log_perplexity") < col("lower_band"), "too_predictable")
        .when(col("log_perplexity") > col("upper_band"), "too_surprising")
    )
    return scored.join(
        broadcast_if_small(
            _compute_perplexity_bounds(scored.where("NOT base_failed"), rules)
        ),
        "language",
        "left",
    ).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "log_perplexity",
        "lower_band",
        "upper_band",
    )


def drop_rejected(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: KneserNey | None = None,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality_rules``, with all their columns."""
    join_key = struct("doc_id", "lang", xxhash64("text").alias("content"))
    results = evaluate_quality_rules(
        docs.select(join_key.alias("doc_id"), "text", "lang"), rules, model
    )
    rejected = pin(results.where("NOT kept").select(col("doc_id").alias("identity")))
    keyed_docs = docs.select(struct("*").alias("row"), join_key.alias("identity"))
    return sparse_join(keyed_docs, rejected, "identity", "anti").select("row.*")


def _compute_text_counts(texts: pa.Array) -> Arrays:
    stats = TextStatistics(texts)
    counts = (
        stats.n_words,
        stats.word_chars,
        stats.n_bytes_among(SYMBOLS),
        stats.n_dup_lines,
        stats.n_repeat_words,
    )
    return *counts, np.maximum(stats.n_spelt_words, 1), stats.family


def _compute_perplexity_bounds(valid_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute bounds per language. Each near-duplicate group (``family``) counts once, so it cannot skew them."""
    bucket = F.round(log1p("log_perplexity") * QUANTIZATION_STEPS).cast("long")
    group_buckets = valid_docs.groupBy("language", "family").agg(
        F.round(avg(bucket)).alias("step")
    )
    quartiles = percentile(
        expm1(col("step") / QUANTIZATION_STEPS), [0.25, 0.5, 0.75], col("count")
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    lower = least(q1 - rules.fence * (q3 - q1), rules.narrowest[0] * median)
    upper = greatest(q3 + rules.fence * (q3 - q1), rules.narrowest[1] * median)
    for lang, (lower_override, upper_override) in rules.bands.items():
        matches_lang = col("language.lang") == lang
        lower = when(matches_lang, lower_override).otherwise(lower)
        upper = when(matches_lang, upper_override).otherwise(upper)
    per_language = (
        group_buckets.groupBy("language", "step")
        .count()
        .groupBy("language")
        .agg(quartiles.alias("quartiles"))
    )
    return per_language.select(
        "language", lower.alias("lower_band"), upper.alias("upper_band")
    )
