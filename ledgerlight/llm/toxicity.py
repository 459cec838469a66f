"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on normalized text.

A term is a word, a phrase, or a stem with a trailing ``*``. Matches inside an exception phrase are
ignored, and only the highest-weighted match at each start offset counts. The total weight is divided
by the text length to give a density, which is calibrated against labels when they are available.

The lexicon can be curated manually, learned from labeled documents, or both.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ledgerlight.llm.arrays import run_start_mask
from ledgerlight.llm.calibration import UNCALIBRATED, Calibration, fit_isotonic
from ledgerlight.llm.documents import TextColumns, map_texts, with_label
from ledgerlight.llm.folding import normalize_texts
from ledgerlight.llm.term_mining import TermMiningConfig, with_vote_weights

# Benign phrases containing a word that is an insult in other contexts.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "dumb luck",
    "garbage collector",
    "guinea pig",
    "idiot proof",
    "jerk chicken",
    "soap scum",
    "trash can",
)
# Density is weight per this many words. Also added to each word count so one word cannot saturate the score.
PASSAGE_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    terms: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES
    calibration: Calibration = UNCALIBRATED

    def __post_init__(self):
        if min(self.terms.values(), default=1) <= 0:
            raise ValueError("a term's weight must be positive")

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        mining_config: TermMiningConfig = TermMiningConfig(),
    ) -> "Lexicon":
        """Return a copy extended and calibrated on all documents labeled 0 or 1 in ``labels`` (doc_id, label).

        Existing terms keep their weights. No terms are learned unless both classes are present.
        """
        labeled_df = with_vote_weights(
            with_label(docs.select("doc_id", "text"), labels)
        )
        terms, exceptions = mining_config.mine(labeled_df)
        exceptions = [word for word in exceptions if word not in self.terms]
        extended = Lexicon({**terms, **self.terms}, (*self.exceptions, *exceptions))
        raw_scores_df = extended.score(labeled_df, keep=["label"]).withColumnRenamed(
            "score", "raw"
        )
        return replace(extended, calibration=fit_isotonic(raw_scores_df))

    def score(
        self, docs: DataFrame, keep: Sequence[str | Column] = ("doc_id",)
    ) -> DataFrame:
        """Return ``score`` (0 to 1) and ``n_matches`` for each row. Null or empty text gets the lowest score."""
        matcher = _LexiconMatcher(self.terms, self.exceptions, self.calibration)
        return map_texts(
            docs, TextColumns("score double, n_matches long", matcher.score), keep=keep
        )


class _LexiconMatcher:
    """Match lexicon patterns against normalized text. Exceptions are patterns with infinite weight."""

    def __init__(
        self,
        terms: Mapping[str, float],
        exceptions: Sequence[str],
        calibration: Calibration,
    ):
        entries = sorted(terms.items(), key=lambda entry: entry[1])
        entries += [(phrase, np.inf) for phrase in exceptions]
        normalized = normalize_texts([phrase for phrase, _ in entries])
        weights = {
            normalized.text[start : end - phrase.endswith("*")]: weight
            for (phrase, weight), start, end in zip(
                entries, normalized.offsets, normalized.offsets[1:]
            )
            if end - start > 1
        }
        self.patterns = list(weights)
        self.weights = np.array(list(weights.values()), float)
        self.lengths = np.array([len(pattern) for pattern in weights], np.int64)
        self.calibration = calibration

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(self.patterns):
            automaton.add_word(pattern, pattern_id)
        automaton.make_automaton()
        return automaton

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        normalized = normalize_texts(texts.to_pylist())
        starts, weights = self._counted_matches(normalized.text)
        row_indices = np.searchsorted(normalized.offsets, starts, side="right") - 1
        density = (
            PASSAGE_WORDS
            * np.bincount(row_indices, weights, len(texts))
            / (normalized.n_words + PASSAGE_WORDS)
        )
        return self.calibration.apply(-np.expm1(-density)), np.bincount(
            row_indices, minlength=len(texts)
        )

    def _counted_matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ends, pattern_ids = np.fromiter(
            self.automaton.iter(text) if self.patterns else (), (np.int64, 2)
        ).T
        starts = ends + 1 - self.lengths[pattern_ids]
        weights = self.weights[pattern_ids]
        order = np.lexsort((-weights, starts))
        starts = starts[order]
        ends = ends[order]
        weights = weights[order]
        is_outside_exception = ends > np.maximum.accumulate(
            np.where(np.isinf(weights), ends, -1)
        )
        starts = starts[is_outside_exception]
        weights = weights[is_outside_exception]
        is_max_weight = run_start_mask(starts)
        return starts[is_max_weight], weights[is_max_weight]
