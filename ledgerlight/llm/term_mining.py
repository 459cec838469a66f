"""Mine the words and stems that predict label 1, using counts over all labelled documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    least,
    left,
    length,
    lit,
    ln,
    sequence,
    substring,
    try_divide,
    zeroifnull,
)

from ledgerlight.llm.arrays import (
    row_value_counts,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from ledgerlight.llm.documents import (
    Arrays,
    TextColumns,
    map_batches,
    map_texts,
    sanitized_text,
)
from ledgerlight.llm.folding import normalize_texts
from ledgerlight.llm.text_statistics import TextStatistics
from ledgerlight.sources.figures import create_literal_df
from ledgerlight.sources.scratch import broadcast_if_small, pin

# Fixed-point scale for votes. Summing integers keeps the result independent of aggregation order.
UNITS_PER_VOTE = 2**16
COUNTING_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class TermMiningConfig:
    """Term mining settings. A term's weight is its positive rate, rescaled from [base rate, 1] to [0, 1].

    ``smoothing`` pseudo-counts at the base rate are added first. A term must reach ``min_weight`` and a
    log-likelihood ratio of ``min_evidence`` against the base rate. The lexicon keeps the top ``size`` terms
    by log-likelihood ratio, which bounds memory use per task.
    """

    min_weight: float = 0.4
    min_evidence: float = 8.0
    smoothing: float = 4.0
    stem_lengths: tuple[int, int] = (3, 10)
    size: int = 100_000

    def mine(self, weighted_docs: DataFrame) -> tuple[dict[str, float], list[str]]:
        """Return term weights and an allowlist of benign words matching a stem, given ``with_vote_weights`` output."""
        words = pin(_count_word_votes(weighted_docs))
        positives, negatives = words.agg(F.sum("marked"), F.sum("unmarked")).first()
        if not positives or not negatives:
            return {}, []
        base_rate = positives / (positives + negatives)
        weight = self._weight(col("marked"), base_rate)

        whole_words = words.select(
            col("word").alias("term"),
            "marked",
            "unmarked",
            col("marked").alias("support"),
        )
        ranked_terms = (
            whole_words.unionByName(self._stems(words))
            .where(self._weight(col("support"), base_rate) >= self.min_weight)
            .where(
                _log_likelihood_ratio(col("support"), base_rate) >= self.min_evidence
            )
            .orderBy(_log_likelihood_ratio(col("marked"), base_rate).desc(), "term")
        )
        terms = dict(ranked_terms.select("term", weight).take(self.size))

        stems = create_literal_df(
            weighted_docs.sparkSession,
            [[term[:-1]] for term in terms if term[-1] == "*"],
            "stem string",
        )
        benign = words.where(
            (col("unmarked") >= self.smoothing * UNITS_PER_VOTE)
            & (weight < self.min_weight / 2)
        )
        matched = (
            self._by_stem(benign)
            .join(broadcast(stems), "stem")
            .groupBy("word")
            .agg(F.max("unmarked"))
        )
        return terms, [
            word
            for word, _ in matched.orderBy(matched[1].desc(), "word").take(self.size)
        ]

    def _weight(self, positives: Column, base_rate: float) -> Column:
        prior = self.smoothing * UNITS_PER_VOTE
        return (
            (positives + prior * base_rate) / (positives + col("unmarked") + prior)
            - base_rate
        ) / (1 - base_rate)

    def _by_stem(self, words: DataFrame) -> DataFrame:
        min_length, max_length = map(lit, self.stem_lengths)
        lengths = sequence(min_length, least(length("word"), max_length))
        return (
            words.where(length("word") >= min_length)
            .withColumn("length", explode(lengths))
            .withColumn("stem", left("word", "length"))
        )

    def _stems(self, words: DataFrame) -> DataFrame:
        """Aggregate votes by stem.

        ``support`` excludes the next-character branch with the most positive votes, so that a single
        word cannot turn all its prefixes into terms.
        """
        sums = F.sum("marked").alias("marked"), F.sum("unmarked").alias("unmarked")
        proper_prefixes = self._by_stem(words).where("word != stem")
        branches = proper_prefixes.groupBy(
            "stem", substring("word", col("length") + 1, 1)
        ).agg(*sums)
        term = concat("stem", lit("*")).alias("term")
        return branches.groupBy(term).agg(
            *sums, (F.sum("marked") - F.max("marked")).alias("support")
        )


def with_vote_weights(labelled: DataFrame) -> DataFrame:
    """Return (text, label) rows with their vote weight in ``parts``. Exact and near duplicates share one vote."""
    minhash = TextColumns("family long", lambda texts: [TextStatistics(texts).family])
    hashed_docs = pin(
        map_texts(labelled, minhash, keep=["label", sanitized_text().alias("whole")])
    )
    group_sizes = broadcast_if_small(
        hashed_docs.groupBy("family").count().where("count > 1 AND family != 0")
    )
    weight = ceil(UNITS_PER_VOTE / coalesce("count", lit(1))).alias("parts")
    return hashed_docs.join(group_sizes, "family", "left").select(
        col("whole").alias("text"), "label", weight
    )


def _count_word_votes(docs: DataFrame) -> DataFrame:
    """Sum the votes of the documents containing each normalized word: ``marked`` for label 1, ``unmarked`` for 0."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[Arrays]:
        normalized = normalize_texts(batch["text"].to_pylist())
        # Each text yields one empty string and then its words.
        encoded = (
            pc.split_pattern(pa.array([normalized.text[:-1]]), " ")
            .flatten()
            .dictionary_encode()
        )
        word_ids, _, offsets = row_value_counts(
            encoded.indices.to_numpy(), lengths_to_offsets(normalized.n_words + 1)
        )
        weights = batch["parts"].to_numpy()
        labels = batch["label"].to_numpy()
        rows = offsets_to_row_indices(offsets)
        yield encoded.dictionary, *(
            np.bincount(word_ids, (weights * (labels == label))[rows]).astype(int)
            for label in (1, 0)
        )

    counts = map_batches(
        docs,
        count_batch,
        "word string, marked long, unmarked long",
        ["text"],
        COUNTING_BATCH_BYTES,
    )
    sums = F.sum("marked").alias("marked"), F.sum("unmarked").alias("unmarked")
    return counts.where("word != ''").groupBy("word").agg(*sums)


def _log_likelihood_ratio(positives: Column, base_rate: float) -> Column:
    total = positives + col("unmarked")
    classes = (positives, base_rate), (col("unmarked"), 1 - base_rate)
    return (
        sum(
            zeroifnull(count * ln(try_divide(count, total * rate)))
            for count, rate in classes
        )
        / UNITS_PER_VOTE
    )
