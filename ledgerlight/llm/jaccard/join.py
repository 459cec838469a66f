"""Near-duplicate detection using an exact Jaccard similarity join over word shingles.

1. Identical texts are deduplicated, keeping the smallest id as the representative.
2. ``sharing`` counts each text's shingles that also occur in other texts, which bounds its similarity.
3. ``segments`` indexes the texts that could match and allocates their probes by cost.
4. ``candidates`` joins probes to index entries, and every candidate is verified against the actual words.
5. ``components`` groups the matching pairs into connected components.

There is no capping or sampling, and no match that would merge two groups is missed. A group of near
duplicates costs a few verifications per member. Pairwise verification is only needed when many texts
all fall just below the threshold.

Documents are identified by id. Rows with a null id are excluded from matching, and rows with the same
id are treated as one document, using the maximum text value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, struct, zeroifnull

from ledgerlight.llm.documents import (
    deduplicate_by_id,
    repartition_small_input,
    sanitized_text,
)
from ledgerlight.llm.jaccard.candidates import CandidateIndex
from ledgerlight.llm.jaccard.components import connected_components
from ledgerlight.llm.jaccard.sharing import count_shared_shingles
from ledgerlight.llm.jaccard.shingles import SimilarityRule, verified
from ledgerlight.operators.sparse_joins import sparse_join
from ledgerlight.sources.scratch import hint_broadcast_if_small, pin


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its group (possibly its own)."""
    return _SimilarityJoin(
        deduplicate_by_id(docs.select("doc_id", "text")), rule
    ).groups()


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Rows with a null id or no words are kept."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        _SimilarityJoin(docs, rule)
        .groups()
        .where("doc_id != component_id")
        .select("doc_id")
    )
    nested = docs.select(struct("*").alias("row"), "doc_id")
    return sparse_join(nested, pin(duplicate_ids), "doc_id", "anti").select("row.*")


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct texts, and the mapping from ``doc_id`` to ``text_id``.

    Each pair has the smaller ``doc_id``, the larger ``other_id`` and their ``similarity``. Both ids
    refer to a ``text_id`` in the mapping. Unlike the grouped output, the number of pairs is quadratic
    in the size of a near-duplicate group.
    """
    join = _SimilarityJoin(deduplicate_by_id(docs.select("doc_id", "text")), rule)
    return join.links(), join.members


class _SimilarityJoin:
    def __init__(self, docs: DataFrame, rule: SimilarityRule):
        docs = (
            repartition_small_input(docs)
            .where("doc_id IS NOT NULL")
            .select(col("doc_id").cast("long"), sanitized_text())
        )
        digests = pin(
            docs.selectExpr(
                "doc_id",
                "unhex(sha2(text, 256)) AS digest",
                "octet_length(text) AS bytes",
            )
        )
        distinct_digests = pin(
            digests.groupBy("digest").agg(
                F.min("doc_id").alias("text_id"), F.max("bytes").alias("bytes")
            )
        )
        self.members = pin(
            digests.join(distinct_digests, "digest").select("doc_id", "text_id")
        )

        texts = sparse_join(
            docs,
            pin(self.members.where("doc_id != text_id").select("doc_id")),
            "doc_id",
            "anti",
        )
        self.sizes = count_shared_shingles(
            texts, distinct_digests.agg(zeroifnull(F.sum("bytes"))).first()[0], rule
        )
        self.texts = pin(
            sparse_join(docs, pin(self.sizes.where(rule.could_link())), "doc_id")
        )
        self.rule, self.candidates = rule, CandidateIndex(self.texts, rule)

    def groups(self) -> DataFrame:
        seed_components = connected_components(
            self._linked(self.candidates.central_pairs())
        )
        components = connected_components(
            seed_components.union(
                self._linked(self.candidates.remaining_pairs(seed_components))
            )
        )
        text_components = self.sizes.join(
            hint_broadcast_if_small(components), "doc_id", "left"
        ).select(
            col("doc_id").alias("text_id"),
            col("size").alias("n_shingles"),
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        return self.members.join(pin(text_components), "text_id").selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, component_id) AS component_id",
        )

    def links(self) -> DataFrame:
        ordered_ids = least("doc_id", "other_id").alias("doc_id"), greatest(
            "doc_id", "other_id"
        ).alias("other_id")
        return verified(
            self.candidates.remaining_pairs().select(*ordered_ids),
            self.texts,
            self.rule,
        )

    def _linked(self, pairs: DataFrame) -> DataFrame:
        return pin(verified(pairs, self.texts, self.rule).drop("similarity"))
