"""Generate candidate pairs from the segment index without enumerating all pairs in long posting lists."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    expr,
    least,
    lit,
    struct,
)

from ledgerlight.llm.jaccard.crowds import build_prefix_postings
from ledgerlight.llm.jaccard.segments import (
    allocate_probes,
    build_index_postings,
    enumerate_probes,
)
from ledgerlight.llm.jaccard.shingles import SimilarityRule
from ledgerlight.operators.sparse_joins import sparse_join, prefilter_by_key
from ledgerlight.sources.scratch import broadcast_if_small, hint_broadcast_if_small, pin

MAX_SHORT_LIST_LENGTH = 8
# A text that probes long posting lists is first compared with this many of their most central entries.
INITIAL_ATTEMPTS = 3


class CandidateIndex:
    """Inverted index over materialized texts (doc_id, text, size, shared), with the probes selected for each.

    A long posting list indicates a cluster of near duplicates or a common passage. ``central_pairs`` tries
    only its most central entry, which connects most of a cluster. ``remaining_pairs`` then returns all other
    candidates between texts that are still in different connected components.
    """

    def __init__(
        self,
        texts: DataFrame,
        rule: SimilarityRule,
        max_short_length: int = MAX_SHORT_LIST_LENGTH,
    ):
        self.texts, self.rule = texts, rule
        self.entries = build_index_postings(texts, rule)
        lengths = self.entries.groupBy("signature").agg(count("*").alias("length"))
        long_lists = pin(lengths.where(col("length") > max_short_length))

        long_list_hits = sparse_join(
            enumerate_probes(texts, rule), long_lists, "signature"
        )
        costs = long_list_hits.groupBy("doc_id").agg(
            collect_list(struct("step", "length")).alias("costs")
        )
        probes = allocate_probes(
            texts.join(costs, "doc_id", "left"), rule, max_short_length
        )

        probes = pin(
            probes.join(hint_broadcast_if_small(long_lists), "signature", "left")
        ).withColumn("probes", lit(True))
        long_entries = pin(
            sparse_join(self.entries, long_lists, "signature")
        ).withColumn("probes", lit(False))
        self.short_probes = probes.where("length IS NULL")
        self.long = long_entries.union(probes.where("length IS NOT NULL"))

    def central_pairs(self) -> DataFrame:
        """Pair each text with the most central entries of the long posting lists it probes.

        A text's centrality grows with the mean posting list length of its one-deletion neighbourhood.
        """
        entries = self.long.where("NOT probes")
        mean_length = F.sum(expr("if(signature < 0, length, 0)")) / F.max("size")
        centralities = broadcast_if_small(
            entries.groupBy("doc_id").agg(mean_length.alias("centrality"))
        )
        most_central = F.max(struct("centrality", "doc_id", "size", "shared")).alias(
            "best"
        )
        central = (
            entries.join(centralities, "doc_id").groupBy("signature").agg(most_central)
        )
        central = broadcast_if_small(
            _alias_as_other(central.select("signature", "best.*"), col("centrality"))
        )
        candidates = self._possible(
            self.long.where("probes")
            .join(central, "signature")
            .where("doc_id != other_id")
        )
        rank = dense_rank().over(
            Window.partitionBy("doc_id").orderBy(desc("centrality"), "other_id")
        )
        ranked = (
            candidates.select("doc_id", "other_id", "centrality")
            .distinct()
            .withColumn("turn", rank)
        )
        return ranked.where(col("turn") <= INITIAL_ATTEMPTS).select(
            "doc_id", "other_id"
        )

    def remaining_pairs(self, components: DataFrame | None = None) -> DataFrame:
        """Return all candidate pairs whose texts are not already connected in ``components``."""
        lookup = None if components is None else hint_broadcast_if_small(components)

        def with_component(
            df: DataFrame, id_column: str = "doc_id", alias: str = "component_id"
        ) -> DataFrame:
            if lookup is None:
                return df.withColumn(alias, col(id_column))
            return df.join(lookup.toDF(id_column, alias), id_column, "left").withColumn(
                alias, coalesce(alias, id_column)
            )

        short_list_pairs = with_component(
            with_component(self._in_short_lists()), "other_id", "other_component"
        )
        pairs = short_list_pairs.where("component_id != other_component").select(
            "doc_id", "other_id"
        )

        list_components = pin(
            with_component(self.long)
            .select("signature", "component_id", "probes")
            .distinct()
        )
        is_unresolved = (
            _has_multiple_values("component_id") & _has_multiple_values("probes")
        ).alias("is_open")
        unresolved_lists = (
            list_components.groupBy("signature").agg(is_unresolved).where("is_open")
        )
        unresolved_ids = list_components.join(
            broadcast_if_small(unresolved_lists), "signature", "semi"
        ).select("component_id")
        if unresolved_ids.isEmpty():
            return pairs
        texts = pin(
            with_component(self.texts).join(
                broadcast_if_small(unresolved_ids.distinct()), "component_id", "semi"
            )
        )
        return pairs.union(self._in_crowds(texts)).distinct()

    def _in_short_lists(self) -> DataFrame:
        # Few probes reach level 2, so prefiltering avoids shuffling most of the deletion neighbourhood.
        deletion_key = least("signature", lit(0)).alias("deletion")
        probed_keys = pin(self.short_probes.select(deletion_key).distinct())
        entries = prefilter_by_key(
            self.entries.select("*", deletion_key), probed_keys, "deletion"
        )
        pairs = self._possible(
            self.short_probes.join(_alias_as_other(entries), "signature").where(
                _is_larger()
            )
        )
        return pairs.select("doc_id", "other_id").distinct()

    def _in_crowds(self, texts: DataFrame) -> DataFrame:
        """Use prefix filtering to find candidate pairs across components that still share long posting lists.

        These texts share the cluster's common shingles, so their segments cannot tell which pairs are
        similar enough, but their rarest shingles can. A common shingle's posting list contains only the
        cluster's core, which is a single component by now and is skipped in one step.
        """
        probes = build_prefix_postings(texts, self.rule)
        shared, size = col("shared"), col("size")
        other_component = col("component_id").alias("other_component")
        entries = _alias_as_other(
            probes.where(self.rule.is_reached(shared, size, size)), other_component
        )
        groups = entries.groupBy("signature", "other_component").agg(
            F.min("other_size").alias("least_size")
        )
        matched_probes = probes.join(broadcast_if_small(groups), "signature").where(
            expr("component_id != other_component AND size >= least_size")
            & self.rule.is_reached(shared, size, col("least_size"))
        )
        pairs = self._possible(
            matched_probes.join(entries, ["signature", "other_component"]).where(
                _is_larger()
            )
        )
        return pairs.select("doc_id", "other_id")

    def _possible(self, pairs: DataFrame) -> DataFrame:
        return pairs.where(
            self.rule.is_reached(
                least("shared", "other_shared"), col("size"), col("other_size")
            )
        )


def _alias_as_other(postings: DataFrame, *extra_columns: Column) -> DataFrame:
    aliases = {"doc_id": "other_id", "size": "other_size", "shared": "other_shared"}
    return postings.select(
        "signature",
        *(col(name).alias(alias) for name, alias in aliases.items()),
        *extra_columns
    )


def _is_larger() -> Column:
    return expr("size > other_size OR size = other_size AND doc_id > other_id")


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)
