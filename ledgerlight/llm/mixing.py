"""Mix sources according to target weights, with word-level precision.

Each document gets a pseudorandom hash key. Each source's keys are bucketed into ranges, each range is
sorted, and the range totals are used to turn per-range running sums into prefix sums over the source.
A budget consists of full epochs plus a remainder, which is filled until the prefix sum reaches it.

A source with n documents has about sqrt(n) ranges of sqrt(n) documents, which avoids skew when one
source dominates the corpus. Only ids and sizes are shuffled, never texts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    rank,
    row_number,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerlight.llm.documents import TextColumns, map_texts
from ledgerlight.llm.texts import Words
from ledgerlight.sources.scratch import broadcast_if_small, pin

KEY_BITS = 62


@dataclass(frozen=True)
class MixConfig:
    """Settings for splitting a budget of ``volume`` times the corpus word count across sources by ``weights``.

    Weights are either a mapping by source, where unlisted sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at ``max_epochs``
    times its source's size, and the excess is redistributed to the other sources by weight. ``seed``
    controls which documents are sampled.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its amounts may be negative"
            )

    def weight(self) -> Column:
        source = col("origin.source")
        if isinstance(self.weights, Mapping):
            weight_cases = (
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return coalesce(*weight_cases, lit(0.0))
        source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return lit([float(weight) for weight in self.weights])[
            source_index % len(self.weights)
        ]

    def key(self) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(self.seed), "doc_id", "text"), 64 - KEY_BITS
        ).alias("key")


def allocate_word_budgets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``size``, ``source_size``, ``target`` and ``taken``, in words, per row of ``docs`` (doc_id, text, source).

    Within a source, ``taken`` sums to the rounded target. A null source is treated as a separate source.
    Rows with the same id and text are each counted; if the cutoff falls on them, the remaining budget is
    split evenly between them and the indivisible remainder (under one word per row) is dropped.
    """
    allocated_words = col("epochs") * col("size") + col("extra")
    return _allocate_epochs(docs, config).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        allocated_words.alias("taken"),
        "origin.source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mix described by ``allocate_word_budgets``.

    Returns one row per document and epoch, with the input ``row`` as a struct, ``epoch`` and ``text``.
    Epochs start at 1. In each source's last epoch, the document at the cutoff is truncated to the
    remaining word budget. Documents without words are dropped.
    """
    cutoff_doc = F.max(when(col("extra") > 0, struct("key", "extra", "size")))
    cutoffs = (
        _allocate_epochs(docs, config)
        .groupBy("origin")
        .agg(F.max("epochs").alias("epochs"), cutoff_doc.alias("cut"))
    )
    nested = docs.where(col("text").rlike(r"\S")).select(
        struct("*").alias("row"), _source_join_key(), config.key()
    )
    num_epochs = col("epochs") + when(col("key") <= col("cut.key"), 1).otherwise(0)
    sampled = nested.join(broadcast_if_small(cutoffs), "origin").where(num_epochs > 0)
    truncated_text = array_join(
        F.slice(split("row.text", r"(?<=\S)(?=\s)"), 1, col("cut.extra").cast("int")),
        "",
    )
    text = when(
        expr("epoch > epochs AND key = cut.key AND cut.extra < cut.size"),
        truncated_text,
    )
    return sampled.withColumn(
        "epoch", explode(sequence(lit(1), num_epochs.cast("int")))
    ).select("row", "epoch", text.otherwise(col("row.text")).alias("text"))


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _allocate_epochs(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each document with its source's full ``epochs`` and the ``extra`` words it contributes to the remainder."""
    word_count = TextColumns("size long", lambda texts: [Words(texts).counts])
    doc_sizes = pin(
        map_texts(docs, word_count, keep=["doc_id", _source_join_key(), config.key()])
    )
    bucketed = doc_sizes.join(
        broadcast_if_small(_compute_source_budgets(doc_sizes, config)), "origin"
    )
    bucketed = bucketed.withColumn("range", expr("key DIV range_width"))

    preceding_ranges = (
        Window.partitionBy("origin")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_totals = bucketed.groupBy("origin", "range").agg(F.sum("size").alias("total"))
    range_offsets = range_totals.select(
        "origin",
        "range",
        zeroifnull(F.sum("total").over(preceding_ranges)).alias("start"),
    )

    range_window = Window.partitionBy("origin", "range").orderBy("key")
    tie_count = count("*").over(range_window) - rank().over(range_window) + 1
    preceding_words = (
        col("start") + F.sum("size").over(range_window) - tie_count * col("size")
    )
    doc_budgets = bucketed.join(range_offsets, ["origin", "range"]).withColumns(
        {"ties": tie_count, "left": col("remainder") - preceding_words}
    )
    return doc_budgets.withColumn(
        "extra", greatest(lit(0), least("size", expr("`left` DIV ties")))
    )


def _compute_source_budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute word budgets by water-filling, returning one row per source.

    Sources reach their cap in ascending order of cap / weight. For each source, assuming that all
    preceding sources are capped gives a budget per unit weight for the rest. The true value is the
    maximum of these.
    """
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    weight = col("weight")
    cap = float(config.max_epochs) * col("source_size")
    saturation_order = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    capped_words = zeroifnull(
        F.sum(cap).over(saturation_order.rowsBetween(Window.unboundedPreceding, -1))
    )
    remaining_weight = F.sum(weight).over(
        Window.orderBy(try_divide(cap, weight).desc_nulls_first(), desc("origin"))
    )
    global_window = Window.partitionBy()
    words_per_weight = try_divide(
        float(config.volume) * F.sum("source_size").over(global_window) - capped_words,
        remaining_weight,
    )
    budget = least(F.round("target").cast("long"), floor(cap))
    return (
        sources.withColumn("weight", config.weight())
        .withColumn("per_weight", words_per_weight)
        .withColumn(
            "target",
            least(cap, weight * zeroifnull(F.max("per_weight").over(global_window))),
        )
        .withColumn("budget", budget)
        .selectExpr(
            "origin",
            "source_size",
            "target",
            "budget DIV greatest(source_size, 1) AS epochs",
            "budget % greatest(source_size, 1) AS remainder",
            f"{2**KEY_BITS} DIV ceil(sqrt(documents)) + 1 AS range_width",
        )
    )
