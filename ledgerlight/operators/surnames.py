"""Audit and repair surnames with corrupted characters. Both operations take raw bronze surnames."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    overlay,
    regexp_instr,
    split,
    struct,
    transform,
    when,
)

from ledgerlight.functions.customers import REPLACEMENT_CHAR, clean_surname
from ledgerlight.operators.sparse_joins import prefilter_by_key
from ledgerlight.sources.scratch import broadcast_if_small, pin

BLOCKING_KEYS = ["length", "choice", "anchor"]
# Segments per name. An intact name is looked up once for each observed combination of uncorrupted segments.
NUM_SEGMENTS = 8


def surname_cleaning_audit(bronze: DataFrame) -> DataFrame:
    """Return one row per cleaned surname affected by cleaning, with counts of changed rows and merged spellings."""
    chars_removed = length("surname") - length(clean_surname())
    row_count = col("row_count")
    return (
        _count_spellings(bronze)
        .groupBy(clean_surname().alias("surname"))
        .agg(
            F.sum(when(chars_removed > 0, row_count).otherwise(0)).alias(
                "changed_rows"
            ),
            F.sum(when(chars_removed == 0, row_count).otherwise(0)).alias(
                "intact_rows"
            ),
            count("*").alias("raw_spellings"),
            F.sum(chars_removed * row_count).alias("marks_removed"),
        )
        .where(col("changed_rows") > 0)
    )


def surname_repair(bronze: DataFrame) -> DataFrame:
    """For each corrupted surname, return the number of matching intact names and the most frequent match.

    A name matches if it has the same length and agrees at every uncorrupted position. Fully
    corrupted names have no matches, and ties go to the first name in code point order.

    To avoid pairwise comparisons, intact names are masked at selected positions and equi-joined to
    the corrupted names, so each masked name has at most one match. The positions to mask come from
    corrupted names with the same blocking key (``anchor``), made up of their uncorrupted segments.
    """
    is_corrupted = col("surname").contains(REPLACEMENT_CHAR)
    corrupted = pin(_count_spellings(bronze.where(is_corrupted)))
    candidates = mask_names(_count_spellings(bronze.where(~is_corrupted)), corrupted)
    most_common = F.min(struct(-col("row_count"), "intact"))["intact"]
    matches = (
        prefilter_by_key(candidates, corrupted, "surname")
        .groupBy("surname")
        .agg(count("*").alias("candidates"), most_common.alias("repaired"))
    )
    return corrupted.join(matches, "surname", "left").fillna({"candidates": 0})


def mask_names(intact: DataFrame, corrupted: DataFrame) -> DataFrame:
    """Return a masked copy of each ``intact`` name for every corruption pattern that could match it."""
    patterns = broadcast_if_small(_build_mask_patterns(corrupted))
    choices = patterns.groupBy("length").agg(collect_set("choice").alias("choices"))
    masked_name = aggregate(
        "positions",
        "surname",
        lambda name, pos: overlay(name, lit(REPLACEMENT_CHAR), pos),
    )
    return (
        _split_into_segments(intact)
        .join(broadcast_if_small(choices), "length")
        .select(
            "surname",
            "row_count",
            "length",
            "parts",
            explode("choices").alias("choice"),
        )
        .withColumn("anchor", _blocking_key())
        .join(patterns, BLOCKING_KEYS)
        .select(
            masked_name.alias("surname"), col("surname").alias("intact"), "row_count"
        )
    )


def _count_spellings(bronze: DataFrame) -> DataFrame:
    return (
        bronze.where(col("surname").isNotNull())
        .groupBy("surname")
        .agg(count("*").alias("row_count"))
    )


def _build_mask_patterns(corrupted: DataFrame) -> DataFrame:
    """Return the distinct combinations of blocking keys and corrupted character positions.

    ``choice`` is a bitmask of the uncorrupted segments. If every segment is corrupted, ``anchor`` is
    the first intact character and ``choice`` is its negated position. The anchor's location depends
    only on the corrupted positions, so no duplicate matches are produced.
    """
    positions = transform(
        split("surname", ""), lambda char, i: when(char == REPLACEMENT_CHAR, i + 1)
    )
    clean_bitmask = expr(
        " + ".join(
            f"if(contains(parts[{i}], '{REPLACEMENT_CHAR}'), 0, {2**i})"
            for i in range(NUM_SEGMENTS)
        )
    )
    first_intact_pos = regexp_instr("surname", lit(f"[^{REPLACEMENT_CHAR}]"))
    return (
        _split_into_segments(corrupted.where(clean_surname() != ""))
        .withColumn(
            "choice",
            when(clean_bitmask > 0, clean_bitmask).otherwise(-first_intact_pos),
        )
        .withColumns({"anchor": _blocking_key(), "positions": array_compact(positions)})
        .select(*BLOCKING_KEYS, "positions")
        .distinct()
    )


def _split_into_segments(df: DataFrame) -> DataFrame:
    boundaries = [
        f"int(length * {i} DIV {NUM_SEGMENTS})" for i in range(NUM_SEGMENTS + 1)
    ]
    segments = ", ".join(
        f"substr(surname, {start} + 1, {end} - {start})"
        for start, end in pairwise(boundaries)
    )
    return df.withColumn("length", length("surname")).withColumn(
        "parts", expr(f"array({segments})")
    )


def _blocking_key() -> Column:
    selected_segments = ", ".join(
        f"if(bit_get(choice, {i}) = 1, parts[{i}], '')" for i in range(NUM_SEGMENTS)
    )
    return expr(
        f"if(choice < 0, substr(surname, -choice, 1), concat({selected_segments}))"
    )
