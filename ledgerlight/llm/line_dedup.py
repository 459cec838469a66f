"""Remove runs of lines that already occurred in the corpus, using winnowing (Schleimer et al., 2003).

1. Hash each line. The shortest run starting at a line that meets the removal threshold is a window,
   and its minimum hash is a fingerprint. Two occurrences of such a run contain the same window, so
   they are guaranteed to share a fingerprint at the same offset.
2. Join positions on fingerprint, dropping those whose fingerprint is unique.
3. Extend the remaining positions in both directions. Each extension is matched to the earliest position
   with the same fingerprint and surrounding lines, which avoids pairwise comparisons within a group.
   Extensions are capped at the window length, since the run's next fingerprint continues from there.
4. Merge overlapping matches into runs and remove them.

Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    crc32,
    element_at,
    explode,
    flatten,
    get,
    inline,
    lit,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgerlight.llm.documents import repartition_small_input
from ledgerlight.llm.texts import WHITESPACE
from ledgerlight.operators.sparse_joins import sparse_join
from ledgerlight.sources.scratch import broadcast_if_small, pin


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size at which a repeated run is removed: either ``min_lines`` lines or ``min_bytes`` bytes."""

    min_lines: int = 3
    min_bytes: int = 200

    def __post_init__(self):
        if min(self.min_lines, self.min_bytes) < 1:
            raise ValueError("a run has at least one line and one byte")

    def is_reached_by(self, run: Column) -> Column:
        return (F.size(run) >= self.min_lines) | (_run_bytes(run) >= self.min_bytes)


def dedup_lines(docs: DataFrame, threshold: RunThreshold = RunThreshold()) -> DataFrame:
    """Remove repeated runs, returning each input ``row`` as a struct, its remaining ``text`` and the ``removed`` runs.

    A run is given by its zero-based ``first`` and ``last`` line numbers. The earliest occurrence, by
    ``doc_id`` and then line number, is kept. Lines are split on line feeds and trimmed before comparison.
    Blank lines neither count towards nor break a run, and are removed only from inside a match.

    A text becomes empty if all its lines are removed, and a null text stays null. Rows with a null id
    pass through unchanged. Rows with the same id and text are treated as one document and get the same
    result; different texts with the same id are ordered arbitrarily but deterministically.
    """
    line_numbers = flatten(collect_set(sequence("position.first", "last")))
    deletions = find_repeated_runs(docs, threshold).groupBy("position.document")
    deletions = deletions.agg(sort_array(array_distinct(line_numbers)).alias("deleted"))
    nested = docs.select(struct("*").alias("row"), _document_key().alias("document"))
    lines, deleted = col("lines"), col("deleted")
    joined = sparse_join(nested, pin(deletions), "document", "left")
    joined = joined.withColumn(
        "lines", when(deleted.isNotNull(), split("row.text", "\n"))
    )
    remaining_lines = transform(
        array_except(transform(lines, lambda _, i: i), deleted), lambda i: lines[i]
    )
    run_starts = F.filter(
        deleted, lambda line_number, i: ~get(deleted, i - 1).eqNullSafe(line_number - 1)
    )
    run_ends = F.filter(
        deleted, lambda line_number, i: ~get(deleted, i + 1).eqNullSafe(line_number + 1)
    )
    runs = zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )
    return joined.select(
        "row",
        coalesce(array_join(remaining_lines, "\n"), "row.text").alias("text"),
        coalesce(runs, array()).alias("removed"),
    )


def find_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Return repeated runs of up to ``min_lines`` lines with their ``position``, ``last`` line and ``earliest`` position.

    Counts and minima are partially aggregated before each shuffle, and both joins have a materialised
    side with one row per key, so adaptive query execution can split a skewed fingerprint.
    """
    hashed = (
        repartition_small_input(docs)
        .where("doc_id IS NOT NULL")
        .select(_document_key().alias("document"), _lines().alias("lines"))
    )
    lines = col("lines")
    winnowed = pin(hashed.withColumn("chosen", _window_minima(lines, threshold)))

    fingerprints = winnowed.select(
        explode(transform("chosen", lambda i: lines[i].hash)).alias("fingerprint")
    )
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )

    def attach_context(index: Column) -> Column:
        context = _slice_lines(
            lines, index - threshold.min_lines + 1, index + threshold.min_lines - 1
        )
        return struct(lines[index].hash.alias("fingerprint"), context.alias("around"))

    positions = winnowed.select("document", inline(transform("chosen", attach_context)))
    extensions = pin(
        _expand_to_runs(
            sparse_join(positions, pin(duplicate_fingerprints), "fingerprint", "semi"),
            threshold,
        )
    )

    join_keys = ["fingerprint", "content"]
    first_occurrences = extensions.groupBy(*join_keys).agg(
        F.min("position").alias("earliest"), count("*").alias("count")
    )
    matches = extensions.join(
        broadcast_if_small(first_occurrences.where("count > 1").drop("count")),
        join_keys,
    )
    return matches.where("position > earliest").select("position", "last", "earliest")


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("variant"))


def _lines() -> Column:
    """Hash the non-blank lines. The extra checksum guards against collisions across a trillion distinct lines."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITESPACE)))

    def hash_line(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            octet_length(line).alias("bytes"),
            xxhash64(line).alias("hash"),
            crc32(line).alias("checksum"),
        )

    return F.filter(transform(trimmed, hash_line), lambda line: line.bytes > 0)


def _window_minima(lines: Column, threshold: RunThreshold) -> Column:
    def find_min_hash_index(_: Column, start: Column) -> Column:
        lookahead = array_compact(
            _slice_lines(lines, start, start + threshold.min_lines - 1)
        )
        window = F.filter(
            lookahead,
            lambda _, offset: ~threshold.is_reached_by(F.slice(lookahead, 1, offset)),
        )
        indexed_hashes = transform(
            window, lambda line, offset: struct(line.hash, (start + offset).alias("at"))
        )
        return when(threshold.is_reached_by(lookahead), array_min(indexed_hashes).at)

    return array_compact(array_distinct(transform(lines, find_min_hash_index)))


def _expand_to_runs(positions: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Return every run that contains a fingerprint's line, meets the threshold and has at most ``min_lines`` lines."""
    window_size = threshold.min_lines
    runs = [
        F.slice("around", window_size - before, before + 1 + after)
        for before in range(window_size)
        for after in range(window_size - before)
    ]
    run = col("run")
    first, last = run[0], element_at(run, -1)
    return (
        positions.select("document", "fingerprint", explode(array(*runs)).alias("run"))
        .where(first.isNotNull() & last.isNotNull() & threshold.is_reached_by(run))
        .select(
            "fingerprint",
            xxhash64(run.hash, run.checksum).alias("content"),
            struct("document", first.number.alias("first")).alias("position"),
            last.number.alias("last"),
        )
    )


def _slice_lines(lines: Column, first: Column, last: Column) -> Column:
    """Return lines ``first`` through ``last``, with nulls for out-of-range indices.

    Avoids ``slice``, which inside a lambda would read the whole array on every call.
    """
    return transform(sequence(first, last), lambda i: get(lines, i))


def _run_bytes(run: Column) -> Column:
    return aggregate(run.bytes, lit(0), lambda total, size: total + size)
