"""Joins with a low match rate that avoid shuffling the unmatched rows.

The right side is broadcast if it fits in memory. Otherwise a Bloom filter of its keys is built within
the same size limit, and only rows that pass it are shuffled for the exact join. If the filter would
be saturated, all rows are shuffled. Every strategy produces the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from ledgerlight.sources.scratch import (
    FIELD_BYTES,
    broadcast_limit,
    fits_broadcast_limit,
    pin,
)

# The Bloom filter is a table with one row per slot: an index and a 64-bit mask. Each key sets two bits.
SLOT_BYTES = 3 * FIELD_BYTES
# The false positive rate is about 40% at this load.
MAX_KEYS_PER_SLOT = 32
PRESERVES_UNMATCHED = {"inner": False, "semi": False, "left": True, "anti": True}


def sparse_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Compute ``left.join(right, key, how)``. Left and anti joins may scan ``left`` twice, so it must be deterministic."""
    if how not in PRESERVES_UNMATCHED:
        raise ValueError(f"a sparse join is one of {', '.join(PRESERVES_UNMATCHED)}")
    if fits_broadcast_limit(right):
        return left.join(broadcast(right), key, how)
    candidates, unmatched = _split_by_bloom_filter(left, right, key)
    joined = candidates.join(right.hint("merge"), key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if PRESERVES_UNMATCHED[how]
        else joined
    )


def prefilter_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Reduce a downstream shuffle by dropping rows whose key is not in ``right``, without shuffling ``left``.

    This is best effort: some or all unmatched rows may remain, so callers must not rely on it for correctness.
    """
    return (
        left.join(broadcast(right), key, "semi")
        if fits_broadcast_limit(right)
        else _split_by_bloom_filter(left, right, key)[0]
    )


def _split_by_bloom_filter(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``left`` into rows that may match ``right`` and rows that definitely do not."""
    num_slots = broadcast_limit(right.sparkSession) // SLOT_BYTES
    if right.count() >= MAX_KEYS_PER_SLOT * num_slots:
        return left, left.limit(0)
    slot, mask = _bloom_slot_and_mask(right[key], num_slots)
    bloom_filter = broadcast(
        pin(right.groupBy(slot.alias("slot")).agg(bit_or(mask).alias("bits")))
    )
    # Cast to the right side's key type because equal numbers of different types hash differently.
    slot, mask = _bloom_slot_and_mask(
        left[key].try_cast(right.schema.toNullable()[key].dataType), num_slots
    )
    might_match = (slot == bloom_filter["slot"]) & (
        mask.bitwiseAND(bloom_filter["bits"]) == mask
    )
    return left.join(bloom_filter, might_match, "semi"), left.join(
        bloom_filter, might_match, "anti"
    )


def _bloom_slot_and_mask(key: Column, num_slots: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    return shiftrightunsigned(key_hash, 12) % num_slots, first_bit.bitwiseOR(second_bit)
