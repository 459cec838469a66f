"""Count how many of each text's shingles also occur in another text.

This count is an upper bound on any intersection, so it prunes most of a corpus and many candidate
pairs. It is the only step that shuffles data for every shingle. To keep that to about four bytes each,
shingles are packed into blocks (the ``parcel`` column): sorted, truncated hashes and their document ids
in one compressed value. Blocks are only efficient when large, so a task writes at most 256 of them. A
corpus that needs more groups takes additional shuffle rounds, each partitioning by eight more hash bits.

Each task counts the duplicate shingles it sees as shared and forwards only one copy, so a very common
shingle never becomes a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlight.llm.arrays import run_start_mask, to_list_array, mix64
from ledgerlight.llm.documents import Arrays, map_batches
from ledgerlight.llm.jaccard.shingles import SimilarityRule
from ledgerlight.sources.scratch import pin, scratch_folder, short_lived_scratch

COUNT_COLUMNS = ("doc_id", "size", "shared")
# Each row holds either a block for the next shuffle or partial counts for one bucket of texts.
SHUFFLE_SCHEMA = pa.schema(
    [
        ("prefix", pa.int64()),
        ("lane", pa.int64()),
        ("entries", pa.int64()),
        ("parcel", pa.binary()),
        ("bucket", pa.int64()),
        *((name, pa.list_(pa.int64())) for name in COUNT_COLUMNS),
    ]
)
# Hash bits kept in addition to the group prefix. Collisions can only cause overcounting.
SPARE_BITS = 29
BATCH_BYTES = 3 * 2**20
GROUPS_PER_BUCKET = 4


@dataclass(frozen=True)
class ShuffleConfig:
    """Shuffle sizing: each group covers about ``group_bytes`` of text, and a task writes up to ``2 ** fan_out_bits`` blocks."""

    group_bytes: int = 2**23
    fan_out_bits: int = 8


def count_shared_shingles(
    texts: DataFrame,
    text_bytes: int,
    rule: SimilarityRule,
    config: ShuffleConfig = ShuffleConfig(),
) -> DataFrame:
    """Return each text's shingle set ``size`` and ``shared``, an upper bound on how many also occur in other texts."""
    group_bits = (text_bytes // config.group_bytes).bit_length()
    key_bits = min(group_bits + SPARE_BITS, 62)
    prefix_lengths = [
        *range(config.fan_out_bits, group_bits, config.fan_out_bits),
        group_bits,
    ]
    n_buckets = max(2**group_bits // GROUPS_PER_BUCKET, 1)

    def count_and_deduplicate(
        keys: np.ndarray, doc_ids: np.ndarray, prefix_bits: int | None
    ) -> Iterator[pa.RecordBatch]:
        """Yield shared counts per document, then deduplicated blocks if another shuffle follows.

        The lowest bit of a key flags that it has already been counted for its document.
        """
        order = np.argsort(keys)
        keys, doc_ids = keys[order], doc_ids[order]
        is_first = run_start_mask(keys >> 1)
        is_duplicate = ~(is_first & np.roll(is_first, -1))
        unique_ids, shared = np.unique(
            doc_ids[is_duplicate & (keys & 1 == 0)], return_counts=True
        )
        yield _build_count_batch(n_buckets, unique_ids, np.zeros_like(shared), shared)
        if prefix_bits is not None and len(keys):
            n_salts = 2 ** (group_bits - prefix_bits)
            yield _pack_blocks(
                (keys | is_duplicate)[is_first],
                doc_ids[is_first],
                key_bits + 1 - prefix_bits,
                n_salts,
            )

    def map_shingles(batch: pa.RecordBatch) -> Iterator[Arrays]:
        hashes, offsets = rule.hashed_sets(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        sizes = np.diff(offsets)
        yield _build_count_batch(
            n_buckets, doc_ids, sizes, np.zeros_like(sizes)
        ).columns
        for rows in count_and_deduplicate(
            (hashes >> (64 - key_bits) << 1).view(np.int64),
            np.repeat(doc_ids, sizes),
            prefix_lengths[0],
        ):
            yield rows.columns

    def shuffle_blocks(stage: DataFrame, prefix_bits: int | None) -> DataFrame:
        def reduce_group(group: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                count_and_deduplicate(*_unpack_blocks(group), prefix_bits)
            )

        return (
            stage.where("entries > 0")
            .groupBy("prefix", "lane")
            .applyInArrow(reduce_group, stage.schema)
        )

    output_dir = scratch_folder(texts.sparkSession, "shared_shingles")
    with short_lived_scratch(texts.sparkSession):
        # Materialize each stage, since a retried task could split its rows into different blocks.
        stages = [
            pin(
                map_batches(
                    texts,
                    map_shingles,
                    from_arrow_schema(SHUFFLE_SCHEMA),
                    ["text"],
                    BATCH_BYTES,
                )
            )
        ]
        for prefix_bits in [*prefix_lengths[1:], None]:
            stages.append(pin(shuffle_blocks(stages[-1], prefix_bits)))
        partial_counts = (
            reduce(DataFrame.union, stages)
            .where("bucket IS NOT NULL")
            .select("bucket", *COUNT_COLUMNS)
        )
        return pin(
            partial_counts.groupBy("bucket").applyInArrow(
                _sum_counts_by_doc, "doc_id long, size long, shared long"
            ),
            output_dir,
        )


def _build_shuffle_batch(**columns: np.ndarray | list) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in SHUFFLE_SCHEMA
        ],
        schema=SHUFFLE_SCHEMA,
    )


def _build_count_batch(
    n_buckets: int, doc_ids: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    bucket = (mix64(doc_ids) % n_buckets).view(np.int64)
    order = np.argsort(bucket)
    offsets = np.append(np.flatnonzero(run_start_mask(bucket[order])), len(order))
    list_columns = {
        name: to_list_array(values[order], offsets)
        for name, values in zip(COUNT_COLUMNS, (doc_ids, *counts))
    }
    return _build_shuffle_batch(bucket=bucket[order[offsets[:-1]]], **list_columns)


def _sum_counts_by_doc(tallies: pa.Table) -> pa.Table:
    doc_ids, *counts = (
        tallies[name].combine_chunks().flatten().to_numpy() for name in COUNT_COLUMNS
    )
    unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
    return pa.table(
        [
            unique_ids,
            *(np.bincount(inverse, values).astype(np.int64) for values in counts),
        ],
        names=COUNT_COLUMNS,
    )


def _pack_blocks(
    keys: np.ndarray, doc_ids: np.ndarray, shift: int, n_salts: int
) -> pa.RecordBatch:
    """Compress sorted keys into one block per prefix. ``lane`` is a salt that splits prefixes too large for one task."""
    starts = np.flatnonzero(run_start_mask(keys >> shift))
    blocks = []
    for block_keys, block_doc_ids in zip(
        np.split(keys, starts[1:]), np.split(doc_ids, starts[1:])
    ):
        entries = np.column_stack([np.diff(block_keys, prepend=0), block_doc_ids])
        blocks.append(
            pa.compress(entries.view(np.uint8).T.tobytes(), "zstd", asbytes=True)
        )
    salt = (mix64(keys[starts] ^ np.add.reduceat(doc_ids, starts)) % n_salts).view(
        np.int64
    )
    return _build_shuffle_batch(
        prefix=keys[starts] >> shift,
        lane=salt,
        entries=np.diff(starts, append=len(keys)),
        parcel=blocks,
    )


def _unpack_blocks(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, doc_ids = [], []
    for count, block in zip(group["entries"].to_pylist(), group["parcel"].to_pylist()):
        byte_planes = np.frombuffer(
            pa.decompress(block, 16 * count, "zstd"), np.uint8
        ).reshape(16, count)
        entries = byte_planes.T.copy().view(np.int64)
        keys.append(np.cumsum(entries[:, 0]))
        doc_ids.append(entries[:, 1])
    return np.concatenate(keys), np.concatenate(doc_ids)
