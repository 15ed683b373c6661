"""Build word shingle sets and find the shingles that occur in multiple documents.

Most shingles occur in only one document and so cannot contribute to any intersection. They are
dropped after a global count, which leaves only the few documents with enough overlap.

Shingles are 64-bit hashes and are shuffled in packed form, one row per text batch and hash
partition. A first pass finds the most frequent (hot) shingles, which are then salted across all
partitions to avoid skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwire.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    flatten_lists,
    mix64,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    run_start_mask,
    runs,
    to_list_array,
)
from accountwire.llm.tables import stored
from accountwire.llm.texts import (
    NON_SPACE,
    TextBatch,
    iter_text_batches,
    span_hashes,
    word_spans,
)

SHARD_SHINGLES = 1_200_000
HOT_SHINGLE_DOC_THRESHOLD = 500
MAX_HOT_SHINGLES = 200_000

_BATCH_BYTES = 4 << 20
_BATCH_REPEATS = 4
_DOCUMENT_COLUMNS = ("doc_id", "size", "sum", "mixed_sum", "scatter")
_SHINGLE_COLUMNS = ("shingle", "documents")
_PROFILE_SCHEMA = pa.schema(
    (name, pa.int64()) for name in _DOCUMENT_COLUMNS + _SHINGLE_COLUMNS
)
_PACKED_SCHEMA = (
    "part int, doc_ids array<long>, lengths array<int>, shingles array<long>"
)

Batches = Iterator[pa.RecordBatch]


def shingle_sets(batch: TextBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and the shingle count per text.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none
    if it has no words.
    """
    starts, lengths, word_counts = word_spans(batch, NON_SPACE)
    # Zero padding between texts fills in the missing words of short texts.
    padded_offsets = lengths_to_offsets(word_counts + width - 1)
    hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    hashes[
        np.repeat(padded_offsets[:-1], word_counts) + element_positions(word_counts)
    ] = span_hashes(batch.raw.lower(), starts, lengths)
    rolling_hashes = hashes[:-width].copy()
    for shift in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += hashes[shift : shift - width]
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = mix64(
        rolling_hashes[
            np.repeat(padded_offsets[:-1], counts) + element_positions(counts)
        ]
    )
    for start, end in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    text_indices = parent_indices(counts)
    is_run_start = run_start_mask(text_indices, shingles)
    return shingles[is_run_start], np.bincount(
        text_indices[is_run_start], minlength=len(batch)
    )


def frequency_level(doc_counts: np.ndarray) -> np.ndarray:
    """Bucket document frequencies on a log scale, with four levels per doubling."""
    return np.minimum(4 * np.log2(doc_counts), 127).astype(np.int8)


def _iter_shingle_sets(
    batches: Batches, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        ids, offset = batch["doc_id"].to_numpy(), 0
        for text_batch in iter_text_batches(batch["text"], _BATCH_BYTES):
            yield ids[offset : offset + len(text_batch)], *shingle_sets(
                text_batch, width
            )
            offset += len(text_batch)


def set_digests(shingles: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return two independent 64-bit checksums for each shingle set.

    Sets with equal digests are treated as duplicates without verification, and a single checksum
    would eventually collide across tens of billions of documents.
    """
    offsets = lengths_to_offsets(sizes)
    prefix_sums = (
        np.append(np.uint64(0), np.cumsum(hashes))
        for hashes in (shingles, mix64(shingles))
    )
    return [np.diff(sums[offsets]).view(np.int64) for sums in prefix_sums]


def _partition_hash(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(33)).view(np.int64)


def _pack(
    num_partitions: int,
    partition_hashes: np.ndarray,
    doc_id: np.ndarray,
    **values: np.ndarray,
):
    """Pack values into one row of lists per partition, with run-length encoded document ids."""
    partition_ids = (partition_hashes * num_partitions >> 31).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order]
    doc_id = doc_id[order]
    (starts, lengths), (partition_starts, _) = runs(partition_ids, doc_id), runs(
        partition_ids
    )
    value_offsets = np.append(partition_starts, len(partition_ids))
    run_offsets = np.searchsorted(starts, value_offsets)
    return pa.record_batch(
        {
            "part": partition_ids[partition_starts].astype(np.int32),
            "doc_ids": to_list_array(run_offsets, doc_id[starts]),
            "lengths": to_list_array(run_offsets, lengths.astype(np.int32)),
            **{
                name: to_list_array(value_offsets, column[order])
                for name, column in values.items()
            },
        }
    )


def unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Unpack rows into parallel arrays of document ids and shingles."""
    doc_id = np.repeat(
        flatten_lists(packed["doc_ids"]), flatten_lists(packed["lengths"])
    )
    return doc_id, flatten_lists(packed["shingles"]).view(np.uint64)


@dataclass(frozen=True)
class SharedShingles:
    """The result of :func:`count_shingles`, split by document into ``parts`` partitions.

    ``documents`` has ``doc_id``, the shingle set's ``size`` and ``digest``, and ``part``. ``shared``
    has packed rows of the shingles found in multiple documents, with their frequency ``levels``.
    """

    documents: DataFrame
    shared: DataFrame
    parts: int


def count_shingles(
    texts: DataFrame,
    width: int,
    shingles_per_partition: int = SHARD_SHINGLES,
    hot_doc_threshold: int = HOT_SHINGLE_DOC_THRESHOLD,
) -> SharedShingles:
    """Count the shingles in ``texts``, which needs a unique ``doc_id`` and a non-null ``text``."""

    def profile_batches(batches: Batches) -> Batches:
        for ids, shingles, sizes in _iter_shingle_sets(batches, width):
            doc_columns = [
                ids,
                sizes,
                *set_digests(shingles, sizes),
                _partition_hash(mix64(ids)),
            ]
            null_columns = [pa.nulls(len(ids), pa.int64())] * len(_SHINGLE_COLUMNS)
            yield pa.record_batch(doc_columns + null_columns, _PROFILE_SCHEMA)
            shingles.sort()
            starts, counts = runs(shingles)
            is_frequent = counts >= _BATCH_REPEATS
            shingle_columns = [
                shingles[starts[is_frequent]].view(np.int64),
                counts[is_frequent],
            ]
            null_columns = [pa.nulls(is_frequent.sum(), pa.int64())] * len(
                _DOCUMENT_COLUMNS
            )
            yield pa.record_batch(null_columns + shingle_columns, _PROFILE_SCHEMA)

    profile_df = stored(
        texts.mapInArrow(
            profile_batches, ", ".join(f"{n} long" for n in _PROFILE_SCHEMA.names)
        )
    )
    total_shingles = profile_df.agg(F.sum("size")).first()[0] or 0
    num_partitions = max(math.ceil(total_shingles / shingles_per_partition), 1)
    hot = profile_df.filter("shingle IS NOT NULL").groupBy("shingle")
    hot = hot.agg(F.sum("documents").alias("seen")).filter(
        F.col("seen") >= max(hot_doc_threshold, 2)
    )
    hot = hot.orderBy(F.desc("seen"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()
    hot_shingles = hot["shingle"].to_numpy().view(np.uint64)
    hash_order = np.argsort(hot_shingles)
    hot_shingles, hot_counts = (
        hot_shingles[hash_order],
        hot["seen"].to_numpy()[hash_order],
    )

    def partition_shingles(batches: Batches) -> Batches:
        hot_prefilter = np.zeros(1 << 22, bool)
        hot_prefilter[hot_shingles >> np.uint64(42)] = True
        for ids, shingles, sizes in _iter_shingle_sets(batches, width):
            doc_id = np.repeat(ids, sizes)
            partition_hashes = _partition_hash(shingles)
            salted = np.flatnonzero(hot_prefilter[partition_hashes >> 9])
            salted = salted[find_sorted(hot_shingles, shingles[salted]) >= 0]
            partition_hashes[salted] = _partition_hash(mix64(doc_id[salted]))
            yield _pack(num_partitions, partition_hashes, doc_id, shingles=shingles)

    def filter_shared_shingles(packed: pa.Table) -> pa.Table:
        doc_id, shingles = unpack(packed)
        order = np.argsort(shingles)
        starts, lengths = runs(shingles[order])
        counts = lengths.copy()
        hot_indices = find_sorted(shingles[order[starts]], hot_shingles)
        counts[hot_indices[hot_indices >= 0]] = hot_counts[hot_indices >= 0]
        levels = np.zeros(len(order), np.int8)
        levels[order] = np.repeat(frequency_level(counts), lengths)
        shared = np.flatnonzero(levels)
        values = {"shingles": shingles[shared], "levels": levels[shared]}
        return pa.table(
            _pack(
                num_partitions,
                _partition_hash(mix64(doc_id[shared])),
                doc_id[shared],
                **values,
            )
        )

    grouped = (
        texts.mapInArrow(partition_shingles, _PACKED_SCHEMA)
        .repartition(num_partitions, "part")
        .groupBy("part")
    )
    partition_id = (
        F.shiftright(F.col("scatter") * num_partitions, 31).cast("int").alias("part")
    )
    digest = F.struct("sum", "mixed_sum").alias("digest")
    documents_df = profile_df.filter("doc_id IS NOT NULL").select(
        "doc_id", "size", digest, partition_id
    )
    shared_df = grouped.applyInArrow(
        filter_shared_shingles, f"{_PACKED_SCHEMA}, levels array<byte>"
    )
    return SharedShingles(documents_df, shared_df, num_partitions)
