"""Document fingerprinting with locally consistent parsing.

A text's bytes are split into short phrases, each phrase is hashed, and the hashes are parsed in the
same way until one is left. Boundaries are chosen by deterministic coin tossing (Cole and Vishkin):
whether a phrase starts at a symbol depends only on the few runs of symbols around it. A passage
shared by two texts is therefore split identically in both, regardless of its position, except for a
few phrases at its ends on each level.

A fingerprint holds the root hash and a bottom-k sketch of the longer phrases' hashes, which is a
uniform sample of those phrases. All functions work row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    run_start_mask,
    to_struct_array,
    to_list_array,
)
from accountwire.llm.texts import TextBatch, map_text

SKETCH_SIZE = 64
MIN_PHRASE_BYTES = 10

_BATCH_BYTES = 1 << 18
# Four rounds reduce 64-bit hashes to six labels, so no phrase has more than ten runs.
_COIN_TOSS_ROUNDS = 4
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
_BYTE_HASHES = mix64(np.arange(1, 257))


@dataclass(frozen=True)
class PhraseLevel:
    """The phrases of one level, in order: text index, byte offset, length and hash (``name``)."""

    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    name: np.ndarray
    is_root: np.ndarray


def deterministic_coin_toss(labels: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Relabel by the index and value of the lowest bit that differs from the left neighbour.

    Distinct neighbours stay distinct. ``text_starts`` are the positions with no left neighbour.
    """
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[text_starts] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((labels & lowest_bit) != 0)


def _phrase_starts(symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return phrase starts: each text's start, and interior runs whose label is a local maximum."""
    is_run_start = run_start_mask(symbols)
    is_run_start[text_starts] = True
    run_starts = np.flatnonzero(is_run_start)
    labels = symbols[run_starts]
    text_starts = np.searchsorted(run_starts, text_starts)
    for _ in range(_COIN_TOSS_ROUNDS):
        labels = deterministic_coin_toss(labels, text_starts)
    is_start = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    is_start[text_starts - 1] = False
    is_start[text_starts] = True
    return run_starts[np.flatnonzero(is_start)]


def parse(batch: TextBatch) -> Iterator[PhraseLevel]:
    """Yield the levels of every text's phrase tree, bottom up. An empty text has no phrases."""
    text_idx = np.flatnonzero(batch.lengths)
    symbols, hashes = batch.data, _BYTE_HASHES.take(batch.data)
    text_starts = batch.offsets[text_idx]
    offsets = None
    powers, inverses = (
        np.cumprod(np.full(len(symbols), base))
        for base in (GOLDEN_GAMMA, _GOLDEN_GAMMA_INVERSE)
    )
    while len(text_idx):
        starts = _phrase_starts(symbols, text_starts)
        prefix_sums = np.cumsum(hashes * powers[: len(hashes)])[
            np.append(starts[1:], len(hashes)) - 1
        ]
        hashes = mix64(np.diff(prefix_sums, prepend=np.uint64(0)) * inverses[starts])
        offsets = starts if offsets is None else offsets[starts]
        counts = np.diff(np.searchsorted(starts, text_starts), append=len(starts))
        ends = np.roll(offsets, -1)
        ends[np.cumsum(counts) - 1] = batch.offsets[text_idx + 1]
        is_root = np.repeat(counts == 1, counts)
        yield PhraseLevel(
            np.repeat(text_idx, counts), offsets, ends - offsets, hashes, is_root
        )
        if is_root.any():
            hashes = hashes[~is_root]
            offsets = offsets[~is_root]
            text_idx = text_idx[counts > 1]
            counts = counts[counts > 1]
        symbols, text_starts = hashes, lengths_to_offsets(counts)[:-1]


def _compute_sketches(batch: TextBatch, size: int, min_bytes: int) -> pa.Array:
    roots = np.zeros(len(batch), np.uint64)
    keys = [np.zeros(0, np.int64)]
    for level in parse(batch):
        roots[level.text[level.is_root]] = level.name[level.is_root]
        eligible = np.flatnonzero((level.length >= min_bytes) | level.is_root)
        keys.append(
            level.text[eligible] << 31
            | (level.name[eligible] >> np.uint64(33)).astype(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[run_start_mask(keys)]
    bounds = np.searchsorted(keys, np.arange(len(batch) + 1) << 31)
    counts = np.minimum(np.diff(bounds), size)
    min_hashes = (
        keys[bounds[parent_indices(counts)] + element_positions(counts)] & (1 << 31) - 1
    )
    sketches = to_list_array(lengths_to_offsets(counts), min_hashes.astype(np.int32))
    return to_struct_array(root=roots.view(np.int64), sketch=sketches)


def fingerprint(
    text: Column | str,
    size: int = SKETCH_SIZE,
    min_phrase_bytes: int = MIN_PHRASE_BYTES,
) -> Column:
    """Return a struct of ``root``, the whole text's hash, and ``sketch``, a sample of its phrases.

    The sketch holds the ``size`` smallest hashes among the root and the phrases of at least
    ``min_phrase_bytes``. Identical texts get identical fingerprints, independent of other rows. A
    null or empty text has root 0 and an empty sketch. Texts are never truncated.
    """
    return map_text(
        text,
        lambda batch: _compute_sketches(batch, size, min_phrase_bytes),
        "root long, sketch array<int>",
        _BATCH_BYTES,
    )


def fingerprint_to_hex(value: Column) -> Column:
    """Format a fingerprint in hex as ``root:sketch``."""
    sketch = F.array_join(
        F.transform(value["sketch"], lambda x: F.lpad(F.hex(x), 8, "0")), ""
    )
    return F.lower(F.concat(F.lpad(F.hex(value["root"]), 16, "0"), F.lit(":"), sketch))


def estimate_jaccard(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts' phrases from fingerprints of the given ``size``.

    Returns 1 for identical texts, including two empty ones, and 0 if only one is empty.
    """
    sample = F.slice(
        F.sort_array(F.array_union(left["sketch"], right["sketch"])), 1, size
    )
    shared = F.array_intersect(
        F.array_intersect(left["sketch"], right["sketch"]), sample
    )
    estimate = F.try_divide(F.size(shared), F.size(sample))
    return F.when(left["root"] == right["root"], 1.0).otherwise(estimate)


def phrase_signatures(
    docs: DataFrame,
    min_bytes: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Explode each document into one row per phrase of at least ``min_bytes``.

    Each row has the document id, ``level``, byte ``offset``, ``length`` and phrase hash ``name``.
    Group by ``name`` to find passages shared between documents. A null or short text yields no
    rows, duplicate input rows yield duplicate output, and other columns are ignored.
    """

    def extract_phrases(batch: TextBatch) -> pa.Array:
        records = [np.zeros((5, 0), np.int64)]
        for level_number, level in enumerate(parse(batch), 1):
            offset = level.offset - batch.offsets[level.text]
            depth = np.full_like(level.text, level_number)
            columns = [
                level.text,
                depth,
                offset,
                level.length,
                level.name.view(np.int64),
            ]
            records.append(np.stack(columns)[:, level.length >= min_bytes])
        records = np.concatenate(records, axis=1)
        text_idx, depth, offset, length, hashes = records[
            :, np.argsort(records[0], kind="stable")
        ]
        fields = to_struct_array(level=depth, offset=offset, length=length, name=hashes)
        return to_list_array(
            np.searchsorted(text_idx, np.arange(len(batch) + 1)), fields
        )

    return_type = "array<struct<level: long, offset: long, length: long, name: long>>"
    phrases = map_text(text_column, extract_phrases, return_type, _BATCH_BYTES)
    return docs.select(id_column, F.inline(phrases))
