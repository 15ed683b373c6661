"""Deduplicate lines across documents to remove boilerplate such as menus and footers.

Only 128-bit line hashes are shuffled to find duplicates. They are range-partitioned, sorted by
hash, document and position, and scanned with one row of state: the first occurrence of the current
hash. The result is a compressed keep bitmap for each document with dropped lines, which can be
stored alongside the corpus and applied at read time.

Each batch of documents is deduplicated locally before the shuffle. This limits skew: even a line
found in a third of the corpus is sent to its range partition from only one document per batch.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwire.llm.arrays import runs
from accountwire.llm.tables import stored
from accountwire.llm.texts import text_or_empty

_SORT_COLUMNS = ["high", "low", "doc_id", "position"]
_LINES_SCHEMA = (
    "high long, low long, doc_id long, position int, text_hash long, is_repeat boolean"
)
_FILTERED_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
)

# Raw deflate (no header or checksum) with the smallest window, since most bitmaps are tiny.
_RAW_DEFLATE = -9

Batches = Iterator[pa.RecordBatch]


def _hash_and_sort_lines(docs: pa.RecordBatch, min_chars: int) -> pa.RecordBatch:
    hashes = bytearray()
    row_indices = []
    positions = []
    for row_idx, text in enumerate(docs["text"]):
        for position, line in enumerate(
            text.as_buffer().to_pybytes().lower().split(b"\n")
        ):
            key = line.strip()
            if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                hashes += hashlib.blake2b(key, digest_size=16).digest()
                row_indices.append(row_idx)
                positions.append(position)
    high, low = np.frombuffer(hashes, "<i8").reshape(-1, 2).T
    row_indices = pa.array(row_indices, pa.int32())
    lines = {
        "high": high,
        "low": low,
        "doc_id": docs["doc_id"].take(row_indices),
        "position": pa.array(positions, pa.int32()),
        "text_hash": docs["text_hash"].take(row_indices),
    }
    return pa.record_batch(lines).sort_by(
        [(name, "ascending") for name in _SORT_COLUMNS]
    )


def _flag_duplicates(
    batches: Iterable[pa.RecordBatch], within_documents: bool
) -> Batches:
    """Add ``is_repeat`` to a stream of sorted lines."""
    carryover = []
    for batch in filter(len, batches):
        lines = pa.concat_batches([*carryover, batch])
        high, low, doc_id, position = (lines[name].to_numpy() for name in _SORT_COLUMNS)
        starts, lengths = runs(high, low)
        first_idx = np.repeat(starts, lengths)
        is_duplicate = (doc_id != doc_id[first_idx]) | (
            within_documents & (position != position[first_idx])
        )
        yield batch.append_column("is_repeat", pa.array(is_duplicate[len(carryover) :]))
        carryover = [lines.take(starts[-1:])]


def to_bitmap(dropped_positions: np.ndarray) -> bytes:
    """Build a compressed bitmap with a 0 at each dropped position. Bits past its end count as 1."""
    keep_mask = np.ones(dropped_positions.max() // 8 * 8 + 8, bool)
    keep_mask[dropped_positions] = False
    return zlib.compress(np.packbits(keep_mask), wbits=_RAW_DEFLATE)


def iter_keep_flags(bitmap: bytes) -> Iterator[int]:
    """Iterate over the bits of a compressed bitmap, then yield 1 indefinitely."""
    packed = np.frombuffer(zlib.decompress(bitmap, _RAW_DEFLATE), np.uint8)
    return itertools.chain(np.unpackbits(packed).tobytes(), itertools.repeat(1))


def _with_document_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add the bitmap join keys. ``text_hash`` distinguishes rows that share an id."""
    text = text_or_empty(text_column)
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = 10,
    within_documents: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build a keep bitmap for each document that has lines to drop.

    The output columns are ``doc_id``, ``text_hash``, ``n_dropped`` and ``keep``.

    Text is split on line feeds. Lines are compared after trimming ASCII whitespace and lowercasing
    A to Z, and those shorter than ``min_chars`` code points after trimming are always kept. Any
    other line is kept only in the document with the smallest id that contains it. That document
    keeps every occurrence, or only the first if ``within_documents`` is set.

    A null or empty text counts as one empty line, and texts are never truncated. Rows with a null
    id are excluded. Rows that share an id, identical or not, count as one document and are not
    deduplicated against each other. Other columns are ignored, and empty input gives no bitmaps.
    """

    def flag_local_duplicates(batches: Batches) -> Batches:
        for batch in batches:
            yield from _flag_duplicates(
                [_hash_and_sort_lines(batch, min_chars)], within_documents
            )

    def encode_bitmaps(position_lists: pa.Array) -> pa.Array:
        return pa.array(
            (to_bitmap(positions.values.to_numpy()) for positions in position_lists),
            pa.binary(),
        )

    texts = (
        _with_document_keys(docs, id_column, text_column)
        .drop("row")
        .filter("doc_id IS NOT NULL")
    )
    lines = stored(texts.mapInArrow(flag_local_duplicates, _LINES_SCHEMA))
    locally_deduped = lines.filter("NOT is_repeat").drop("is_repeat")
    sorted_lines = locally_deduped.repartitionByRange(
        "high", "low"
    ).sortWithinPartitions(_SORT_COLUMNS)
    flagged = sorted_lines.mapInArrow(
        lambda batches: _flag_duplicates(batches, within_documents), _LINES_SCHEMA
    )
    duplicates_by_doc = (
        lines.union(flagged).filter("is_repeat").groupBy("doc_id", "text_hash")
    )
    return stored(
        duplicates_by_doc.agg(F.collect_set("position").alias("dropped")).select(
            "doc_id",
            "text_hash",
            F.size("dropped").cast("long").alias("n_dropped"),
            F.arrow_udf(encode_bitmaps, "binary")("dropped").alias("keep"),
        )
    )


def _filter_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    def filter_text(text: pa.Scalar, bitmap: bytes | None) -> tuple[bytes, int, int]:
        lines = text.as_buffer().to_pybytes().split(b"\n")
        kept_lines = (
            lines
            if bitmap is None
            else list(itertools.compress(lines, iter_keep_flags(bitmap)))
        )
        return b"\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)

    return pa.array(map(filter_text, texts, bitmaps.to_pylist()), _FILTERED_TEXT_TYPE)


def apply_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Filter each document's lines with its keep bitmap.

    Returns the original ``row`` as a struct, the filtered ``text``, the original line count
    ``n_lines``, and ``n_dropped``. A row keeps all its lines if it has no bitmap or its text has
    changed since the bitmap was built. A text that is null or has every line dropped becomes empty.
    """
    keyed_docs = _with_document_keys(docs, id_column, text_column).drop("text")
    # Bitmaps are far smaller than the texts in any partition; a hash join avoids sorting both sides.
    keyed_docs = keyed_docs.join(
        bitmaps.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )
    filtered = F.arrow_udf(_filter_lines, "text string, n_lines long, n_dropped long")
    filtered = filtered(text_or_empty(F.col("row")[text_column]), "keep")
    return keyed_docs.select("row", filtered.alias("kept")).select("row", "kept.*")


def drop_duplicate_lines(
    docs: DataFrame,
    min_chars: int = 10,
    within_documents: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate lines from ``docs``, as determined by :func:`build_keep_bitmaps`.

    All rows and columns are preserved, and a null text stays null.
    """
    bitmaps = build_keep_bitmaps(
        docs, min_chars, within_documents, id_column, text_column
    )
    text = F.when(F.col("row")[text_column].isNotNull(), F.col("text"))
    deduped = apply_bitmaps(docs, bitmaps, id_column, text_column)
    return deduped.select(
        F.col("row").withField(text_column, text).alias("row")
    ).select("row.*")
