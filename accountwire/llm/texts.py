"""Apply NumPy functions to text columns in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from accountwire.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    element_positions,
)

TEXT_BATCH_BYTES = 1 << 20

# Lookup table marking the byte values that are part of a word.
NON_SPACE = bytes(byte not in b" \t\n\x0b\x0c\r" for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class TextBatch:
    """Complete texts concatenated as UTF-8; text ``i`` is ``raw[offsets[i]:offsets[i + 1]]``."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> TextBatch:
        encoded = [text.encode() for text in texts]
        return cls(
            b"".join(encoded),
            lengths_to_offsets(np.array([len(text) for text in encoded], int)),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts(self) -> list[str]:
        return [
            self.raw[start:end].decode()
            for start, end in pairwise(self.offsets.tolist())
        ]


def text_or_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_text_batches(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[TextBatch]:
    """Split non-null texts into batches. A text larger than ``batch_bytes`` gets its own batch."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(
            first + 1,
            np.searchsorted(offsets, offsets[first] + batch_bytes, "right") - 1,
        )
        start = int(offsets[first])
        end = int(offsets[last])
        raw = data[start:end].to_pybytes() if end > start else b""
        yield TextBatch(raw, offsets[first : last + 1] - start)
        first = last


def map_text(
    text: Column | str,
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a text column in batches, producing one ``return_type`` value per row."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_batches(batch, batch_bytes))

    return F.arrow_udf(map_batches, return_type)(text_or_empty(text))


def word_spans(
    batch: TextBatch, word_byte_table: bytes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset and length of each word in a batch, and the word count per text."""
    in_word = np.frombuffer(batch.raw.translate(word_byte_table), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[batch.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends - starts, np.diff(np.searchsorted(starts, batch.offsets))


def span_hashes(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    windows = np.ndarray((len(raw) + 1,), "<u8", raw + bytes(8), strides=(1,))
    heads = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        span = np.repeat(long_spans, tail_counts)
        offset = 8 * (element_positions(tail_counts) + 1)
        tails = (
            windows[starts[span] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
        )
        tails = mix64(tails + offset.astype(np.uint64) * GOLDEN_GAMMA)
        hashes[long_spans] = mix64(
            hashes[long_spans]
            + np.add.reduceat(tails, lengths_to_offsets(tail_counts)[:-1])
        )
    return hashes


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Return 0 for null text."""
    return map_text(
        text, lambda batch: pa.array(word_spans(batch, NON_SPACE)[2]), "long"
    )
