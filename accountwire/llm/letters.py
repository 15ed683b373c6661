"""NumPy utilities for Unicode normalization and word tokenization in any script."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from accountwire.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from accountwire.llm.texts import TextBatch, span_hashes

# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer,
# kana, and Chinese characters.
_UNSPACED_BLOCKS = [
    (0x0E00, 0x0F00),
    (0x1000, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x40000),
]
_SEPARATOR, _LETTER, _UNSPACED, _INVISIBLE = range(4)


def _classify_code_point(code_point: int) -> int:
    category = unicodedata.category(chr(code_point))
    if category == "Cf":
        return _INVISIBLE
    if category[0] not in "LM":
        return _SEPARATOR
    is_unspaced = any(start <= code_point < end for start, end in _UNSPACED_BLOCKS)
    return _UNSPACED if is_unspaced else _LETTER


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify an array of code points, looking up each distinct value only once."""
    lookup = np.zeros(sys.maxunicode + 1, np.int8)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [
        _classify_code_point(code_point) for code_point in distinct.tolist()
    ]
    return lookup[code_points]


def normalize_and_casefold(text: str) -> str:
    """Apply NFKC and case folding to normalize case, width, ligatures and accent composition."""
    return unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", text).casefold())


@dataclass(frozen=True)
class NormalizedCodePoints:
    """The code points of a batch of normalized, case-folded texts, with a space after each text.

    Invisible format characters, such as soft hyphens, are removed so they do not split words.
    """

    code_points: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, batch: TextBatch) -> NormalizedCodePoints:
        texts = [f"{normalize_and_casefold(text)} " for text in batch.texts()]
        offsets = lengths_to_offsets(np.array([len(text) for text in texts], int))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        kinds = _classify_code_points(code_points)
        if len(invisible_idx := np.flatnonzero(kinds == _INVISIBLE)):
            code_points = np.delete(code_points, invisible_idx)
            kinds = np.delete(kinds, invisible_idx)
        return cls(
            code_points, kinds, offsets - np.searchsorted(invisible_idx, offsets)
        )

    def runs(self, unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of words, or of unspaced-script runs if ``unspaced``."""
        mask = self.kinds == (_UNSPACED if unspaced else _LETTER)
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return boundaries[::2], boundaries[1::2] - boundaries[::2]

    def texts_at(self, starts: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. ``starts`` must be ascending."""
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return np.repeat(np.arange(len(counts)), counts)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each full span."""
        itemsize = self.code_points.itemsize
        return span_hashes(
            self.code_points.tobytes(), itemsize * starts, itemsize * lengths
        )

    def beginnings(
        self, starts: np.ndarray, lengths: np.ndarray, max_length: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(size, span indices, prefix hashes)`` for prefix sizes 1 to ``max_length``.

        Spans shorter than the prefix size are omitted.
        """
        span_idx = np.arange(len(starts))
        hashes = np.zeros(len(starts), np.uint64)
        for size in range(1, max_length + 1):
            active = np.flatnonzero(lengths[span_idx] >= size)
            span_idx = span_idx[active]
            hashes = (
                hashes[active] * GOLDEN_GAMMA
                + self.code_points[starts[span_idx] + size - 1]
            )
            yield size, span_idx, mix64(hashes)
