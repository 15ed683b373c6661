"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer's memory use, and for some texts its run time, grows much faster than its input. Long
texts are therefore encoded in overlapping chunks with token offsets. Tokens near a chunk boundary
may be wrong, but adjacent chunks resynchronise within the overlap and are spliced there.

Why a splice is exact: a BPE token sequence is the encoding of its text if and only if every adjacent
token pair is the encoding of that pair's text. If both chunks have the same token at the same
offset, every adjacent pair in the spliced sequence comes from a single chunk. Pre-tokenization needs
only a few characters of context, so keeping the splice away from both boundaries leaves it
unchanged. If there is no such token, the overlap is doubled, at worst back to the start of the text.
"""

from __future__ import annotations

import json
from array import array
from bisect import bisect_left
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import Column

from accountwire.llm.arrays import lengths_to_offsets
from accountwire.llm.bpe import added_tokens, is_plain_byte_level, build_byte_vocab
from accountwire.llm.texts import TextBatch, map_text

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# The pre-tokenization regex for byte-level BPE.
BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTEXT_CHARS = 8
_MIN_MATCHING_TOKENS = 3


class Encoder(Protocol):
    """A BPE tokenizer that adds no BOS or EOS token and neither truncates nor pads."""

    longest_special: int

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""

    def locate(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their start offsets in code points."""


class TiktokenEncoder:
    """Plain byte-level BPE using tiktoken, which produces the same tokens about four times as fast."""

    def __init__(self, spec: dict) -> None:
        self.ranks = build_byte_vocab(spec)
        self.specials = added_tokens(spec)
        self.longest_special = max(map(len, self.specials), default=0)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "file",
            pat_str=BYTE_LEVEL_SPLIT,
            mergeable_ranks=self.ranks,
            special_tokens=self.specials,
        )

    @cached_property
    def _byte_lengths(self) -> np.ndarray:
        lengths = np.zeros(self._encoding.n_vocab, np.int64)
        lengths[list(self.ranks.values())] = list(map(len, self.ranks))
        lengths[list(self.specials.values())] = [
            len(text.encode()) for text in self.specials
        ]
        return lengths

    def _ids(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )

    def count(self, text: str) -> int:
        return len(self._ids(text))

    def locate(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ids = self._ids(text)
        byte_to_char = (
            np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80) - 1
        )
        return ids, byte_to_char[lengths_to_offsets(self._byte_lengths[ids])[:-1]]


class HuggingFaceEncoder:
    """Fallback encoder for ``tokenizers`` BPE files that cannot use :class:`TiktokenEncoder`."""

    def __init__(self, spec: dict) -> None:
        self.source = json.dumps(spec | {"truncation": None, "padding": None})
        self.longest_special = max(map(len, added_tokens(spec)), default=0)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_str(self.source)

    def count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def locate(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, int), np.array(
            [start for start, _ in encoding.offsets], int
        )


class SentencePieceEncoder:
    """Encoder for a SentencePiece BPE model."""

    longest_special = 0

    def __init__(self, model: bytes) -> None:
        self.model = model

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def locate(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._processor.encode(text, return_type="offset_mapping")
        return np.array(encoding["ids"], int), np.array(
            [start for start, _ in encoding["offsets"]], int
        )


def load_encoder(path: str) -> Encoder:
    """Load an encoder from a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file."""
    if path.endswith(".model"):
        return SentencePieceEncoder(Path(path).read_bytes())
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if spec["model"].get("type") != "BPE":
        raise ValueError(
            f"{path} is no BPE tokenizer, so its chunks cannot be spliced exactly."
        )
    if is_plain_byte_level(spec) and _ids_follow_merges(spec["model"]):
        return TiktokenEncoder(spec)
    return HuggingFaceEncoder(spec)


def _ids_follow_merges(model: dict) -> bool:
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ids = [model["vocab"][left + right] for left, right in merges]
    return ids == sorted(set(ids))


def _find_splice_point(
    left: list[tuple[int, int]], right: list[tuple[int, int]], low: int, high: int
) -> tuple[int, int] | None:
    """Return the index in each ``(start, id)`` list of a shared token run within bounds, or None."""

    def index_stable_runs(tokens: list[tuple[int, int]]) -> dict[tuple, int]:
        stop = len(tokens) - _MIN_MATCHING_TOKENS
        return {
            tuple(tokens[i : i + _MIN_MATCHING_TOKENS]): i
            for i in range(1, stop)
            if low <= tokens[i - 1][0] < tokens[i][0]
            and tokens[i + _MIN_MATCHING_TOKENS][0] <= high
        }

    right_runs = index_stable_runs(right)
    matches = (
        (i, right_runs[run])
        for run, i in index_stable_runs(left).items()
        if run in right_runs
    )
    return next(matches, None)


def encode_in_chunks(
    encoder: Encoder,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> array:
    """Return the token ids of ``text``, encoding it in chunks of ``chunk_chars`` plus overlap."""
    margin = _CONTEXT_CHARS + encoder.longest_special
    ids, starts = array("q"), array("q")
    # Loop invariant: before each iteration, ids and starts are the exact encoding of text[:end].
    for end in range(0, len(text), chunk_chars):
        overlap = overlap_chars
        while True:
            first = bisect_left(starts, end - overlap)
            chunk_start = (
                starts[first] if 0 < first < len(starts) else max(0, end - overlap)
            )
            new_ids, new_starts = encoder.locate(text[chunk_start : end + chunk_chars])
            new_starts = new_starts + chunk_start
            overlap_tokens = np.searchsorted(new_starts, end)
            left = list(zip(starts[first:], ids[first:]))
            right = list(
                zip(
                    new_starts[:overlap_tokens].tolist(),
                    new_ids[:overlap_tokens].tolist(),
                )
            )
            splice = (
                _find_splice_point(left, right, chunk_start + margin, end - margin)
                if chunk_start
                else (-first, 0)
            )
            if splice:
                break
            overlap *= 2
        for accumulated, new in ((ids, new_ids), (starts, new_starts)):
            del accumulated[first + splice[0] :]
            accumulated.frombytes(new[splice[1] :].astype(np.int64).tobytes())
    return ids


def token_count(
    text: Column | str,
    encoder: Encoder,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Column:
    """Return the token count of each text as a long, or 0 for null or empty text.

    Special token strings in the text follow the tokenizer library's default handling. Rows are
    counted independently without a shuffle, so duplicates and other columns have no effect.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("Chunks and overlaps need at least one character.")

    def count_tokens(document: str) -> int:
        if len(document) <= chunk_chars:
            return encoder.count(document)
        return len(encode_in_chunks(encoder, document, chunk_chars, overlap_chars))

    def count_batch_tokens(batch: TextBatch) -> pa.Array:
        return pa.array(map(count_tokens, batch.texts()), pa.int64())

    return map_text(text, count_batch_tokens, "long")
