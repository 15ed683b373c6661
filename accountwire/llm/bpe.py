"""Byte-level BPE encoding and decoding, vectorized across words with NumPy.

A batch of texts is split into words and each distinct word is encoded once. The symbols of those
words are stored in one flat array. Each pass merges the lowest-ranked pair of every word; ranks
come from a binary search over the sorted pair keys, repeated only for the pairs that changed.

The output matches the ``tokenizers`` library for the same file, without added special tokens,
truncation or padding.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from accountwire.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    element_positions,
    runs,
    to_struct_array,
    to_list_array,
)
from accountwire.llm.texts import TextBatch, map_text

_BATCH_BYTES = 2 << 20
_NO_MERGE = np.iinfo(np.int32).max
_UNKNOWN, _LETTER, _NUMBER, _SIGN, _SPACE = range(5)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _unicode_to_bytes() -> dict[str, int]:
    """Map the byte-level alphabet to bytes: visible Latin-1 as is, the rest from U+0100 upward."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }


def is_plain_byte_level(spec: dict) -> bool:
    """Check whether a spec is byte-level BPE with default pre-tokenization and no extra options."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model.get("type") == "BPE"
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(o)
            for token in spec.get("added_tokens", [])
            for o in token_options
        )
    )


def added_tokens(spec: dict) -> dict[str, int]:
    """Map each added token to its id. Added tokens are matched before pre-tokenization."""
    return {token["content"]: token["id"] for token in spec.get("added_tokens", [])}


def build_byte_vocab(spec: dict) -> dict[bytes, int]:
    """Map the bytes of each token in a byte-level spec to its id, excluding added tokens."""
    alphabet = _unicode_to_bytes()
    added_vocab = added_tokens(spec)
    tokens = (
        item for item in spec["model"]["vocab"].items() if item[0] not in added_vocab
    )
    return {
        bytes(map(alphabet.__getitem__, token)): token_id for token, token_id in tokens
    }


@dataclass
class ByteLevelPreTokenizer:
    """Byte-level pre-tokenizer that splits words based on the classes of adjacent characters."""

    added_tokens: list[str]
    _classes: np.ndarray | None = field(default=None, repr=False)

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing ``tokenizers`` on cache misses so Unicode versions agree."""
        if self._classes is None:
            self._classes = np.zeros(0x110000, np.uint8)
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        samples = {_LETTER: "a", _NUMBER: "1", _SIGN: "!"}
        for code_point in np.unique(code_points[classes == _UNKNOWN]).tolist():
            matches = (
                kind
                for kind, text in samples.items()
                if len(split(text + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes.take(code_points)

    def _added_spans(self, text: str, bounds: np.ndarray) -> list[tuple[int, int]]:
        if not any(token in text for token in self.added_tokens):
            return []
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        pattern = re.compile("|".join(map(re.escape, longest_first)))
        text_spans = pairwise(bounds.tolist())
        return [
            match.span()
            for start, end in text_spans
            for match in pattern.finditer(text, start, end)
        ]

    def boundaries(self, batch: TextBatch) -> np.ndarray:
        """Return each word's byte offset, plus the batch's end offset. Words are contiguous."""
        text = batch.raw.decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(batch.data & 0xC0 != 0x80, True))
        bounds = np.searchsorted(byte_offsets, batch.offsets)
        added_spans = self._added_spans(text, bounds)
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[bounds] = True
        is_boundary[[boundary for span in added_spans for boundary in span]] = True

        classes = self._classify(code_points)
        is_start = is_boundary.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word; if it is a space, it joins the word.
        is_space = classes == _SPACE
        precedes_word = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        is_start[:-2] |= precedes_word
        is_start[1:-1] &= ~(precedes_word & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + len(suffix) + 1] = True
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return byte_offsets[np.flatnonzero(is_start)]


class ByteBpe:
    """Byte-level BPE tokenizer that loads its vocabulary and merges from a ``tokenizers`` file."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not is_plain_byte_level(spec):
            raise ValueError(f"{path} does not describe plain byte-level BPE.")
        vocab = spec["model"]["vocab"]
        byte_vocab = build_byte_vocab(spec)
        added_vocab = added_tokens(spec)
        self.size = max([*vocab.values(), *added_vocab.values()]) + 1
        token_bytes = [b""] * self.size
        for token, token_id in byte_vocab.items():
            token_bytes[token_id] = token
        for token, token_id in added_vocab.items():
            token_bytes[token_id] = token.encode()
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.longest_token = max(map(len, token_bytes))
        self.byte_ids = np.array(
            [byte_vocab[bytes([byte])] for byte in range(256)], np.int32
        )
        self.added_ids = np.array(list(added_vocab.values()), np.int32)
        self.splitter = ByteLevelPreTokenizer(list(added_vocab))

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        triples = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        left, right, merged = np.array(triples, np.int64).reshape(-1, 3).T
        token_ranks = np.full(self.size, -1)
        token_ranks[merged] = np.arange(len(merged))
        if (
            np.maximum(token_ranks[left], token_ranks[right]) >= np.arange(len(merged))
        ).any():
            raise ValueError(
                f"{path} has a merge that comes before the merges of its parts."
            )
        keys = left * self.size + right
        sort_order = np.argsort(keys)
        self.pair_keys = keys[sort_order]
        self.pair_ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)
        self.merged_ids = merged.astype(np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # Look up each distinct pair once, in order, to keep the binary search cache-friendly.
        pairs = pa.array(left.astype(np.int64) * self.size + right).dictionary_encode()
        ranks = self.pair_ranks[
            find_sorted(self.pair_keys, pairs.dictionary.to_numpy())
        ]
        return ranks.take(pairs.indices.to_numpy())

    def _lowest_nearby(self, ranks: np.ndarray, is_last: np.ndarray) -> np.ndarray:
        """Return the minimum rank in each pair's word, or in the surrounding blocks of a long word.

        Merges further away than the longest token cannot affect a pair before it is merged, so a
        long word can merge at many positions at once and needs no more passes than a short one.
        """
        is_block_end = is_last.copy()
        is_block_end[self.longest_token :: self.longest_token] = True
        ends = np.flatnonzero(is_block_end)
        lengths = np.diff(ends, prepend=-1)
        block_min = np.minimum.reduceat(ranks, ends - lengths + 1)
        continued = np.flatnonzero(~is_last[ends])
        local_min = block_min.copy()
        local_min[continued] = np.minimum(
            local_min[continued], block_min[continued + 1]
        )
        local_min[continued + 1] = np.minimum(
            local_min[continued + 1], block_min[continued]
        )
        return np.repeat(local_min, lengths)

    def merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to non-empty words and return their token ids and new offsets."""
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        is_last = np.zeros(len(symbols), bool)
        is_last[offsets[1:] - 1] = True
        ranks = np.where(is_last, _NO_MERGE, self._ranks(symbols, np.roll(symbols, -1)))
        while len(symbols):
            min_ranks = self._lowest_nearby(ranks, is_last)
            is_active = min_ranks != _NO_MERGE
            merge_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # Overlapping pairs, as in "aaaa", merge left to right from the start of their run.
            run_starts, lengths = runs(merge_idx - np.arange(len(merge_idx)))
            is_leftmost = (
                ranks[merge_idx[run_starts] - 1] != ranks[merge_idx[run_starts]]
            )
            merge_idx = merge_idx[
                np.repeat(is_leftmost, lengths) & (element_positions(lengths) % 2 == 0)
            ]

            symbols[merge_idx] = self.merged_ids[ranks[merge_idx]]
            is_last[merge_idx] = is_last[merge_idx + 1]
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_idx] = True
            finished_idx = np.flatnonzero(~is_active)
            result[positions[finished_idx]] = symbols[finished_idx]
            # A finished segment inside a long word acts as a word boundary for the preceding one.
            is_last[finished_idx - 1] = True
            is_active[merge_idx + 1] = False
            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            ranks = ranks[active_idx]
            positions = positions[active_idx]
            is_last = is_last[active_idx]
            is_merged = is_merged[active_idx]
            ranks[is_last] = _NO_MERGE
            stale_idx = np.flatnonzero((is_merged | np.roll(is_merged, -1)) & ~is_last)
            ranks[stale_idx] = self._ranks(symbols[stale_idx], symbols[stale_idx + 1])
        starts = np.flatnonzero(result >= 0)
        return result[starts], np.searchsorted(starts, offsets)

    def encode(self, batch: TextBatch) -> pa.ListArray:
        """Return the token ids of each text in a batch."""
        if not batch.raw:
            return to_list_array(batch.offsets, np.zeros(0, np.int32))
        bounds = self.splitter.boundaries(batch)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(batch.raw)]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        words = words.dictionary_encode()
        offsets, data = _get_offsets_and_bytes(words.dictionary)
        symbols = self.byte_ids.take(data)
        lengths = np.diff(offsets)

        added_idx = pc.index_in(words.dictionary, self.spellings.take(self.added_ids))
        added_idx = added_idx.fill_null(-1).to_numpy()
        if (is_added := added_idx >= 0).any():
            symbols[offsets[:-1][is_added]] = self.added_ids[added_idx[is_added]]
            symbols = symbols[
                ~np.repeat(is_added, lengths) | (element_positions(lengths) == 0)
            ]
            offsets = lengths_to_offsets(np.where(is_added, 1, lengths))

        ids, offsets = self.merge(symbols, offsets)
        tokens = to_list_array(offsets, ids).take(words.indices)
        first_words = np.searchsorted(bounds, batch.offsets)
        return to_list_array(tokens.offsets.to_numpy()[first_words], tokens.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        values = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(values, mask=(values < 0) | (values >= self.size))
        offsets, data = _get_offsets_and_bytes(self.spellings.take(valid_ids))
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        raw = data.tobytes()
        texts = [
            raw[a:b].decode(errors="replace") for a, b in pairwise(bounds.tolist())
        ]
        return pa.array(texts, pa.string())


def _get_offsets_and_bytes(
    values: pa.LargeBinaryArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffers of a newly built (unsliced) array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(values) + 1]
    return offsets, np.frombuffer(data or b"", np.uint8)[: offsets[-1]]


def encode(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Encode each full text as an ``array<int>`` of token ids, empty for null or empty text.

    A literal added token, such as ``<|endoftext|>``, is encoded as that token. Rows are encoded
    independently and without a shuffle, so duplicates and other columns do not affect the result.
    """
    return map_text(text, tokenizer.encode, "array<int>", _BATCH_BYTES)


def decode(ids: Column | str, tokenizer: ByteBpe) -> Column:
    """Decode each array of ids, including added tokens. A null array yields an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode_batch(batch: pa.Array) -> pa.Array:
        return tokenizer.decode(batch)

    return F.arrow_udf(decode_batch, "string")(ids)


def encode_and_decode(text: Column | str, tokenizer: ByteBpe) -> Column:
    """Return a struct of token ``ids`` and their ``decoded`` text, using a single Python UDF."""

    def round_trip(batch: TextBatch) -> pa.Array:
        ids = tokenizer.encode(batch)
        return to_struct_array(ids=ids, decoded=tokenizer.decode(ids))

    return map_text(text, round_trip, "ids array<int>, decoded string", _BATCH_BYTES)
