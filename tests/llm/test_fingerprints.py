"""Tests for locally consistent parsing and fingerprint-based text similarity."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from accountwire.llm import fingerprints
from accountwire.llm.arrays import GOLDEN_GAMMA, mix64
from accountwire.llm.fingerprints import (
    fingerprint,
    fingerprint_to_hex,
    estimate_jaccard,
    parse,
    deterministic_coin_toss,
)
from accountwire.llm.texts import TextBatch
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, values


def parse_phrases(text: str) -> list[set[tuple[int, int, int]]]:
    return [
        set(zip(level.offset.tolist(), level.length.tolist(), level.name.tolist()))
        for level in parse(TextBatch.of([text]))
    ]


def test_four_coin_toss_rounds_reduce_to_six_labels_without_adjacent_duplicates():
    labels = np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    for _ in range(4):
        labels = deterministic_coin_toss(labels, np.array([0]))
        assert (labels[1:] != labels[:-1]).all()
    assert labels.max() <= 5


def test_each_level_partitions_text_and_at_least_roughly_halves_phrase_count():
    text = generate_text(random.Random(1), 3000) + "z" * 500 + "ab" * 300
    previous_count = len(text)
    for level in parse_phrases(text):
        phrases = sorted(level)
        assert [offset for offset, _, _ in phrases] == [
            0,
            *(offset + length for offset, length, _ in phrases[:-1]),
        ]
        assert sum(length for _, length, _ in phrases) == len(text)
        assert len(level) <= previous_count // 2 + 1
        previous_count = len(level)
    assert previous_count == 1


def test_interior_phrases_are_shift_invariant():
    rng = random.Random(2)
    passage = generate_text(rng, 2000)
    for shift in (1, 2, 3, 17, 1001):
        shifted_levels = parse_phrases(
            generate_text(rng, 300)[:shift] + passage + generate_text(rng, 50)
        )
        for level, shifted_level in zip(parse_phrases(passage)[:4], shifted_levels):
            interior_phrases = {
                (offset + shift, length, name)
                for offset, length, name in sorted(level)[8:-8]
            }
            assert interior_phrases and interior_phrases <= shifted_level


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = EDGE_CASE_TEXTS * 2
    results = values(documents(spark, texts), fingerprint("text"))
    for text, result in zip(texts, results):
        assert (
            result.asDict()
            == fingerprints._compute_sketches(TextBatch.of([text or ""]), 64, 10)[
                0
            ].as_py()
        )
    assert tuple(results[0]) == tuple(results[1]) == (0, [])
    assert len({result.root for result in results}) == len(EDGE_CASE_TEXTS) - 1


def test_jaccard_estimate_reflects_text_overlap(spark):
    rng = random.Random(3)
    a = generate_text(rng, 2000)
    b = generate_text(rng, 2000)
    texts = [a, "shifted " + a, a[: len(a) // 2] + b[: len(b) // 2], b, None]
    docs = documents(spark, texts).withColumn("own", fingerprint(F.lit(a)))
    identical, shifted, half_overlap, unrelated, empty = values(
        docs, estimate_jaccard(F.col("own"), fingerprint("text"))
    )
    assert (
        identical == 1
        and shifted > 0.9
        and 0.2 < half_overlap < 0.5
        and unrelated < 0.05
        and empty == 0
    )
    null_text_df = documents(spark, [None]).withColumn("own", fingerprint("text"))
    assert values(null_text_df, estimate_jaccard(F.col("own"), F.col("own"))) == [1]
    assert values(null_text_df, fingerprint_to_hex(F.col("own"))) == [
        "0000000000000000:"
    ]


def test_signatures_locate_shared_passage(spark):
    rng = random.Random(4)
    passage = generate_text(rng, 200)
    texts = [
        generate_text(rng, 90) + passage,
        passage + generate_text(rng, 400),
        generate_text(rng, 300),
        None,
    ]
    rows_by_signature: dict[int, list] = {}
    for row in fingerprints.phrase_signatures(documents(spark, texts), 40).collect():
        rows_by_signature.setdefault(row.name, []).append(row)
    matching_groups = [rows for rows in rows_by_signature.values() if len(rows) > 1]
    assert matching_groups
    for rows in matching_groups:
        [text] = {
            texts[row.doc_id][row.offset : row.offset + row.length] for row in rows
        }
        assert text in passage
    assert fingerprints.phrase_signatures(documents(spark, []), 40).isEmpty()


def reference_fingerprint(text: str) -> tuple[int, set[int]]:
    """Compute the root hash and all sketch-eligible phrase hashes without vectorization."""

    def coin_toss(label: int, left: int) -> int:
        bit = next(bit for bit in range(64) if (label ^ left) >> bit & 1)
        return 2 * bit + (label >> bit & 1)

    def hash64(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    symbols, hashes = list(text.encode()), set()
    phrases = [(hash64(byte + 1), 1) for byte in symbols]
    while True:
        run_starts = [
            i for i in range(len(symbols)) if i == 0 or symbols[i] != symbols[i - 1]
        ]
        labels = [symbols[i] for i in run_starts]
        for _ in range(4):
            labels = list(map(coin_toss, labels, [labels[0] ^ 1, *labels]))
        label_windows = zip(run_starts[1:], labels, labels[1:], labels[2:])
        boundaries = [
            0,
            *(i for i, left, center, right in label_windows if left < center > right),
            len(symbols),
        ]
        child_groups = [
            zip(*phrases[start:end]) for start, end in zip(boundaries, boundaries[1:])
        ]
        phrases = [
            (
                hash64(
                    sum(name * int(GOLDEN_GAMMA) ** n for n, name in enumerate(names))
                ),
                sum(lengths),
            )
            for names, lengths in child_groups
        ]
        symbols = [name for name, _ in phrases]
        hashes |= {
            name >> 33 for name, length in phrases if length >= 10 or len(phrases) == 1
        }
        if len(phrases) == 1:
            return symbols[0], hashes


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(9)
    texts = [
        "x",
        "aaaa",
        "naïve 中文 😀 " * 9,
        *(generate_text(rng, num_words) for num_words in (3, 40, 900)),
    ]
    for text, actual in zip(
        texts, values(documents(spark, texts), fingerprint("text"))
    ):
        root, hashes = reference_fingerprint(text)
        assert (actual.root % 2**64, actual.sketch) == (root, sorted(hashes)[:64])
