"""Tests that BPE encoding and decoding match the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import pytest

from accountwire.llm import bpe, queries
from accountwire.llm.texts import TextBatch
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, values

TEXT_FRAGMENTS = [
    *"a'sltredvm \n\t 　\x85\x1cé中😀1²!-",
    "aa",
    "'ll",
    "<|endoftext|>",
    "<|",
    "the",
]


@pytest.fixture(scope="module")
def tokenizer() -> bpe.ByteBpe:
    return bpe.ByteBpe(bpe.tokenizer_path(queries.TOKENIZER_FILE))


def expected_ids(library_tokenizer, texts) -> list[list[int]]:
    return [
        library_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]


def test_batch_encoding_respects_text_boundaries(tokenizer, library_tokenizer):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(10))) for _ in range(20_000)
    ]
    ids = tokenizer.encode(TextBatch.of(texts))
    assert ids.to_pylist() == expected_ids(library_tokenizer, texts)
    assert tokenizer.decode(ids).to_pylist() == texts


def test_encodes_long_words_and_repeated_characters(tokenizer, library_tokenizer):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50_000)),
        "".join(rng.choices(["th", "a" * 301, "ing", "中" * 200, "o" * 129], k=300)),
        "".join(rng.choices(["-" * 257, "=" * 64, ".", "_" * 999], k=100)),
        "a" * 5001,
        "0" * 4097,
    ]
    assert tokenizer.encode(TextBatch.of(texts)).to_pylist() == expected_ids(
        library_tokenizer, texts
    )


def test_edge_case_and_duplicate_texts_round_trip(spark, tokenizer, library_tokenizer):
    docs = documents(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "ids", bpe.encode("text", tokenizer)
    )
    assert values(docs, "ids") == expected_ids(library_tokenizer, EDGE_CASE_TEXTS) * 2
    assert (
        values(docs, bpe.decode("ids", tokenizer))
        == [text or "" for text in EDGE_CASE_TEXTS] * 2
    )
    for texts in ([], [None, ""]):
        results = values(
            documents(spark, texts), bpe.encode_and_decode("text", tokenizer)
        )
        assert [tuple(row) for row in results] == [([], "")] * len(texts)


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library_tokenizer):
    rng = random.Random(2)
    id_sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        enumerate([*id_sequences, None, [None, -1, 64]]), "doc_id long, ids array<int>"
    )
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert values(df, bpe.decode("ids", tokenizer)) == [*expected, "", "a"]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpe(bpe.tokenizer_path("word_bpe_49k.json"))


def test_round_trip_query_digests_match_library(
    spark, sample_dir, sample_docs, library_tokenizer
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = sample_docs.collect()
    expected = [
        (
            row.doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(row.text),
        )
        for row, ids in zip(
            rows, expected_ids(library_tokenizer, [row.text for row in rows])
        )
    ]
    assert sorted(
        map(tuple, queries.token_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)
