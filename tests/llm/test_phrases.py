"""Tests that quotient filters preserve exact counts and collocations match brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from accountwire.llm import phrases, queries, queries_sql
from accountwire.llm.phrases import PhraseTuning, count_phrases, score_collocations
from accountwire.llm.quotient import (
    KeyCounts,
    QuotientFilter,
    key_bits,
    to_ids,
    to_keys,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    with_conflicting_columns,
)

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count long, total long"


def reference_phrase_counts(rows, min_count: int, max_words: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                ngrams = zip(*(words[start:] for start in range(size)))
                counts.update(
                    (lang or "und", " ".join(ngram), size) for ngram in ngrams
                )
    return sorted(
        (*key, n, totals[key[0]]) for key, n in counts.items() if n >= min_count
    )


def reference_phrase_ranking(counts: list[tuple], absorb_percent: int) -> list[tuple]:
    count_by_phrase = {(lang, phrase): n for lang, phrase, _, n, _ in counts}
    scored_rows = []
    for lang, phrase, size, count, total in counts:
        words, splits = phrase.split(" "), []
        for split_index in range(1, size):
            left_count, right_count = (
                count_by_phrase[lang, " ".join(part)]
                for part in (words[:split_index], words[split_index:])
            )
            splits.append(
                (
                    1000 * count * total // (left_count * right_count),
                    split_index,
                    left_count,
                    right_count,
                )
            )
        if splits and not any(
            other[0] == lang and other[2] > size and f" {phrase} " in f" {other[1]} "
            for other in counts
            if 100 * other[3] >= absorb_percent * count
        ):
            score, _, left_count, right_count = min(splits)
            scored_rows.append(
                (lang, phrase, size, count, left_count, right_count, total, score)
            )
    ranks = Counter()
    scored_rows.sort(key=lambda row: (row[0], -row[7], -row[3], row[1].encode()))
    return [
        (row[0], ranks.update(row[:1]) or ranks[row[0]], *row[1:])
        for row in scored_rows
    ]


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build rows with edge cases and duplicates. A small vocabulary forces repeats and ties."""
    rng = random.Random(0)
    words = [
        "a",
        "B",
        "é",
        "É",
        "😀",
        "￮",
        "new york city",
        "ad hoc",
        "x\x00y",
        "no\xa0gap",
    ]
    separators = [" "] * 12 + [
        "  ",
        "\t",
        ".",
        ", ",
        "?!",
        ";:",
        "\n",
        "\r",
        "\x0b",
        "\x0c",
    ]

    def generate_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(40))
        )

    texts = (
        [generate_text().rstrip() for _ in range(150)] + EDGE_CASE_TEXTS + ["la " * 30]
    )
    rows = [(rng.choice(["en", "fr", None, "und"]), text) for text in texts]
    return rows + rows[-20:]


@pytest.mark.parametrize(
    "size, id_bits", [(2, 1), (2, 17), (3, 21), (2, 32), (4, 17), (5, 40)]
)
@pytest.mark.parametrize("prefix_bits", [0, 3])
def test_merged_filters_preserve_all_ngram_counts(size, id_bits, prefix_bits):
    rng = np.random.default_rng(size)
    ngram_pool = rng.integers(0, 1 << id_bits, (size, 300))
    ngram_pool[:, :2] = [0, (1 << id_bits) - 1]
    shards = [ngram_pool[:, rng.zipf(1.3, length) % 300] for length in (1, 50, 70_000)]
    shard_counts = [
        KeyCounts.of(to_keys(ids, id_bits), key_bits(size, id_bits)) for ids in shards
    ]
    merged = KeyCounts.merged(
        quotient_filter
        for shard in shard_counts
        for quotient_filter in shard.filters(prefix_bits)
    )
    ngrams = list(zip(*to_ids(merged.keys, size, id_bits).tolist()))
    assert len(set(ngrams)) == len(ngrams)
    assert dict(zip(ngrams, merged.counts)) == Counter(zip(*np.hstack(shards).tolist()))


def test_keys_with_same_first_limb_are_counted_separately():
    keys = np.array([[5, 5, 9, 5, 5, 5], [1, 2, 1, 1, 2, 1]], np.uint64)
    base_filter = QuotientFilter.of(KeyCounts.of(keys, 80))
    large_count_filter = QuotientFilter.of(
        KeyCounts(keys[:, :1], np.array([2**62]), 80)
    )
    merged = KeyCounts.merged([base_filter, large_count_filter, base_filter])
    assert merged.keys.tolist() == [[5, 5, 9], [1, 2, 1]]
    assert merged.counts.tolist() == [2**62 + 6, 4, 2]


def test_filter_with_counters_is_smaller_than_packed_ids():
    ids = np.random.default_rng(0).integers(0, 1 << 16, (3, 200_000))
    key_counts = KeyCounts.of(to_keys(ids, 16), 48)
    assert sum(map(len, QuotientFilter.of(key_counts)[4:])) < 0.75 * 6 * 200_000
    sequential_key_counts = KeyCounts.of(
        to_keys([np.zeros(64_000, int), np.arange(64_000)], 16), 32
    )
    assert all(
        900 < len(quotient_filter.entries().counts) < 1100
        for quotient_filter in sequential_key_counts.filters(6)
    )


@pytest.mark.parametrize(
    "tuning",
    [
        PhraseTuning(),
        PhraseTuning(
            block_bytes=2000, shard_words=12_000, fan_out_bits=1, sieve_bytes=8
        ),
    ],
    ids=["one shard", "three levels and a full sieve"],
)
def test_phrase_counts_match_brute_force(spark, corpus, tuning):
    docs = with_conflicting_columns(
        spark.createDataFrame(corpus, "lang string, text string")
    )
    counts = count_phrases(docs.coalesce(3), min_count=2, tuning=tuning)
    assert collect_sorted_rows(counts) == reference_phrase_counts(corpus, 2, 5)


def test_long_text_is_split_into_bounded_blocks_without_losing_phrases(spark):
    rows = [("en", "Olé new york city, ad hoc 😀 talk.\n" * 500), ("fr", "la " * 2000)]
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    blocks = phrases._build_token_blocks(docs, block_bytes=500).collect()
    lengths = [block.length for block in blocks if block.dictionary[0].lang == "en"]
    assert sum(lengths) == 8 * 500 and max(lengths) < 125
    counts = count_phrases(docs, min_count=1, tuning=PhraseTuning(block_bytes=500))
    assert collect_sorted_rows(counts) == reference_phrase_counts(rows, 1, 5)


@pytest.mark.parametrize("absorb_percent", [100, 60])
def test_scoring_tie_breaking_and_subphrase_pruning_match_brute_force(
    spark, corpus, absorb_percent
):
    counts = reference_phrase_counts(corpus, 3, 5)
    # Simulate a much larger corpus whose count products exceed 64 bits and double precision.
    counts += [
        ("xx", word, 1, 10**13 + n, 10**15 + 1) for n, word in enumerate("pq", 7)
    ]
    counts.append(("xx", "p q", 2, 10**13 - 1, 10**15 + 1))
    ranked_df = score_collocations(
        spark.createDataFrame(counts, COUNTS_SCHEMA), absorb_percent
    )
    assert collect_sorted_rows(ranked_df) == reference_phrase_ranking(
        counts, absorb_percent
    )


@pytest.mark.parametrize(
    "rows", [[], [("en", None), ("en", "too rare")]], ids=["empty", "rare"]
)
def test_returns_no_collocations_without_frequent_words(spark, rows):
    counts = count_phrases(spark.createDataFrame(rows, "lang string, text string"))
    assert counts.isEmpty() and score_collocations(counts).isEmpty()


def test_query_matches_sql(spark, odd_dir):
    result = queries.frequent_collocations(spark, odd_dir)
    assert result.count() > 10
    assert_matches_sql(
        result, queries_sql.FREQUENT_COLLOCATIONS_SQL, odd_dir, "documents"
    )
