"""Test text similarity against a brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import itertools
import random
import re
import string

import pytest

from accountwire.operators.similarity import find_similar_pairs
from accountwire.queries.customers import similar_account_titles
from tests.support import bag, create_df, read_table_rows


def find_all_similar_pairs(texts, threshold):
    trigrams = {
        text: {text[n : n + 3] for n in range(len(text) - 2)}
        for text in texts
        if len(text) >= 3
    }
    scored_pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(sorted(trigrams), 2)
    )
    return {pair for pair in scored_pairs if pair[2] >= threshold}


def assert_full_precision_and_high_recall(actual, expected):
    assert set(actual.values()) <= {1}
    assert set(actual) <= expected
    assert len(expected - set(actual)) <= max(1, 0.02 * len(expected))


def make_texts_with_boilerplate():
    rng = random.Random(4)
    texts = ["", "ab", "abc", "aaaa", "aaaaaaa", "𠮷😀𠮷😀𠮷", "𠮷😀𠮷😀", "～" * 3]
    for length in [12] * 250 + [40] * 40 + [3000] * 2:
        stem = "".join(rng.choices(string.ascii_lowercase, k=length))
        suffix = rng.choice(
            ["", " family settlement trust", " family settlement trust"]
        )
        texts += [
            stem + suffix,
            stem[:-1] + suffix,
            stem[1:] + "x" + suffix,
            stem + suffix,
        ]
    return texts


@pytest.mark.parametrize("threshold, bucket_limit", [(0.8, 64), (0.8, 2), (0.6, 8)])
def test_similar_pairs_have_full_precision_and_high_recall(
    spark, threshold, bucket_limit
):
    texts = make_texts_with_boilerplate()
    texts_df = create_df(spark, [(text,) for text in [*texts, None]], "text string")
    expected = find_all_similar_pairs(texts, threshold)
    assert len(expected) > 300
    assert_full_precision_and_high_recall(
        bag(find_similar_pairs(texts_df, threshold, bucket_limit)), expected
    )


def test_splitting_oversized_buckets_preserves_all_pairs(spark):
    texts_df = create_df(
        spark, [(text,) for text in make_texts_with_boilerplate()], "text string"
    )
    assert bag(find_similar_pairs(texts_df, 0.8, bucket_limit=1)) == bag(
        find_similar_pairs(texts_df, 0.8, bucket_limit=10**6)
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_similar_account_titles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    titles = {
        re.sub(" +", " ", row["legal_title_1"]).strip(" ").encode().lower().decode()
        for row in read_table_rows(data_dir, "accounts")
        if row["legal_title_1"] is not None
    }
    assert_full_precision_and_high_recall(
        bag(similar_account_titles(spark, data_dir)),
        find_all_similar_pairs(titles, 0.8),
    )
