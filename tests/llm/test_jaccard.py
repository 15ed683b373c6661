"""Tests that JaccardJoin finds the same pairs and components as an all-pairs comparison."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from accountwire.llm import queries, queries_sql
from accountwire.llm.arrays import mix64
from accountwire.llm.jaccard import JaccardJoin, JaccardTuning, drop_near_duplicates
from accountwire.llm.prefixes import OrderedSets, prefix_signatures
from accountwire.llm.shingles import frequency_level, set_digests
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    values,
    split_words,
)

SMALL_TUNING = JaccardTuning(
    shard_shingles=20_000, hot_documents=20, class_limits=(3, 12)
)


def reference_shingles(text: str | None, width: int) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(
    sets: list[frozenset], threshold: Fraction
) -> set[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(sets), 2)
    return {
        (i, j) for (i, a), (j, b) in pairs if a and len(a & b) >= threshold * len(a | b)
    }


def reference_connected_components(
    num_nodes: int, edges: set[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    while unmerged_edges := [(i, j) for i, j in edges if labels[i] != labels[j]]:
        for i, j in unmerged_edges:
            labels[i] = labels[j] = min(labels[i], labels[j])
    return labels


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate exact duplicates, near-duplicates, edit chains and texts with shared passages."""
    texts = []
    for length in (1, 3, 6, 12, 33, 64, 70, 130, 260):
        base_words = generate_text(rng, length).split()
        for _ in range(14):
            words = rng.choice(
                [base_words, texts[-1].split() if texts else base_words]
            ).copy()
            for _ in range(rng.randrange(2 + length // 50)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(2)] = [generate_text(rng, 1)]
            texts.append(" ".join(words))
    passages = [generate_text(rng, rng.randrange(5, 60)) for _ in range(5)]
    texts += [" ".join(rng.sample(passages, 3)) for _ in range(60)]
    return texts + [generate_text(rng, 30, vocabulary=2) for _ in range(40)]


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.85", "1"])
@pytest.mark.parametrize("limits", [(2, 3), (4, 20), (1000, 2000)])
def test_similar_sets_share_prefix_signature_within_size_bound(threshold, limits):
    sets = [
        reference_shingles(text, 2)
        for text in generate_near_duplicates(random.Random(f"{threshold}{limits}"))
    ]
    counts = Counter(token for shingles in sets for token in shingles)
    hashes = dict(zip(sorted(counts), mix64(np.arange(len(counts))).tolist()))
    sorted_tokens = [
        sorted(
            (frequency_level(counts[t]), hashes[t]) for t in shingles if counts[t] > 1
        )
        for shingles in sets
    ]
    levels, tokens = zip(*itertools.chain(*sorted_tokens))
    sizes, shared_counts = (
        np.array(list(map(len, groups))) for groups in (sets, sorted_tokens)
    )
    ordered_sets = OrderedSets(
        sizes, shared_counts, np.array(tokens, np.uint64), np.array(levels)
    )
    max_sizes = defaultdict(dict)
    for set_index, signature, max_size in zip(
        *prefix_signatures(ordered_sets, Fraction(threshold), limits)
    ):
        max_sizes[set_index][signature] = max_size
    for i, j in reference_similar_pairs(sets, Fraction(threshold)):
        shared_signatures = (s for s in max_sizes[i] if s in max_sizes[j])
        assert any(
            max_sizes[i][s] >= sizes[j] and max_sizes[j][s] >= sizes[i]
            for s in shared_signatures
        )


@pytest.mark.parametrize(
    ("width", "threshold", "tuning"),
    [
        (4, "0.85", SMALL_TUNING),
        (2, "0.7", JaccardTuning()),
        (3, "0.8", JaccardTuning(family_size=2)),
    ],
)
def test_links_counts_and_components_match_brute_force(spark, width, threshold, tuning):
    texts = [
        *generate_near_duplicates(random.Random(width)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b É",
        "a\tB  É",
        "a b é",
    ]
    sets = [reference_shingles(text, width) for text in texts]
    links = reference_similar_pairs(sets, Fraction(threshold))
    join = JaccardJoin(documents(spark, texts), width, float(threshold), tuning=tuning)

    rows = sorted(join.components().collect())
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert [row.component_id for row in rows] == reference_connected_components(
        len(sets), links
    )
    representative_ids = [
        sets.index(shingles) if shingles else n for n, shingles in enumerate(sets)
    ]
    assert [row.representative_id for row in rows] == representative_ids
    representative_links = [
        (i, j)
        for i, j in links
        if representative_ids[i] == i and representative_ids[j] == j
    ]
    similarity = {
        (i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        for i, j in representative_links
    }
    assert sorted(map(tuple, join.links().collect())) == sorted(
        (*pair, score) for pair, score in similarity.items()
    )
    degrees = Counter(itertools.chain(*links))
    assert values(join.link_counts(), "n_links") == [
        degrees[n] for n in range(len(sets))
    ]


def test_sets_with_equal_sums_have_different_digests():
    shingles = np.array([1, 4, 2, 3, 1, 4], np.uint64)
    sizes = np.array([2, 2, 0, 2])
    original, same_sum, empty, duplicate = zip(*set_digests(shingles, sizes))
    assert original == duplicate != same_sum and original[0] == same_sum[0]
    assert empty == (0, 0)


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each verification call."""
    pair_counts = []
    original_verify = JaccardJoin._verified

    def verify_spy(self, pairs):
        pair_counts.append(pairs.count())
        return original_verify(self, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", verify_spy)
    return pair_counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, verified):
    base_words = generate_text(random.Random(0), 150).split()
    texts = [
        " ".join([*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]])
        for n in range(900)
    ]
    components = JaccardJoin(
        documents(spark, texts), 4, 0.85, tuning=SMALL_TUNING
    ).components()
    assert values(components, "component_id") == [0] * 900
    assert sum(verified) < 10 * 900


def generate_near_threshold_clusters(cluster_size: int) -> list[str]:
    """Generate two clusters with similarity 0.849, plus texts that make their suffixes frequent.

    The shared shingles are then rarer than the distinguishing ones, so the prefixes are equal.
    """
    rng = random.Random(5)
    body = generate_text(rng, 183)
    suffixes = [generate_text(rng, 15), generate_text(rng, 15)]
    texts = [
        f"{body} {suffix} own{n}" for suffix in suffixes for n in range(cluster_size)
    ]
    return texts + [
        " ".join([generate_text(rng, 20), *suffixes]) for _ in range(3 * cluster_size)
    ]


@pytest.mark.parametrize("members", [150, 600])
def test_candidate_pairs_scale_linearly_for_clusters_just_below_threshold(
    spark, verified, members
):
    components = JaccardJoin(
        documents(spark, generate_near_threshold_clusters(members)), 4, 0.85
    ).components()
    expected = (
        [0] * members + [members] * members + list(range(2 * members, 5 * members))
    )
    assert values(components, "component_id") == expected
    assert sum(verified) < 5 * members


def test_single_link_merges_two_clusters(spark):
    texts, shared_passage = generate_near_threshold_clusters(60), generate_text(
        random.Random(6), 22
    )
    for doc_id in (41, 97):
        texts[doc_id] = f"{shared_passage} {texts[doc_id]}"
    links = reference_similar_pairs(
        [reference_shingles(text, 4) for text in texts], Fraction("0.85")
    )
    assert [(i, j) for i, j in links if i < 60 <= j] == [(41, 97)]
    # Make the shared passage frequent so it is in neither prefix and does not create a leader.
    texts += [
        f"{shared_passage} {generate_text(random.Random(n), 20)}"
        for n in range(100, 500)
    ]
    components = JaccardJoin(documents(spark, texts), 4, 0.85).components()
    assert values(components, "component_id") == [0] * 120 + list(
        range(120, len(texts))
    )


def test_threshold_is_inclusive_and_duplicate_rows_are_filtered_together(spark):
    words = [f"w{n}" for n in range(30)]
    docs = documents(
        spark, [" ".join(words[:n]) for n in (24, 20, 16)] + [None, None, "other"]
    )
    deduplicated_df = drop_near_duplicates(docs.union(docs))
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [0, 0, 2, 2, 3, 3, 4, 4, 5, 5]


def test_empty_input_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()


def test_query_matches_sql(spark, sample_dir):
    result = queries.similar_documents(spark, sample_dir)
    assert_matches_sql(
        result, queries_sql.SIMILAR_DOCUMENTS_SQL, sample_dir, "documents"
    )


def test_rejects_doc_id_with_conflicting_texts_before_deduplicating(spark):
    rows = [(7, "one text"), (7, "another text"), (8, "a repeat"), (8, "a repeat")]
    with pytest.raises(ValueError, match="id 7 has 2 different texts"):
        drop_near_duplicates(
            spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
        )
