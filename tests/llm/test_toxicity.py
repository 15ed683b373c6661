"""Tests for ordinal regression gradients, severity ordering and held-out toxicity detection."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from accountwire.llm import ordinal, queries, toxicity
from accountwire.llm.texts import TextBatch
from accountwire.llm.toxicity import TrainingConfig, drop_toxic, fit_toxicity_model
from accountwire.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    values,
    with_conflicting_columns,
)

# Nonsense placeholders for toxic text, indexed by severity grade (0 is non-toxic).
TOXIC_TEXTS = ["", "grumbik", "grumbik snarvok", "grumbik snarvok vexdral vexdral"]


def to_sparse_rows(matrix: np.ndarray) -> ordinal.SparseRows:
    row, column = np.nonzero(matrix)
    return ordinal.SparseRows(len(matrix), row, column, matrix[row, column])


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(0)
    benign_words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]
    texts = [
        " ".join([*rng.choices(benign_words, k=20), TOXIC_TEXTS[n % 4]])
        for n in range(400)
    ]
    labels = [(n, n % 4) for n in range(400)] + [
        (1, None),
        (None, 3),
        (2, 2),
        (3, 0),
        (999, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    return documents(spark, texts), labels


@pytest.fixture(scope="module")
def model(graded):
    return fit_toxicity_model(*graded)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = to_sparse_rows(rng.normal(size=(30, 5)) * (rng.random((30, 5)) < 0.5))
    parameters = {
        name: rng.normal(size=n)
        for name, n in [("weights", 5), ("first", 1), ("log_gaps", 2)]
    }
    loss_args = (features, rng.integers(0, 4, 30), rng.random(30), 0.3)
    loss, gradients = ordinal.loss_and_gradients(parameters, *loss_args)
    for name, value in parameters.items():
        for index in range(len(value)):
            perturbed = parameters | {
                name: value + 1e-7 * (np.arange(len(value)) == index)
            }
            finite_difference = (
                ordinal.loss_and_gradients(perturbed, *loss_args)[0] - loss
            ) / 1e-7
            assert gradients[name][index] == pytest.approx(finite_difference, abs=1e-4)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(8000, 3))
    weights = [2, -1, 0]
    thresholds = [-1, 0.5, 2]
    grades = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted_model = ordinal.fit_ordinal(
        to_sparse_rows(features), 3, grades, np.ones(8000)
    )
    assert np.allclose(fitted_model.weights, weights, atol=0.15)
    assert np.allclose(fitted_model.thresholds, thresholds, atol=0.15)


def test_predicted_grade_and_severity_match_labels(spark, model):
    scores = values(
        documents(spark, [f"unseen words {toxic_text}" for toxic_text in TOXIC_TEXTS]),
        model.score("text"),
    )
    assert [score.grade for score in scores] == [0, 1, 2, 3]
    assert [score.severity for score in scores] == pytest.approx([0, 1, 2, 3], abs=0.2)


def test_filter_keeps_edge_cases_and_drops_long_text_with_toxic_suffix(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "calm " * 300_000 + "GRUMBIK!"]
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert values(filtered_df, "text") == EDGE_CASE_TEXTS * 2
    assert [tuple(score) for score in values(docs, model.score("text"))[:2]] == [
        (0, 0, 0)
    ] * 2
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("kept_labels", ["false", "toxic = 0", "toxic > 0"])
def test_filter_drops_nothing_when_a_training_class_is_missing(graded, kept_labels):
    docs, labels = graded
    untrained_model = fit_toxicity_model(docs, labels.filter(kept_labels))
    assert drop_toxic(docs, untrained_model).count() == 400


def test_model_trained_on_capped_sample_detects_held_out_toxic_documents(
    spark, large_dir
):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    fitted_model = fit_toxicity_model(
        docs, labels.filter("doc_id % 3 > 0"), TrainingConfig(documents_per_grade=1500)
    )
    assert len(fitted_model.regression.thresholds) == 3
    # Texts with quality 0 were corrupted after labeling, which may have removed all toxic content.
    held_out_df = docs.join(
        labels.filter("doc_id % 3 = 0 AND (quality = 1 OR toxic = 0)"), "doc_id"
    )
    rows = held_out_df.select(
        "lang", "toxic", fitted_model.score("text")["p_toxic"] > 0.5
    ).collect()
    assert np.mean([flagged for _, toxic, flagged in rows if toxic]) >= 0.95
    assert np.mean([flagged for _, toxic, flagged in rows if not toxic]) <= 0.005
    for language in {row.lang for row in rows}:
        assert (
            np.mean([row[2] for row in rows if row.toxic and row.lang == language])
            >= 0.9
        )


def test_score_is_invariant_to_typography_case_and_character_width(spark, model):
    words = ["café", "straße", "grumbik", "snarvok"]
    base_text = " ".join(words)
    variants = [
        base_text,
        " ".join(f"\u201c{word}\u201d" for word in words),
        "\xa0".join(words),
        "\u2014".join(words) + "😀",
        base_text.upper(),
        unicodedata.normalize("NFD", base_text),
        base_text.replace("mb", "m\xadb"),
        base_text.translate(
            {
                code_point: code_point + 0xFEE0
                for code_point in range(ord("a"), ord("z") + 1)
            }
        ),
    ]
    [score] = set(values(documents(spark, variants), model.score("text")))
    assert score.grade == 2


def test_scores_match_reference_sum_over_word_and_stem_features(spark, model):
    text = "Grumbik, grumbiks and a SNARVOK; grum snar vexdral!"
    weights = dict(zip(model.vocabulary.tolist(), model.regression.weights))
    counts = Counter()
    for word in re.findall("[a-z]+", text.lower()):
        word_hash, *stem_hashes = toxicity._extract_features(TextBatch.of([word]))[
            1
        ].tolist()
        assert len(stem_hashes) == len(word[2:7])
        counts.update(
            [
                (word, word_hash),
                *(
                    (word[:n] + "*", stem_hash)
                    for n, stem_hash in enumerate(stem_hashes, 3)
                ),
            ]
        )
    assert (
        len({name for name, _ in counts})
        == len({feature_hash for _, feature_hash in counts})
        == len(counts)
    )
    linear_score = sum(
        weights.get(feature_hash, 0) * np.log(1 + 2 * n)
        for (_, feature_hash), n in counts.items()
    )
    exceedance_probs = 1 / (1 + np.exp(model.regression.thresholds - linear_score))
    grade_probs = -np.diff([1, *exceedance_probs, 0])
    [score] = values(documents(spark, [text]), model.score("text"))
    assert score.severity == pytest.approx(grade_probs @ range(4), abs=1e-5)
    assert score.p_toxic == pytest.approx(exceedance_probs[0], abs=1e-5)


def test_learns_rare_toxic_term_in_cjk_text_alongside_common_term(spark):
    """Use random CJK text without spaces, with two arbitrary characters as the toxic term."""
    rng = random.Random(0)

    def generate_cjk_text() -> str:
        return "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(15))

    texts = [f"{n} grumbik" for n in range(200)] + [
        f"{n} {generate_cjk_text()}" for n in range(200)
    ]
    texts += [f"{generate_cjk_text()}龘靐{generate_cjk_text()}" for _ in range(4)]
    docs = documents(spark, texts)
    labels = docs.selectExpr("doc_id", "int(doc_id NOT BETWEEN 200 AND 399) AS toxic")
    held_out_df = documents(
        spark, [generate_cjk_text(), f"{generate_cjk_text()}龘靐{generate_cjk_text()}"]
    )
    assert values(
        drop_toxic(held_out_df, fit_toxicity_model(docs, labels)), "doc_id"
    ) == [0]


def test_query_scores_every_document(spark, sample_dir, sample_docs):
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == values(sample_docs, "doc_id")
    assert all(
        0 <= row.severity <= 3 and row.is_toxic == (row.grade > 0) for row in rows
    )
