"""Tests for GRU gradients and language identification on held-out documents."""

from __future__ import annotations

import random
import string
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountwire.llm import queries
from accountwire.llm.gru import ByteGru
from accountwire.llm.language import (
    WINDOW_BYTES,
    TrainingConfig,
    fit_language_model,
    filter_by_language,
)
from accountwire.llm.tables import stratified_sample
from accountwire.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    values,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(sample_docs):
    return fit_language_model(with_conflicting_columns(sample_docs))


@pytest.fixture(scope="module")
def prose_in(sample_docs) -> dict[str, str]:
    rows = (
        sample_docs.filter("n_chars BETWEEN 2000 AND 4000")
        .orderBy(F.desc("doc_id"))
        .collect()
    )
    return {row.lang: row.text for row in rows}


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(3, 4, rng, np.float64)
    batch = (
        rng.integers(0, 3, (5, 7), np.uint8),
        rng.integers(0, 3, 5),
        rng.random((5, 7)) < 0.8,
    )
    loss, gradients = network.loss_and_gradients(*batch)
    for name, value in network.parameters.items():
        direction = rng.normal(size=value.shape)
        value += 1e-7 * direction
        finite_difference = (network.loss_and_gradients(*batch)[0] - loss) / 1e-7
        value -= 1e-7 * direction
        assert (gradients[name] * direction).sum() == pytest.approx(
            finite_difference, abs=1e-5
        )


def test_gru_uses_bidirectional_context():
    network = ByteGru(2, 4, np.random.default_rng(1))
    middle_probs = network.probabilities(
        np.array([list(b"abc"), list(b"xbc"), list(b"abx")], np.uint8)
    )[1]
    assert np.allclose(middle_probs.sum(axis=0), 1) and len(set(middle_probs[0])) == 3


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample_docs):
    true_labels = {row.doc_id: row.lang for row in sample_docs.collect()}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert len(rows) == len(true_labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_predict_uses_full_text_and_spans_detect_language_switch(
    spark, model, prose_in
):
    docs = documents(spark, [prose_in["en"] + prose_in["de"] * 4, None])
    assert values(docs, model.predict("text"))[0].lang == "de"
    spans, null_text_spans = values(docs, model.spans("text"))
    labels = [span.lang for span in spans for _ in range(span.length)]
    switch_offset = len(prose_in["en"].encode())
    assert (
        len(labels) == switch_offset + 4 * len(prose_in["de"].encode())
        and null_text_spans == []
    )
    assert labels[:switch_offset].count("en") > 0.8 * switch_offset
    assert labels[switch_offset:].count("de") > 0.8 * (len(labels) - switch_offset)


def test_predict_handles_edge_case_and_duplicate_texts(spark, model):
    predictions = values(documents(spark, EDGE_CASE_TEXTS * 2), model.predict("text"))
    for text, first, second in zip(
        EDGE_CASE_TEXTS, predictions, predictions[len(EDGE_CASE_TEXTS) :]
    ):
        assert first.lang == second.lang and first.score == pytest.approx(
            second.score, abs=1e-4
        )
        if any(map(str.isalpha, text or "")):
            assert first.lang in model.languages and 0.25 <= first.score <= 1
        else:
            assert tuple(first) == ("und", 0)


def test_filter_keeps_only_requested_languages(spark, model, prose_in):
    mixed_text = " ".join(text[:900] for text in prose_in.values())
    docs = documents(spark, [prose_in["en"], prose_in["fr"], mixed_text, None, "1 2 3"])
    assert values(filter_by_language(docs, model), "doc_id") == [0, 1]
    filtered_df = filter_by_language(docs, model, ["fr"])
    assert values(filtered_df, "doc_id") == [1] and filtered_df.columns == docs.columns
    assert filter_by_language(documents(spark, []), model).isEmpty()


def test_fit_handles_no_labels_or_single_language(spark):
    docs = documents(spark, ["some words", None, "7"])
    untrained_model = fit_language_model(
        docs.withColumn("lang", F.lit(None).cast("string"))
    )
    assert [row.lang for row in values(docs, untrained_model.predict("text"))] == [
        "und"
    ] * 3
    monolingual_model = fit_language_model(
        docs.withColumn("lang", F.lit("en")), TrainingConfig(steps=2)
    )
    assert list(map(tuple, values(docs, monolingual_model.predict("text")))) == [
        ("en", 1),
        ("und", 0),
        ("und", 0),
    ]


def test_stratified_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 20 THEN 'rare' WHEN id > 99 THEN 'hot' END kind"
    )
    sample = sorted(stratified_sample(df, "kind", F.col("id"), 500).collect())
    assert Counter((row.kind, row.weight) for row in sample) == {
        ("rare", 1): 20,
        ("hot", 9.8): 500,
    }
    assert sample == sorted(
        stratified_sample(df.repartition(3), "kind", F.col("id"), 500).collect()
    )


def test_stratified_sample_avoids_shuffle_and_respects_cap_with_duplicate_keys(spark):
    df = spark.range(6000).selectExpr("id % 2000 AS id", "'hot' AS kind")
    sample = stratified_sample(df, "kind", F.col("id"), 1000)
    assert Counter(Counter(row.id for row in sample.collect()).values()) == {3: 333}
    assert "Exchange" not in physical_plan(sample).replace("BroadcastExchange", "")


def test_filter_does_not_empty_unlabeled_corpus(spark):
    docs = documents(spark, ["some words", None, "7", "mots"])
    untrained_model = fit_language_model(
        docs.withColumn("lang", F.lit(None).cast("string"))
    )
    assert values(filter_by_language(docs, untrained_model), "doc_id") == [0, 3]
    assert filter_by_language(docs, untrained_model, ["en"]).isEmpty()


def test_pooled_scores_match_reference_gru(spark, model, prose_in):
    input_weights, recurrent_weights, output_weights, bias = (
        model.network.parameters.values()
    )

    def iter_hidden_states(sequence: bytes, direction: int):
        state = np.zeros(input_weights.shape[-1])
        for byte in sequence:
            input_proj = input_weights[:, 256 * direction + byte]
            hidden_proj = state @ recurrent_weights[:, direction]
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            yield state

    text = prose_in["fr"][:200] + prose_in["en"][:90]
    text_bytes, byte_probs = text.encode(), []
    for start in range(0, len(text_bytes), WINDOW_BYTES):
        window = text_bytes[start : start + WINDOW_BYTES]
        for forward, backward in zip(
            iter_hidden_states(window, 0),
            reversed([*iter_hidden_states(window[::-1], 1)]),
        ):
            exp_logits = np.exp(
                output_weights[0] @ forward + output_weights[1] @ backward + bias[:, 0]
            )
            byte_probs.append(exp_logits / exp_logits.sum())
    pooled_probs = np.mean(byte_probs, axis=0)
    [prediction] = values(documents(spark, [text]), model.predict("text"))
    assert prediction == (
        model.languages[pooled_probs.argmax()],
        pytest.approx(pooled_probs.max(), abs=1e-4),
    )


def test_learns_language_from_single_mostly_numeric_document(spark):
    rows = [(n, "abab baba " * 20, "latin") for n in range(30)]
    rows += [(n, "1 2 3", "greek") for n in range(30, 90)]
    rows.append((90, "0 " * 50_000 + "αβγ δεζ " * 8 + "0 " * 50_000, "greek"))
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string"
    ).coalesce(2)
    fitted_model = fit_language_model(
        docs, TrainingConfig(documents_per_language=5, steps=40)
    )
    assert (
        values(documents(spark, ["δεζ αβγ"]), fitted_model.predict("text"))[0].lang
        == "greek"
    )


def test_total_sample_size_is_capped_with_many_labels(spark):
    docs = spark.range(20_020).selectExpr(
        "id AS doc_id", "'ab' AS text", "id % 1001 AS lang"
    )
    sample = stratified_sample(docs, "lang", F.col("doc_id"), 2000, total_rows=3100)
    assert Counter(Counter(row.lang for row in sample.collect()).values()) == {3: 1001}
    fitted_model = fit_language_model(
        docs, TrainingConfig(total_documents=500, units=2, steps=2)
    )
    assert len(fitted_model.languages) == len(fitted_model.min_scores) == 1001


def test_filter_keeps_clean_text_and_drops_mixed_text_with_forty_similar_languages(
    spark, large_dir
):
    """Use synthetic languages created by swapping letters in the sample's four languages."""
    rng = random.Random(0)
    letter_swaps = [rng.sample(string.ascii_lowercase, 10) for _ in range(10)]
    translation_tables = [
        str.maketrans(dict(zip(letters, letters[::-1]))) for letters in letter_swaps
    ]
    source_df = read_table(spark, large_dir, "documents").filter(
        "n_chars BETWEEN 400 AND 1500"
    )
    rows = [
        (
            row.doc_id,
            row.text.translate(translation_tables[row.doc_id % 10]),
            f"{row.lang}{row.doc_id % 10}",
        )
        for row in source_df.collect()
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fitted_model = fit_language_model(docs)
    assert len(fitted_model.languages) == 40
    clean_df = docs.join(
        read_table(spark, large_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert (
        filter_by_language(clean_df, fitted_model).count()
        >= 0.98 * clean_df.count()
        > 1000
    )
    mixed_text = " ".join(
        text[:130] for text in {lang: text for _, text, lang in rows}.values()
    )
    assert filter_by_language(documents(spark, [mixed_text]), fitted_model).isEmpty()
