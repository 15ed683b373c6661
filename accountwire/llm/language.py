"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on windows drawn from the full texts of a bounded sample of labelled
documents, and its size scales with the number of languages. At inference it splits each full text
into consecutive windows and labels every byte. A document's language is the one with the highest
mean probability over its bytes. Prediction requires no shuffle.

Similar languages get lower probabilities, so the score threshold is calibrated per language on
held-out documents.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.llm.arrays import (
    parent_indices,
    element_positions,
    runs,
    to_struct_array,
    to_list_array,
)
from accountwire.llm.gru import PADDING, ByteGru
from accountwire.llm.optimizer import minimize
from accountwire.llm.tables import SAMPLE_ROWS, stratified_sample, stored
from accountwire.llm.texts import TextBatch, map_text, iter_text_batches, text_or_empty

UNDETERMINED = "und"
WINDOW_BYTES = 128

# A text with this mean probability is mostly in one language, regardless of the held-out scores.
SUFFICIENT_SCORE = 0.5

_WINDOWS_PER_BATCH = 512
_SCORES_PER_BATCH = 1 << 21
_HELD_OUT_ONE_IN = 5
_MIN_HELD_OUT = 4
_THRESHOLDS_TYPE = "map<string, double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``documents_per_language`` and ``total_documents`` cap the sample size.

    By default, ``units`` and ``steps`` are derived from the number of languages. About ``steps``
    times ``batch_windows`` windows are collected to the driver; full texts are not.
    """

    documents_per_language: int = 2000
    total_documents: int = SAMPLE_ROWS
    units: int | None = None
    steps: int | None = None
    batch_windows: int = 64
    window_bytes: int = 48
    rate: float = 0.04
    seed: int = 0

    def sized_for(self, num_languages: int) -> TrainingConfig:
        """Return a copy with defaults for ``units`` and ``steps`` filled in."""
        return replace(
            self,
            units=self.units or max(8, 4 * math.ceil(math.log2(num_languages))),
            steps=self.steps or 300 * math.ceil(math.sqrt(num_languages / 4)),
        )


def has_letter(text: Column | str) -> Column:
    """Check whether a text contains a letter of any script; false for null."""
    return text_or_empty(text).rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
):
    """Return padded windows beginning at ``starts`` and a mask of the positions before ``ends``."""
    positions = starts[:, None] + np.arange(width)
    mask = positions < ends[:, None]
    return np.where(mask, data.take(positions, mode="clip"), PADDING), mask


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. With no labels, every text is undetermined."""

    languages: list[str]
    network: ByteGru | None
    min_scores: Mapping[str, float] = field(default_factory=dict)

    def _read(
        self, texts: TextBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text indices, probabilities and a validity mask for each batch of windows."""
        counts = -(-texts.lengths // WINDOW_BYTES)
        text_idx = parent_indices(counts)
        starts = texts.offsets[text_idx] + WINDOW_BYTES * element_positions(counts)
        ends = texts.offsets[text_idx + 1]
        batch_size = min(
            _WINDOWS_PER_BATCH,
            _SCORES_PER_BATCH // WINDOW_BYTES // len(self.languages) + 1,
        )
        for batch_start in range(0, len(text_idx), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            windows, mask = _extract_windows(
                texts.data, starts[batch], ends[batch], WINDOW_BYTES
            )
            yield text_idx[batch], self.network.probabilities(windows), mask

    def _pool(self, texts: TextBatch) -> pa.Array:
        totals = np.zeros((len(texts), len(self.languages)))
        for text_idx, probabilities, mask in self._read(texts):
            probabilities *= mask.T[:, None]
            np.add.at(totals, text_idx, probabilities.sum(axis=0).T)
        score = (totals.max(axis=1) / np.maximum(texts.lengths, 1)).round(5).clip(0, 1)
        top_language = pa.array(self.languages).take(totals.argmax(axis=1))
        return to_struct_array(lang=top_language, score=score)

    def _spans(self, texts: TextBatch) -> pa.Array:
        labels = [p.argmax(axis=1).T[mask] for _, p, mask in self._read(texts)]
        labels = np.concatenate([np.zeros(0, int), *labels])
        text_idx = parent_indices(texts.lengths)
        starts, lengths = runs(text_idx, labels)
        spans = to_struct_array(
            offset=starts - texts.offsets[text_idx[starts]],
            length=lengths,
            lang=pa.array(self.languages).take(labels[starts]),
        )
        return to_list_array(np.searchsorted(starts, texts.offsets), spans)

    def predict(self, text: Column | str) -> Column:
        """Return a struct of each full text's predicted ``lang`` and mean probability, ``score``.

        A text that is null or has no letters gets ``und`` with score 0. Ties go to the language
        that sorts first. Predictions depend only on the text, so equal texts get equal results.
        """
        unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        pooled = map_text(text, self._pool, "lang string, score double")
        return F.when(has_letter(text), pooled).otherwise(unknown)

    def spans(self, text: Column | str) -> Column:
        """Split each text into single-language spans of byte ``offset``, ``length`` and ``lang``.

        The spans cover the text without gaps. A null or empty text has no spans.
        """
        return_type = "array<struct<offset: long, length: long, lang: string>>"
        if not self.languages:
            return F.array().cast(return_type)
        return map_text(text, self._spans, return_type)


def fit_network(windows: pa.Table, config: TrainingConfig) -> LanguageModel:
    """Train on rows of ``label`` and ``window``, sampling every language with equal probability."""
    languages, classes = np.unique(windows["label"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)
    network = ByteGru(len(languages), config.units, rng)
    [texts] = iter_text_batches(windows["window"].combine_chunks(), windows.nbytes)
    sample_probs = 1 / (len(languages) * np.bincount(classes)[classes])
    batches = iter(
        rng.choice(len(texts), (config.steps, config.batch_windows), p=sample_probs)
    )

    def compute_gradients():
        indices = next(batches)
        starts = texts.offsets[indices]
        ends = texts.offsets[indices + 1]
        padded, mask = _extract_windows(texts.data, starts, ends, config.window_bytes)
        return network.loss_and_gradients(padded, classes[indices], mask)[1]

    minimize(network.parameters, compute_gradients, config.steps, config.rate)
    return LanguageModel(languages.tolist(), network)


def _sample_windows(
    examples: DataFrame, doc_counts: Mapping[str, int], config: TrainingConfig
) -> pa.Table:
    """Sample a balanced set of windows per language, around random letters in the full texts."""
    width = config.window_bytes
    windows_per_language = config.steps * config.batch_windows / len(doc_counts)

    def sample_text_windows(text: str, label: str, key: int) -> list[bytes]:
        encoded = text.encode()
        rng = np.random.default_rng([config.seed, key % (1 << 64)])
        char_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
        letter_offsets = char_offsets[
            np.strings.isalpha(np.frombuffer(text.encode("utf-32-le"), "<U1"))
        ]
        # The JVM found a letter in this text, but may support a newer Unicode version than Python.
        letter_offsets = letter_offsets if len(letter_offsets) else char_offsets
        centers = rng.choice(
            letter_offsets, math.ceil(windows_per_language / doc_counts[label])
        )
        starts = np.clip(centers - width // 2, 0, max(len(encoded) - width, 0))
        return [encoded[start : start + width] for start in starts.tolist()]

    def sample_batch_windows(*columns: pa.Array) -> pa.Array:
        samples = map(sample_text_windows, *(column.to_pylist() for column in columns))
        return pa.array(samples, pa.list_(pa.binary()))

    window = F.explode(
        F.arrow_udf(sample_batch_windows, "array<binary>")("text", "label", "key")
    ).alias("window")
    windows = examples.select("label", window).toArrow()
    return windows.sort_by([("label", "ascending"), ("window", "ascending")])


def _calibrate_thresholds(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    """Set each language's threshold to 75% of its 5th-percentile score, up to ``SUFFICIENT_SCORE``."""
    scores = examples.select("label", model.predict("text")["score"].alias("score"))
    threshold = F.least(0.75 * F.percentile("score", 0.05), F.lit(SUFFICIENT_SCORE))
    return replace(
        model, min_scores=dict(scores.groupBy("label").agg(threshold).collect())
    )


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a classifier over all labels that have at least one text containing a letter.

    The id is used only for sampling. A fifth of each language's sample is held out to calibrate its
    threshold; a language with too few texts is calibrated on its training data instead. Duplicate
    rows count once and other columns are ignored. If no labelled text contains a letter, the model
    classifies every text as undetermined.
    """
    text = text_or_empty(text_column)
    examples = docs.select(
        F.col(label_column).cast("string").alias("label"),
        F.xxhash64(id_column, text).alias("key"),
        text.alias("text"),
    ).filter("label IS NOT NULL")
    keys = stored(examples.filter(has_letter("text")).drop("text").distinct())
    # The sampled keys are bounded by total_documents, so broadcast them to avoid a corpus shuffle.
    limits = config.documents_per_language, config.total_documents
    sampled_keys = F.broadcast(stratified_sample(keys, "label", F.col("key"), *limits))
    sample = stored(examples.join(sampled_keys, ["label", "key"], "semi").distinct())

    is_held_out = F.pmod("key", _HELD_OUT_ONE_IN) == 0
    label = F.col("label")
    counts = (
        sample.groupBy(label)
        .agg(F.count_if(~is_held_out), F.count_if(is_held_out))
        .collect()
    )
    if not counts:
        return LanguageModel([], None)
    splittable_labels = {
        lang for lang, *split_sizes in counts if min(split_sizes) >= _MIN_HELD_OUT
    }
    train_counts = {
        lang: n_train + n_held_out * (lang not in splittable_labels)
        for lang, n_train, n_held_out in counts
    }
    is_rare = ~label.isin(*splittable_labels)
    config = config.sized_for(len(counts))
    windows = _sample_windows(
        sample.filter(~is_held_out | is_rare), train_counts, config
    )
    return _calibrate_thresholds(
        fit_network(windows, config), sample.filter(is_held_out | is_rare)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows, unchanged, classified as one of ``languages`` with at least ``min_score``.

    Defaults to all of the model's languages and their calibrated thresholds. Texts that are null or
    have no letters are always dropped. A model with no languages has no basis for rejecting any
    other text, so by default those rows are kept.
    """
    if languages is None and not model.languages:
        return docs.filter(has_letter(text_column))
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    thresholds = {
        lang: (
            model.min_scores.get(lang, SUFFICIENT_SCORE)
            if min_score is None
            else min_score
        )
        for lang in sorted(allowed_languages)
    }
    prediction = model.predict(text_column)
    threshold_map = F.from_json(F.lit(json.dumps(thresholds)), _THRESHOLDS_TYPE)
    return docs.filter(prediction["score"] >= threshold_map[prediction["lang"]])
