"""Toxicity severity grading using ordinal regression on sparse text features.

Text is case-folded, Unicode-normalised and tokenised into words in any script. The features are
hashed words and their prefixes of three to seven letters, which act as stems and generalise to
unseen inflections. Scripts without spaces use all character n-grams up to length three instead.

Spark counts features in a bounded sample of labelled documents and selects those significantly
associated with toxicity. It then repeats the count without the toxic documents those features
explain, so that abuse in a rare language is not masked by abuse in a common one. The model is
fitted on the selected features and scores each document in full, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.llm.arrays import (
    find_sorted,
    flatten_lists,
    lengths_to_offsets,
    parent_indices,
    element_positions,
    run_start_mask,
    runs,
    to_struct_array,
    to_list_array,
)
from accountwire.llm.letters import NormalizedCodePoints
from accountwire.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from accountwire.llm.shingles import shingle_sets
from accountwire.llm.tables import SAMPLE_ROWS, stratified_sample, stored
from accountwire.llm.texts import TextBatch, map_text, iter_text_batches, text_or_empty

STEM_LENGTHS = range(3, 8)
CHAR_NGRAM_SIZE = 3

# A feature is a toxicity marker if at least this fraction of the texts containing it are toxic.
_MARKER_TOXIC_RATIO = 0.9
# Approximate feature count of a 120-word text.
_SHORT_TEXT_FEATURES = 400
_FEATURE_BITS = 40
_FILTER_SIZE = 1 << 18


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``documents_per_grade`` and ``total_documents`` cap the sample size.

    A feature is selected if it is at least ``min_ratio`` times as frequent in toxic texts as in
    clean ones and its G statistic reaches ``min_evidence``. With binary labels, the positive class
    is split into ``flag_grades`` grades above 0.
    """

    documents_per_grade: int = 8000
    total_documents: int = SAMPLE_ROWS
    min_evidence: float = 15.0
    min_ratio: float = 2.0
    flag_grades: int = 3


def _extract_features(slab: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and feature hash of each word, stem and character n-gram."""
    code_points = NormalizedCodePoints.of(slab)
    starts, lengths = code_points.runs()
    doc_idx = code_points.texts_at(starts)
    parts = [(doc_idx, code_points.hashes(starts, lengths))]
    stems = code_points.beginnings(starts, lengths, max(STEM_LENGTHS))
    parts += [
        (doc_idx[word_idx], hashes)
        for size, word_idx, hashes in stems
        if size in STEM_LENGTHS
    ]

    starts, lengths = code_points.runs(unspaced=True)
    offsets = element_positions(lengths)
    starts = np.repeat(starts, lengths) + offsets
    lengths = np.repeat(lengths, lengths) - offsets
    doc_idx, ngrams = code_points.texts_at(starts), code_points.beginnings(
        starts, lengths, CHAR_NGRAM_SIZE
    )
    parts += [(doc_idx[positions], hashes) for _, positions, hashes in ngrams]
    doc_idx, hashes = map(np.concatenate, zip(*parts))
    return doc_idx, (hashes >> (64 - _FEATURE_BITS)).view(np.int64)


def _count_features(slab: TextBatch, vocabulary: np.ndarray) -> SparseRows:
    """Return weighted per-document term frequencies for a sorted vocabulary.

    An occurrence has a weight of up to 2 in a short text, where a stem is less likely to match by
    chance. The weight never drops below 1, so padding with harmless text cannot hide it.
    """
    doc_idx, features = _extract_features(slab)
    short_text_boost = _SHORT_TEXT_FEATURES / np.maximum(
        np.bincount(doc_idx), _SHORT_TEXT_FEATURES
    )
    prefilter = np.zeros(_FILTER_SIZE, bool)
    prefilter[vocabulary % _FILTER_SIZE] = True
    candidates = np.flatnonzero(prefilter[features & _FILTER_SIZE - 1])
    doc_idx = doc_idx[candidates]
    vocab_idx = find_sorted(vocabulary, features[candidates])
    flat_idx, counts = np.unique(
        (doc_idx * len(vocabulary) + vocab_idx)[vocab_idx >= 0], return_counts=True
    )
    doc_idx, vocab_idx = np.divmod(flat_idx, max(len(vocabulary), 1))
    return SparseRows(
        len(slab), doc_idx, vocab_idx, counts * (1 + short_text_boost[doc_idx])
    )


def _log_scale_counts(counts: SparseRows) -> SparseRows:
    return SparseRows(counts.count, counts.row, counts.column, np.log1p(counts.value))


@dataclass(frozen=True)
class ToxicityModel:
    """The selected features and the ordinal regression fitted on them."""

    vocabulary: np.ndarray
    regression: OrdinalModel

    def _score(self, slab: TextBatch) -> pa.Array:
        exceedance = self.regression.exceedance(
            _log_scale_counts(_count_features(slab, self.vocabulary))
        )
        exceedance[slab.lengths == 0] = 0
        return to_struct_array(
            severity=exceedance.sum(axis=1).round(6),
            grade=(exceedance > 0.5).sum(axis=1).astype(np.int32),
            p_toxic=exceedance[:, 0].round(6),
        )

    def score(self, text: Column | str) -> Column:
        """Return a struct of the expected ``severity``, the median ``grade`` and ``p_toxic``.

        ``p_toxic`` is the probability of a grade above 0. Null or empty text scores zero in every
        field. Scores depend only on the text, which is never truncated, so identical texts score
        the same. A task needs about 60 bytes of memory per byte of its longest text.
        """
        return map_text(text, self._score, "severity double, grade int, p_toxic double")


def _compute_minhash(slab: TextBatch) -> pa.Array:
    """Return a MinHash to group near-duplicates, which would inflate the counts of all their words."""
    shingles, counts = shingle_sets(slab, 5)
    min_hashes = np.append(shingles.view(np.int64), 0)[lengths_to_offsets(counts)[:-1]]
    return pa.array(min_hashes * (counts > 0))


def _count_documents_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each feature's toxic and total document counts for every text batch."""
    for batch in batches:
        is_toxic = batch["grade"].to_numpy() > 0
        row_offset = 0
        for slab in iter_text_batches(batch["text"]):
            doc_idx, features = _extract_features(slab)
            pairs = np.sort(features << 63 - _FEATURE_BITS | doc_idx)
            features, doc_idx = np.divmod(
                pairs[run_start_mask(pairs)], 1 << 63 - _FEATURE_BITS
            )
            starts, total_counts = runs(features)
            toxic_counts = np.add.reduceat(
                is_toxic[row_offset + doc_idx].astype(np.int64), starts
            )
            row_offset += len(slab)
            yield pa.record_batch(
                {
                    "feature": features[starts],
                    "toxic": toxic_counts,
                    "total": total_counts,
                }
            )


def _compute_document_frequencies(sample_df: DataFrame) -> DataFrame:
    """Return toxic (``hit``) and ``clean`` document counts for each feature seen in toxic text."""
    counts_df = sample_df.select("text", "grade").mapInArrow(
        _count_documents_per_batch, "feature long, toxic long, total long"
    )
    clean_count = F.sum(F.col("total") - F.col("toxic")).alias("clean")
    return (
        counts_df.groupBy("feature")
        .agg(F.sum("toxic").alias("hit"), clean_count)
        .filter("hit > 0")
    )


def _find_significant_features(
    counts_df: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> dict[int, float]:
    """Map each feature that passes a G-test to the fraction of its documents that are toxic."""
    toxic_freq = F.col("hit")
    clean_freq = F.col("clean")
    doc_freq = toxic_freq + clean_freq
    n_docs = n_toxic + n_clean
    toxic_rate = n_toxic / (n_toxic + n_clean)
    cells = [
        (toxic_freq, doc_freq * toxic_rate),
        (clean_freq, doc_freq * (1 - toxic_rate)),
        (n_toxic - toxic_freq, (n_docs - doc_freq) * toxic_rate),
        (n_clean - clean_freq, (n_docs - doc_freq) * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(n > 0, n * F.log(n / expected)).otherwise(0) for n, expected in cells
    )
    meets_min_ratio = toxic_freq * n_clean >= config.min_ratio * clean_freq * n_toxic
    significant_df = counts_df.filter(
        meets_min_ratio & (g_statistic >= config.min_evidence)
    )
    return dict(significant_df.select("feature", toxic_freq / doc_freq).collect())


def _has_any_feature(features: list[int]) -> Column:
    vocabulary = np.array(sorted(features), np.int64)

    def has_match(slab: TextBatch) -> pa.Array:
        return pa.array(
            np.bincount(_count_features(slab, vocabulary).row, minlength=len(slab)) > 0
        )

    return map_text("text", has_match, "boolean")


def _select_features(
    sample_df: DataFrame, n_toxic: int, n_clean: int, config: TrainingConfig
) -> np.ndarray:
    """Select features, then repeat on toxic texts without a marker until no new marker is found.

    Later iterations have few texts left, so they only accept features seen mostly in toxic texts.
    """
    counts_df = stored(_compute_document_frequencies(sample_df))
    selected = new_features = _find_significant_features(
        counts_df, n_toxic, n_clean, config
    )
    unexplained_df = sample_df.filter("grade > 0")
    while markers := [
        feature
        for feature, ratio in new_features.items()
        if ratio >= _MARKER_TOXIC_RATIO
    ]:
        unexplained_df = stored(unexplained_df.filter(~_has_any_feature(markers)))
        recount_df = (
            _compute_document_frequencies(unexplained_df)
            .drop("clean")
            .join(counts_df.drop("hit"), "feature")
        )
        significant = _find_significant_features(
            recount_df.filter("hit >= clean"), unexplained_df.count(), n_clean, config
        )
        new_features = {
            feature: ratio
            for feature, ratio in significant.items()
            if feature not in selected
        }
        selected = selected | new_features
    return np.array(sorted(selected), np.int64)


def _grade_flagged_documents(
    counts: SparseRows, flags: np.ndarray, n_grades: int
) -> np.ndarray:
    """Grade flagged documents by the quantile of their summed log-scaled marker counts."""
    flagged_counts = np.bincount(counts.column, flags[counts.row], 1)
    is_marker = flagged_counts >= _MARKER_TOXIC_RATIO * np.bincount(
        counts.column, minlength=1
    )
    marker_scores = _log_scale_counts(counts).times(is_marker)
    thresholds = np.quantile(
        marker_scores[flags > 0], np.arange(1, n_grades) / n_grades
    )
    return flags * (1 + np.searchsorted(thresholds, marker_scores))


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    grade_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on ``labels_df``, where grade 0 is clean and grades of 1 or more are toxic.

    If no grade exceeds 1, labels are treated as binary flags and flagged texts are graded by how
    much abusive language they contain. Null or negative grades and empty texts are ignored, an id
    with several grades takes the highest, and near-duplicates within a grade count once. Other
    columns are ignored. Without both clean and toxic examples, the model always predicts clean.
    """
    join_key = F.col(id_column).alias("id")
    grades_df = labels_df.select(
        join_key, F.col(grade_column).cast("int").alias("grade")
    ).filter("grade >= 0")
    grades_df = stored(grades_df.groupBy("id").agg(F.max("grade").alias("grade")))
    # The sampled ids are capped at total_documents, so broadcast them to avoid shuffling the corpus.
    sample_limits = config.documents_per_grade, config.total_documents
    sampled_ids_df = F.broadcast(
        stratified_sample(grades_df, "grade", F.col("id"), *sample_limits)
    )
    texts_df = docs_df.select(join_key, text_or_empty(text_column).alias("text")).join(
        sampled_ids_df, "id"
    )
    texts_df = texts_df.withColumn("family", map_text("text", _compute_minhash, "long"))
    deduplicated_df = texts_df.groupBy("family", "grade", "weight").agg(
        F.min("text").alias("text")
    )
    sample_df = stored(deduplicated_df.filter(F.length("text") > 0))

    n_docs, n_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("grade") > 0)
    ).first()
    if n_toxic in (0, n_docs):
        return ToxicityModel(
            np.zeros(0, np.int64), OrdinalModel(np.zeros(0), np.array([np.inf]))
        )
    vocabulary = _select_features(sample_df, n_toxic, n_docs - n_toxic, config)

    def vectorise(slab: TextBatch) -> pa.Array:
        counts = _count_features(slab, vocabulary)
        offsets = np.searchsorted(counts.row, np.arange(len(slab) + 1))
        return to_struct_array(
            columns=to_list_array(offsets, counts.column),
            counts=to_list_array(offsets, counts.value),
        )

    features = map_text("text", vectorise, "columns array<long>, counts array<double>")
    table = sample_df.withColumn("found", features).select(
        "family", "grade", "weight", "found.*"
    )
    table = table.toArrow().sort_by([("family", "ascending"), ("grade", "ascending")])
    doc_idx = parent_indices(pc.list_value_length(table["columns"]).to_numpy())
    counts = SparseRows(
        n_docs, doc_idx, flatten_lists(table["columns"]), flatten_lists(table["counts"])
    )
    grades = table["grade"].to_numpy()
    if grades.max() == 1 and len(vocabulary):
        grades = _grade_flagged_documents(counts, grades, config.flag_grades)
    regression = fit_ordinal(
        _log_scale_counts(counts), len(vocabulary), grades, table["weight"].to_numpy()
    )
    return ToxicityModel(vocabulary, regression)


def drop_toxic(
    docs_df: DataFrame,
    model: ToxicityModel,
    max_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose toxicity probability is at most ``max_probability``."""
    return docs_df.filter(model.score(text_column)["p_toxic"] <= max_probability)
