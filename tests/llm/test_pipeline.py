"""Tests for each corpus pipeline stage on sample, edge-case and empty input."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from accountwire.llm.tables import stored
from accountwire.sources.tables import read_table
from accountwire.storage import scratch_folder
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns

NO_LETTERS, ORIGINAL, COPY, NEAR_COPY = range(10**6, 10**6 + 4)


@pytest.fixture(scope="module")
def stage_outputs(spark, sample_dir, sample_docs) -> dict:
    """Return the input and each stage's output for the sample plus edge cases and duplicates."""
    non_toxic_df = sample_docs.join(
        read_table(spark, sample_dir, "labels").filter("toxic = 0"), "doc_id"
    )
    source_row = (
        non_toxic_df.filter("lang = 'en' AND n_chars > 2000").orderBy("doc_id").first()
    )
    text = " ".join(reversed(source_row.text.split()))
    texts = ["12 34 ?!", text, text, f"{text} the end", *EDGE_CASE_TEXTS]
    extra_rows = [
        (NO_LETTERS + n, text, None, None, None) for n, text in enumerate(texts)
    ]
    docs = sample_docs.union(
        spark.createDataFrame(extra_rows + extra_rows[-3:], sample_docs.schema)
    )
    outputs = {"input": (docs := with_conflicting_columns(docs))}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = stored(stage(spark, docs, sample_dir))
    return outputs


def ids(df) -> Counter:
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def test_stages_before_encoding_preserve_schema_and_row_values(stage_outputs):
    stage_dfs = list(stage_outputs.values())[:-1]
    for input_df, output_df in zip(stage_dfs, stage_dfs[1:]):
        assert output_df.dtypes == input_df.dtypes
        assert set(output_df.collect()) <= set(input_df.collect())


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(
    spark, sample_dir, stage_outputs
):
    retained_ids = ids(stage_outputs["toxicity"])
    labels = read_table(spark, sample_dir, "labels").collect()
    # The sample has enough toxic examples only in English, and texts with quality 0 are corrupted.
    english_ids = ids(stage_outputs["input"].filter("lang = 'en'"))
    toxic_ids = {row.doc_id for row in labels if row.toxic and row.quality} & set(
        english_ids
    )
    assert len(toxic_ids) > 20 and not toxic_ids & set(retained_ids)
    assert all(row.doc_id in retained_ids for row in labels if not row.toxic)


def test_language_stage_drops_texts_with_undetermined_language(stage_outputs):
    input_ids = ids(stage_outputs["toxicity"])
    output_ids = ids(stage_outputs["language"])
    assert NO_LETTERS in input_ids and NO_LETTERS not in output_ids
    assert len(
        [doc_id for doc_id in input_ids - output_ids if doc_id < NO_LETTERS]
    ) <= 0.005 * len(input_ids)


def test_deduplication_keeps_one_document_per_cluster(stage_outputs):
    cluster_doc_ids = {ORIGINAL, COPY, NEAR_COPY}
    assert cluster_doc_ids <= set(ids(stage_outputs["language"]))
    assert cluster_doc_ids & set(ids(stage_outputs["near_duplicates"])) == {ORIGINAL}


def test_mix_upsamples_and_downsamples_and_every_row_is_encoded(
    stage_outputs, library_tokenizer
):
    input_counts = ids(stage_outputs["near_duplicates"])
    mixed_counts = ids(stage_outputs["mix"])
    assert {
        mixed_counts[doc_id] for doc_id, count in input_counts.items() if count == 1
    } == {0, 1, 2}
    assert all(
        mixed_counts[doc_id] <= 2 * count for doc_id, count in input_counts.items()
    )
    assert ids(stage_outputs["encode"]) == mixed_counts
    text_by_id = dict(stage_outputs["mix"].select("doc_id", "text").collect())
    for row in stage_outputs["encode"].collect():
        assert (
            library_tokenizer.decode(row.token_ids, skip_special_tokens=False)
            == text_by_id[row.doc_id]
        )


def test_run_retains_only_previous_stage_table(spark, sample_dir, monkeypatch):
    scratch_dir = Path(urlparse(scratch_folder(spark, "probe")).path).parent
    table_counts = []
    existing_paths = set(scratch_dir.iterdir())

    def drop_first(spark, docs, sf_dir):
        table_counts.append(len(set(scratch_dir.iterdir()) - existing_paths))
        return stored(docs.select("doc_id").orderBy("doc_id").offset(1))

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("drop_first", drop_first)] * 4)
    result = corpus_pipeline.run(spark, sample_dir)
    assert result.count() == read_table(spark, sample_dir, "documents").count() - 4
    assert table_counts == [0, 1, 1, 1]


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and result.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
    ]
