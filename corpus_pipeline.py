"""From a raw corpus to token ids: filter, deduplicate, mix and encode ``documents``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve their input columns, regardless of
name. No stage truncates long texts, and every stage returns an empty table for empty input.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.llm import bpe
from accountwire.llm.jaccard import drop_near_duplicates
from accountwire.llm.language import fit_language_model, filter_by_language
from accountwire.llm.mixing import apply_mix
from accountwire.llm.queries import TOKENIZER_FILE, plan_training_mix
from accountwire.llm.tables import releasing_shuffles
from accountwire.llm.toxicity import drop_toxic, fit_toxicity_model
from accountwire.session import build_session
from accountwire.sources.tables import read_table
from accountwire.storage import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on ``labels`` scores as more likely toxic than not.

    Null and empty texts are kept, as are all rows if the labels lack a toxic or a clean example.
    Duplicate rows are kept or dropped together, and toxic content counts anywhere in a long text.
    Extra columns are preserved, and empty input yields empty output.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages labeled in the ``lang`` column.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a row from
    training; if no row is labeled, classification is impossible and all other texts are kept.
    Duplicate rows are kept or dropped together, and long texts are scored in full. Extra columns
    are preserved, and empty input yields empty output.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents match at a Jaccard similarity threshold of 0.8 over five-word shingles. Null texts,
    texts with no words and rows with a null id never match and are kept. Duplicate rows are kept or
    dropped together, but an id with conflicting texts is an error. Long texts are compared in full,
    extra columns are preserved, and empty input yields empty output.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its target, emitting one row per document copy.

    A null source forms its own group. Null texts and texts with no words are dropped. Duplicate
    input rows count as separate documents, and long texts are never split or truncated. Extra
    columns are preserved, and empty input yields empty output.
    """
    return apply_mix(docs, plan_training_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its id, language, source, ``token_ids`` and token count.

    Null and empty texts yield no tokens, long texts are not truncated, and duplicate rows are kept.
    Extra columns are dropped, and empty input yields empty output. The vocabulary is loaded from
    TOKENIZER_DIR.
    """
    token_ids = bpe.encode("text", bpe.ByteBpe(bpe.tokenizer_path(TOKENIZER_FILE)))
    encoded_df = docs.select("doc_id", "lang", "source", token_ids.alias("token_ids"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode_tokens),
]


def _build_stage_input(position: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a stage's input table, deleting upstream scratch tables once it is materialized."""
    if position == 0:
        return read_table(spark, sf_dir, "documents")
    _, previous_stage = STAGES[position - 1]
    with scratch_scope(spark) as materialize_output:
        output_df = previous_stage(
            spark, _build_stage_input(position - 1, spark, sf_dir), sf_dir
        )
        with releasing_shuffles(spark):
            return materialize_output(output_df)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing to Parquet between stages.

    Scratch storage holds the input, intermediate tables and output of one stage at a time.
    """
    _, final_stage = STAGES[-1]
    return final_stage(
        spark, _build_stage_input(len(STAGES) - 1, spark, sf_dir), sf_dir
    )


def main() -> None:
    """Run the pipeline and write its result to a new Parquet directory."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
