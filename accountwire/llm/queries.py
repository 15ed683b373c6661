"""Queries that apply the operators to the tables in a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html), each stored as
``<name>.parquet``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.llm import bpe, lines, mixing, phrases, search, warc
from accountwire.llm.jaccard import JaccardJoin
from accountwire.llm.language import fit_language_model
from accountwire.llm.tables import stored
from accountwire.llm.texts import text_or_empty
from accountwire.llm.token_counts import load_encoder, token_count
from accountwire.llm.toxicity import fit_toxicity_model
from accountwire.llm.whitening import Moments, WhiteningModel, moments
from accountwire.operators.joins import skew_join
from accountwire.sources.tables import read_table
from accountwire.storage import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the five others with the highest quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", search.quantize(F.col("embedding"), 256).alias("embedding")
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def plan_training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix with source weights cycling through 3, 1, 2.

    The budget is 150% of the total word count, with at most two passes over each source.
    """
    return mixing.plan_mix(
        docs, mixing.cyclic_weights([3, 1, 2]), budget_share=1.5, max_passes=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document adds to the training mix, and its source's target."""
    plan = plan_training_mix(read_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each document is toxic, along with its expected severity from 0 to 3."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.select(
        "doc_id", (F.col("score.p_toxic") > 0.5).alias("is_toxic"), "score.*"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by 4-gram Jaccard similarity >= 0.85."""
    docs = read_table(spark, data_dir, "documents")
    components = JaccardJoin(docs, width=4, threshold=0.85).components()
    return components.select("doc_id", "n_shingles", "component_id")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the 512-token context limit."""
    encoder = load_encoder(bpe.tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        token_count("text", encoder).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    prediction = fit_language_model(docs.filter(~is_held_out)).predict("text")
    return docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        prediction["lang"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the text decoded from them."""
    tokenizer = bpe.ByteBpe(bpe.tokenizer_path(TOKENIZER_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    tokenized = docs.select(
        "doc_id", bpe.encode_and_decode("text", tokenizer).alias("coded")
    )
    ids = F.col("coded.ids")
    return tokenized.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and read back each record's metadata.

    Sizes and digests are computed from the bytes read. A revisit record takes them from the
    response it refers to.
    """
    archive_dir = scratch_folder(spark, "archives")
    seekable_dir = scratch_folder(spark, "seekable")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    warc.normalise_archives(spark, archive_dir, seekable_dir)
    records = warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)
    records = stored(
        records.select(
            warc.parse_page_id(F.col("record_id")).alias("page_id"),
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            warc.parse_page_id(F.col("refers_to")).alias("refers_to"),
        )
    )
    responses = records.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        skew_join(revisits, payloads.distinct(), ["refers_to"], "left")
    )


def frequent_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words seen at least 100 times.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the two parts of its lowest-scoring
    split, and ``n`` is the language's total word count.
    """
    counts = phrases.count_phrases(
        read_table(spark, data_dir, "documents"), 100, max_words=5
    )
    return (
        phrases.score_collocations(counts, absorb_percent=100)
        .filter("rank <= 2000")
        .withColumnsRenamed(
            {"count": "a", "left_count": "l", "right_count": "r", "total": "n"}
        )
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and the remaining text's digest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = lines.apply_bitmaps(
        docs, lines.build_keep_bitmaps(docs, min_chars=10)
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("row.doc_id", "n_lines", "n_dropped", digest)


def _scaled_deviation(vector: Column, stats: Moments) -> Column:
    """Sum ``(count * x - sum) ** 2`` as an exact 38-digit decimal, or return null on overflow."""

    def dot(other: Column) -> Column:
        def multiply(*factors: Column) -> Column:
            return F.try_multiply(*(F.coalesce(factor, F.lit(0)) for factor in factors))

        products = F.zip_with(vector, other, lambda x, y: multiply(x, y))
        return F.aggregate(products, F.lit(0).cast("long"), F.try_add).cast(
            "decimal(19, 0)"
        )

    def to_decimal(value: int) -> Column:
        return F.lit(str(value)).try_cast("decimal(38, 0)")

    sums = F.array(*(to_decimal(total).try_cast("long") for total in stats.sums)).cast(
        "array<long>"
    )
    squared_term = F.try_multiply(to_decimal(stats.count**2), dot(vector))
    cross_term = F.try_multiply(to_decimal(2 * stats.count), dot(sums))
    return F.try_add(
        F.try_subtract(squared_term, cross_term),
        to_decimal(sum(x * x for x in stats.sums)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantised vector's first four whitened components, fitted on distinct vectors.

    ``deviation`` is ``n`` squared times the squared distance from the mean. From about ten million
    vectors it overflows a long and is null, but ``wide_deviation`` still holds the exact value.
    ``identity_error`` is measured on the whitened output.
    """
    vector = F.col("embedding")
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", search.quantize(vector, 256).alias("embedding"))
    model = WhiteningModel.of(moments(vectors, distinct=True), components=4)
    digest = F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    extra_columns = {
        "wide_deviation": _scaled_deviation(vector, model.moments),
        "digest": digest,
    }
    whitened = stored(model.apply(vectors.withColumns(extra_columns)))
    covariance = moments(
        whitened.groupBy("digest").agg(F.min(vector).alias("embedding"))
    ).covariance
    identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    explained_variance = F.lit(model.explained.tolist()).cast("array<double>")
    return whitened.select("*", F.posexplode(vector).alias("index", "whitened")).select(
        "vec_id",
        (F.col("index") + 1).alias("component"),
        F.lit(model.moments.count).cast("long").alias("n"),
        F.col("wide_deviation").try_cast("long").alias("deviation"),
        "whitened",
        explained_variance[F.col("index")].alias("explained"),
        F.lit(identity_error).alias("identity_error"),
        "wide_deviation",
    )
