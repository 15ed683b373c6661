"""Find pairs of texts with similar trigram sets without an all-pairs comparison.

MinHash LSH generates candidate pairs, and each is then verified on its full trigram sets, so there
are no false positives. The false negative rate is about 0.3% at the threshold and far lower for
more similar pairs. Texts that share a lot of boilerplate hash to the same buckets; an oversized
bucket is split by prefix filtering on its texts' rarest trigrams, which loses no qualifying pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountwire.operators.joins import skew_join
from accountwire.storage import materialize

BUCKET_LIMIT = 64

_FALSE_NEGATIVE_RATE = 0.003
_BAND_MATCH_PROBABILITY = 1 / 6
_TOLERANCE = 1e-9

Batches = Iterator[pa.RecordBatch]


def _choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the number of bands and hashes per band needed to find pairs at the threshold."""
    band_size = max(1, int(math.log(_BAND_MATCH_PROBABILITY) / math.log(threshold)))
    return (
        math.ceil(math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**band_size))),
        band_size,
    )


def _make_minhash_mapper(
    num_bands: int, band_size: int
) -> Callable[[Batches], Batches]:
    """Build a vectorized Arrow batch mapper that adds each text's trigrams and MinHash buckets."""
    # Defined locally so the mapper is pickled by value and executors need not import this package.
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(num_bands, band_size + 1), dtype=np.uint64
    )
    multipliers |= np.uint64(1)

    def mix_bits(values: np.ndarray) -> np.ndarray:
        for multiplier in multipliers[0, :2]:
            values = (values ^ (values >> np.uint64(31))) * multiplier
        return values ^ (values >> np.uint64(29))

    def sketch_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            texts = batch["text"].to_pylist()
            code_points = np.frombuffer(
                "".join(texts).encode("utf-32-le"), np.uint32
            ).astype(np.int64)
            text_index = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
            # A code point has 21 bits, so a trigram packs losslessly into one long.
            in_same_text = text_index[:-2] == text_index[2:]
            grams = (
                code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
            )[in_same_text]
            gram_offsets = np.searchsorted(
                text_index[:-2][in_same_text], np.arange(len(texts) + 1)
            )
            hashes = mix_bits(grams.astype(np.uint64))
            buckets = np.empty((len(texts), num_bands), np.uint64)
            for band, (seed, *permutations) in enumerate(multipliers):
                key = np.full(len(texts), seed)
                for permutation in permutations:
                    key = mix_bits(
                        key
                        + np.minimum.reduceat(hashes * permutation, gram_offsets[:-1])
                    )
                buckets[:, band] = key
            bucket_offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_bands
            yield pa.record_batch(
                {
                    "text": batch["text"],
                    "grams": pa.ListArray.from_arrays(
                        gram_offsets.astype(np.int32), grams
                    ),
                    "buckets": pa.ListArray.from_arrays(
                        bucket_offsets, buckets.view(np.int64).ravel()
                    ),
                }
            )

    return sketch_batches


def _compute_sketches(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each distinct ``text`` with an ``id``, its ``grams`` set and one bucket per band."""
    distinct_texts = texts.select("text").filter(F.length("text") >= 3).distinct()
    sketches = distinct_texts.mapInArrow(
        _make_minhash_mapper(*_choose_lsh_params(threshold)),
        "text string, grams array<long>, buckets array<long>",
    )
    return sketches.withColumns(
        {"id": F.xxhash64("text"), "grams": F.array_distinct("grams")}
    )


def _split_by_rare_grams(
    entries: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Assign each entry to one sub-bucket per rare trigram of its text (prefix filtering).

    If a set shares at least ``k`` of its ``n`` trigrams with another, it shares one in its prefix,
    the ``n - k + 1`` rarest. The rarest shared trigram is in the prefix of both sets.
    """
    matched_sketches = sketches.join(entries.select("id").distinct(), "id", "semi")
    grams = matched_sketches.select("id", F.explode("grams").alias("gram"))
    grams_with_counts = skew_join(grams, grams.groupBy("gram").count(), ["gram"])
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "gram")))
    ranked = grams_with_counts.groupBy("id").agg(rarest_first.alias("ranked"))
    size = F.size("ranked")
    prefix = F.slice(
        "ranked.gram", 1, (size - F.ceil(size * threshold - _TOLERANCE) + 1).cast("int")
    )
    exploded = entries.join(ranked, "id").select(
        "id", "size", "bucket", F.explode(prefix).alias("gram")
    )
    return exploded.select("id", "size", F.xxhash64("bucket", "gram").alias("bucket"))


def _build_bucket_entries(
    sketches: DataFrame, threshold: float, bucket_limit: int
) -> DataFrame:
    """Return each text's ``id`` and ``size`` per shared ``bucket``, splitting oversized buckets."""
    entries = sketches.selectExpr(
        "id", "size(grams) AS size", "explode(buckets) AS bucket"
    )
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    entries = materialize(skew_join(entries, shared_buckets, ["bucket"]))
    oversized = entries.filter(F.col("count") > bucket_limit)
    within_limit = entries.filter(F.col("count") <= bucket_limit).drop("count")
    if oversized.isEmpty():
        return within_limit
    return materialize(
        within_limit.unionByName(_split_by_rare_grams(oversized, sketches, threshold))
    )


def _add_column_suffix(df: DataFrame, suffix: str, *names: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})


def _find_candidate_pairs(entries: DataFrame, threshold: float) -> DataFrame:
    """Return the id pairs that share a bucket and whose set sizes are close enough to qualify."""
    left, right = (_add_column_suffix(entries, suffix, "id", "size") for suffix in "ab")
    min_size = F.least("size_a", "size_b")
    max_size = F.greatest("size_a", "size_b")
    size_filter = min_size >= max_size * threshold - _TOLERANCE
    pairs = left.join(right, "bucket").filter(
        (F.col("id_a") < F.col("id_b")) & size_filter
    )
    return pairs.select("id_a", "id_b").distinct()


def find_similar_pairs(
    texts: DataFrame, threshold: float, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return the pairs ``text_a < text_b`` with a trigram ``similarity`` of at least ``threshold``.

    Similarity is the Jaccard index. Only distinct values of the ``text`` column with three or more
    characters are compared.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not {threshold}.")
    sketches = materialize(_compute_sketches(texts, threshold))
    pairs = _find_candidate_pairs(
        _build_bucket_entries(sketches, threshold, bucket_limit), threshold
    )
    for suffix in "ab":
        text_lookup = _add_column_suffix(
            sketches.drop("buckets"), suffix, "id", "text", "grams"
        )
        pairs = skew_join(pairs, text_lookup, [f"id_{suffix}"])
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return pairs.select(
        F.least("text_a", "text_b").alias("text_a"),
        F.greatest("text_a", "text_b").alias("text_b"),
        (overlap / (F.size("grams_a") + F.size("grams_b") - overlap)).alias(
            "similarity"
        ),
    ).filter(F.col("similarity") >= threshold)
