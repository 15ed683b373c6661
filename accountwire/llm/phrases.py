"""Collocation mining: find phrases that occur more often than the counts of their parts predict.

Texts are read once into dictionary-encoded blocks. The per-block dictionaries are shuffled by word
to assign ids to frequent words, and the ids are joined back to the blocks. The vocabulary is never
collected or broadcast, regardless of its size.

Phrases are then counted one length at a time. Each block inserts its n-grams into a counting
quotient filter, pruning those that contain an infrequent shorter n-gram. Filters are sorted, so
they are sharded by their high bits and merged. When the shard count exceeds the fan-out limit, the
merge runs in several levels, each of which partitions the filters further. A merge holds at most
about one shard in memory, and even the most frequent phrase takes only one counter.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from accountwire.llm.arrays import lengths_to_offsets, to_struct_array, to_list_array
from accountwire.llm.quotient import (
    KeyCounts,
    QuotientFilter,
    key_bits,
    to_ids,
    to_keys,
)
from accountwire.llm.tables import stored, materialize_blocks
from accountwire.llm.texts import (
    TextBatch,
    iter_text_batches,
    text_or_empty,
    word_spans,
)
from accountwire.operators.joins import skew_join, union_all
from accountwire.operators.numbering import number_rows

NO_LANGUAGE = "und"

# Delimiters end a text segment, and phrases never span segments. Blanks only end a word.
_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_BLANKS = b" \t"
_DELIMITER_PATTERN = re.compile(b"[%s]" % re.escape(_DELIMITERS))
_IS_DELIMITER = bytes(byte in _DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(byte not in _DELIMITERS + _BLANKS for byte in range(256))

_MAX_TASKS = 100_000
_FILTER_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("lane", *QuotientFilter._fields[:4])]
    + [(name, pa.binary()) for name in QuotientFilter._fields[4:]]
)
_BLOCK_SCHEMA = "length long, tokens binary, dictionary array<struct<lang: string, word: string, count: long>>"


@dataclass(frozen=True)
class PhraseTuning:
    """Performance settings that do not affect the result."""

    block_bytes: int = 4 << 20
    shard_words: int = 2 << 20
    fan_out_bits: int = 8
    sieve_bytes: int = 32 << 20


def _encode_block(text_batch: TextBatch, langs: pa.Array) -> pa.RecordBatch:
    """Encode each word as twice its dictionary index, plus 1 if it starts a segment."""
    starts, lengths, words_per_text = word_spans(text_batch, _IS_WORD_BYTE)
    word_bytes = text_batch.raw.lower().translate(None, _DELIMITERS + _BLANKS)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(word_bytes),
    ]
    words = pa.Array.from_buffers(pa.string(), len(starts), buffers).dictionary_encode()
    langs = langs.cast(pa.string()).dictionary_encode()
    pairs = np.repeat(langs.indices.to_numpy().astype(np.int64), words_per_text) << 32
    pairs = pa.array(pairs | words.indices.to_numpy()).dictionary_encode()
    codes, (lang, word) = pairs.indices.to_numpy(), np.divmod(
        pairs.dictionary.to_numpy(), 1 << 32
    )
    dictionary = to_struct_array(
        lang=langs.dictionary.take(lang),
        word=words.dictionary.take(word),
        count=np.bincount(codes),
    )

    delimiter_offsets = np.flatnonzero(
        np.frombuffer(text_batch.raw.translate(_IS_DELIMITER), bool)
    )
    is_segment_start = np.zeros(len(codes) + 1, np.int32)
    is_segment_start[
        np.searchsorted(starts, np.append(delimiter_offsets, text_batch.offsets))
    ] = 1
    tokens = pa.compress(codes << 1 | is_segment_start[:-1], "zstd", asbytes=True)
    return pa.record_batch(
        {
            "length": [len(codes)],
            "tokens": [tokens],
            "dictionary": to_list_array(np.array([0, len(dictionary)]), dictionary),
        }
    )


def _split_at_delimiters(
    text_batch: TextBatch, block_bytes: int
) -> Iterator[TextBatch]:
    """Split a single-text batch into chunks ending at the first delimiter past ``block_bytes``.

    A batch with multiple texts is yielded unchanged.
    """
    if len(text_batch) > 1:
        yield text_batch
        return
    start = 0
    while start < len(text_batch.raw):
        match = _DELIMITER_PATTERN.search(text_batch.raw, start + block_bytes)
        end = match.end() if match else len(text_batch.raw)
        yield TextBatch(text_batch.raw[start:end], np.array([0, end - start]))
        start = end


def _build_token_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for text_batch in iter_text_batches(batch["text"], block_bytes):
                langs = batch["lang"][offset : offset + len(text_batch)]
                yield from (
                    _encode_block(chunk, langs)
                    for chunk in _split_at_delimiters(text_batch, block_bytes)
                )
                offset += len(text_batch)

    blocks = texts.mapInArrow(encode_batches, _BLOCK_SCHEMA).where("length > 0")
    return materialize_blocks(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )


def _repartition_and_group(df: DataFrame, n_shards: int, *keys: str) -> GroupedData:
    return df.repartition(min(n_shards, _MAX_TASKS), *keys).groupBy(*keys)


def _assign_frequent_word_ids(
    entries: DataFrame, min_count: int, n_shards: int
) -> DataFrame:
    """Assign a ``word_id`` to each dictionary entry of a frequent word.

    A word has at most one entry per block, and ``word`` is set only on its first entry. Ids are
    interleaved across shards, which leaves few gaps.
    """
    n_shards = min(n_shards, _MAX_TASKS)
    entries = entries.withColumn("shard", F.pmod(F.xxhash64("lang", "word"), n_shards))
    word_window = Window.partitionBy("shard", "word", "lang")
    with_totals = entries.repartition(n_shards, "shard").withColumns(
        {
            "count": F.sum("count").over(word_window),
            "first": F.min("block").over(word_window),
        }
    )
    local_id = (
        F.dense_rank().over(Window.partitionBy("shard").orderBy("word", "lang")) - 1
    )
    return with_totals.where(F.col("count") >= min_count).select(
        "block",
        "code",
        (local_id.cast("long") * n_shards + F.col("shard")).alias("word_id"),
        F.when(
            F.col("block") == F.col("first"), F.struct("lang", "word", "count")
        ).alias("word"),
    )


def _with_word_ids(
    block: pa.Table, word_ids: pa.Table, token_type: np.dtype
) -> pa.Table:
    """Replace each dictionary code in the block with ``word_id + 1``, or 0 for a rare word."""
    [row] = block.to_pylist()
    tokens = _decompress_tokens(row, np.dtype(np.int32))
    id_lookup = np.zeros(tokens.max() // 2 + 1, token_type)
    id_lookup[word_ids["code"].to_numpy()] = word_ids["word_id"].to_numpy() + 1
    tokens = pa.compress(id_lookup[tokens >> 1] << 1 | tokens & 1, "zstd", asbytes=True)
    return pa.Table.from_pylist([{**row, "tokens": tokens}], block.schema)


def _decompress_tokens(block: dict, token_type: np.dtype) -> np.ndarray:
    n_bytes = block["length"] * token_type.itemsize
    return np.frombuffer(pa.decompress(block["tokens"], n_bytes, "zstd"), token_type)


def _build_bitmap_filter(ngrams: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a bitmap of 64-bit words with a bit set for each n-gram's ``key``.

    The size is capped at ``max_bytes``. Beyond that, more n-grams only add false positives.
    """
    bitmap = np.zeros(min(ngrams.count(), max_bytes // 8), np.int64)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("key", 64).cast("int")
    )
    if len(bitmap):
        bitmap_index = (F.shiftrightunsigned("key", 6) % len(bitmap)).alias("place")
        set_bits = (
            ngrams.groupBy(bitmap_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
        )
        bitmap[set_bits["place"].to_numpy()] = set_bits["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _filters_to_table(bucket: int, filters: Iterable[QuotientFilter]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"lane": bucket, **qf._asdict()} for qf in filters], _FILTER_SCHEMA
    )


def _merge_filter_counts(table: pa.Table) -> KeyCounts:
    filters = table.select(QuotientFilter._fields).to_pylist()
    return KeyCounts.merged(QuotientFilter(**fields) for fields in filters)


@dataclass(frozen=True)
class _NgramCounter:
    """Counts n-grams of ``n_words`` ids whose two (n-1)-grams pass the ``sieve`` bitmap filter."""

    n_words: int
    sieve: np.ndarray | None
    min_count: int
    id_bits: int
    token_type: np.dtype

    def count(self, blocks: DataFrame, shard_bits: int, fan_out_bits: int) -> DataFrame:
        """Return the ``ids``, ``count`` and permuted ``key`` of each frequent n-gram.

        Blocks are hashed into as many buckets (``lane``) as there are shards. A level that splits
        filters on ``b`` prefix bits merges the buckets that differ only in their lowest ``b`` bits,
        so the last level merges all buckets.
        """
        n_levels = max(math.ceil(shard_bits / fan_out_bits), 1)
        n_shards = 1 << shard_bits
        level_bits = [
            math.ceil(shard_bits * level / n_levels) for level in range(1, n_levels + 1)
        ]
        schema = from_arrow_schema(_FILTER_SCHEMA)

        def count_block_ngrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                key_counts = self._counted(_decompress_tokens(block, self.token_type))
                yield from _filters_to_table(
                    block["lane"], key_counts.filters(level_bits[0])
                ).to_batches()

        def group_by_shard(filters: DataFrame, prefix_bits: int) -> GroupedData:
            filters = filters.withColumn("lanes", F.shiftright("lane", prefix_bits))
            return _repartition_and_group(filters, n_shards, "prefix", "lanes")

        def merge_and_split(grouped: GroupedData, prefix_bits: int) -> DataFrame:
            return grouped.applyInArrow(
                lambda table: _filters_to_table(
                    table["lane"][0].as_py(),
                    _merge_filter_counts(table).filters(prefix_bits),
                ),
                schema,
            )

        bucketed = blocks.withColumn("lane", F.pmod(F.xxhash64("block"), n_shards))
        filters = bucketed.mapInArrow(count_block_ngrams, schema)
        for current_bits, next_bits in zip(level_bits, level_bits[1:]):
            filters = merge_and_split(group_by_shard(filters, current_bits), next_bits)
        return group_by_shard(filters, level_bits[-1]).applyInArrow(
            lambda table: self._frequent(_merge_filter_counts(table)),
            "ids array<long>, count long, key long",
        )

    def _counted(self, tokens: np.ndarray) -> KeyCounts:
        ids = (tokens >> 1) - 1

        def build_keys(starts: np.ndarray, size: int) -> np.ndarray:
            return to_keys(
                [ids[starts + offset] for offset in range(size)], self.id_bits
            )

        is_continuation = np.append((ids >= 0) & (tokens & 1 == 0), False)
        starts = np.flatnonzero(ids >= 0)
        for offset in range(1, self.n_words - 1):
            starts = starts[is_continuation[starts + offset]]
        if self.sieve is not None:
            keys = build_keys(starts, self.n_words - 1)[0]
            starts = starts[
                self.sieve[(keys >> 6) % len(self.sieve)] >> (keys & 63) & 1 == 1
            ]
        starts = starts[:-1][(np.diff(starts) == 1) & is_continuation[starts[1:]]]
        return KeyCounts.of(
            build_keys(starts, self.n_words), key_bits(self.n_words, self.id_bits)
        )

    def _frequent(self, key_counts: KeyCounts) -> pa.Table:
        is_frequent = key_counts.counts >= self.min_count
        keys = key_counts.keys[:, is_frequent]
        ids = to_ids(keys, self.n_words, self.id_bits).T.ravel()
        ids = to_list_array(np.arange(0, len(ids) + 1, self.n_words), ids)
        return pa.table(
            {
                "ids": ids,
                "count": key_counts.counts[is_frequent],
                "key": keys[0].view(np.int64),
            }
        )


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    text_column: str = "text",
    language_column: str = "lang",
    tuning: PhraseTuning = PhraseTuning(),
) -> DataFrame:
    """Count phrases of 1 to ``max_words`` words seen at least ``min_count`` times in a language.

    The output has ``lang``, ``phrase`` (joined by single spaces), ``n_words``, the exact ``count``
    including overlaps, and ``total``, the language's total word count. Only ASCII letters are
    lowercased. Words end at a space or tab, and phrases at a line break or one of ``.,;:!?``.

    A null language becomes ``und``, and a null or empty text has no words. Rows are not
    deduplicated, other columns are ignored, and empty input gives an empty result. A very long text
    is read in full and split into blocks at phrase delimiters. A task needs about twenty times the
    block size in memory, and only a very long span without a delimiter produces an oversized block.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2.")
    lang = F.coalesce(F.col(language_column).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty(text_column).alias("text"))
    blocks = _build_token_blocks(texts, tuning.block_bytes)
    entries = blocks.select("block", F.posexplode("dictionary").alias("code", "entry"))
    entries = entries.select("block", "code", "entry.*")
    total_words = blocks.agg(F.sum("length")).first()[0] or 1
    shard_bits = (math.ceil(total_words / tuning.shard_words) - 1).bit_length()
    word_ids = stored(_assign_frequent_word_ids(entries, min_count, 1 << shard_bits))
    vocabulary = word_ids.where("word IS NOT NULL").select("word.*", "word_id")
    id_bits = (vocabulary.agg(F.max("word_id")).first()[0] or 0).bit_length()
    token_type = np.dtype(np.int32 if id_bits < 30 else np.int64)

    cogroup_inputs = blocks.select("block", "length", "tokens"), word_ids.drop("word")
    grouped_blocks, grouped_ids = (
        _repartition_and_group(df, 1 << shard_bits, "block") for df in cogroup_inputs
    )
    id_blocks = materialize_blocks(
        grouped_blocks.cogroup(grouped_ids).applyInArrow(
            lambda block, ids: _with_word_ids(block, ids, token_type),
            cogroup_inputs[0].schema,
        )
    )
    ngram_counts, bitmap = [], None
    for size in range(2, max_words + 1):
        if ngram_counts and not len(
            bitmap := _build_bitmap_filter(ngram_counts[-1], tuning.sieve_bytes)
        ):
            break
        counter = _NgramCounter(size, bitmap, min_count, id_bits, token_type)
        ngram_counts.append(
            stored(counter.count(id_blocks, shard_bits, tuning.fan_out_bits))
        )

    exploded = union_all(ngram_counts).select(
        "ids", "count", F.posexplode("ids").alias("place", "word_id")
    )
    grouped_words = skew_join(exploded, vocabulary.drop("count"), ["word_id"]).groupBy(
        "lang", "ids", "count"
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    phrases = grouped_words.agg(F.array_join(ordered_words, " ").alias("phrase"))
    phrases = phrases.selectExpr("lang", "phrase", "size(ids) AS n_words", "count")
    phrases = phrases.union(vocabulary.selectExpr("lang", "word", "1", "count"))
    totals = entries.groupBy("lang").agg(F.sum("count").alias("total"))
    return stored(skew_join(phrases, totals, ["lang"]))


def score_collocations(counts: DataFrame, absorb_percent: int = 100) -> DataFrame:
    """Score and rank the multi-word phrases returned by :func:`count_phrases`.

    Splitting a phrase into parts that occur ``left_count`` and ``right_count`` times scores
    ``floor(1000 * count * total / (left_count * right_count))``, in exact arithmetic. ``score`` is
    the minimum over all splits, with ties going to the first split. A phrase is dropped if a longer
    phrase containing it has at least ``absorb_percent`` percent of its count. ``rank`` starts at 1
    in each language, ordered by score descending, count descending, then the phrase's bytes.
    """

    def take_words(n: Column | int) -> Column:
        return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n)

    def to_decimal(name: str) -> Column:
        return F.col(name).cast("decimal(19, 0)")

    phrases = counts.where("n_words > 1")
    n_words = F.col("n_words")
    split_index = F.col("cut")
    splits = phrases.select(
        "*", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("cut")
    )
    for side, part in {
        "left": take_words(split_index),
        "right": take_words(split_index - n_words),
    }.items():
        part_counts = counts.select("lang", "phrase", "count").toDF(
            "lang", "part", f"{side}_count"
        )
        splits = skew_join(
            splits.withColumn("part", part), part_counts, ["lang", "part"]
        )
    count_product = to_decimal("left_count") * to_decimal("right_count")
    score = F.call_function(
        "div", 1000 * to_decimal("count") * to_decimal("total"), count_product
    ).alias("score")
    weakest_split = F.min(F.struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    scored = (
        splits.groupBy(phrases.columns)
        .agg(weakest_split)
        .select(*phrases.columns, "weakest.*")
    )

    # Checking one-word extensions is enough, since longer extensions cannot be more frequent.
    subphrase = F.explode(
        F.array(take_words(n_words - 1), take_words(1 - n_words))
    ).alias("phrase")
    extensions = (
        counts.where("n_words > 2")
        .select("lang", subphrase, "count")
        .groupBy("lang", "phrase")
    )
    scored = scored.join(
        extensions.agg(F.max("count").alias("longer")), ["lang", "phrase"], "left"
    )
    filtered = scored.where(
        F.isnull("longer")
        | (100 * to_decimal("longer") < absorb_percent * to_decimal("count"))
    )

    sort_key = F.struct(
        (-F.col("score")).alias("score"), (-F.col("count")).alias("count"), "phrase"
    )
    ranked = number_rows(
        stored(filtered.withColumn("order", sort_key)), ["lang"], ["order"]
    )
    return ranked.select(
        "lang",
        (F.col("position") + 1).alias("rank"),
        *("phrase", "n_words", "count", "left_count", "right_count", "total", "score"),
    )
