"""Tests that deduplication drops exactly the previously seen lines, without shuffling text."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from accountwire.llm import lines, queries, queries_sql
from accountwire.llm.lines import (
    apply_bitmaps,
    drop_duplicate_lines,
    build_keep_bitmaps,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import session_settings

# Synthetic lines near the minimum length, plus variants that do or do not match once normalized.
LINES = [
    *("all rights reserved", "  ALL Rights reserved\r", "all  rights reserved"),
    *("123456789", "1234567890", "é" * 9, "é" * 10, "É" * 10, "😀" * 9, "😀" * 10),
    *("\xa01234567890", "\x0b\x0c1234567890\t", "", " " * 12),
]


def reference_deduplicate_lines(rows: list[tuple], within_documents: bool) -> Counter:
    def normalize_lines(text: str | None) -> list[str]:
        return [
            line.encode().lower().strip().decode() for line in (text or "").split("\n")
        ]

    first_occurrence: dict[str, tuple] = {}
    for doc_id, text in rows:
        for line_index, key in enumerate(
            normalize_lines(text) if doc_id is not None else []
        ):
            first_occurrence[key] = min(
                first_occurrence.get(key, (doc_id, line_index)), (doc_id, line_index)
            )

    def deduplicate_text(doc_id: int | None, text: str | None) -> str | None:
        if doc_id is None or text is None:
            return text
        num_fields = 2 if within_documents else 1
        return "\n".join(
            line
            for line_index, (line, key) in enumerate(
                zip(text.split("\n"), normalize_lines(text))
            )
            if len(key) < 10
            or first_occurrence[key][:num_fields] == (doc_id, line_index)[:num_fields]
        )

    return Counter((doc_id, deduplicate_text(doc_id, text)) for doc_id, text in rows)


@pytest.mark.parametrize("within_documents", [False, True])
def test_deduplication_matches_brute_force_across_batches(spark, within_documents):
    rng = random.Random(0)
    line_pool = LINES + [f"a line of its own, {n}" for n in range(60)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(20))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(rng.choices(line_pool, k=3000)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [*rows[:5], (rows[0][0], texts[1]), (None, texts[2]), (None, texts[2])]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        deduplicated_df = drop_duplicate_lines(
            docs.coalesce(3), within_documents=within_documents
        )
        assert deduplicated_df.dtypes == docs.dtypes
        assert Counter(
            row[:2] for row in deduplicated_df.collect()
        ) == reference_deduplicate_lines(rows, within_documents)


def test_bitmap_round_trips_positions_and_is_compact():
    dropped_positions = np.array([0, 7, 8, 999_999])
    bitmap = lines.to_bitmap(dropped_positions)
    keep_flags = np.array(
        list(itertools.islice(lines.iter_keep_flags(bitmap), 1_000_100))
    )
    assert (
        np.flatnonzero(keep_flags == 0).tolist() == dropped_positions.tolist()
        and len(bitmap) < 1000
    )


def test_frequent_line_is_deduplicated_per_batch_and_only_hashes_are_stored(
    spark, monkeypatch
):
    tables, original_stored = [], lines.stored
    monkeypatch.setattr(
        lines, "stored", lambda df: tables.append(original_stored(df)) or tables[-1]
    )
    docs = spark.range(0, 3000, 1, 3).selectExpr(
        "id AS doc_id", "'one common footer' AS text"
    )
    assert build_keep_bitmaps(docs).agg(
        F.min("doc_id"), F.sum("n_dropped")
    ).first() == (1, 2999)
    assert tables[0].filter("NOT is_repeat").count() == 3
    assert not any(dtype == "string" for table in tables for _, dtype in table.dtypes)


def test_stale_bitmaps_are_not_applied_to_modified_text(spark):
    docs = documents(spark, ["the same long line", "the same long line\nand one more"])
    bitmaps = build_keep_bitmaps(docs)
    modified_df = docs.withColumn("text", F.concat(F.lit("a new first line\n"), "text"))
    assert sorted(row[1:] for row in apply_bitmaps(docs, bitmaps).collect()) == [
        ("and one more", 2, 1),
        ("the same long line", 1, 0),
    ]
    assert {row.n_dropped for row in apply_bitmaps(modified_df, bitmaps).collect()} == {
        0
    }


def test_empty_input_returns_empty_result(spark):
    assert drop_duplicate_lines(documents(spark, [])).isEmpty()


def test_query_matches_sql(spark, odd_dir):
    result = queries.deduplicated_lines(spark, odd_dir)
    assert_matches_sql(result, queries_sql.DEDUPLICATED_LINES_SQL, odd_dir, "documents")
