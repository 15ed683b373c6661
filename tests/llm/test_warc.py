"""Tests that WARC archives are lossless and support reads by offset after normalisation."""

from __future__ import annotations

import gzip
import json
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from accountwire.llm import queries, queries_sql, warc
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic records as another tool might write them, one with a folded header line.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: 14\r\n\r\n"
    + b"\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def read_warc_records(spark, archive_dir: Path) -> list:
    records_df = warc.read_records(
        warc.read_index(spark, str(archive_dir)), str(archive_dir)
    )
    return records_df.withColumn(
        "page_id", warc.parse_page_id(F.col("record_id"))
    ).collect()


def test_normalise_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    source = tmp_path / "in coming%20"
    target = tmp_path / "seek able"
    source.mkdir()
    stream = b"".join(THIRD_PARTY_RECORDS)
    (source / "whole.warc.gz").write_bytes(gzip.compress(stream))
    (source / "cut.warc.gz").write_bytes(
        gzip.compress(stream[:77]) + gzip.compress(stream[77:])
    )
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))
    for _ in range(2):
        summaries = warc.normalise_archives(spark, str(source), str(target)).collect()
        assert (
            sorted(row.records for row in summaries) == [0, 3, 3]
            and len(list(target.iterdir())) == 6
        )
    for archive in (row.archive for row in summaries if row.records):
        data = (target / archive).read_bytes()
        index = map(json.loads, (target / f"{archive}.idx").read_text().splitlines())
        members = [data[entry["offset"] :][: entry["length"]] for entry in index]
        assert [
            zlib.decompress(member, 31) for member in members
        ] == THIRD_PARTY_RECORDS
        assert b"".join(members) == data
    resource_index_df = warc.read_index(spark, str(target)).filter(
        "record_type = 'resource'"
    )
    assert [
        row.payload
        for row in warc.read_records(resource_index_df, str(target)).collect()
    ] == [b"\r\n\r\nWARC/1.0\r\n"] * 2


@pytest.mark.parametrize(
    "content",
    [gzip.compress(THIRD_PARTY_RECORDS[0][:-7]), gzip.compress(b"junk"), b"junk"],
)
def test_corrupt_archive_raises_with_filename_and_writes_no_output(
    spark, tmp_path, content
):
    (tmp_path / "broken.gz").write_bytes(content)
    with pytest.raises(Exception, match="broken.gz is damaged"):
        warc.normalise_archives(spark, str(tmp_path), str(tmp_path / "out"))
    assert not list((tmp_path / "out").iterdir())


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, THIRD_PARTY_RECORDS[0].decode(), "é" * 5_000_000]
    rows = [
        (n, "http://example.org/a b\r\nX: y" if n else None, text)
        for n, text in enumerate(texts)
    ]
    rows += [
        (-(2**63), "u", "lowest"),
        (2**63 - 1, "u", "highest"),
        rows[3],
        (None, "u", "lost"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA)
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "whole"), records_per_archive=5)
    for archive in (tmp_path / "whole").glob("*.gz"):
        decompressor = zlib.decompressobj(31)
        assert decompressor.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
        assert not decompressor.unused_data
    warc.normalise_archives(spark, str(tmp_path / "whole"), str(tmp_path / "seekable"))
    records = read_warc_records(spark, tmp_path / "seekable")
    assert sorted((r.page_id, r.payload) for r in records) == sorted(
        (page_id, (html or "").encode()) for page_id, _, html in rows[:-1]
    )
    assert {r.target_uri for r in records} == {
        "about:blank",
        "u",
        "http://example.org/a%20b%20%20X:%20y",
    }


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, tmp_path
):
    texts = ["é" * 50, "x" * 99, None, "", "x" * 99, "é" * 50, "é" * 50]
    rows = [(5 - n, None, text) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = sorted(queries.archived_pages(spark, str(tmp_path)).collect())
    assert [
        (r.page_id, r.payload_bytes, r.refers_to)
        for r in actual
        if r.record_type == "revisit"
    ] == [(0, 100, -1), (5, 100, -1)]
    assert [r.page_id for r in actual if r.record_type == "response"] == [
        -1,
        1,
        2,
        3,
        4,
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_archived_pages_query_matches_sql(spark, sample_dir):
    result_df = queries.archived_pages(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES_SQL, sample_dir, "pages")
