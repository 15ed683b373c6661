"""WARC archives: writing pages, making whole-file gzip seekable, and reading records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the
start. Normalisation decompresses the stream once and rewrites each record as a separate gzip
member, with a sidecar index of member offsets. Any task can then fetch any record.

Tasks open archives through PyArrow, so a folder may be on a shared disk, HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.llm.tables import releasing_shuffles, stored
from accountwire.llm.texts import text_or_empty
from accountwire.operators.joins import skew_join
from accountwire.storage import qualify_path

MIN_REVISIT_BYTES = 100
RECORDS_PER_ARCHIVE = 50_000
INDEX_SUFFIX = ".idx"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# WARC header fields exposed as columns by the index and the reader.
HEADER_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}

_CRLF = "\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_INDEX_SCHEMA = ", ".join(
    [
        "archive string, offset long, length long",
        *map("{} string".format, HEADER_FIELDS),
    ]
)

Batches = Iterator[pa.RecordBatch]


def record_id(page_id: Column) -> Column:
    """Build a record id: a version 8 UUID whose first and last groups encode the 64-bit page id."""
    hex_digits = F.lower(F.lpad(F.hex(page_id.cast("long")), 16, "0"))
    return F.regexp_replace(
        hex_digits, "(.{4})(.{12})", "<urn:uuid:0000$1-0000-8000-8000-$2>"
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a ``record_id`` value. Null or any other id returns null."""
    hex_digits = F.regexp_replace(
        record_id, r"^<urn:uuid:0000(\w{4})-0000-8000-8000-(\w{12})>$", "$1$2"
    )
    return F.when(
        F.length(hex_digits) == 16, F.conv(hex_digits, 16, -10).try_cast("long")
    )


def _format_header_lines(*fields: tuple[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_CRLF))
        for name, value in fields
    )
    return F.concat_ws("", *lines, F.lit(_CRLF))


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row of ``pages_df`` (``page_id``, ``url``, ``html``) to a new folder.

    Each archive is a single gzip stream, which is compact for transfer. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the smallest page id gets a response record and
    the others get revisit records that refer to it.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Control
    characters and spaces in URLs become ``%20``. Duplicate rows produce duplicate records, and rows
    with a null id are dropped. Other columns are ignored, and empty input produces no records.
    """
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    df = pages_df.filter(F.isnotnull("page_id")).select(
        "page_id", url.alias("url"), text_or_empty("html").alias("html")
    )
    df = df.withColumns(
        {"digest": F.sha2("html", 256), "bytes": F.octet_length("html")}
    )
    large_by_digest = df.filter(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
    duplicates_df = large_by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates_df = stored(duplicates_df.filter("copies > 1").drop("copies"))
    df = skew_join(df, duplicates_df.hint("shuffle_hash"), ["digest"], "left")

    is_revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http_header = _format_header_lines(
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.col("bytes")),
    )
    http_header = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}"), http_header)
    body = F.when(is_revisit, "").otherwise(F.col("html"))
    warc_header = _format_header_lines(
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("page_id"))),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Profile", F.when(is_revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(is_revisit, record_id(F.col("original")))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(http_header) + F.octet_length(body)),
    )
    records_df = df.select(
        F.concat(F.lit(f"WARC/1.1{_CRLF}"), warc_header, http_header, body)
    )
    options = {
        "maxRecordsPerFile": records_per_archive,
        "zlib.compress.level": "BEST_SPEED",
    }
    with releasing_shuffles(pages_df.sparkSession):
        records_df.write.options(**options).text(
            output_dir, compression="gzip", lineSep=2 * _CRLF
        )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a file system and path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{rest}"
    )


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failed tasks publish no partial file."""
    file_system, path = _resolve_filesystem(uri)
    parent_dir, name = posixpath.split(path)
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    file_system.create_dir(parent_dir)
    sink = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_COPY_BUFFER_BYTES
    )
    try:
        with sink:
            yield sink
    except Exception:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and parsed fields, or ``None`` at end of stream."""
    line = stream.readline(_COPY_BUFFER_BYTES)
    while line.isspace():
        line = stream.readline(_COPY_BUFFER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    lines, fields, name = [line], {}, ""
    while not (line := stream.readline()).isspace():
        if not line:
            raise EOFError("a header is cut off")
        lines.append(line)
        text = line.decode(errors="replace")
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return b"".join([*lines, line]), fields


def split_members(stream: BinaryIO, sink: BinaryIO, level: int) -> Iterator[dict]:
    """Write each record of a decompressed stream as a gzip member and yield its index entry."""
    while parsed := _read_header(stream):
        header, fields = parsed
        offset = sink.tell()
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record has no valid Content-Length")
        sink.write(compressor.compress(header))
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, _COPY_BUFFER_BYTES))):
                raise EOFError("a record is cut off")
            sink.write(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        sink.write(compressor.compress(2 * _CRLF.encode()) + compressor.flush())
        header_values = {
            column: fields.get(name) for column, name in HEADER_FIELDS.items()
        }
        yield {"offset": offset, "length": sink.tell() - offset, **header_values}


def _normalise_archive(source_uri: str, output_dir: str, level: int) -> dict:
    stem = posixpath.basename(source_uri).split(".")[0]
    name = f"{stem}-{hashlib.sha256(source_uri.encode()).hexdigest()[:8]}.warc.gz"
    file_system, path = _resolve_filesystem(source_uri)
    record_count = 0
    # The index is published last, so it never points to a missing archive.
    with (
        _open_atomic_output(f"{output_dir}/{name}{INDEX_SUFFIX}") as index_file,
        _open_atomic_output(f"{output_dir}/{name}") as sink,
        file_system.open_input_stream(
            path, compression=None, buffer_size=_COPY_BUFFER_BYTES
        ) as raw,
    ):
        try:
            for entry in split_members(
                gzip.GzipFile(fileobj=raw, mode="rb"), sink, level
            ):
                index_file.write(
                    json.dumps({"archive": name, **entry}).encode() + b"\n"
                )
                record_count += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            raise ValueError(
                f"{source_uri} is damaged after {record_count} records: {error}"
            ) from error
        size = sink.tell()
    return {
        "source": source_uri,
        "archive": name,
        "records": record_count,
        "bytes": size,
    }


def normalise_archives(
    spark: SparkSession, source_dir: str, output_dir: str, level: int = 4
) -> DataFrame:
    """Rewrite the ``.gz`` archives under ``source_dir`` to ``output_dir`` with sidecar indexes.

    Returns one row per archive: ``source``, the new ``archive`` name, ``records`` and ``bytes``.
    Record bytes and order are preserved regardless of the input's gzip member boundaries. Records
    are streamed, so they can be any size. An empty archive produces an empty archive; a corrupt one
    fails the job with an error that names it. Task retries are idempotent.
    """
    output_uri = qualify_path(spark, output_dir)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.gz", recursiveFileLookup=True
    )

    def normalise_partition(batches: Batches) -> Batches:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_archive(path, output_uri, level)]
                )

    schema = "source string, archive string, records long, bytes long"
    return stored(
        reader.load(source_dir).select("path").mapInArrow(normalise_partition, schema)
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all sidecar indexes: ``archive``, ``offset``, ``length`` and the main header fields."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(archive_dir)


def _extract_payload(member: bytes) -> bytes:
    """Return a record's content block, stripping the HTTP header if it is an HTTP message."""
    with gzip.GzipFile(fileobj=pa.BufferReader(member), mode="rb") as stream:
        _, fields = _read_header(stream)
        block = stream.read()[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(2 * _CRLF.encode())[2] if is_http else block


def read_records(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Add a ``payload`` column to rows from ``read_index``. Revisit records have an empty payload.

    Records are fetched by offset, so filter the index first to read only a subset.
    """
    root = qualify_path(index_df.sparkSession, archive_dir)
    columns = index_df.columns

    def fetch_payloads(batches: Batches) -> Batches:
        for batch in batches:
            locations = zip(
                *(batch[name].to_pylist() for name in ("archive", "offset", "length"))
            )
            payloads, buffered_bytes, emitted_rows = [], 0, 0
            for archive, members in groupby(locations, itemgetter(0)):
                file_system, path = _resolve_filesystem(f"{root}/{archive}")
                with file_system.open_input_file(path) as file:
                    for _, offset, length in members:
                        payloads.append(_extract_payload(file.read_at(length, offset)))
                        buffered_bytes += len(payloads[-1])
                        if buffered_bytes >= _BATCH_BYTES or emitted_rows + len(
                            payloads
                        ) == len(batch):
                            rows = batch.slice(emitted_rows, len(payloads))
                            yield rows.append_column(
                                "payload", pa.array(payloads, pa.binary())
                            )
                            payloads, buffered_bytes, emitted_rows = (
                                [],
                                0,
                                emitted_rows + len(payloads),
                            )

    return index_df.mapInArrow(
        fetch_payloads, index_df.select(*columns, F.lit(b"").alias("payload")).schema
    )
