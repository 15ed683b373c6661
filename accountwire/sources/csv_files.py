"""CSV readers with strict schema validation."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accountwire.functions.times import DateTimePatterns
from accountwire.operators.joins import union_all
from accountwire.operators.observing import ObservedDataFrame
from accountwire.schemas import FEED_SCHEMAS, Extract
from accountwire.sources.records import (
    MULTI_LINE_OPTIONS,
    SPLIT_OPTIONS,
    STRICT_TIME_FORMATS,
    apply_types,
    build_string_schema_ddl,
)


class RecordCount(NamedTuple):
    """Total and malformed record counts for a feed."""

    records: int = 0
    malformed: int = 0


class MalformedRecordsError(ValueError):
    """Raised when a strict read finds records that do not match the declared schema."""

    def __init__(self, feeds: Mapping[str, RecordCount]) -> None:
        self.feeds = feeds
        self.counts = {
            feed: count.malformed for feed, count in feeds.items() if count.malformed
        }
        summary = ", ".join(f"{count} in {feed}" for feed, count in self.counts.items())
        super().__init__(f"Malformed records: {summary}.")


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    check_header: bool = False,
    forms: DateTimePatterns = STRICT_TIME_FORMATS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV records, flagging errors in ``problem`` and ``bad_column`` and skipping blank lines.

    The first line of each file is its header. With ``check_header``, the read fails if the header
    does not match the schema; otherwise fields are mapped by position. With ``multi_line``, quoted
    fields may contain line breaks, and each file is read by a single task.
    """
    reader = spark.read.schema(build_string_schema_ddl(schema)).options(
        **SPLIT_OPTIONS,
        header=True,
        enforceSchema=not check_header,
        columnPruning=False,
    )
    reader = reader.options(**MULTI_LINE_OPTIONS) if multi_line else reader
    return apply_types(reader.csv(path), schema, forms)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    check_header: bool = False,
    forms: DateTimePatterns = STRICT_TIME_FORMATS,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV lazily. Actions fail on malformed records regardless of the columns selected."""
    error_message = F.concat_ws(
        " ", F.lit(f"Malformed record in {path}:"), "problem", "bad_column"
    )
    validity_check = F.assert_true(F.isnull("problem"), error_message).isNull()
    parsed_df = scan_csv(spark, path, schema, check_header, forms, multi_line)
    return parsed_df.filter(validity_check).select(schema.names)


def get_feed_path(root: str, feed: str) -> str:
    """Return a feed's path: substitute ``{feed}`` in ``root`` if present, else append the name."""
    return root.replace("{feed}", feed) if "{feed}" in root else f"{root}/{feed}"


def read_csv_extract(
    spark: SparkSession, root: str, forms: DateTimePatterns = STRICT_TIME_FORMATS
) -> Extract:
    """Lazily read the three feed folders under ``root`` with strict validation."""
    return Extract(
        *(
            read_csv(spark, get_feed_path(root, feed), FEED_SCHEMAS[feed], forms=forms)
            for feed in FEED_SCHEMAS
        )
    )


def _require_well_formed(feeds: dict[str, RecordCount]) -> dict[str, RecordCount]:
    if any(count.malformed for count in feeds.values()):
        raise MalformedRecordsError(feeds)
    return feeds


def refuse_malformed(records: Mapping[str, DataFrame]) -> dict[str, RecordCount]:
    """Count the records of all feeds in one job, and raise if any is malformed."""
    validation_df = union_all(
        df.select(F.lit(feed).alias("feed"), "problem") for feed, df in records.items()
    )
    count_rows = (
        validation_df.groupBy("feed").agg(F.count("*"), F.count("problem")).collect()
    )
    counts_by_feed = {feed: RecordCount(*counts) for feed, *counts in count_rows}
    return _require_well_formed(
        {feed: counts_by_feed.get(feed, RecordCount()) for feed in records}
    )


class ObservedRecords:
    """Collects record counts as observed metrics of the consuming job, avoiding an extra scan.

    The job must not publish output derived from ``extract`` until :meth:`refuse_malformed` returns.
    """

    def __init__(self, records: Mapping[str, DataFrame]) -> None:
        metrics = F.count("*").alias("records"), F.count("problem").alias("malformed")
        self._feeds = {
            feed: ObservedDataFrame(records[feed], *metrics) for feed in FEED_SCHEMAS
        }
        self.extract = Extract(
            *(self._feeds[f].rows.select(FEED_SCHEMAS[f].names) for f in FEED_SCHEMAS)
        )

    def refuse_malformed(self) -> dict[str, RecordCount]:
        """Return per-feed counts, or raise if any record was malformed. Call after the job has run."""
        return _require_well_formed(
            {
                feed: RecordCount(**observed.totals())
                for feed, observed in self._feeds.items()
            }
        )


def scan_csv_extract(
    spark: SparkSession,
    root: str,
    forms: DateTimePatterns = STRICT_TIME_FORMATS,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Read each feed folder under ``root`` with :func:`scan_csv`, keyed by feed name."""
    return {
        feed: scan_csv(
            spark, get_feed_path(root, feed), schema, forms=forms, multi_line=multi_line
        )
        for feed, schema in FEED_SCHEMAS.items()
    }


def load_csv_extract(
    spark: SparkSession,
    root: str,
    forms: DateTimePatterns = STRICT_TIME_FORMATS,
    multi_line: bool = False,
) -> Extract:
    """Read the three feed folders and eagerly validate every field.

    Raises :class:`MalformedRecordsError` up front, so a job cannot fail on malformed input after it
    starts publishing. Validation writes nothing, so it leaves no unmasked copy of the data.
    """
    feed_dfs = scan_csv_extract(spark, root, forms, multi_line)
    refuse_malformed(feed_dfs)
    return Extract(
        *(df.select(FEED_SCHEMAS[feed].names) for feed, df in feed_dfs.items())
    )
