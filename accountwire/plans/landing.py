"""Validation of delivered CSV files, which arrive as one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.functions.times import DateTimePatterns
from accountwire.operators.joins import skew_join, union_all
from accountwire.schemas import FEED_SCHEMAS
from accountwire.sources.records import STRICT_TIME_FORMATS, header_line, parse_lines
from accountwire.storage import materialize

FILE_KEY = ["delivery_date", "feed", "file_name"]
LINE_KEY = [*FILE_KEY, "line_no"]
LOADED = "loaded"
BAD_HEADER = "bad_header"


def is_record() -> Column:
    """Return whether a line is a data record: any non-empty line after the first."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def _is_valid_header() -> Column:
    expected_headers = [
        F.when(F.col("feed") == feed, header_line(schema))
        for feed, schema in FEED_SCHEMAS.items()
    ]
    return (F.col("line_no") == 1) & (
        F.col("line_text") == F.coalesce(*expected_headers)
    )


def records(
    lines: DataFrame, feed: str, time_formats: DateTimePatterns = STRICT_TIME_FORMATS
) -> DataFrame:
    """Parse one feed's records into typed fields, plus ``problem`` and ``bad_column``."""
    feed_lines = lines.filter((F.col("feed") == feed) & is_record())
    return parse_lines(feed_lines, "line_text", FEED_SCHEMAS[feed], time_formats)


def validate_records(
    lines: DataFrame,
    time_formats: DateTimePatterns = STRICT_TIME_FORMATS,
    check_headers: bool = True,
) -> dict[str, DataFrame]:
    """Return each feed's :func:`records` with a validation ``status``.

    If ``check_headers`` is set, all records in a file without a valid header are rejected. The list
    of those files is materialized first. It is normally small, and materializing it lets Spark see
    its size and broadcast it instead of shuffling the lines.
    """
    if not check_headers:
        status = F.coalesce("problem", F.lit(LOADED))
        return {
            feed: records(lines, feed, time_formats).withColumn("status", status)
            for feed in FEED_SCHEMAS
        }
    files = lines.groupBy(FILE_KEY).agg(
        (~F.bool_or(_is_valid_header())).alias("is_headless")
    )
    flagged_lines = skew_join(
        lines, materialize(files.filter("is_headless")), FILE_KEY, "left"
    )
    has_bad_header = F.isnotnull("is_headless")
    validation_cols = {
        "status": F.when(has_bad_header, BAD_HEADER).otherwise(
            F.coalesce("problem", F.lit(LOADED))
        ),
        "bad_column": F.when(~has_bad_header, F.col("bad_column")),
    }
    return {
        feed: records(flagged_lines, feed, time_formats).withColumns(validation_cols)
        for feed in FEED_SCHEMAS
    }


def validate_files_strictly(lines: DataFrame) -> DataFrame:
    """Report whether each file passes strict validation, and its first malformed line."""

    def validate_feed_lines(feed: str) -> DataFrame:
        parsed = parse_lines(
            lines.filter(F.col("feed") == feed), "line_text", FEED_SCHEMAS[feed]
        )
        return parsed.select(
            *FILE_KEY,
            is_record().alias("is_record"),
            F.when(is_record() & F.isnotnull("problem"), F.col("line_no")).alias(
                "bad_line"
            ),
            _is_valid_header().alias("is_header"),
        )

    files = (
        union_all(map(validate_feed_lines, FEED_SCHEMAS))
        .groupBy(FILE_KEY)
        .agg(
            F.count_if("is_record").alias("record_count"),
            F.count("bad_line").alias("malformed_count"),
            F.min("bad_line").alias("first_bad_line"),
            F.bool_or("is_header").alias("header_ok"),
        )
    )
    return files.withColumn("accepted", F.expr("header_ok AND malformed_count = 0"))
