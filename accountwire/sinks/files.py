"""Writers for CSV and JSON Lines folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.concurrency import map_concurrently
from accountwire.functions.text import null_if_empty, replace_line_breaks
from accountwire.functions.times import UTC
from accountwire.schemas import STRING, Extract
from accountwire.sources.records import CSV_DIALECT, MULTI_LINE_OPTIONS
from accountwire.storage import replacing, require_replaceable

# Multiline CSV files are not splittable across tasks, so cap the records per file.
MULTI_LINE_RECORDS = 1_000_000


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, multi_line: bool = False
) -> None:
    """Overwrite ``path`` with CSV files in the feeds' dialect, each with a header.

    Line breaks become spaces to keep files splittable, unless ``multi_line`` preserves them in
    quoted fields. Empty strings become null and timestamps are truncated to milliseconds; other
    values are unchanged. ``single_file`` writes with one task and is meant for small fixtures. A
    previous export is archived in ``_replaced``. Raises if the folder contains anything else.
    """
    require_replaceable(df.sparkSession, path, "csv")

    def normalize_string(col_name: str) -> Column:
        return null_if_empty(
            F.col(col_name) if multi_line else replace_line_breaks(col_name, " ")
        )

    normalized_df = df.withColumns(
        {f.name: normalize_string(f.name) for f in df.schema if f.dataType == STRING}
    )
    writer = (
        normalized_df.repartition(1) if single_file else normalized_df
    ).write.mode("append")
    if multi_line:
        writer = writer.options(
            **MULTI_LINE_OPTIONS, maxRecordsPerFile=MULTI_LINE_RECORDS
        )
    with replacing(df.sparkSession, path) as output_path:
        writer.options(**CSV_DIALECT, header=True, timeZone=UTC).csv(output_path)


def write_csv_extract(
    extract: Extract, root: str, single_file: bool = False, multi_line: bool = False
) -> None:
    """Overwrite the three feed folders under ``root``, first checking that all are replaceable."""
    spark = extract.accounts.sparkSession
    jobs = [(df, f"{root}/{feed}") for feed, df in extract.feeds()]
    for _, path in jobs:
        require_replaceable(spark, path, "csv")
    map_concurrently(spark, lambda job: write_csv(*job, single_file, multi_line), jobs)


def write_json_lines(df: DataFrame, json_col: str, path: str) -> None:
    """Write the non-null JSON strings in ``json_col`` to the new folder ``path``, one per line.

    Raw line breaks are replaced with tabs. Both are legal between JSON tokens and illegal inside
    strings, so valid JSON keeps its value and malformed JSON stays malformed.
    """
    line = replace_line_breaks(json_col, "\t")
    df.filter(F.isnotnull(json_col)).select(line).write.text(path)
