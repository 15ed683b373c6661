"""Jobs that publish, load and merge CSV deliveries."""

from __future__ import annotations

import itertools
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from accountwire.concurrency import map_concurrently
from accountwire.functions.times import DateTimePatterns
from accountwire.jobs.publish import run_feed
from accountwire.operators.joins import union_all
from accountwire.operators.latest import distinct_dates, latest_per_key
from accountwire.plans import landing
from accountwire.plans.contracts import current_accounts
from accountwire.schemas import (
    ACCOUNTS_SCHEMA,
    DATE,
    FEED_SCHEMAS,
    LANDING_LINES_SCHEMA,
    LONG,
    STRING,
    build_schema,
)
from accountwire.settings import Environment
from accountwire.sinks.tables import KeyedTable, overwrite_partitions
from accountwire.sinks.topics import Topic
from accountwire.sources.csv_files import (
    MalformedRecordsError,
    RecordCount,
    get_feed_path,
)
from accountwire.sources.records import CSV_DIALECT, STRICT_TIME_FORMATS, header_line
from accountwire.storage import materialize, scratch_folder, scratch_scope, touch

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
QUARANTINE_SCHEMA = StructType(
    [*LANDING_LINES_SCHEMA, *build_schema(status=STRING, bad_column=STRING)]
)

_POSITION_SCHEMA = build_schema(delivery_date=DATE, file_name=STRING, line_no=LONG)

# The text writer cannot add a header to each file. The CSV writer can, and with these options it
# writes a single column verbatim.
_RAW_LINE_CSV_OPTIONS = {
    **CSV_DIALECT,
    "sep": "\n",
    "quote": "",
    "escapeQuotes": "false",
}


@dataclass(frozen=True)
class DeliveryRun:
    """Result of processing one delivery: a run ID, or the reason nothing was published.

    Runs of the main job also report the number of ``events`` sent and record counts in ``feeds``.
    """

    delivery_date: date
    run_id: str | None = None
    failure: str | None = None
    events: int | None = None
    feeds: Mapping[str, RecordCount] = field(default_factory=dict)


def write_delivery_csvs(lines: DataFrame, root: str) -> dict[date, str]:
    """Write raw records to three CSV directories per delivery and return each delivery's CSV root.

    Each feed is written once, partitioned by delivery date. Every part file starts with the feed's
    header, regardless of how records are split across files.
    """
    spark = lines.sparkSession
    # CSV readers skip whitespace-only lines. Quoting preserves them as single-field records.
    line_text = F.regexp_replace("line_text", r"\A[\x00-\x20]+\z", '"$0"')

    def write_feed(feed: str) -> None:
        records = lines.filter((F.col("feed") == feed) & landing.is_record())
        raw_lines = records.select(
            "delivery_date", line_text.alias(header_line(FEED_SCHEMAS[feed]))
        )
        writer = raw_lines.write.partitionBy("delivery_date").options(
            **_RAW_LINE_CSV_OPTIONS, header=True
        )
        writer.csv(f"{root}/{feed}")

    map_concurrently(spark, write_feed, FEED_SCHEMAS)
    delivery_dates = distinct_dates(lines, "delivery_date")
    csv_roots = {day: f"{root}/{{feed}}/delivery_date={day}" for day in delivery_dates}
    for csv_root, feed in itertools.product(csv_roots.values(), FEED_SCHEMAS):
        # This also creates the directory for a feed with no records in the delivery.
        touch(spark, f"{get_feed_path(csv_root, feed)}/_SUCCESS")
    return csv_roots


def publish_deliveries(
    lines: DataFrame, topic: Topic, time_formats: DateTimePatterns = STRICT_TIME_FORMATS
) -> list[DeliveryRun]:
    """Run the main job once per delivery. A malformed record fails only its own delivery."""
    spark = lines.sparkSession

    def publish_delivery(delivery: tuple[date, str]) -> DeliveryRun:
        delivery_date, csv_root = delivery
        environment = Environment(
            "delivery", topic, csv_root=csv_root, csv_forms=time_formats
        )
        try:
            report = run_feed(spark, environment, delivery_date)
        except MalformedRecordsError as error:
            log.warning(
                "The delivery of %s was not published. %s", delivery_date, error
            )
            return DeliveryRun(
                delivery_date, failure=str(error), events=0, feeds=error.feeds
            )
        return DeliveryRun(
            delivery_date, report.run_id, events=report.events, feeds=report.feeds
        )

    with scratch_scope(spark):
        csv_roots = write_delivery_csvs(lines, scratch_folder(spark, "deliveries"))
        return map_concurrently(spark, publish_delivery, csv_roots.items())


@dataclass(frozen=True)
class LandingZone:
    """One typed table per feed and a quarantine table under ``root``, partitioned by delivery date.

    ``other_form`` flags loaded records that needed a fallback date/time format from ``forms``.
    """

    spark: SparkSession
    root: str
    forms: DateTimePatterns = STRICT_TIME_FORMATS
    check_headers: bool = True

    def load(self, lines: DataFrame) -> None:
        """Load complete deliveries, overwriting any existing partitions for their dates."""
        delivery_dates = distinct_dates(lines, "delivery_date")
        is_loaded = F.col("status") == landing.LOADED

        def write_table(table: tuple[str, DataFrame]) -> None:
            name, df = table
            df = df.select(self._schema(name).names)
            overwrite_partitions(
                df, f"{self.root}/{name}", "delivery_date", delivery_dates
            )

        with scratch_scope(self.spark):
            validated = landing.validate_records(lines, self.forms, self.check_headers)
            tables = {
                feed: records.filter(is_loaded) for feed, records in validated.items()
            }
            tables[QUARANTINE_TABLE] = union_all(
                records.filter(~is_loaded).select(QUARANTINE_SCHEMA.names)
                for records in validated.values()
            )
            map_concurrently(self.spark, write_table, tables.items())

    def read(self, table_name: str) -> DataFrame:
        """Read a feed table or ``quarantine``, with each record's source file and line number."""
        return self.spark.read.schema(self._schema(table_name)).parquet(
            f"{self.root}/{table_name}"
        )

    @staticmethod
    def _schema(table_name: str) -> StructType:
        if table_name == QUARANTINE_TABLE:
            return QUARANTINE_SCHEMA
        return StructType([*_POSITION_SCHEMA, *FEED_SCHEMAS[table_name]]).add(
            "other_form", BooleanType()
        )


class AccountTable:
    """A persisted table with one current row per account, maintained by upserting deliveries.

    ``origin`` is ``kept`` for rows untouched since the initial load, else ``updated`` or ``inserted``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType(
            [*ACCOUNTS_SCHEMA, *build_schema(origin=STRING, delivery_date=DATE)]
        )
        self._spark = spark
        self._table = KeyedTable(spark, path, schema, ["account_id"])

    def initialize(self, accounts: DataFrame) -> None:
        """Seed the table from an extract, unless it is already initialized."""
        initial_columns = {
            "origin": F.lit("kept"),
            "delivery_date": F.lit(None).cast(DATE),
        }
        self._table.merge(
            current_accounts(accounts).withColumns(initial_columns), version=0
        )

    def merge_deliveries(self, lines: DataFrame) -> None:
        """Upsert valid account records, one delivery at a time.

        An account's latest record replaces its entire row, unless that row is from a later
        delivery. This makes late and duplicate deliveries safe to merge.
        """
        records = landing.records(lines, "accounts")
        valid_records = records.filter("problem IS NULL AND account_id IS NOT NULL")
        with scratch_scope(self._spark):
            changes = materialize(
                latest_per_key(
                    valid_records.select(
                        *_POSITION_SCHEMA.names, *ACCOUNTS_SCHEMA.names
                    ),
                    ["delivery_date", "account_id"],
                    by=["file_name", "line_no"],
                )
            )
            for delivery_date in distinct_dates(changes, "delivery_date"):
                self._merge(changes.filter(F.col("delivery_date") == delivery_date))

    def _merge(self, changes: DataFrame) -> None:
        existing = self.read().selectExpr(
            "account_id", "origin AS was", "delivery_date AS as_of"
        )
        joined = changes.join(existing, "account_id", "left")
        upserts = joined.filter("as_of IS NULL OR as_of <= delivery_date")
        origin = F.expr("if(was IN ('kept', 'updated'), 'updated', 'inserted')")
        self._table.merge(
            upserts.withColumn("origin", origin), self._table.next_version()
        )

    def read(self) -> DataFrame:
        """Return the current row for each account."""
        return self._table.read()
