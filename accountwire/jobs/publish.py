"""The daily job that publishes the contract feed, and its variants."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountwire.jobs.outbox import Outbox
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.envelope import Envelope, order_by_page
from accountwire.operators.fragments import FRAGMENT_BYTES
from accountwire.operators.joins import skew_join
from accountwire.operators.observing import ObservedDataFrame
from accountwire.plans import changes, contracts, regression
from accountwire.plans.contracts import BucketLayout
from accountwire.schemas import Extract
from accountwire.settings import Environment
from accountwire.sinks.tables import quarantine_rows
from accountwire.sinks.topics import FolderTopic, Topic
from accountwire.sources.csv_files import (
    ObservedRecords,
    RecordCount,
    load_csv_extract,
    scan_csv_extract,
)
from accountwire.sources.tables import get_bucket_counts, read_catalog_extract
from accountwire.storage import materialize, scratch_scope

log = logging.getLogger(__name__)

# Spark stores a string in a single Java array of under 2 GiB and needs headroom to grow it.
LARGEST_EVENT_BYTES = 1 << 30


class EventTooLarge(ValueError):
    """Raised when an account has too many relations and addresses to fit in a single message."""


class MissingExtract(LookupError):
    """Raised when the input has no extract for a required load date."""


def new_run_id() -> str:
    """Generate a unique ID that identifies a run's log lines and output batch."""
    return f"run-{uuid.uuid4()}"


def parse_load_date(value: date | str | None) -> date:
    """Parse a load date from a date or YYYY-MM-DD string, rejecting anything else."""
    if isinstance(value, date):
        return value
    try:
        parsed = date.fromisoformat(value or "")
    except ValueError:
        parsed = None
    if parsed is None or parsed.isoformat() != value:
        raise ValueError(
            f"The load date must be a date like 2025-06-30, not {value!r}."
        )
    return parsed


@dataclass(frozen=True)
class FeedOptions:
    """Options for publishing the feed. By default, every account row is published unchanged."""

    deduplicate: bool = False
    active_only: bool = False
    mask_secret: str | None = field(default=None, repr=False)
    page_size: int | None = None

    def select(self, extract: Extract) -> Extract:
        """Apply the configured deduplication, filtering and masking to ``extract``."""
        if self.deduplicate:
            extract = contracts.deduplicate_extract(extract)
        if self.active_only:
            extract = extract.active_only()
        if self.mask_secret is not None:
            extract = contracts.mask_extract(extract, self.mask_secret)
        return extract

    @property
    def can_use_buckets(self) -> bool:
        """Whether every join in the run can handle hot keys in bucketed tables."""
        return self.page_size is None and not self.deduplicate

    def messages(
        self,
        extract: Extract,
        envelope: Envelope = CONTRACT_ENVELOPE,
        placement: BucketLayout = BucketLayout(),
    ) -> DataFrame:
        """Build the messages for ``extract`` with these options applied."""
        envelope = replace(envelope, always_paged=True)
        extract = self.select(extract)
        return contracts.build_contract_messages(
            extract, envelope, self.page_size, placement
        )

    def refuse_huge_events(
        self, extract: Extract, envelope: Envelope = CONTRACT_ENVELOPE
    ) -> None:
        """Raise :class:`EventTooLarge` if an unpaged payload would exceed ``LARGEST_EVENT_BYTES``."""
        if self.page_size is not None:
            return
        event_sizes = contracts.compute_event_sizes(self.select(extract), envelope.zone)
        if oversized := event_sizes.filter(
            F.col("payload_bytes") > LARGEST_EVENT_BYTES
        ).first():
            raise EventTooLarge(
                f"The event of account {oversized.account_id} would have {oversized.payload_bytes} bytes. "
                "Nothing was sent; publish in pages, with --page-size."
            )


def read_input(spark: SparkSession, environment: Environment) -> Extract:
    """Read the environment's catalog tables, or strictly validated CSVs if no database is set."""
    if environment.database:
        return read_catalog_extract(spark, environment.database)
    return load_csv_extract(spark, environment.csv_root, environment.csv_forms)


@dataclass(frozen=True)
class RunReport:
    """A run's ID and, for single-pass runs, its observed metrics.

    ``feeds`` applies to CSV input only. Stages retried after executor loss are counted again.
    """

    run_id: str
    events: int | None = None
    value_bytes: int | None = None
    feeds: Mapping[str, RecordCount] = field(default_factory=dict)


@dataclass(frozen=True)
class _FeedRun:
    """One run of the daily job, optionally filtered to the load date ``only_date``."""

    spark: SparkSession
    environment: Environment
    options: FeedOptions
    only_date: date | None

    def _dated(self, extract: Extract) -> Extract:
        return extract if self.only_date is None else extract.on_date(self.only_date)

    def checked_input(self) -> Extract:
        return self._dated(read_input(self.spark, self.environment))

    def messages(self) -> DataFrame:
        """Validate the input up front and return messages that can be sent as they are built."""
        database = self.environment.database
        envelope = self.environment.envelope
        extract = self.checked_input()
        bucket_layout = BucketLayout()
        if not self.environment.topic.atomic:
            self.options.refuse_huge_events(extract, envelope)
        if database and self.options.can_use_buckets:
            if bucket_counts := get_bucket_counts(self.spark, database):
                extract = self._dated(
                    read_catalog_extract(self.spark, database, in_buckets=True)
                )
                bucket_layout = BucketLayout.of(extract, bucket_counts)
        return self.options.messages(extract, envelope, bucket_layout)

    def send_in_one_pass(
        self, topic: FolderTopic, batch: str, run_id: str
    ) -> RunReport:
        """Validate and count records while staging events, and commit only if validation passes."""
        environment, records = self.environment, None
        if environment.database:
            messages = self.messages()
        else:
            scans = scan_csv_extract(
                self.spark, environment.csv_root, environment.csv_forms
            )
            records = ObservedRecords(scans)
            messages = self.options.messages(
                self._dated(records.extract), environment.envelope
            )
        total_bytes = F.coalesce(F.sum(F.octet_length("value")), F.lit(0))
        observed = ObservedDataFrame(
            messages, F.count("*").alias("events"), total_bytes.alias("value_bytes")
        )
        with topic.staged(observed.rows, batch):
            feed_counts = {} if records is None else records.refuse_malformed()
        return RunReport(run_id, **observed.totals(), feeds=feed_counts)


def run_feed(
    spark: SparkSession,
    environment: Environment,
    load_date: date | str,
    options: FeedOptions = FeedOptions(),
    only_load_date: bool = False,
    outbox_dir: str | None = None,
) -> RunReport:
    """Publish one keyed JSON event per account row to the environment's topic.

    The entire input is read, including late-arriving rows. For tables with several extracts,
    ``only_load_date`` filters it to ``load_date``. With ``outbox_dir``, the load date is published
    exactly once: a rerun resumes an interrupted run and is a no-op after completion.

    A malformed CSV record fails the run before anything is published. A folder topic can stage its
    batch, so an unpaged run to it reads each file once; other runs validate the files first.
    """
    load_date = parse_load_date(load_date)
    run_id = new_run_id()
    log.info(
        "Starting %s in environment %s for load date %s",
        run_id,
        environment.name,
        load_date,
    )

    run = _FeedRun(spark, environment, options, load_date if only_load_date else None)
    topic = environment.topic
    batch = f"{load_date}-{run_id}"
    report = RunReport(run_id)
    is_paged = options.page_size is not None
    with scratch_scope(spark):
        try:
            if outbox_dir is not None:
                outbox = Outbox(spark, outbox_dir, f"{load_date}-{environment.name}")
                outbox.publish(run.messages, topic)
            elif isinstance(topic, FolderTopic) and not is_paged:
                report = run.send_in_one_pass(topic, batch, run_id)
            elif is_paged and not topic.atomic:
                topic.send(order_by_page(materialize(run.messages())), batch)
            else:
                topic.send(run.messages(), batch)
        except (Py4JJavaError, PySparkException):
            # Atomic topics never expose partial output, so the size check is deferred until a failure.
            if topic.atomic:
                options.refuse_huge_events(run.checked_input(), environment.envelope)
            raise
    log.info("Finished: %s", report)
    return report


def batch_load_date() -> Column:
    """Parse the load date from the batch name of messages :func:`run_feed` wrote to a folder topic."""
    return F.substring("batch", 1, len("yyyy-MM-dd")).cast("date")


def read_extract_pair(
    spark: SparkSession, environment: Environment, old_date: date, new_date: date
) -> tuple[Extract, Extract, BucketLayout | None]:
    """Return the extracts for two load dates, and their bucket layout if the tables are bucketed."""
    database = environment.database
    if database and (bucket_counts := get_bucket_counts(spark, database)):
        tables = read_catalog_extract(spark, database, in_buckets=True)
        old = tables.on_date(old_date)
        new = tables.on_date(new_date)
        return old, new, BucketLayout.of_both(old, new, bucket_counts)
    tables = read_input(spark, environment)
    return tables.on_date(old_date), tables.on_date(new_date), None


def publish_changes(
    old: Extract,
    new: Extract,
    topic: Topic,
    envelope: Envelope = CONTRACT_ENVELOPE,
    placement: BucketLayout | None = None,
) -> DataFrame:
    """Publish new and updated contracts, and tombstones for deleted ones.

    Returns the ``key``, ``value`` and ``change_kind`` of each message sent.
    """
    with scratch_scope(new.accounts.sparkSession) as materialize_in_outer_scope:
        changed = materialize(changes.find_changed_contracts(old, new, placement))
        changed_extract = changes.prune_to_changed_contracts(changed, new)
        messages = materialize_in_outer_scope(
            changes.build_change_messages(changed_extract, envelope)
        )
    topic.send(messages, new_run_id())
    return messages


def run_changes(
    spark: SparkSession, environment: Environment, old_date: date, new_date: date
) -> dict[str, int]:
    """Publish the changes between two load dates and return counts by change kind.

    A date without accounts is rejected, as every contract would appear inserted or deleted.
    """
    with scratch_scope(spark):
        old, new, bucket_layout = read_extract_pair(
            spark, environment, old_date, new_date
        )
        for load_date, extract in ((old_date, old), (new_date, new)):
            if extract.accounts.isEmpty():
                raise MissingExtract(
                    f"The input has no accounts of load date {load_date}."
                )
        published = publish_changes(
            old, new, environment.topic, environment.envelope, bucket_layout
        )
        return dict(published.groupBy("change_kind").count().collect())


def reconcile_topic(
    extract: Extract,
    retained: DataFrame,
    topic: Topic,
    envelope: Envelope = CONTRACT_ENVELOPE,
) -> DataFrame:
    """Reconcile a topic's ``retained`` messages with the extract.

    Use this to recover from lost runs or a faulty release, which diffing two extracts cannot detect.
    Sends only keys whose latest message is incorrect or missing, and returns their comparison rows.
    ``retained`` is an archive of the topic or the result of ``KafkaTopic.read``.
    """
    retained = retained.withColumnsRenamed({"key": "msg_key", "value": "msg_value"})
    outdated = materialize(regression.find_outdated_keys(extract, retained))
    with scratch_scope(outdated.sparkSession):
        topic.send(
            regression.build_correction_messages(extract, outdated, envelope),
            new_run_id(),
        )
    return outdated


def publish_within_limit(
    extract: Extract,
    topic: Topic,
    oversize_dir: str,
    limit: int,
    envelope: Envelope = CONTRACT_ENVELOPE,
    fragment_bytes: int = FRAGMENT_BYTES,
) -> DataFrame:
    """Publish events with payloads of at most ``limit`` bytes and quarantine the rest in full.

    Sizes are computed from flat rows before any event is built, and oversized events are stored as
    fragments (see :func:`~accountwire.plans.contracts.build_event_fragments`), so no account can
    fail the run. Returns each event's ``key``, ``element_count``, ``payload_bytes`` and ``route``.
    """
    size = F.col("payload_bytes")
    run_id = new_run_id()
    event_sizes = materialize(contracts.compute_event_sizes(extract, envelope.zone))
    with scratch_scope(event_sizes.sparkSession):
        oversized = contracts.prune_to_accounts(
            extract._replace(accounts=event_sizes.filter(size > limit))
        )
        quarantine_rows(
            contracts.build_event_fragments(oversized, envelope, fragment_bytes),
            oversize_dir,
            run_id,
        )
    excluded_accounts = (
        event_sizes.groupBy("account_id")
        .agg(F.min(size).alias("payload_bytes"))
        .filter(size > limit)
    )
    relations = skew_join(extract.relations, excluded_accounts, ["account_id"], "anti")
    publishable = Extract(
        event_sizes.filter(size <= limit), relations, extract.addresses
    )
    topic.send(contracts.build_contract_messages(publishable, envelope), run_id)
    route = F.when(size <= limit, "topic").otherwise("oversize").alias("route")
    return event_sizes.select(
        F.col("account_id").alias("key"), "element_count", size, route
    )
