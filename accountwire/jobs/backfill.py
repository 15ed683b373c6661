"""Backfill the event archive from historical extracts."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import SparkSession

from accountwire.concurrency import map_concurrently
from accountwire.layout import CONTRACT_ENVELOPE
from accountwire.operators.envelope import Envelope
from accountwire.operators.latest import distinct_dates
from accountwire.plans.contracts import build_contract_messages
from accountwire.schemas import DATE, Extract
from accountwire.sinks.tables import BatchTable
from accountwire.sinks.topics import MESSAGE_SCHEMA
from accountwire.storage import scratch_scope

log = logging.getLogger(__name__)


def event_archive(spark: SparkSession, path: str) -> BatchTable:
    """Return the archive of keys and JSON events at ``path``, partitioned by ``load_date``."""
    return BatchTable(spark, path, MESSAGE_SCHEMA, "load_date", DATE)


def backfill(
    history: Extract,
    archive: BatchTable,
    redo: Iterable[date] = (),
    envelope: Envelope = CONTRACT_ENVELOPE,
) -> list[date]:
    """Archive each load date in ``history`` that is not yet fully archived or is in ``redo``.

    Each date is built from its own rows and written independently, so an interrupted run loses only
    the dates in progress. Returns the dates that were written.
    """
    redo = set(redo)
    load_dates = distinct_dates(history.accounts, "load_date")
    pending_dates = [
        load_date
        for load_date in load_dates
        if load_date in redo or not archive.has(load_date)
    ]

    def rebuild_partition(load_date: date) -> None:
        with scratch_scope(archive.spark):
            archive.replace(
                build_contract_messages(history.on_date(load_date), envelope), load_date
            )
        log.info("Archived the events of %s", load_date)

    map_concurrently(archive.spark, rebuild_partition, pending_dates)
    return pending_dates
