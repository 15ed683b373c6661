"""Event envelopes and their serialization to and from keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountwire.functions.columns import alias_columns, build_struct
from accountwire.functions.json_text import to_json_text
from accountwire.functions.times import UTC, format_timestamp

HEADER_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssxxxx"

_KEYS_MARKER = ',"keys":'
_PAYLOAD_MARKER = ',"payload":'
_HEADER_DDL = """eventHeader struct<eventIdentifier string, eventType string,
    majorSchemaVersion int, minorSchemaVersion int, eventDateTime string,
    pageNumber int, pageCount int>"""


@dataclass(frozen=True)
class Envelope:
    """Envelope settings shared by all events of one type.

    ``zone`` is the time zone used to format timestamps. In paginated feeds, the header includes
    ``pageNumber`` and ``pageCount`` for multi-page entities, or for all if ``always_paged`` is set.
    """

    event_type: str
    key_field: str
    major_version: int = 1
    minor_version: int = 0
    zone: str = UTC
    always_paged: bool = False

    def header(
        self,
        event_id: Column | None = None,
        event_time: Column | None = None,
        paged: bool = False,
    ) -> Column:
        """Build the event header, defaulting to a new UUID and the current timestamp."""
        event_time = F.current_timestamp() if event_time is None else event_time
        return build_struct(
            {
                "eventIdentifier": F.expr("uuid()") if event_id is None else event_id,
                "eventType": F.lit(self.event_type),
                "majorSchemaVersion": F.lit(self.major_version),
                "minorSchemaVersion": F.lit(self.minor_version),
                "eventDateTime": format_timestamp(
                    event_time, HEADER_TIME_PATTERN, self.zone
                ),
                **(self._page_fields() if paged else {}),
            }
        )

    def _page_fields(self) -> dict[str, Column]:
        include_paging = F.lit(True) if self.always_paged else F.col("page_count") > 1
        field_to_column = {"pageNumber": "page_no", "pageCount": "page_count"}
        return {
            field: F.when(include_paging, F.col(name))
            for field, name in field_to_column.items()
        }

    def keys(self, key: str) -> Column:
        """Build the single-element array of business keys."""
        entry = {
            "keyField": F.lit(self.key_field),
            "keyValue": F.col(key).cast("string"),
        }
        return F.array(build_struct(entry))

    def wrap(
        self,
        nested: DataFrame,
        key: str,
        payload: Column,
        event_id: Column | None = None,
        event_time: Column | None = None,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Wrap each row as ``eventHeader``, ``keys`` and ``payload``, plus the ``keep`` columns."""
        header = self.header(event_id, event_time, paged="page_no" in nested.columns)
        event_columns = {
            "eventHeader": header,
            "keys": self.keys(key),
            "payload": payload,
        }
        return nested.select(*alias_columns(event_columns), *keep)

    def encode(self, events: DataFrame, *extra_columns: Column | str) -> DataFrame:
        """Serialize events to a message ``key`` and JSON ``value``, plus any extra columns."""
        return events.select(
            F.expr("keys[0].keyValue AS key"),
            to_json_text(F.struct("eventHeader", "keys", "payload"), self.zone).alias(
                "value"
            ),
            *extra_columns,
        )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the header fields and the raw keys and payload JSON to messages produced by ``encode``.

    Keys and payload are extracted as substrings rather than parsed and reserialized, so they match
    exactly what was sent. The markers cannot occur inside a JSON string, where quotes are escaped.
    """
    prefix = F.substring_index("value", _PAYLOAD_MARKER, 1)
    # Slice by byte offset to avoid scanning the string to count its characters.
    start = F.octet_length(prefix) + len(_PAYLOAD_MARKER) + 1
    payload = F.substr(
        F.col("value").cast("binary"), start, F.octet_length("value") - start
    )
    decoded = messages.withColumns(
        {
            "_header": F.from_json(F.concat(prefix, F.lit("}")), _HEADER_DDL)[
                "eventHeader"
            ],
            "event_keys": F.substring_index(prefix, _KEYS_MARKER, -1),
            "payload": payload.cast("string"),
        }
    )
    return decoded.selectExpr(
        *messages.columns,
        "key AS msg_key",
        "_header.eventIdentifier AS event_id",
        "_header.eventType AS event_type",
        "_header.majorSchemaVersion AS major_version",
        "_header.minorSchemaVersion AS minor_version",
        "_header.eventDateTime AS event_time",
        "coalesce(_header.pageNumber, 1) AS page_no",
        "coalesce(_header.pageCount, 1) AS page_count",
        "event_keys",
        "payload",
    )


def order_by_page(messages: DataFrame) -> DataFrame:
    """Repartition and sort stored messages so that one task sends all of a key's pages in order.

    The topic preserves this order because each key maps to one partition. Single-page messages and
    those with a null key need no ordering and are not shuffled.
    """
    decoded = decode_messages(messages)
    needs_ordering = (F.col("page_count") > 1) & F.isnotnull("key")
    pages = decoded.filter(needs_ordering).select(*messages.columns, "page_no")
    pages = pages.repartition("key").sortWithinPartitions("key", "page_no")
    return (
        decoded.filter(~needs_ordering)
        .select(messages.columns)
        .union(pages.drop("page_no"))
    )
