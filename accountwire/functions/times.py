"""Date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"

_MICROS_PER_MILLI = 1_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR

_DATE_REGEX = r"\d{4}-\d\d-\d\d"
_DATETIME_REGEX = rf"{_DATE_REGEX}T\d\d:\d\d:\d\d"

DATE_PATTERN = rf"\A{_DATE_REGEX}\z"
ISO_TIMESTAMP_PATTERN = rf"\A{_DATETIME_REGEX}(\.\d{{1,9}})?(Z|[+-]\d\d:?\d\d)\z"
MILLIS_TIMESTAMP_PATTERN = rf"\A{_DATETIME_REGEX}\.\d{{3}}(Z|[+-]\d\d:\d\d)\z"
HEADER_TIMESTAMP_PATTERN = rf"\A{_DATETIME_REGEX}[+-]\d{{4}}\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for any other text."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column, pattern: str = ISO_TIMESTAMP_PATTERN) -> Column:
    """Parse an ISO 8601 timestamp with an offset; null if invalid or not matching ``pattern``."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


@dataclass(frozen=True)
class DateTimePatterns:
    """Additional date and timestamp formats, as Java regular expressions with named groups.

    Date patterns require ``year``, ``month`` and ``day``. Timestamp patterns also require ``hour``
    and ``minute``, and may have ``second``, ``fraction`` (including the dot) and ``offset``.
    Timestamps without an offset are interpreted in ``zone``.
    """

    dates: Sequence[str] = ()
    times: Sequence[str] = ()
    zone: str = UTC

    def __post_init__(self) -> None:
        date_groups = ["year", "month", "day"]
        for patterns, required_groups in (
            (self.dates, date_groups),
            (self.times, [*date_groups, "hour", "minute"]),
        ):
            for pattern in patterns:
                if missing := [
                    name for name in required_groups if f"(?<{name}>" not in pattern
                ]:
                    raise ValueError(
                        f"The form {pattern} lacks the group {missing[0]}."
                    )

    def date(self, text: Column) -> list[Column]:
        """Parse ``text`` with each date pattern, giving null for a mismatch or invalid date."""
        return [
            parse_date(_reformat_if_matches(text, pattern, "${year}-${month}-${day}"))
            for pattern in self.dates
        ]

    def instant(self, text: Column) -> list[Column]:
        """Parse ``text`` with each timestamp pattern, giving null for a mismatch or invalid time."""

        def parse(pattern: str) -> Column:
            def get_group_ref(name: str, default: str = "") -> str:
                return f"${{{name}}}" if f"(?<{name}>" in pattern else default

            time_template = f"${{hour}}:${{minute}}:{get_group_ref('second', '00')}{get_group_ref('fraction')}"
            local_datetime = _reformat_if_matches(
                text, pattern, f"${{year}}-${{month}}-${{day}}T{time_template}"
            )
            offset = F.nullif(
                _reformat_if_matches(text, pattern, get_group_ref("offset")), F.lit("")
            )
            return F.concat(
                local_datetime, F.coalesce(offset, F.lit(f" {self.zone}"))
            ).try_cast("timestamp")

        return list(map(parse, self.times))


def _reformat_if_matches(text: Column, pattern: str, template: str) -> Column:
    anchored_pattern = rf"\A(?:{pattern})\z"
    return F.when(
        text.rlike(anchored_pattern), F.regexp_replace(text, anchored_pattern, template)
    )


def format_timestamp(timestamp: Column, pattern: str, time_zone: str = UTC) -> Column:
    """Format like ``date_format``, but in ``time_zone``. The pattern must not produce a comma."""
    text = F.to_csv(
        F.struct(timestamp), {"timestampFormat": pattern, "timeZone": time_zone}
    )
    return F.when(timestamp.isNotNull(), text)


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, interval_micros)


def truncate_to_millis(timestamp: Column | str) -> Column:
    """Truncate a timestamp to milliseconds, the precision used in events."""
    return F.timestamp_micros(_floor_micros(timestamp, _MICROS_PER_MILLI))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, _MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.call_function(
        "div", _floor_micros(timestamp, _MICROS_PER_DAY), F.lit(_MICROS_PER_DAY)
    )
    return F.date_from_unix_date(epoch_days.cast("int"))
