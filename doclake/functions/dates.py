"""Strict date parsing, and UTC calendar fields that ignore the session's time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

from doclake.functions import text
from doclake.functions.arrays import ColumnOrName

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def resolve_run_timestamp(run_ts: datetime | None = None) -> datetime:
    """Return the timestamp shared by all rows of a run: ``run_ts`` (UTC if naive), or now."""
    if run_ts is None:
        return datetime.now(UTC)
    return run_ts.astimezone(UTC) if run_ts.tzinfo else run_ts.replace(tzinfo=UTC)


def parse_iso_date(value: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, ignoring surrounding whitespace; null if invalid."""
    padding = f"[{text.SPACE}]*+"
    pattern = rf"\A{padding}((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){padding}\z"
    return regexp_extract(value, pattern, 1).try_cast("date")


def utc_day(instant: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(instant: ColumnOrName) -> Column:
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def truncate_to_utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday on or before the UTC date."""
    return trunc(utc_day(instant), "week")


def utc_month(instant: ColumnOrName) -> Column:
    return trunc(utc_day(instant), "month")
