"""Column expressions for timestamps without a time zone (`TIMESTAMP_NTZ`).

`date_format`, `date_trunc` and `unix_timestamp` use the session time zone, which shifts timestamps
that fall in a daylight-saving gap. The expressions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from gainboard.functions.values import as_column

# JSON options that preserve microsecond precision; the default format truncates to milliseconds.
EXACT_JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_TIMESTAMP_TEXT = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `TIMESTAMP_NTZ` literal, converting timezone-aware datetimes to UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def parse_timestamp(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.ffffff]`. Nulls are preserved; malformed input fails the job."""
    text = as_column(text)
    parsed = F.when(text.rlike(_TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))
    parse_error = F.raise_error(F.concat(F.lit("malformed timestamp: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds and including the time even at midnight."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)


def truncate_to_second(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return format_timestamp(timestamp).cast("timestamp_ntz")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.substring_index(as_column(timestamp).cast("string"), ":", 1).cast(
        "timestamp_ntz"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional hours."""
    return seconds_between(start, end).cast("double") / 3600


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a lossless sort key that puts later timestamps first, for APIs that only sort ascending."""
    return timestamp_literal(datetime(1970, 1, 1)) - as_column(timestamp)
