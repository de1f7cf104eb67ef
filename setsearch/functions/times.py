"""Arithmetic, formatting and parsing for TIMESTAMP_NTZ values.

``date_format`` and ``unix_micros`` convert through the session time zone, which shifts timestamps that fall in a
daylight saving gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    day,
    floor,
    format_string,
    hour,
    lit,
    minute,
    month,
    regexp_replace,
    second,
    to_date,
    unix_date,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Format string and regex for a refresh log line, e.g. "[30.01.24] Time - 23_57_12".
LABEL_FORMAT = "[%02d.%02d.%02d] Time - %02d_%02d_%02d"
LABEL_PATTERN = r"\A\[(\d\d)\.(\d\d)\.(\d\d)\] Time - (\d\d)_(\d\d)_(\d\d)\z"


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start``, rounded down to whole seconds."""
    return floor((end - start).cast("decimal(18,6)")).cast("long")


def descending_time_key(timestamp_col: str) -> Column:
    """Return a sort key that orders timestamps from latest to earliest."""
    return lit("1970-01-01").cast("timestamp_ntz") - col(timestamp_col)


def epoch_hour(timestamp: str | Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(to_date(timestamp)) * 24 + hour(timestamp)


def refresh_label(ts: str | Column) -> Column:
    """Format a timestamp as a refresh log label, dropping fractional seconds."""
    parts = day(ts), month(ts), year(ts) % 100, hour(ts), minute(ts), second(ts)
    return format_string(LABEL_FORMAT, *parts)


def parse_refresh_label(text: Column) -> Column:
    """Parse the timestamp in a refresh log line; null unless the whole line is a label with a valid timestamp."""
    iso = regexp_replace(text, LABEL_PATTERN, "20$3-$2-$1 $4:$5:$6")
    return when(text.rlike(LABEL_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format; null for any other input."""
    return when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))
