"""UTC timestamp helpers, independent of the session and system time zones."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval_text(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def instant(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(to_micros(aware_dt - EPOCH)))


def parse_instant(text: Column) -> Column:
    """Read `2024-03-01T09:00:05`, with optional fraction and zone; no zone means UTC.

    Any other text, and any impossible date or time, gives null and never an error.
    """
    text_with_offset = F.when(
        text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
    return text_with_offset.try_cast("timestamp")


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned period containing the timestamp."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(duration)))
    )


def period_number(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the timestamp's epoch-aligned period; negative before 1970."""
    start_micros = F.unix_micros(period_start(timestamp, duration))
    return F.call_function("div", start_micros, F.lit(to_micros(duration)))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def format_utc(timestamp: Column | str, separator: str = " ") -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    text = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
    return text if separator == " " else F.replace(text, F.lit(" "), F.lit(separator))
