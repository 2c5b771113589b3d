"""UTC timestamp helpers that are independent of the session time zone.

Timestamps are ``TIMESTAMP_NTZ`` columns or naive ``datetime`` values in UTC. Spark's ``date_format``, ``date_trunc``
and ``timestampdiff`` convert such columns through the session time zone, which shifts values that fall in a daylight
saving gap, so this module uses only arithmetic on epoch offsets.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_SECONDS = 30
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
# The last second of 2099. Larger values in an epoch-seconds field are either milliseconds or invalid.
MAX_VALID_EPOCH_SECONDS = 4_102_444_799

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def utc_now() -> datetime:
    return as_utc(datetime.now(UTC))


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def to_epoch_millis(timestamp: datetime) -> int:
    return (as_utc(timestamp) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def from_epoch_millis(millis: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=millis)


def time_literal(timestamp: datetime) -> Column:
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Floor-divide like Python's ``//``. Spark's ``/`` casts to double, and its ``div`` truncates towards zero."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def ceil_to(value: Column, step: int) -> Column:
    """Round ``value`` up to a multiple of ``step``."""
    return value + F.pmod(-value, F.lit(step))


def epoch_micros(timestamp: Column) -> Column:
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def epoch_millis(timestamp: Column) -> Column:
    return floor_div(epoch_micros(timestamp), 1_000)


def epoch_seconds(timestamp: Column) -> Column:
    return floor_div(epoch_micros(timestamp), MICROS_PER_SECOND)


def from_epoch_micros(micros: Column) -> Column:
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def is_valid_epoch_seconds(seconds: Column) -> Column:
    """Check whether an epoch-seconds value falls in the years 1970 to 2099. Returns null for null input."""
    return seconds.between(0, MAX_VALID_EPOCH_SECONDS)


def event_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, or null if the value is out of range."""
    return F.when(
        is_valid_epoch_seconds(seconds),
        F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int")),
    )


def period_start(timestamp: Column, window_seconds: int) -> Column:
    """Return the start of the tumbling window that contains ``timestamp``."""
    return from_epoch_micros(
        floor_to(epoch_micros(timestamp), window_seconds * MICROS_PER_SECOND)
    )


def batch_time(arrival_time: Column, interval_seconds: int = BATCH_SECONDS) -> Column:
    """Return the end of the batch interval in which a file arrived. The end boundary is inclusive."""
    return from_epoch_micros(
        ceil_to(epoch_micros(arrival_time), interval_seconds * MICROS_PER_SECOND)
    )


def format_batch_timestamp(timestamp: datetime) -> str:
    """``time`` as ``yyyy-MM-dd-H.m.s.S``, unpadded from the hour on: ``2024-03-04-7.5.0.67``."""
    timestamp = as_utc(timestamp)
    return f"{timestamp.date()}-{timestamp.hour}.{timestamp.minute}.{timestamp.second}.{timestamp.microsecond // 1_000}"


def parse_batch_timestamp(text: str) -> datetime:
    date_text, _, time_text = text.rpartition("-")
    hour, minute, second, millis = map(int, time_text.split("."))
    return datetime.fromisoformat(date_text).replace(
        hour=hour, minute=minute, second=second, microsecond=millis * 1_000
    )


def parse_batch_timestamp_column(text: Column) -> Column:
    """Parse a column of batch timestamp strings, returning null for malformed values."""
    time_parts = F.split(F.substring_index(text, "-", -1), r"\.")
    hour, minute, second, millis = (
        F.get(time_parts, index).try_cast("long") for index in range(4)
    )
    midnight = F.substring(text, 1, 10).try_cast("date").cast("timestamp_ntz")
    return midnight + F.expr(_MICROSECOND) * (
        (((hour * 60 + minute) * 60 + second) * 1_000 + millis) * 1_000
    )
