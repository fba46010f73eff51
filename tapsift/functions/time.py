"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts
timestamps that fall in a daylight saving gap. These functions avoid that conversion.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds(num_seconds: int) -> Column:
    """Return an interval literal of ``num_seconds`` seconds."""
    return F.expr(f"INTERVAL '{num_seconds:d}' SECOND")


def epoch_micros(time: Column) -> Column:
    """Convert ``time`` to microseconds since 1970-01-01 00:00."""
    return F.call_function(
        "div", time - timestamp_ntz_literal(_EPOCH), _microsecond_interval()
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`epoch_micros`."""
    return timestamp_ntz_literal(_EPOCH) + micros * _microsecond_interval()


def time_bucket_index(time: Column, width_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of the given width that contains ``time``."""
    return floor_div(epoch_micros(time), width_seconds * MICROS_PER_SECOND)


def time_bucket_start(bucket_index: Column, width_seconds: int) -> Column:
    """Return the start time for a bucket index from :func:`time_bucket_index`."""
    return from_epoch_micros(
        bucket_index.cast("long") * (width_seconds * MICROS_PER_SECOND)
    )


def floor_time(time: Column, width_seconds: int) -> Column:
    """Truncate ``time`` to the start of its epoch-aligned bucket of the given width."""
    return time_bucket_start(time_bucket_index(time, width_seconds), width_seconds)


def explode_time_buckets(time: Column, widths: Iterable[int]) -> Column:
    """Explode ``time`` into one (``width_seconds``, ``bucket_start``) row per distinct width."""
    buckets = (
        F.struct(F.lit(width), floor_time(time, width)) for width in sorted(set(widths))
    )
    return F.inline(F.array(*buckets)).alias("width_seconds", "bucket_start")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def minute_label(time: Column) -> Column:
    """Format ``time`` as the minute label used in stored reports, such as ``2025-03-03 22:07``."""
    return F.substring_index(time.cast("string"), ":", 2)


def parse_minute_label(label: Column) -> Column:
    """Parse a :func:`minute_label` string, returning null for other formats or invalid dates."""
    is_valid_format = label.rlike(
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
    )
    return F.when(is_valid_format, label.try_cast("timestamp_ntz"))


def _microsecond_interval() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")
