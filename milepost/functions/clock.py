"""Date and time helpers for feed time, which is measured in whole seconds from a reference midnight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.columns import bucket, wide

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

# Spark's watermark starts at the epoch and drops rows at or before it. This shift puts every
# 32-bit time, including negative values, well after the epoch.
_EVENT_TIME_SHIFT_S = 2**32


def day_no(time_s: Column | str) -> Column:
    return bucket(time_s, DAY_S).cast("int")


def hour_of_day(time_s: Column | str) -> Column:
    return F.pmod(bucket(time_s, HOUR_S), F.lit(24)).cast("int")


def window_start(time_s: Column | str, length_s: int) -> Column:
    """Return the start of the tumbling window that contains `time_s`."""
    return bucket(time_s, length_s) * length_s


def delay() -> Column:
    """Return a report's arrival delay in seconds, which can be negative if the sender's clock is ahead."""
    return wide("arrived_s") - wide("time_s")


def to_event_time(time_s: Column | str) -> Column:
    """Convert feed time to a timestamp for watermarking. The timestamp is shifted, so outputs use `time_s` instead."""
    return F.timestamp_seconds(wide(time_s) + _EVENT_TIME_SHIFT_S)


def to_feed_time(timestamp: Column) -> Column:
    """Convert an event timestamp back to feed time. This is the inverse of `to_event_time`."""
    return F.unix_seconds(timestamp) - _EVENT_TIME_SHIFT_S


def event_window(
    timestamp: Column | str, length_s: int, slide_s: int | None = None
) -> Column:
    """Return event-time windows aligned to multiples of the slide duration in feed time."""
    slide_s = slide_s or length_s
    offset_s = _EVENT_TIME_SHIFT_S % slide_s
    return F.window(
        timestamp, f"{length_s} seconds", f"{slide_s} seconds", f"{offset_s} seconds"
    )
