"""Helpers for timezone-naive UTC timestamps (``timestamp_ntz``).

Spark's epoch and truncation functions depend on the session time zone. These helpers use interval
arithmetic instead, so results are independent of the cluster's time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod

from fraudlens.functions.numeric import as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)


def timestamp(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def epoch_micros(ts: Column | str) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return call_function("div", as_column(ts) - timestamp(EPOCH), lit(MICROSECOND))


def from_epoch_micros(microseconds: Column | str) -> Column:
    """Convert microseconds since the epoch to a ``timestamp_ntz``."""
    return timestamp(EPOCH) + lit(MICROSECOND) * as_column(microseconds)


def floor_to(value: Column | str, step: int) -> Column:
    """Round an integer down to the nearest multiple of ``step``."""
    return as_column(value) - pmod(value, lit(step))


def ceil_to(value: Column | str, step: int) -> Column:
    """Round an integer up to the nearest multiple of ``step``."""
    return as_column(value) + pmod(-as_column(value), lit(step))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned tumbling window of the given duration."""
    return from_epoch_micros(floor_to(epoch_micros(ts), micros(duration)))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")
