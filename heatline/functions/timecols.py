"""Time conversions that never depend on the session time zone.

Epoch seconds and stored instants become ``TIMESTAMP_NTZ`` values holding the
UTC wall-clock time; local times add a UTC offset in seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatline.functions.cols import as_col

# First and last second of the years 1 to 9999, which Spark's date-times cover.
FIRST_EPOCH, LAST_EPOCH = -62_135_596_800, 253_402_300_799


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_from_epoch(epoch: Column | str) -> Column:
    """UTC date-time of whole epoch seconds; NULL for NULL and outside the years 1 to 9999."""
    inside = as_col(epoch).between(FIRST_EPOCH, LAST_EPOCH)
    return F.when(inside, F.timestamp_add("SECOND", as_col(epoch), _epoch_ntz()))


def local_from_epoch(epoch: Column | str, offset_seconds: Column | str) -> Column:
    """Local date-time: epoch seconds plus a UTC offset in seconds; NULL where either time is outside the years 1 to 9999."""
    return F.when(utc_from_epoch(epoch).isNotNull(), utc_from_epoch(as_col(epoch) + as_col(offset_seconds)))


def utc_from_instant(ts: Column | str) -> Column:
    """UTC date-time of a ``TIMESTAMP`` instant, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_col(ts)), _epoch_ntz())


def utc_date_of_epoch(epoch: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.to_date(utc_from_epoch(epoch))


def utc_date_of_instant(ts: Column | str) -> Column:
    """UTC calendar date of a ``TIMESTAMP`` instant."""
    return F.to_date(utc_from_instant(ts))


def epoch_seconds_of_instant(ts: Column | str) -> Column:
    """Epoch seconds, with fractions, of a ``TIMESTAMP`` instant."""
    return F.unix_micros(as_col(ts)) / F.lit(1_000_000.0)


def parse_start_text(text: Column | str) -> Column:
    """Stored ``yyyy-MM-dd HH:mm:ss`` text read as a UTC date-time; bad text gives NULL."""
    return as_col(text).try_cast("timestamp_ntz")
