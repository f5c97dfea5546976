"""The heat alert rule and the tie-break used wherever one row must represent a key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default heatwave thresholds: temperature above 35 degrees Celsius and
# relative humidity below 30 percent, both strict.
DEFAULT_TEMP_THRESHOLD = 35.0
DEFAULT_HUMIDITY_THRESHOLD = 30


def heat_rule(
    temp_threshold: float = DEFAULT_TEMP_THRESHOLD,
    humidity_threshold: int = DEFAULT_HUMIDITY_THRESHOLD,
    temperature: str = "temperature",
    humidity: str = "humidity",
) -> Column:
    """True for a reading that crosses both thresholds; NULL in either is never an alert."""
    t = F.col(temperature)
    h = F.col(humidity)
    return F.coalesce((t > F.lit(temp_threshold)) & (h < F.lit(humidity_threshold)), F.lit(False))


def heat_filter(
    temp_threshold: float = DEFAULT_TEMP_THRESHOLD,
    humidity_threshold: int = DEFAULT_HUMIDITY_THRESHOLD,
    temperature: str = "temperature",
    humidity: str = "humidity",
) -> Column:
    """The heat rule as a filter condition.

    Plain comparisons (NULL drops the row) that Spark pushes into the Parquet
    scan, where row-group statistics can skip cool data; use :func:`heat_rule`
    where a true/false value is needed.
    """
    return (F.col(temperature) > F.lit(temp_threshold)) & (F.col(humidity) < F.lit(humidity_threshold))


def preference_key(
    temperature: str = "temperature",
    humidity: str = "humidity",
    description: str = "weather_description",
) -> Column:
    """Sort key for choosing one row among rows sharing a key.

    The smallest key wins: highest temperature, then lowest humidity, then
    description ascending with NULL last (NULL measures rank last too).  As a
    struct it works with ``min`` in a grouped aggregate, so the choice is a
    map-side combinable aggregation rather than a per-key sort.
    """
    t = F.col(temperature)
    h = F.col(humidity)
    d = F.col(description)
    return F.struct(
        t.isNull().alias("_t_null"),
        (-t).alias("_t_neg"),
        h.isNull().alias("_h_null"),
        h.alias("_h"),
        d.isNull().alias("_d_null"),
        d.alias("_d"),
    )
