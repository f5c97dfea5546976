"""Jobs over each city's readings as a course in time: an even hourly series, hours of heat per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.rules import heat_rule
from heatline.functions.timecols import FIRST_EPOCH, LAST_EPOCH, utc_from_epoch
from heatline.operators.sequence import next_greater
from heatline.session import written_once
from heatline.sources import tables

HOUR, DAY = 3600, 86400
#: An observation stands for its city until the next one, but for this many hours at most.
HOLD_HOURS = 3
#: Observations at most this many hours apart are joined by a line; longer gaps stay empty.
BRIDGE_HOURS = 6


def _number(seconds: Column, width: int) -> Column:
    """Number of the hour or day that epoch seconds fall into."""
    return F.floor(seconds / F.lit(width))


def observations(readings: DataFrame) -> DataFrame:
    """One complete observation per city id and time: the highest temperature, then the lowest humidity.

    Readings dated outside the years 1 to 9999 (for example in milliseconds) are left out.
    """
    complete = readings.where(
        F.col("city_id").isNotNull() & F.col("timestamp_epoch").between(FIRST_EPOCH, LAST_EPOCH)
        & F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
    )
    best = F.max(F.struct("temperature", (-F.col("humidity").cast("bigint")).alias("dryness"))).alias("_best")
    return complete.groupBy("city_id", "timestamp_epoch").agg(best).select(
        "city_id", "timestamp_epoch", F.col("_best.temperature").alias("temperature"), (-F.col("_best.dryness")).alias("humidity")
    )


def hourly_series(readings: DataFrame, bridge_hours: int = BRIDGE_HOURS) -> DataFrame:
    """Temperature and humidity of each city at every full UTC hour, interpolated between observations.

    Every observation yields the hours from its own time up to the next observation, so a
    city's series is made in as many tasks as its readings are spread over.
    """
    following = next_greater(written_once(observations(readings)), ["city_id"], "timestamp_epoch", "_next", carry=["temperature", "humidity"])
    t, n = F.col("timestamp_epoch"), F.col("_next.timestamp_epoch")
    last = F.when(n - t <= bridge_hours * HOUR, n - 1).otherwise(t)
    first_hour, last_hour = -_number(-t, HOUR), _number(last, HOUR)
    hours = following.withColumn("_hour", F.explode(F.when(first_hour <= last_hour, F.sequence(first_hour, last_hour)))).withColumn("_at", F.col("_hour") * HOUR)
    at = F.col("_at")

    def value(name: str) -> Column:
        own, other = F.col(name).cast("double"), F.col(f"_next.{name}").cast("double")
        between = own + (other - own) * ((at - t) / (n - t))
        # Rounding must not carry a value past the observation it leads to.
        return F.when(at == t, own).otherwise(F.greatest(F.least(between, F.greatest(own, other)), F.least(own, other))).alias(name)

    gap = F.when(at == t, 0.0).otherwise((n - t) / F.lit(HOUR)).alias("gap_hours")
    return hours.select("city_id", utc_from_epoch(at).alias("hour_utc"), value("temperature"), value("humidity"), gap)


def heat_exposure(readings: DataFrame, registry: DataFrame, hold_hours: int = HOLD_HOURS) -> DataFrame:
    """Hours that observations cover, and hours of heat alert among them, per registered city and local day."""
    zones = registry.select("city_id", F.col("timezone_offset").cast("bigint").alias("_offset"))
    known = observations(readings).join(zones, "city_id")
    following = next_greater(written_once(known), ["city_id"], "timestamp_epoch", "_next")
    start = F.col("timestamp_epoch") + F.col("_offset")
    end = F.least(F.col("timestamp_epoch") + hold_hours * HOUR, F.col("_next")) + F.col("_offset")
    periods = following.select("city_id", heat_rule().alias("_alert"), start.alias("_start"), end.alias("_end"))
    days = periods.withColumn("_day", F.explode(F.sequence(_number(F.col("_start"), DAY), _number(F.col("_end") - 1, DAY))))
    seconds = F.least("_end", (F.col("_day") + 1) * DAY) - F.greatest("_start", F.col("_day") * DAY)
    return days.groupBy("city_id", F.to_date(utc_from_epoch(F.col("_day") * DAY)).alias("local_date")).agg(
        (F.sum(seconds) / F.lit(HOUR)).alias("covered_hours"),
        (F.sum(F.when(F.col("_alert"), seconds).otherwise(0)) / F.lit(HOUR)).alias("alert_hours"),
    )


def hourly_city_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """An even hourly series of every city's temperature and humidity, for charts, comparisons and forecasts."""
    return hourly_series(tables.readings(spark, data_dir))


def daily_heat_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours each city spent under heat alert conditions per local day, whatever its reporting rhythm."""
    return heat_exposure(tables.readings(spark, data_dir), tables.registry(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_OBSERVATIONS = """b AS (
  SELECT city_id, timestamp_epoch AS t, max(temperature) AS temperature, arg_max(humidity, (temperature, -humidity)) AS humidity FROM weather_readings
  WHERE city_id IS NOT NULL AND timestamp_epoch IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL GROUP BY 1, 2),
o AS (SELECT *, lead(t) OVER w AS n, lead(temperature) OVER w AS nt, lead(humidity) OVER w AS nh FROM b WINDOW w AS (PARTITION BY city_id ORDER BY t))"""

HOURLY_CITY_SERIES_SQL = f"""WITH {_OBSERVATIONS},
h AS (SELECT *, unnest(range((t + 3599) // 3600 * 3600, CASE WHEN n - t <= 21600 THEN n ELSE t + 1 END, 3600)) AS hour FROM o)
SELECT city_id, make_timestamp(hour * 1000000) AS hour_utc,
       CASE WHEN hour = t THEN temperature ELSE temperature + (nt - temperature) * ((hour - t) / (n - t)) END AS temperature,
       CASE WHEN hour = t THEN humidity ELSE humidity + (nh - humidity) * ((hour - t) / (n - t)) END AS humidity,
       CASE WHEN hour = t THEN 0 ELSE (n - t) / 3600 END AS gap_hours FROM h"""

DAILY_HEAT_EXPOSURE_SQL = f"""WITH {_OBSERVATIONS},
p AS (SELECT city_id, temperature > 35 AND humidity < 30 AS alert, t + timezone_offset AS s, least(t + 10800, coalesce(n, t + 10800)) + timezone_offset AS e
      FROM o JOIN city_registry USING (city_id)),
d AS (SELECT *, unnest(range(s // 86400 * 86400, e, 86400)) AS day FROM p)
SELECT city_id, CAST(make_timestamp(day * 1000000) AS DATE) AS local_date, sum(least(e, day + 86400) - greatest(s, day)) / 3600 AS covered_hours,
       coalesce(sum(least(e, day + 86400) - greatest(s, day)) FILTER (WHERE alert), 0) / 3600 AS alert_hours
FROM d GROUP BY 1, 2"""
