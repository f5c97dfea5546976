"""Jobs over neighbouring cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.rules import heat_filter, heat_rule, preference_key
from heatline.functions.timecols import utc_date_of_epoch, utc_from_epoch
from heatline.operators.choose import pick_one
from heatline.operators.components import components
from heatline.operators.places import near_cubes, nearest, with_points
from heatline.session import written_once
from heatline.sources import tables

# Cities up to this far apart share their weather.
DEFAULT_NEAR_KM = 500.0


def heatwave_events(readings: DataFrame, registry: DataFrame, near_km: float = DEFAULT_NEAR_KM) -> DataFrame:
    """Heat alerts joined to events over neighbouring cities and successive days.

    Cities of one date and cube of the earth are all near each other, so they are one node of the graph whose
    components are the events. Its size follows from the dates and the surface of the earth, not from the readings.
    """
    alerts = readings.where(heat_filter() & F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull())
    days = alerts.groupBy("city_id", utc_date_of_epoch("timestamp_epoch").alias("date")).agg(F.max("temperature").alias("temperature"))
    days = written_once(days.where("date IS NOT NULL").join(with_points(registry).select("city_id", "x", "y", "z"), "city_id"))
    members, near = near_cubes(days, near_km, "date")
    node = lambda cube: F.unix_date("date") * (1 << 32) + F.col(cube)
    members = written_once(members.select("city_id", "date", "temperature", node("cube").alias("node")))
    before = members.select("city_id", F.date_add("date", 1).alias("date"), F.col("node").alias("a"))
    links = members.join(before, ["city_id", "date"]).select("a", F.col("node").alias("b")).union(near.select(node("a"), node("b")))
    events = members.join(components(links), "node", "left").withColumn("event", F.coalesce("component", "node"))
    return events.groupBy("event").agg(
        F.min("date").alias("first_date"),
        F.min(F.struct("date", "city_id")).getField("city_id").alias("first_city_id"),
        F.max("date").alias("last_date"),
        F.countDistinct("city_id").alias("cities"),
        F.count(F.lit(1)).alias("city_days"),
        F.max("temperature").alias("max_temperature"),
    ).drop("event")


def regional_heatwave_events(spark: SparkSession, data_dir: str, near_km: float = DEFAULT_NEAR_KM) -> DataFrame:
    """Regional heatwaves: where and when each began, how long it lasted and how far it spread."""
    return heatwave_events(tables.readings(spark, data_dir), tables.registry(spark, data_dir), near_km)


def nearest_reports(readings: DataFrame, registry: DataFrame, near_km: float = DEFAULT_NEAR_KM) -> DataFrame:
    """Every registered city with the latest reading of itself, or else of the nearest city that reports."""
    dated = readings.where(F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull())
    dated = dated.select("city_id", "timestamp_epoch", "temperature", "humidity", F.lit(None).cast("string").alias("weather_description"))
    latest = written_once(pick_one(dated, ["city_id"], F.struct((-F.col("timestamp_epoch")).alias("age"), preference_key().alias("choice"))))
    own = registry.join(latest, "city_id", "left_semi").select("city_id", F.col("city_id").alias("other"), F.lit(0.0).alias("distance_km"))
    points = with_points(registry.select("city_id", "latitude", "longitude"))
    silent, reporting = (points.join(latest, "city_id", how) for how in ("left_anti", "left_semi"))
    source = own.unionByName(nearest(silent, reporting, near_km, "city_id"))
    report = latest.select(
        F.col("city_id").alias("other"), utc_from_epoch("timestamp_epoch").alias("observed_utc"), "temperature", "humidity", heat_rule().alias("heat_alert")
    )
    found = registry.select("city_id").join(source, "city_id", "left").join(report, "other", "left")
    return found.select("city_id", F.col("other").alias("source_city_id"), "distance_km", "observed_utc", "temperature", "humidity", "heat_alert")


def nearest_report_per_city(spark: SparkSession, data_dir: str, near_km: float = DEFAULT_NEAR_KM) -> DataFrame:
    """Current conditions for every registered city, also for those that never report."""
    return nearest_reports(tables.readings(spark, data_dir), tables.registry(spark, data_dir), near_km)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), comparing all cities.

NEAREST_REPORT_PER_CITY_SQL = """WITH latest AS (
  SELECT * FROM (SELECT city_id, timestamp_epoch, temperature, humidity, row_number() OVER (PARTITION BY city_id
      ORDER BY timestamp_epoch DESC, temperature DESC NULLS LAST, humidity ASC NULLS LAST) AS rn
    FROM weather_readings WHERE city_id IS NOT NULL AND timestamp_epoch IS NOT NULL) WHERE rn = 1),
p AS (SELECT city_id, radians(latitude) AS lat, radians(longitude) AS lon, city_id IN (SELECT city_id FROM latest) AS reports FROM city_registry),
d AS (
  SELECT a.city_id, b.city_id AS other,
         2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS km
  FROM p a JOIN p b ON NOT a.reports AND b.reports),
source AS (
  SELECT city_id, city_id AS other, 0.0::DOUBLE AS km FROM p WHERE reports UNION ALL
  SELECT city_id, other, km FROM (SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY km, other) AS rn FROM d WHERE km <= 500) WHERE rn = 1)
SELECT r.city_id, s.other AS source_city_id, s.km AS distance_km, make_timestamp(l.timestamp_epoch * 1000000) AS observed_utc,
       l.temperature, l.humidity, CASE WHEN s.other IS NOT NULL THEN coalesce(l.temperature > 35 AND l.humidity < 30, false) END AS heat_alert
FROM city_registry r LEFT JOIN source s ON r.city_id = s.city_id LEFT JOIN latest l ON s.other = l.city_id"""
