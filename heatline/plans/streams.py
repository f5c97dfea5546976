"""Streaming jobs run to completion over the stored tables.

Each job runs its stream(s) with an ``availableNow`` trigger under a fresh run
folder in the shared checkpoint folder (or the folder given) and returns what
the stream stored.  Re-running with the same folder resumes from the
checkpoints and leaves the same result.  ``max_files`` limits the files a
micro-batch reads, so that a long backlog is worked off in bounded portions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heatline.operators import alerts as A
from heatline.schemas import MESSAGE_SCHEMA, SILVER_SCHEMA
from heatline.session import run_dir
from heatline.sources import tables
from heatline.sources.changes import Changes
from heatline.sources.streams import read_stream, run_to_end
from heatline.sources.topic import read_topic
from heatline.streaming import layers as L
from heatline.streaming import monitors as MON
from heatline.streaming.history import AlertHistory, start_history
from heatline.streaming.notifications import NOTIFICATION_SCHEMA, start_notifications


def _feed_stream(
    spark: SparkSession, data_dir: str, topic: dict[str, str] | None = None, max_files: int | None = None
) -> DataFrame:
    """The topic when ``topic`` options are given (see ``sources.topic.topic_options``:
    starting position and failing on lost data default to earliest and fail),
    else the feed table's files standing in for it."""
    if topic is not None:
        return read_topic(spark, topic)
    return read_stream(spark, tables.table_path(data_dir, tables.FEED), MESSAGE_SCHEMA, max_files)


def _readings_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return read_stream(spark, tables.table_path(data_dir, tables.READINGS), SILVER_SCHEMA, max_files)


def bronze_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None, topic: dict[str, str] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Store every feed message as text in an append-only raw table, as a stream."""
    layout = L.Layout(root or run_dir(spark, "chain"))
    run_to_end(L.start_bronze(_feed_stream(spark, data_dir, topic, max_files), layout))
    return L.read_bronze(spark, layout)


def silver_cleanse(
    spark: SparkSession, data_dir: str, root: str | None = None, topic: dict[str, str] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Raw text -> validated, flattened, deduplicated clean table, as streams."""
    layout = L.Layout(root or run_dir(spark, "chain"))
    run_to_end(L.start_bronze(_feed_stream(spark, data_dir, topic, max_files), layout))
    run_to_end(L.start_silver(spark, layout, max_files_per_trigger=max_files))
    return L.read_silver(spark, layout)


def gold_alert_stream(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stored observations read as a stream and applied batch by batch to the
    alert history, which starts from the stored history."""
    base = root or run_dir(spark, "gold")
    kept = AlertHistory(spark, f"{base}/history")
    kept.start_from(A.normalise_history(tables.stored_history(spark, data_dir)))
    run_to_end(start_history(_readings_stream(spark, data_dir, max_files), kept, f"{base}/_checkpoints/gold"))
    return kept.read()


def feed_to_alert_history(
    spark: SparkSession, data_dir: str, root: str | None = None, topic: dict[str, str] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """The whole chain: raw messages -> raw table -> clean table (rejects
    quarantined) -> alert history starting from the stored history."""
    layout = L.Layout(root or run_dir(spark, "chain"))
    run_to_end(L.start_bronze(_feed_stream(spark, data_dir, topic, max_files), layout))
    run_to_end(L.start_silver(spark, layout, max_files_per_trigger=max_files))
    kept = AlertHistory(spark, layout.gold)
    kept.start_from(A.normalise_history(tables.stored_history(spark, data_dir)))
    run_to_end(start_history(L.silver_stream(spark, layout, max_files), kept, layout.checkpoint("gold")))
    return kept.read()


def streaming_hourly_city_stats(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly per-city statistics by observation time, maintained from the clean table as a stream.

    The stream appends closed windows to a table; the result adds the windows
    the watermark still holds open at the end of the run, and readings dated ahead.
    """
    base = root or run_dir(spark, "hourly-stats")
    run_to_end(MON.start_hourly_city_stats(_readings_stream(spark, data_dir, max_files), f"{base}/closed", f"{base}/_checkpoint"))
    closed = spark.read.schema(MON.HOURLY_SCHEMA).parquet(f"{base}/closed")
    readings = tables.readings(spark, data_dir)
    return MON.with_readings_dated_ahead(closed.unionByName(MON.open_hourly_windows(readings)), readings)


def streaming_latest_city_state(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each city's latest reading, maintained from the clean table as a stream."""
    base = root or run_dir(spark, "latest-state")
    run_to_end(MON.start_latest_city_state(_readings_stream(spark, data_dir, max_files), f"{base}/table", f"{base}/_checkpoint"))
    return MON.latest_city_state(spark, f"{base}/table")


def streaming_reject_monitor(
    spark: SparkSession, data_dir: str, root: str | None = None, topic: dict[str, str] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Messages per validation class and broker hour, maintained from the feed as a stream."""
    base = root or run_dir(spark, "reject-monitor")
    run_to_end(MON.start_reject_monitor(_feed_stream(spark, data_dir, topic, max_files), f"{base}/table", f"{base}/_checkpoint"))
    return MON.hourly_reject_counts(spark, f"{base}/table")


def live_heat_board(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Heat per country and hour, kept up to date from the clean table as a stream while the hours are open."""
    base = root or run_dir(spark, "heat-board")
    run_to_end(MON.start_live_heat_board(_readings_stream(spark, data_dir, max_files), f"{base}/cities", f"{base}/_checkpoint"))
    ahead = MON.board_rows_dated_ahead(tables.readings(spark, data_dir))
    return MON.heat_board(Changes(spark, f"{base}/cities", MON.BOARD_SCHEMA).read().select(*MON.BOARD_SCHEMA.names).unionByName(ahead))


def heat_alert_notifications(spark: SparkSession, data_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Notifications of heat alerts as readings stream in, at most once a day per city."""
    base = root or run_dir(spark, "notifications")
    readings = _readings_stream(spark, data_dir, max_files)
    run_to_end(start_notifications(readings, tables.registry(spark, data_dir), f"{base}/outbound", f"{base}/_checkpoint"))
    return spark.read.schema(NOTIFICATION_SCHEMA).parquet(f"{base}/outbound")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the streams leave behind.

def _feed_history_sql() -> str:
    from heatline.plans.feed import _MESSAGES_CTE
    from heatline.plans.history import SCD2_APPLY_SQL
    from heatline.schemas import PAYLOAD_COLUMNS

    cols = ", ".join(PAYLOAD_COLUMNS)
    clean = f"""{_MESSAGES_CTE},
clean AS (SELECT DISTINCT {cols} FROM flat WHERE reason IS NULL),"""
    body = SCD2_APPLY_SQL.replace("FROM weather_readings WHERE temperature > 35", "FROM clean WHERE temperature > 35")
    return body.replace("WITH \nalerts AS (", f"WITH {clean}\nalerts AS (", 1)


BRONZE_INGEST_SQL = "SELECT CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value FROM weather_feed"

FEED_TO_ALERT_HISTORY_SQL = _feed_history_sql()

STREAMING_HOURLY_CITY_STATS_SQL = """WITH d AS (SELECT DISTINCT * EXCLUDE (insert_timestamp) FROM weather_readings)
SELECT city_id, make_timestamp((timestamp_epoch - timestamp_epoch % 3600) * 1000000) AS window_start,
       count(*) AS readings, avg(temperature) AS avg_temperature, max(temperature) AS max_temperature,
       min(humidity) AS min_humidity, count(*) FILTER (WHERE temperature > 35 AND humidity < 30) AS alert_readings
FROM d WHERE city_id IS NOT NULL AND timestamp_epoch IS NOT NULL GROUP BY 1, 2"""


def _reject_monitor_sql() -> str:
    from heatline.plans.feed import _MESSAGES_CTE

    return f"""WITH {_MESSAGES_CTE}
SELECT make_timestamp(epoch_us(broker_ts) // 3600000000 * 3600000000) AS window_start,
       coalesce(reason, 'valid') AS class, count(*) AS messages
FROM labelled GROUP BY 1, 2"""


STREAMING_REJECT_MONITOR_SQL = _reject_monitor_sql()

LIVE_HEAT_BOARD_SQL = """WITH c AS (
  SELECT country, make_timestamp((timestamp_epoch - timestamp_epoch % 3600) * 1000000) AS hour_start, city_id,
         max(temperature) AS t, coalesce(bool_or(temperature > 35 AND humidity < 30), false) AS alert
  FROM weather_readings WHERE country IS NOT NULL AND city_id IS NOT NULL AND timestamp_epoch IS NOT NULL GROUP BY 1, 2, 3)
SELECT country, hour_start, count(*) AS reporting_cities, count(*) FILTER (WHERE alert) AS alert_cities,
       max(t) AS max_temperature, first(city_id ORDER BY t DESC, city_id) FILTER (WHERE t IS NOT NULL) AS hottest_city_id
FROM c GROUP BY 1, 2"""

HEAT_ALERT_NOTIFICATIONS_SQL = """WITH RECURSIVE a AS (
  SELECT city_id, insert_timestamp AS t, first({'temperature': temperature, 'humidity': humidity, 'epoch': timestamp_epoch}
         ORDER BY temperature DESC, humidity, timestamp_epoch DESC) AS best
  FROM weather_readings
  WHERE temperature > 35 AND humidity < 30 AND city_id IS NOT NULL AND timestamp_epoch * 1000000 >= epoch_us(insert_timestamp) - 3600000000 GROUP BY 1, 2),
following AS (SELECT city_id, t, min(t) OVER (PARTITION BY city_id ORDER BY t RANGE BETWEEN INTERVAL 24 HOUR FOLLOWING AND UNBOUNDED FOLLOWING) AS after FROM a),
n AS (SELECT city_id, min(t) AS t FROM a GROUP BY 1
      UNION ALL SELECT n.city_id, f.after FROM n JOIN following f ON n.city_id = f.city_id AND n.t = f.t WHERE f.after IS NOT NULL)
SELECT n.city_id, n.t AS notified_at, c.city_name, best.temperature AS temperature, best.humidity AS humidity,
       make_timestamp(best.epoch * 1000000) AS observed_utc
FROM n JOIN a ON n.city_id = a.city_id AND n.t = a.t LEFT JOIN city_registry c ON n.city_id = c.city_id"""
