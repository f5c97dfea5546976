"""Continuously maintained summaries of the feed and the clean table.

The hourly statistics append each window once it is closed by the watermark;
the heat board updates its hours while they are open.  The latest state, the
reject counts and the board store what each micro-batch changed, and their
current rows follow at read.  Watermarks bound the streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heatline.functions.rules import heat_rule, preference_key
from heatline.functions.timecols import utc_from_epoch, utc_from_instant
from heatline.operators import messages as M
from heatline.operators.choose import pick_one
from heatline.schemas import PAYLOAD_COLUMNS
from heatline.session import written_once
from heatline.sources.changes import STREAM, Changes
from heatline.sources.streams import append_parquet, stream_id, with_trigger

# A reading may arrive up to this long after the latest observation time seen.
DEFAULT_LATENESS = "7 days"
DEFAULT_LATENESS_SECONDS = 7 * 86400
BOARD_LATENESS = "10 days"

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("readings", T.LongType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("min_humidity", T.IntegerType()),
        T.StructField("alert_readings", T.LongType()),
    ]
)

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("observed_utc", T.TimestampNTZType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("weather_description", T.StringType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("class", T.StringType()),
        T.StructField("messages", T.LongType()),
    ]
)

# One city's conditions in one hour, from which the heat board is made.
BOARD_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("alert", T.BooleanType()),
    ]
)


def _hourly_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.min("humidity").alias("min_humidity"),
        F.count(F.when(heat_rule(), 1)).alias("alert_readings"),
    ]


def _hourly_aggregate(distinct: DataFrame) -> DataFrame:
    agg = distinct.groupBy(F.window("_event_ts", "1 hour").alias("_w"), "city_id").agg(*_hourly_measures())
    return agg.select(
        "city_id",
        utc_from_instant("_w.start").alias("window_start"),
        "readings",
        "avg_temperature",
        "max_temperature",
        "min_humidity",
        "alert_readings",
    )


def _dated_ahead() -> Column:
    """Readings dated after they were stored: a wrong clock, or a time in milliseconds."""
    return F.coalesce(F.col("timestamp_epoch") > F.unix_seconds("insert_timestamp"), F.lit(False))


def _identified(observations: DataFrame) -> DataFrame:
    return observations.where(F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull())


def _with_event_time(observations: DataFrame) -> DataFrame:
    """Readings for the stream. Those dated ahead stay out: one would push the watermark past all later readings."""
    return _identified(observations).where(~_dated_ahead()).withColumn("_event_ts", F.timestamp_seconds("timestamp_epoch"))


def hourly_city_stats(observations: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Per city id and UTC hour of observation: readings, mean and peak temperature,
    lowest humidity and alert readings, over distinct payloads.

    The watermark on observation time bounds both the repeat filter and the
    window state (a payload's copies share its observation time); in append
    mode a window is emitted once the watermark passes its end.
    """
    obs = _with_event_time(observations)
    distinct = obs.withWatermark("_event_ts", lateness).dropDuplicates(PAYLOAD_COLUMNS + ["_event_ts"])
    return _hourly_aggregate(distinct)


def start_hourly_city_stats(observations: DataFrame, path: str, checkpoint: str,
                            available_now: bool = True, lateness: str = DEFAULT_LATENESS) -> StreamingQuery:
    """Append closed hourly windows to a Parquet table."""
    return append_parquet(hourly_city_stats(observations, lateness), path, checkpoint, "hourly-city-stats",
                          available_now)


def open_hourly_windows(readings: DataFrame, lateness_seconds: int = DEFAULT_LATENESS_SECONDS) -> DataFrame:
    """The windows a stream that has read all of ``readings`` still holds open.

    The stream's watermark is the latest observation time minus the lateness;
    windows ending after it are not yet appended.  Computed in batch over the
    same rows with the same aggregation, so closed and open windows together
    count every reading once.
    """
    obs = _with_event_time(readings)
    latest = obs.select(F.max("timestamp_epoch")).scalar()
    # The hour that the watermark is in is the first open one. A plain comparison reaches the scan.
    watermark = latest - F.lit(lateness_seconds)
    tail = obs.where(F.col("timestamp_epoch") >= watermark - F.pmod(watermark, F.lit(3600)))
    return _hourly_aggregate(tail.dropDuplicates(PAYLOAD_COLUMNS + ["_event_ts"]))


def with_readings_dated_ahead(hourly: DataFrame, readings: DataFrame) -> DataFrame:
    """``hourly`` with every window that a reading dated ahead falls into counted anew from all readings.

    ``window_start`` is NULL for times that are no date.
    """
    hour = (F.col("timestamp_epoch") - F.pmod("timestamp_epoch", F.lit(3600))).alias("_hour")
    obs = _identified(readings).select("*", hour)
    ahead = written_once(obs.where(_dated_ahead()).select("city_id", "_hour").distinct())
    if ahead.isEmpty():
        return hourly
    rows = obs.join(ahead, ["city_id", "_hour"], "left_semi").dropDuplicates(PAYLOAD_COLUMNS)
    anew = rows.groupBy("city_id", "_hour").agg(*_hourly_measures())
    anew = anew.withColumn("window_start", utc_from_epoch("_hour")).select(*hourly.columns)
    keys = ahead.select("city_id", utc_from_epoch("_hour").alias("window_start"))
    return hourly.join(keys, ["city_id", "window_start"], "left_anti").select(*hourly.columns).unionByName(anew)


def _latest_order() -> Column:
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("observed_utc"))
    return F.struct((-us).alias("_newest"), preference_key().alias("_pref"))


def start_latest_city_state(observations: DataFrame, folder: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Store the latest reading of every city in each batch."""
    changes = Changes(observations.sparkSession, folder, LATEST_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        obs = batch.where(F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull()).select(
            "city_id",
            "city_name",
            utc_from_epoch("timestamp_epoch").alias("observed_utc"),
            "temperature",
            "humidity",
            "weather_description",
        )
        changes.write(pick_one(obs, ["city_id"], _latest_order()), stream_id(batch), batch_id)

    writer = (
        observations.writeStream.queryName("latest-city-state")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(add)
    )
    return with_trigger(writer, available_now).start()


def latest_city_state(spark: SparkSession, folder: str) -> DataFrame:
    """One row per city id: its latest reading.  An older reading arriving late
    never replaces a newer one."""
    stored = Changes(spark, folder, LATEST_SCHEMA).read().select(*LATEST_SCHEMA.names)
    return pick_one(stored, ["city_id"], _latest_order())


def reject_counts(messages: DataFrame) -> DataFrame:
    """Messages per validation class and UTC hour of broker time."""
    labelled = M.validate_messages(M.decode_payload(messages))
    return labelled.groupBy(
        F.date_trunc("hour", utc_from_instant("broker_ts")).cast("timestamp_ntz").alias("window_start"), M.class_column().alias("class")
    ).agg(F.count(F.lit(1)).alias("messages"))


def start_reject_monitor(messages: DataFrame, folder: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Store the counts of every batch.

    Each batch is counted for itself, so a message counts however late it is
    read, and a repeated batch counts once. A stream with another checkpoint
    would read and count the same messages again, so it is refused.
    """
    changes = Changes(messages.sparkSession, folder, REJECT_SCHEMA)

    def add(batch: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and not changes.read().where(F.col(STREAM) != stream_id(batch)).isEmpty():
            raise ValueError(f"{folder} holds the counts of a stream with another checkpoint")
        changes.write(reject_counts(batch), stream_id(batch), batch_id)

    writer = messages.writeStream.queryName("reject-monitor").option("checkpointLocation", checkpoint).foreachBatch(add)
    return with_trigger(writer, available_now).start()


def hourly_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per validation class and hour, over all batches."""
    stored = Changes(spark, folder, REJECT_SCHEMA).read()
    return stored.groupBy("window_start", "class").agg(F.sum("messages").alias("messages"))


def start_live_heat_board(observations: DataFrame, folder: str, checkpoint: str,
                          available_now: bool = True, lateness: str = BOARD_LATENESS) -> StreamingQuery:
    """Keep each city's conditions per country and hour, and store after every batch those that changed.

    The hours are still open: the stream updates them until the watermark closes them.
    """
    changes = Changes(observations.sparkSession, folder, BOARD_SCHEMA)
    located = _with_event_time(observations).where("country IS NOT NULL").withWatermark("_event_ts", lateness)
    hour = F.window("_event_ts", "1 hour")
    cities = located.groupBy("country", hour.alias("_w"), "city_id").agg(*_board_measures())
    cities = cities.withColumn("hour_start", utc_from_instant("_w.start")).select(*BOARD_SCHEMA.names)
    writer = (
        cities.writeStream.queryName("live-heat-board")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch: changes.write(df, stream_id(df), batch))
    )
    return with_trigger(writer, available_now).start()


def _board_measures() -> list[Column]:
    return [F.max("temperature").alias("max_temperature"), F.max(heat_rule()).alias("alert")]


def board_rows_dated_ahead(readings: DataFrame) -> DataFrame:
    """What the readings dated after they were stored add to the board; the stream leaves them out."""
    ahead = _identified(readings).where(_dated_ahead() & F.col("country").isNotNull())
    hour = utc_from_epoch(F.col("timestamp_epoch") - F.pmod("timestamp_epoch", F.lit(3600)))
    return ahead.groupBy("country", hour.alias("hour_start"), "city_id").agg(*_board_measures()).select(*BOARD_SCHEMA.names)


def heat_board(cities: DataFrame) -> DataFrame:
    """Per country and hour: cities that reported, cities with an alert, the highest temperature and where it was.

    ``cities`` may hold several states of one city and hour; a later one is never lower than an earlier one.
    """
    latest = cities.groupBy("country", "hour_start", "city_id").agg(F.max("max_temperature").alias("max_temperature"), F.max("alert").alias("alert"))
    hottest = F.min(F.when(F.col("max_temperature").isNotNull(), F.struct(-F.col("max_temperature"), F.col("city_id"))))
    return latest.groupBy("country", "hour_start").agg(
        F.count("*").alias("reporting_cities"),
        F.count(F.when(F.col("alert"), 1)).alias("alert_cities"),
        F.max("max_temperature").alias("max_temperature"),
        hottest.getField("city_id").alias("hottest_city_id"),
    )


def live_heat_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board for what the stream has read so far, hours still open included."""
    return heat_board(Changes(spark, folder, BOARD_SCHEMA).read())
