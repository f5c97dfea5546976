"""Stored observations (the clean table): repeats, time columns, batch audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatline.functions.timecols import local_from_epoch, utc_from_epoch
from heatline.schemas import PAYLOAD_COLUMNS


def distinct_payloads(readings: DataFrame) -> DataFrame:
    """One row per distinct combination of the 25 payload columns (NULLs equal).

    A grouped aggregation: copies of one payload are merged map-side before the
    shuffle, so a payload repeated many times costs little.
    """
    return readings.select(*PAYLOAD_COLUMNS).distinct()


def collapse_repeats(readings: DataFrame) -> DataFrame:
    """Distinct payloads with the earliest insert time and the number of copies."""
    return readings.groupBy(*PAYLOAD_COLUMNS).agg(
        F.min("insert_timestamp").alias("first_insert_timestamp"),
        F.count(F.lit(1)).alias("copies"),
    )


def with_local_times(readings: DataFrame) -> DataFrame:
    """UTC and local (epoch plus offset) observation, sunrise and sunset date-times."""
    off = F.col("timezone_offset")
    return readings.select(
        "city_id",
        "city_name",
        "timestamp_epoch",
        "timezone_offset",
        "sunrise_epoch",
        "sunset_epoch",
        utc_from_epoch("timestamp_epoch").alias("observed_utc"),
        local_from_epoch("timestamp_epoch", off).alias("observed_local"),
        utc_from_epoch("sunrise_epoch").alias("sunrise_utc"),
        local_from_epoch("sunrise_epoch", off).alias("sunrise_local"),
        utc_from_epoch("sunset_epoch").alias("sunset_utc"),
        local_from_epoch("sunset_epoch", off).alias("sunset_local"),
    )


def quality_by_batch(readings: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per micro-batch (rows sharing insert_timestamp): size, all-NULL rows,
    repeats of earlier batches, repeats within the batch, late observations."""
    all_null = F.lit(True)
    for c in PAYLOAD_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    insert_epoch = F.unix_micros("insert_timestamp") / F.lit(1_000_000.0)
    late = F.col("timestamp_epoch").isNotNull() & (
        F.col("timestamp_epoch") < insert_epoch - F.lit(late_seconds)
    )
    # Per (payload, batch) first: the window below then sees at most one row
    # per batch of a payload, however often the payload repeats.
    per_payload_batch = readings.groupBy(*PAYLOAD_COLUMNS, "insert_timestamp").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.sum(late.cast("long")).alias("_late"),
    )
    payload = Window.partitionBy(*PAYLOAD_COLUMNS)
    marked = per_payload_batch.withColumn("_first", F.min("insert_timestamp").over(payload)).withColumn(
        "_null", all_null
    )
    return marked.groupBy("insert_timestamp").agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.when(F.col("_null"), F.col("_copies")).otherwise(F.lit(0))).alias("null_rows"),
        F.sum(F.when(F.col("insert_timestamp") > F.col("_first"), F.col("_copies")).otherwise(F.lit(0))).alias(
            "earlier_repeats"
        ),
        F.sum(F.col("_copies") - F.lit(1)).alias("in_batch_repeats"),
        F.sum("_late").alias("late_rows"),
    )
