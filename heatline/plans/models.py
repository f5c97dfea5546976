"""Learned forecasts over the clean table, trained and scored on Spark ML.

Examples are built with the same skew-safe "next reading" operator as the alert
history, features are plain column expressions, and models are Spark ML
estimators, so training and scoring run distributed.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.rules import heat_rule
from heatline.functions.timecols import utc_from_epoch
from heatline.operators.choose import pick_one
from heatline.operators.observations import distinct_payloads
from heatline.operators.sequence import max_at_or_before, next_greater
from heatline.session import written_once
from heatline.sources import tables

# Examples before this instant (UTC) train the models; later ones are scored.
DEFAULT_TRAIN_UNTIL = "2025-06-01 00:00:00"
# Forecast horizon of the nowcast, in hours, and how far after it the target
# reading may lie.
DEFAULT_HORIZON_HOURS = 3
DEFAULT_TARGET_TOLERANCE_SECONDS = 3600

_MEASURES = ["temperature", "humidity", "feels_like", "temp_min", "temp_max", "pressure", "wind_speed",
             "cloud_coverage"]


def _epoch_of(ts_text: str) -> Column:
    return F.timestamp_diff(
        "SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.lit(ts_text).cast("timestamp_ntz")
    )


def city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings with id, time, temperature and humidity; one per
    (city id, epoch), chosen by the alert preference."""
    r = distinct_payloads(tables.readings(spark, data_dir)).where(
        F.col("city_id").isNotNull()
        & F.col("timestamp_epoch").isNotNull()
        & F.col("temperature").isNotNull()
        & F.col("humidity").isNotNull()
    )
    return pick_one(r, ["city_id", "timestamp_epoch"])


def _model_columns(r: DataFrame) -> DataFrame:
    return r.select("city_id", "city_name", "timestamp_epoch", "timezone_offset", "latitude", *_MEASURES)


def _diurnal(epoch: Column, offset: Column, prefix: str) -> list[Column]:
    hour = F.pmod(epoch + F.coalesce(offset, F.lit(0)), F.lit(86400)) / F.lit(3600.0)
    angle = hour / F.lit(24.0) * F.lit(2 * math.pi)
    return [F.sin(angle).alias(f"{prefix}_sin"), F.cos(angle).alias(f"{prefix}_cos")]


def _with_registry(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    reg = tables.registry(spark, data_dir).select(
        "city_id", F.col("latitude").alias("reg_latitude"), F.col("timezone_offset").alias("reg_offset")
    )
    return df.join(reg, "city_id", "left")


def next_reading_alert_classifier(
    spark: SparkSession, data_dir: str, train_until: str = DEFAULT_TRAIN_UNTIL
) -> DataFrame:
    """Probability that a city's next reading is a heat alert.

    Every reading with a later one in its city is an example; features are the
    reading's own measures and alert flag, the previous reading's temperature
    and humidity, the local hour of the next reading and the time until it,
    and the city's latitude.  The next reading's measures are never used.
    A logistic regression trained on examples before ``train_until`` scores
    the examples from that instant on.
    """
    r = written_once(_model_columns(city_readings(spark, data_dir)).withColumn("_alert", heat_rule()))
    linked = next_greater(r, ["city_id"], "timestamp_epoch", "_next", carry=["_alert"])
    # The reading before is the next one where time runs backwards.
    linked = written_once(linked.withColumn("_back", -F.col("timestamp_epoch")))
    linked = next_greater(linked, ["city_id"], "_back", "_prev", carry=["temperature", "humidity"])
    ex = linked.where(F.col("_next").isNotNull()).select(
        "*",
        F.col("_next.timestamp_epoch").alias("next_epoch"),
        F.col("_next._alert").alias("next_is_alert"),
        F.col("_prev.temperature").alias("prev_temperature"),
        F.col("_prev.humidity").alias("prev_humidity"),
    )
    ex = _with_registry(spark, data_dir, ex)
    offset = F.coalesce(F.col("timezone_offset"), F.col("reg_offset"))
    feats = ex.select(
        "city_id",
        "timestamp_epoch",
        "next_is_alert",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in _MEASURES],
        heat_rule().cast("double").alias("cur_alert"),
        F.coalesce(F.col("prev_temperature"), F.col("temperature")).alias("prev_temperature"),
        F.coalesce(F.col("prev_humidity"), F.col("humidity")).cast("double").alias("prev_humidity"),
        ((F.col("next_epoch") - F.col("timestamp_epoch")) / F.lit(3600.0)).alias("gap_hours"),
        F.coalesce(F.col("latitude"), F.col("reg_latitude"), F.lit(0.0)).alias("lat"),
        *_diurnal(F.col("next_epoch"), offset, "next_hour"),
        F.col("next_is_alert").cast("double").alias("label"),
    )
    inputs = _MEASURES + ["cur_alert", "prev_temperature", "prev_humidity", "gap_hours", "lat",
                          "next_hour_sin", "next_hour_cos"]
    # Training and scoring both read the examples.
    assembled = written_once(
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep").transform(feats)
    )
    cut = _epoch_of(train_until)
    train = assembled.where(F.col("timestamp_epoch") < cut)
    model = LogisticRegression(maxIter=100, regParam=0.001, featuresCol="features", labelCol="label").fit(train)
    scored = model.transform(assembled.where(F.col("timestamp_epoch") >= cut))
    return scored.select(
        "city_id",
        "timestamp_epoch",
        "next_is_alert",
        F.get(_prob(F.col("probability")), 1).alias("p_alert"),
    )


def _prob(v: Column) -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(v)


def temperature_nowcast(
    spark: SparkSession,
    data_dir: str,
    horizon_hours: int = DEFAULT_HORIZON_HOURS,
    train_until: str = DEFAULT_TRAIN_UNTIL,
    tolerance_seconds: int = DEFAULT_TARGET_TOLERANCE_SECONDS,
) -> DataFrame:
    """Forecast each city's temperature ``horizon_hours`` ahead.

    Where the city has a reading at or after the horizon (at most
    ``tolerance_seconds`` later), its temperature is the actual value; elsewhere,
    as for the latest readings, the actual value is NULL.  A linear model over the
    current measures, the local hour of the target time and the city's
    latitude is trained on readings before ``train_until`` whose actual value is known, and
    scores every later reading.  ``predicted_alert`` flags forecasts above the temperature
    threshold while the current humidity is below its threshold; the current
    and the actual target temperature are returned beside the forecast, so the
    forecast can be judged against persistence.
    """
    r = written_once(_model_columns(city_readings(spark, data_dir)))
    h = horizon_hours * 3600
    # Smallest reading epoch at or after the target time, as the greatest
    # negated epoch at or before the negated target time; its temperature comes along.
    found = F.struct((-F.col("timestamp_epoch")).alias("at"), "temperature")
    wanted = r.select("*", (-F.col("timestamp_epoch") - F.lit(h)).alias("_order"),
                      F.lit(None).cast("struct<at:bigint,temperature:double>").alias("_v"))
    marks = r.select("city_id", (-F.col("timestamp_epoch")).alias("_order"), found.alias("_v"))
    both = wanted.unionByName(marks, allowMissingColumns=True)
    ex = max_at_or_before(both, ["city_id"], "_order", "_v", "_best").where(F.col("timestamp_epoch").isNotNull())
    # Every reading gets a forecast; the later reading is only known for some of them.
    near = F.col("_order") - F.col("_best.at") <= F.lit(tolerance_seconds)
    ex = ex.withColumn("actual_temperature", F.when(near, F.col("_best.temperature")))
    ex = ex.withColumn("forecast_epoch", F.col("timestamp_epoch") + F.lit(h))
    ex = _with_registry(spark, data_dir, ex)
    offset = F.coalesce(F.col("timezone_offset"), F.col("reg_offset"))
    feats = ex.select(
        "city_id",
        "city_name",
        "timestamp_epoch",
        "forecast_epoch",
        "humidity",
        F.col("temperature").alias("current_temperature"),
        "actual_temperature",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f"f_{c}") for c in _MEASURES],
        F.coalesce(F.col("latitude"), F.col("reg_latitude"), F.lit(0.0)).alias("f_lat"),
        *_diurnal(F.col("forecast_epoch"), offset, "f_target_hour"),
        *_diurnal(F.col("timestamp_epoch"), offset, "f_now_hour"),
    )
    inputs = [c for c in feats.columns if c.startswith("f_")]
    assembled = written_once(
        VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep").transform(feats)
    )
    cut = _epoch_of(train_until)
    model = LinearRegression(
        maxIter=100, regParam=0.01, featuresCol="features", labelCol="actual_temperature"
    ).fit(assembled.where((F.col("timestamp_epoch") < cut) & F.col("actual_temperature").isNotNull()))
    scored = model.transform(assembled.where(F.col("timestamp_epoch") >= cut))
    return scored.select(
        "city_id",
        "city_name",
        utc_from_epoch("timestamp_epoch").alias("issued_utc"),
        utc_from_epoch("forecast_epoch").alias("target_utc"),
        F.lit(horizon_hours).alias("horizon_hours"),
        "current_temperature",
        F.col("prediction").alias("predicted_temperature"),
        "actual_temperature",
        ((F.col("prediction") > F.lit(35.0)) & (F.col("humidity") < F.lit(30))).alias("predicted_alert"),
    )
