"""Held-out quality of the learned forecasts."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from heatline.plans import models


def _auc(df, score):
    labelled = df.withColumn("label", F.col("next_is_alert").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label").evaluate(labelled)


def test_alert_classifier_beats_current_flag(spark, sf01):
    scored = models.next_reading_alert_classifier(spark, sf01).cache()
    assert scored.where((F.col("p_alert") < 0) | (F.col("p_alert") > 1)).count() == 0
    keys = scored.groupBy("city_id", "timestamp_epoch").count().where("count > 1").count()
    assert keys == 0
    # Every example lies on or after the training cut-off.
    assert scored.where(F.col("timestamp_epoch") < F.lit(1748736000)).count() == 0
    from heatline.functions.rules import heat_rule
    from heatline.plans.models import city_readings

    flags = city_readings(spark, sf01).select("city_id", "timestamp_epoch", heat_rule().cast("double").alias("flag"))
    with_flag = scored.join(flags, ["city_id", "timestamp_epoch"])
    auc = _auc(scored, "p_alert")
    assert auc >= 0.80
    assert auc > _auc(with_flag, "flag")


def test_nowcast_beats_persistence(spark, sf01):
    out = models.temperature_nowcast(spark, sf01).cache()
    held_out = models.city_readings(spark, sf01).where(F.col("timestamp_epoch") >= F.lit(1748736000))
    assert out.count() == held_out.count()  # also each city's latest reading
    assert out.where("predicted_temperature is null").count() == 0
    err = out.select(
        F.avg((F.col("predicted_temperature") - F.col("actual_temperature")) ** 2).alias("model"),
        F.avg((F.col("current_temperature") - F.col("actual_temperature")) ** 2).alias("persist"),
    ).first()
    assert err["model"] < err["persist"]
