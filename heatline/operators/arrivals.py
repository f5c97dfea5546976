"""How the alert history looked after each batch, worked out for all batches at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.operators.alerts import KEY, alerts_from_readings
from heatline.operators.choose import pick_one
from heatline.operators.sequence import max_at_or_before, next_greater
from heatline.functions.rules import preference_key
from heatline.schemas import ACTIVE, ALERT_COLUMNS, INACTIVE
from heatline.session import written_once

HOUR_US = 3_600_000_000


def first_stored(readings: DataFrame) -> DataFrame:
    """One alert per key, as the earliest batch that holds it stored it, with that batch's ``batch_time``."""
    alerts = alerts_from_readings(readings.withColumnRenamed("insert_timestamp", "batch_time"), key_col="batch_time")
    alerts = alerts.where(F.col("city_name").isNotNull() & F.col("start_date").isNotNull())
    return pick_one(alerts, KEY, F.struct(F.col("batch_time"), preference_key().alias("choice")))


def _micros(ts: str):
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def next_arrived(rows: DataFrame, place: str) -> DataFrame:
    """``city_name``, ``place`` and ``found``: the smallest greater place of the city that had arrived with or before the row.

    Rows have a numeric ``place``, unique in the city, and ``arrived``. ``found`` has ``place`` and ``arrived``; rows
    without such a place are left out. Most rows find it in their neighbour, or see at once that all later ones
    arrived after them; the others go on from neighbour to neighbour, all at the same time.
    """
    rows = rows.select("city_name", F.col(place).alias("place"), "arrived")
    # The earliest arrival from each place on tells whether going on can help.
    rows = written_once(rows.withColumns({"_back": -F.col("place"), "_soon": -F.col("arrived")}))
    earliest = max_at_or_before(rows, ["city_name"], "_back", "_soon", "_earliest", bucket_width=HOUR_US)
    earliest = written_once(earliest.select("city_name", "place", "arrived", (-F.col("_earliest")).alias("earliest")))
    steps = next_greater(earliest, ["city_name"], "place", "step", bucket_width=HOUR_US, carry=["arrived", "earliest"])
    steps = written_once(steps.select("city_name", "place", "arrived", "step"))
    open_rows, found = steps, []
    while True:
        open_rows = written_once(open_rows.where(F.col("step").isNotNull() & (F.col("step.earliest") <= F.col("arrived"))))
        done = F.col("step.arrived") <= F.col("arrived")
        found.append(open_rows.where(done).select("city_name", "place", F.struct("step.place", "step.arrived").alias("found")))
        open_rows = open_rows.where(~done)
        if open_rows.isEmpty():
            return reduce(DataFrame.unionByName, found)
        onward = steps.select("city_name", F.col("place").alias("_at"), F.col("step").alias("_next"))
        open_rows = open_rows.withColumn("_at", F.col("step.place")).join(onward, ["city_name", "_at"]).select(
            "city_name", "place", "arrived", F.col("_next").alias("step")
        )


def merge_log(stored: DataFrame) -> DataFrame:
    """What each batch inserted into the history and what it changed there, with the values after the batch.

    ``stored`` as from :func:`first_stored`. A new alert changes one earlier version at most: the one that was in effect
    at its start. So the log has at most two rows per alert.
    """
    rows = written_once(stored.withColumns({"at": _micros("start_date"), "arrived": F.unix_micros("batch_time")}).withColumn("before", -F.col("at")))
    following = next_arrived(rows, "at").select("city_name", F.col("place").alias("at"), F.col("found.place").alias("end"))
    inserts = rows.join(following, ["city_name", "at"], "left").withColumn("change_type", F.lit("insert"))
    earlier = next_arrived(rows, "before").select("city_name", F.col("place").alias("before"), "found")
    cut = rows.join(earlier, ["city_name", "before"]).where(F.col("found.arrived") < F.col("arrived"))
    cut = cut.groupBy("city_name", (-F.col("found.place")).alias("at"), "batch_time").agg(F.min("at").alias("end"))
    updates = rows.drop("batch_time").join(cut, ["city_name", "at"]).withColumn("change_type", F.lit("update"))
    log = inserts.unionByName(updates)
    end = F.timestamp_add("MICROSECOND", F.col("end"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    values = {"end_date": end, "is_active": F.when(F.col("end").isNull(), ACTIVE).otherwise(INACTIVE)}
    return log.withColumns(values).select("batch_time", "change_type", *ALERT_COLUMNS)
