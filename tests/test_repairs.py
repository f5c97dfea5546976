"""Repaired messages, backfilled dates and notifications on small rows made up for the test."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from heatline.operators.repair import repair
from heatline.plans import repairs
from heatline.schemas import PAYLOAD_COLUMNS, SILVER_SCHEMA
from heatline.sources.streams import read_stream, run_to_end
from heatline.streaming import layers as L
from heatline.streaming.notifications import start_notifications
from tests.helpers import assert_same

REGISTRY = "city_id bigint, city_name string, temperature int"  # a column that clashes with one of the payload


def message(**changes):
    doc = {"coord": {"lon": 1, "lat": 2.5}, "weather": [{"main": "Clear"}], "main": {"temp": 36.5, "humidity": 20}, "dt": 1_746_100_000, "id": 7, "name": " Aa "}
    return json.dumps({**doc, **changes})


def test_repair_of_each_fault(spark):
    nested = lambda **main: {"main": {"temp": 36.5, "humidity": 20, **main}}
    cases = {  # message -> (name, id, time, temperature, humidity), None if it is beyond repair
        message(**nested(humidity=20.9)): (" Aa ", 7, 1_746_100_000, 36.5, 20),
        message(**nested(humidity=-0.9)): (" Aa ", 7, 1_746_100_000, 36.5, 0),
        message(**nested(humidity="20")): None,
        message(**nested(humidity=5_000_000_000)): None,
        message(**nested(temp=True)): None,
        message(dt=1_746_100_000.75): (" Aa ", 7, 1_746_100_000, 36.5, 20),
        message(name=None): ("Registered", 7, 1_746_100_000, 36.5, 20),
        message(name=5, id=7.5): ("Registered", 7, 1_746_100_000, 36.5, 20),
        message(name=None, id=8): None,
        message(coord="here", visibility="far"): (" Aa ", 7, 1_746_100_000, 36.5, 20),
        message(weather=[{"main": 5, "icon": "01d"}, 5]): (" Aa ", 7, 1_746_100_000, 36.5, 20),
        message(main=[1]): None,
        message(name=5)[:-1]: None,
        message(name=5) + " {}": None,
        f"[{message(name=5)}]": None,
    }
    rejects = spark.createDataFrame([(k, t, "malformed") for k, t in enumerate(cases)] + [(90, None, "no_marker"), (91, "", "no_marker")], "msg_offset bigint, value_text string, reason string")
    found = {r.msg_offset: r for r in repair(rejects, spark.createDataFrame([(7, "Registered", 1)], REGISTRY)).collect()}
    assert len(found) == len(cases) + 2 and not found[90].recovered and not found[91].recovered
    for k, want in enumerate(cases.values()):
        r = found[k]
        assert r.recovered == (want is not None), k
        assert want is None or (r.city_name, r.city_id, r.timestamp_epoch, r.temperature, r.humidity) == want, k
    assert (found[9].latitude, found[9].visibility, found[9].weather_main) == (None, None, "Clear")
    assert (found[10].weather_main, found[10].weather_icon) == (None, "01d")


def test_recovered_observations_are_stored_once(spark, sf001, scratch):
    found = repairs.quarantine_recovery(spark, sf001, scratch)
    stored = L.read_silver(spark, L.Layout(scratch))
    once = stored.select(PAYLOAD_COLUMNS).distinct().count()
    assert 0 < once == stored.count() <= found.count()
    repairs.quarantine_recovery(spark, sf001, scratch)
    spark.catalog.clearCache()
    assert L.read_silver(spark, L.Layout(scratch)).count() == once


def test_backfill_replaces_only_its_dates(spark, sf001):
    assert_same(repairs.clean_table_backfill(spark, sf001).drop("insert_timestamp"), sf001, repairs.BACKFILLED_PAYLOADS_SQL)
    day = 86400
    rows = lambda times: spark.createDataFrame([(f"c{t}", t) for t in times], "city_name string, timestamp_epoch bigint").select(
        *[F.col(f.name) if f.name in ("city_name", "timestamp_epoch") else F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields])
    clean = rows([day - 1, day, 2 * day, 3 * day - 1, 3 * day, 3 * day, None, None])
    fresh = rows([0, 2 * day, 2 * day, 2 * day + 5, 3 * day])
    times = lambda df: sorted(r.timestamp_epoch or -1 for r in df.collect())
    want = [-1, -1, day - 1, 2 * day, 2 * day + 5, 3 * day, 3 * day]
    once = repairs.backfilled(clean, fresh, "1970-01-02", "1970-01-03")
    assert times(once) == times(repairs.backfilled(once, fresh, "1970-01-02", "1970-01-03")) == want


def test_notifications_do_not_depend_on_batches_or_stops(spark, scratch):
    start = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    readings = []
    for hour in range(0, 100, 5):
        stored = start + dt.timedelta(hours=hour)
        for city, temp, humidity, age in [(1, 36.0, 20, 0), (1, 38.0, 25, 3600), (1, 38.0, 24, 60), (1, 45.0, 10, 3601), (2, 35.0, 10, 0), (None, 40.0, 10, 0)]:
            readings.append((city, temp, humidity, int(stored.timestamp()) - age, stored))
    readings.append((3, 40.0, 10, int(start.timestamp()) + 50, start))  # dated ahead, and not registered
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields]
    table = spark.createDataFrame(readings, "city_id bigint, temperature double, humidity int, timestamp_epoch bigint, insert_timestamp timestamp")
    table = table.select(*[F.col(f.name) if f.name in table.columns else e for f, e in zip(SILVER_SCHEMA.fields, empty, strict=True)])
    registry = spark.createDataFrame([(1, "One", 1)], REGISTRY)
    results = []
    for cuts in ([200], [12, 13, 60, 200]):
        base, first = f"{scratch}/{len(cuts)}", -1
        os.makedirs(f"{base}/in")
        for cut in cuts:  # a new run after each part, as after a stop
            part = table.where((F.col("insert_timestamp") > start + dt.timedelta(hours=first)) & (F.col("insert_timestamp") <= start + dt.timedelta(hours=cut)))
            part.coalesce(1).write.mode("append").parquet(f"{base}/in")
            run_to_end(start_notifications(read_stream(spark, f"{base}/in", SILVER_SCHEMA), registry, f"{base}/out", f"{base}/state"))
            first = cut
        got = spark.read.parquet(f"{base}/out").select("city_id", F.unix_seconds("notified_at").alias("t"), "city_name", "temperature", "humidity").collect()
        results.append(sorted(tuple(r) for r in got))
    at = lambda hour: int(start.timestamp()) + hour * 3600
    assert results[0] == results[1] == [*[(1, at(h), "One", 38.0, 24) for h in (0, 25, 50, 75)], (3, at(0), None, 40.0, 10)]
