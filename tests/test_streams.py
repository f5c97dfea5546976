"""Streams stopped and restarted midway leave the same tables as one run."""

import datetime as dt
import os
import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from heatline.operators import alerts as A
from heatline.operators import messages
from heatline.plans import streams
from heatline.schemas import PAYLOAD_COLUMNS, SILVER_SCHEMA
from heatline.sources import tables
from heatline.sources.streams import read_stream, run_to_end
from heatline.streaming import layers as L
from heatline.streaming import monitors as MON
from heatline.streaming.history import AlertHistory, start_history
from tests.helpers import assert_same, duck_rows, norm


def stage(src_file: str, folder: str, parts: int) -> list[str]:
    """Split a table into ``parts`` files (by row order) in a staging folder."""
    table = pq.read_table(src_file)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    out = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        out.append(path)
    return out


def test_chain_resumes_after_stops(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    files = stage(tables.table_path(sf001, tables.FEED), os.path.join(scratch, "all"), 4)
    os.makedirs(staged)
    layout = L.Layout(os.path.join(scratch, "chain"))
    store = AlertHistory(spark, layout.gold)
    store.start_from(A.normalise_history(tables.stored_history(spark, sf001)))
    for i, f in enumerate(files):
        # New input arrives between runs; every run stops after catching up.
        shutil.copy(f, staged)
        run_to_end(L.start_bronze(L.feed_stream(spark, staged), layout))
        run_to_end(L.start_silver(spark, layout, max_files_per_trigger=1))
        if i % 2 == 1:
            run_to_end(start_history(L.silver_stream(spark, layout), store, layout.checkpoint("gold")))
    run_to_end(start_history(L.silver_stream(spark, layout), store, layout.checkpoint("gold")))

    assert_same(L.read_bronze(spark, layout), sf001, streams.BRONZE_INGEST_SQL)
    clean = L.read_silver(spark, layout).select(*PAYLOAD_COLUMNS)
    _, want = duck_rows(sf001, _clean_sql())
    got = {tuple(norm(x) for x in r) for r in clean.collect()}
    assert clean.count() == len(got) == sum(want.values())
    assert got == set(want)
    assert_same(store.read(), sf001, streams.FEED_TO_ALERT_HISTORY_SQL)
    probe = L.stored_payloads(spark, layout, [dt.date(2025, 5, 1)])
    scan = probe._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(obs_date" in scan and "2025-05-01" in scan.split("PartitionFilters")[1][:200]
    rejected = L.read_quarantine(spark, layout).groupBy("reason").count().collect()
    assert {r["reason"] for r in rejected} <= {"no_marker", "malformed", "missing_required"}


def _clean_sql():
    from heatline.plans.feed import _MESSAGES_CTE

    return f"WITH {_MESSAGES_CTE} SELECT DISTINCT {', '.join(PAYLOAD_COLUMNS)} FROM flat WHERE reason IS NULL"


def test_silver_cleanse_job(spark, sf001):
    clean = streams.silver_cleanse(spark, sf001)
    _, want = duck_rows(sf001, _clean_sql())
    got = [tuple(norm(x) for x in r) for r in clean.select(*PAYLOAD_COLUMNS).collect()]
    assert sorted(got, key=repr) == sorted(want.elements(), key=repr)
    assert clean.where("insert_timestamp IS NULL").count() == 0


def test_monitors_resume(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    files = stage(tables.table_path(sf001, tables.FEED), os.path.join(scratch, "all"), 3)
    os.makedirs(staged)
    table = os.path.join(scratch, "rejects")
    for f in files:
        shutil.copy(f, staged)
        run_to_end(MON.start_reject_monitor(L.feed_stream(spark, staged), table, os.path.join(scratch, "chk")))
    assert_same(MON.hourly_reject_counts(spark, table), sf001, streams.STREAMING_REJECT_MONITOR_SQL)


def test_reject_monitor_counts_older_messages_read_later(spark, sf001, scratch):
    feed = spark.read.parquet(tables.table_path(sf001, tables.FEED))
    middle = feed.approxQuantile("msg_offset", [0.5], 0.0)[0]
    staged, table = os.path.join(scratch, "staged"), os.path.join(scratch, "rejects")
    for half in (feed.where(feed.msg_offset > middle), feed.where(feed.msg_offset <= middle)):  # newer half first
        half.coalesce(1).write.mode("append").parquet(staged)
        run_to_end(MON.start_reject_monitor(L.feed_stream(spark, staged), table, os.path.join(scratch, "chk")))
    assert MON.hourly_reject_counts(spark, table).agg({"messages": "sum"}).first()[0] == feed.count()


def test_clean_stream_survives_times_in_milliseconds(spark, sf001, scratch):
    body = next(r[0] for r in streams.bronze_ingest(spark, sf001).where("value like '{\"coord\"%'").collect()
                if messages.validate_messages(spark.createDataFrame([(r[0],)], "value_text string")).first()["valid"])
    epoch = re.search(r'"dt": ?(\d+)', body)[1]
    # Made up for the test: the same message with its time in milli- and microseconds.
    layout = L.Layout(scratch)
    bodies = [body, body.replace(epoch, epoch + "000"), body.replace(epoch, epoch + "000000")]
    for batch_id in (0, 1):
        L.cleanse_batch(spark.createDataFrame([(b,) for b in bodies], "value string"), batch_id, layout)
    assert L.read_silver(spark, layout).count() == 3


def test_hourly_stats_resume_and_count_every_reading(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    files = stage(tables.table_path(sf001, tables.READINGS), os.path.join(scratch, "all"), 3)
    os.makedirs(staged)
    closed_path = os.path.join(scratch, "closed")
    for f in files:
        shutil.copy(f, staged)
        stream = read_stream(spark, staged, SILVER_SCHEMA)
        run_to_end(MON.start_hourly_city_stats(stream, closed_path, os.path.join(scratch, "chk")))
    closed = spark.read.schema(MON.HOURLY_SCHEMA).parquet(closed_path)
    final = closed.unionByName(MON.open_hourly_windows(tables.readings(spark, sf001)))
    assert_same(final, sf001, streams.STREAMING_HOURLY_CITY_STATS_SQL)
    # Appended windows are final: none is appended twice.
    assert closed.count() == closed.select("city_id", "window_start").distinct().count()


def test_heat_board_is_current_after_every_batch(spark, sf001, scratch):
    for f in stage(tables.table_path(sf001, tables.READINGS), os.path.join(scratch, "all"), 3):
        os.makedirs(f"{scratch}/staged", exist_ok=True)
        shutil.copy(f, f"{scratch}/staged")
        run_to_end(MON.start_live_heat_board(read_stream(spark, f"{scratch}/staged", SILVER_SCHEMA), f"{scratch}/board", f"{scratch}/chk"))
        so_far = spark.read.schema(SILVER_SCHEMA).parquet(f"{scratch}/staged")
        so_far.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/weather_readings.parquet")
        sql = streams.LIVE_HEAT_BOARD_SQL.replace("weather_readings", f"read_parquet('{scratch}/weather_readings.parquet/*.parquet')")
        assert_same(MON.live_heat_board(spark, f"{scratch}/board"), sf001, sql)


@pytest.mark.parametrize(
    "name", ["gold_alert_stream", "silver_cleanse", "streaming_hourly_city_stats", "streaming_latest_city_state", "live_heat_board"]
)
def test_rerun_on_the_same_folder_changes_nothing(spark, sf001, scratch, name):
    job = getattr(streams, name)
    first = Counter(job(spark, sf001, root=scratch).drop("insert_timestamp").collect())
    again = Counter(job(spark, sf001, root=scratch).drop("insert_timestamp").collect())
    assert first == again


def test_streams_between_catalog_tables(spark, sf001, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS weather")
    tables.feed(spark, sf001).write.mode("overwrite").saveAsTable("weather.feed")
    A.repair(A.normalise_history(tables.stored_history(spark, sf001))).write.mode("overwrite").saveAsTable("weather.history")
    before, merged = spark.table("weather.history").collect(), []

    def merge(changes, table):
        """Parquet tables have no row-level merge: an upsert into a new copy stands in for it."""
        assert changes.count() == changes.select(*A.KEY).distinct().count()
        merged.extend(changes.collect())
        A.upsert(spark.table(table), changes).checkpoint().write.mode("overwrite").saveAsTable(table)

    layout = L.Layout(scratch, database="weather")
    for _ in range(2):  # the second time nothing is new
        run_to_end(L.start_bronze(L.feed_stream(spark, "weather.feed"), layout))
        run_to_end(L.start_silver(spark, layout))
        run_to_end(L.start_gold_table(L.silver_stream(spark, layout), "weather.history", layout.checkpoint("gold"), merge=merge))
    assert spark.table("weather.bronze").count() == tables.feed(spark, sf001).count()
    assert L.read_silver(spark, layout).count() == sum(duck_rows(sf001, _clean_sql())[1].values())
    history = spark.createDataFrame(before, spark.table("weather.history").schema)
    alerts = A.alerts_from_readings(L.read_silver(spark, layout))
    expected = A.apply_alerts(history, A.fresh_alerts(alerts, history)).collect()
    assert Counter(spark.table("weather.history").collect()) == Counter(expected)
    assert Counter(merged) == Counter(expected) - Counter(before)


def test_first_repeat_check_reads_hashes_only(spark, sf001, scratch):
    layout = L.Layout(scratch)
    streams.silver_cleanse(spark, sf001, root=scratch)
    hashes = L.stored_payloads(spark, layout, [dt.date(2025, 5, 1)]).select(L.SILVER_PARTITION, L.PAYLOAD_HASH)
    assert "ReadSchema: struct<payload_hash:bigint>" in hashes._jdf.queryExecution().executedPlan().toString()


def test_lost_checkpoint(spark, sf001, scratch):
    """A stream that starts anew goes on from the latest history; counts that would double are refused."""
    store = AlertHistory(spark, os.path.join(scratch, "history"))
    store.start_from(A.normalise_history(tables.stored_history(spark, sf001)))
    first = tables.readings(spark, sf001)
    hot = first.where("temperature > 35 and humidity < 30").limit(1).withColumn("city_name", F.lit("Made-up City"))
    for n, rows in enumerate((first, first.unionByName(hot))):
        rows.write.parquet(f"{scratch}/in-{n}")
        stream = read_stream(spark, f"{scratch}/in-{n}", SILVER_SCHEMA)
        run_to_end(start_history(stream, store, f"{scratch}/checkpoint-{n}"))
    assert store.read().where("city_name = 'Made-up City'").count() == 1

    feed, table = L.feed_stream(spark, tables.table_path(sf001, tables.FEED)), f"{scratch}/rejects"
    run_to_end(MON.start_reject_monitor(feed, table, f"{scratch}/counts-0"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_to_end(MON.start_reject_monitor(feed, table, f"{scratch}/counts-1"))


def test_hourly_stats_with_readings_dated_ahead(spark, scratch):
    # Made up for the test: the second reading has its time in milli-, the third in microseconds.
    epochs = [1748736000, 1748736000 * 1000, 1748736000 * 10**6, 1748736060, 1748743200]
    names = [f.name for f in SILVER_SCHEMA.fields]
    for n, epoch in enumerate(epochs):
        stored = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
        row = dict.fromkeys(names) | {"city_id": 1, "temperature": 20.0 + n, "timestamp_epoch": epoch, "insert_timestamp": stored}
        one = spark.createDataFrame([tuple(row[c] for c in names)], SILVER_SCHEMA)
        one.coalesce(1).write.mode("append").parquet(f"{scratch}/weather_readings.parquet")
        found = streams.streaming_hourly_city_stats(spark, scratch, root=f"{scratch}/run")
    counts = Counter((r["window_start"], r["readings"], r["avg_temperature"]) for r in found.collect())
    at = lambda hour: dt.datetime(2025, 6, 1, hour)
    assert counts[(at(0), 2, 21.5)] == counts[(at(2), 1, 24.0)] == 1 and sum(r[1] for r in counts) == len(epochs)
