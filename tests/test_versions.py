"""Laws of the merge log, of compared history versions and of message lineage; times that are no date."""

import datetime as dt
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.operators import alerts as A
from heatline.operators import observations as O
from heatline.operators.arrivals import first_stored, merge_log
from heatline.plans import feed, history
from heatline.schemas import ALERT_COLUMNS, PAYLOAD_COLUMNS, SILVER_SCHEMA


def alerts(spark, rows):
    """rows: (city, observed minute, stored minute); all of them are alerts."""
    names = [f.name for f in SILVER_SCHEMA.fields]
    start = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    filled = []
    for city, seen, stored in rows:
        row = dict.fromkeys(names) | {"city_name": city, "timestamp_epoch": 60 * seen, "temperature": 40.0, "humidity": 10}
        row["insert_timestamp"] = start + dt.timedelta(minutes=stored)
        filled.append(tuple(row[n] for n in names))
    return spark.createDataFrame(filled, SILVER_SCHEMA)


def test_log_of_a_late_alert_between_two(spark):
    # A burst, then a later alert, then one that belongs between the two, a day apart.
    log = merge_log(first_stored(alerts(spark, [("A", 0, 1), ("A", 5, 1), ("A", 3000, 2), ("A", 1500, 3), ("B", 7, 3), ("A", 5, 9)])))
    minute = lambda t: None if t is None else int((t - dt.datetime(1970, 1, 1)).total_seconds() // 60)
    got = [(r.batch_time.minute, r.change_type, r.city_name, minute(r.start_date), minute(r.end_date), r.is_active) for r in log.collect()]
    assert Counter(got) == Counter([
        (1, "insert", "A", 0, 5, "no"), (1, "insert", "A", 5, None, "yes"), (2, "insert", "A", 3000, None, "yes"), (2, "update", "A", 5, 3000, "no"),
        (3, "insert", "A", 1500, 3000, "no"), (3, "update", "A", 5, 1500, "no"), (3, "insert", "B", 7, None, "yes"),
    ])


def test_alerts_stored_in_reverse_order(spark):
    rows = [("A", 60 * k, 50 - k) for k in range(40)]
    log = merge_log(first_stored(alerts(spark, rows)))
    assert log.groupBy("change_type").count().collect() == [("insert", 40)]
    assert log.where("end_date IS NULL").count() == 1


def test_merging_the_log_gives_the_replayed_history(spark, sf001):
    log = history.alert_history_merge_log(spark, sf001)
    last = log.groupBy(*A.KEY).agg(F.max_by(F.struct(*ALERT_COLUMNS), "batch_time").alias("row")).select("row.*")
    assert Counter(last.collect()) == Counter(history.scd2_replay_batches(spark, sf001).collect())


def test_writing_the_changes_over_the_earlier_version_gives_the_later(spark, sf001, scratch):
    changes = history.history_changes_between_versions(spark, sf001, out_dir=f"{scratch}/v")
    earlier, later = (spark.read.parquet(f"{scratch}/v/version={n}") for n in ("earlier", "later"))
    assert 0 < earlier.count() < later.count()
    assert Counter(A.upsert(earlier, changes.drop("change_type")).collect()) == Counter(later.collect())


def test_every_distinct_observation_has_one_stored_message(spark, sf001):
    traced = feed.message_lineage(spark, sf001, name="traced")
    assert traced.count() == spark.table("traced_raw").count()
    assert traced.where("outcome = 'rejected'").count() == spark.table("traced_quarantine").count()
    observations = spark.table("traced_observations")
    assert traced.where("outcome = 'stored'").count() == observations.count() == observations.drop("source_offset").distinct().count()
    for table in ("traced_raw", "traced_observations", "traced_quarantine"):
        spark.sql(f"DROP TABLE {table}")


def carried(spark, rows):
    """Messages and their distinct observations. rows: (offset, city, longitude, hash); all else is NULL."""
    payload = [f for f in SILVER_SCHEMA.fields if f.name in PAYLOAD_COLUMNS]
    schema = T.StructType([T.StructField("msg_offset", T.LongType()), T.StructField("payload_hash", T.LongType()), *payload])
    filled = [dict.fromkeys(schema.names) | {"msg_offset": n, "city_name": city, "longitude": lon, "payload_hash": h} for n, city, lon, h in rows]
    messages = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in filled], schema)
    return messages, messages.groupBy("payload_hash", *PAYLOAD_COLUMNS).agg(F.min("msg_offset").alias("source_offset"))


def test_observations_that_share_a_hash_are_told_apart(spark):
    # The hashes are made up, so that different observations share one.
    messages = [(1, "A", None, 7), (2, "B", None, 7), (3, "A", None, 7), (4, None, None, 7), (5, "B", None, 7), (6, "A", 0.0, 8), (7, "A", -0.0, 8)]
    got = feed.source_offsets(*carried(spark, messages)).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 2), (3, 1), (4, 4), (5, 2), (6, 6), (7, 6)]


def test_messages_find_their_observation_without_shuffling_payloads(spark, scratch, capsys):
    messages, observations = carried(spark, [(n, f"city {n % 90}", None, n % 90) for n in range(100)])
    for name, df in {"messages": messages, "observations": observations}.items():
        df.write.parquet(f"{scratch}/{name}")
    # As on a large feed, where neither side is small enough to be sent to every task.
    limits = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in limits}
    try:
        for k in limits:
            spark.conf.set(k, "-1")
        found = feed.source_offsets(*[spark.read.parquet(f"{scratch}/{name}") for name in ("messages", "observations")])
        assert sorted(map(tuple, found.collect())) == [(n, n % 90) for n in range(100)]
        found.explain("formatted")
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    plan = capsys.readouterr().out
    shuffles = re.findall(r"\bExchange \((\d+)\)", plan.split("Initial Plan")[0])
    shuffled = [re.search(rf"\({n}\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)[1] for n in shuffles]
    assert shuffled and not [c for c in PAYLOAD_COLUMNS for columns in shuffled if f"{c}#" in columns]


def test_local_times_of_times_that_are_no_date(spark):
    seen = 1748736000
    rows = alerts(spark, [("A", 0, 1)]).withColumn("timezone_offset", F.lit(3600))
    rows = rows.withColumn("timestamp_epoch", F.explode(F.array(*[F.lit(seen * f).cast("bigint") for f in (1, 1000, 10**6)])))
    got = O.with_local_times(rows).orderBy("timestamp_epoch").select("observed_utc", "observed_local").collect()
    assert got == [(dt.datetime(2025, 6, 1), dt.datetime(2025, 6, 1, 1)), (None, None), (None, None)]
