"""Results independent of session settings; written outputs behave on rerun."""

from collections import Counter

import pytest

from heatline.plans import feed, history, readings
from heatline.sources.topic import topic_options
from tests.helpers import assert_same


@pytest.mark.parametrize("name", ["scd2_apply", "alerts_as_of", "history_integrity_report"])
def test_same_result_with_ansi_off_and_other_zone(spark, sf001, name):
    sql = getattr(history, f"{name.upper()}_SQL")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert_same(getattr(history, name)(spark, sf001), sf001, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
        spark.conf.set("spark.sql.session.timeZone", old_zone)


def test_local_times_ignore_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same(readings.observation_local_time(spark, sf001), sf001, readings.OBSERVATION_LOCAL_TIME_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_daily_export_rerun_replaces_dates(spark, sf001, scratch):
    first = readings.silver_daily_export(spark, sf001, out_dir=scratch).count()
    again = readings.silver_daily_export(spark, sf001, out_dir=scratch)
    assert again.count() == first
    assert_same(again, sf001, readings.SILVER_DAILY_EXPORT_SQL)


def test_quarantine_holds_every_reject(spark, sf001, scratch):
    labels = feed.message_validation(spark, sf001, quarantine_dir=scratch)
    rejected = labels.where("NOT valid").count()
    stored = spark.read.parquet(scratch)
    assert stored.count() == rejected
    assert stored.where("reason IS NULL").count() == 0


def test_keyed_upsert_twice_is_the_same(spark, sf001, scratch):
    once = history.keyed_upsert(spark, sf001, out_dir=scratch + "/a")
    from heatline.operators import alerts as A
    from heatline.sources import tables

    changes = A.keyed(A.alerts_from_readings(tables.readings(spark, sf001)))
    twice = A.upsert(once, changes)
    assert Counter(once.collect()) == Counter(twice.collect())


def test_topic_options_defaults_and_credentials():
    opts = topic_options("broker:9093", "weather")
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "true"
    assert "kafka.sasl.jaas.config" not in opts
    # Made-up credentials for the test.
    secured = topic_options("broker:9093", "weather", sasl_username="user", sasl_password="not-a-secret",
                            starting_offsets="latest", fail_on_data_loss=False, max_offsets_per_trigger=1000)
    assert secured["kafka.security.protocol"] == "SASL_SSL" and secured["kafka.sasl.mechanism"] == "PLAIN"
    assert 'username="user"' in secured["kafka.sasl.jaas.config"]
    assert secured["startingOffsets"] == "latest" and secured["failOnDataLoss"] == "false"
    assert secured["maxOffsetsPerTrigger"] == "1000"


def test_merge_changes_builds_a_valid_merge(spark, scratch):
    from pyspark.errors import PySparkException

    from heatline.schemas import ALERT_SCHEMA
    from heatline.sources.merge import merge_changes

    spark.sql("DROP TABLE IF EXISTS merge_probe")
    spark.sql(
        "CREATE TABLE merge_probe (city_name STRING, temperature DOUBLE, humidity INT, weather_description STRING, "
        f"start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, is_active STRING) USING parquet LOCATION '{scratch}/t'"
    )
    changes = spark.createDataFrame([], ALERT_SCHEMA)
    # Plain Parquet resolves the statement but has no row-level merge.
    with pytest.raises(PySparkException, match="MERGE INTO"):
        merge_changes(changes, "merge_probe")
    spark.sql("DROP TABLE merge_probe")
