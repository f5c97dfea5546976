"""Every job with reference SQL returns exactly the rows the SQL states."""

import os

import pytest

from heatline.plans import feed, history, readings, regions, repairs, series, streams
from tests.helpers import assert_same

CASES = [
    (history, "heat_alerts"), (history, "alert_initial_load"), (history, "alerts_unseen"),
    (history, "alerts_expired"), (history, "alert_changes"), (history, "keyed_upsert"),
    (history, "scd2_apply"), (history, "scd2_replay_batches"), (history, "city_alert_history"),
    (history, "current_alerts"), (history, "alerts_as_of"), (history, "history_integrity_report"),
    (history, "history_repair"), (history, "city_id_alert_history"), (history, "alert_interval_stats"),
    (history, "alert_version_durations"),
    (feed, "payload_decode"), (feed, "marker_filter"), (feed, "observation_flatten"),
    (feed, "message_validation"), (feed, "reject_counts_by_reason"), (feed, "feed_quality_daily"),
    (feed, "feed_volume_per_city"), (feed, "feed_arrival_lag"), (feed, "late_messages"),
    (feed, "duplicate_messages"), (feed, "extra_fields_report"), (feed, "approx_heavy_cities"),
    (readings, "observation_dedup"), (readings, "observation_local_time"), (readings, "silver_view_scan"),
    (readings, "silver_quality_by_batch"), (readings, "silver_daily_export"),
    (readings, "unknown_city_readings"), (readings, "registry_mismatch"), (readings, "alert_enrichment"),
    (readings, "city_namesakes"), (readings, "feed_freshness"), (readings, "latest_reading_per_city"),
    (readings, "cities_hot_now"), (readings, "city_daily_summary"), (readings, "daily_alert_counts"),
    (readings, "hottest_cities_daily_top10"), (readings, "heatwave_episodes"),
    (readings, "longest_heatwave_per_city"), (readings, "threshold_sensitivity"),
    (readings, "country_daily_alert_rollup"), (readings, "approx_distinct_cities_daily"),
    (history, "alert_history_merge_log"), (history, "history_changes_between_versions"), (feed, "message_lineage"),
    (readings, "temperature_anomalies"), (readings, "cold_and_storm_warnings"), (regions, "nearest_report_per_city"),
    (streams, "bronze_ingest"), (streams, "feed_to_alert_history"),
    (streams, "streaming_hourly_city_stats"), (streams, "streaming_reject_monitor"), (streams, "live_heat_board"),
    (series, "hourly_city_series"), (series, "daily_heat_exposure"), (repairs, "quarantine_recovery"), (streams, "heat_alert_notifications"),
]


def _sql(module, name):
    return getattr(module, f"{name.upper()}_SQL")


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_sql(spark, data_root, module, name):
    # The "odd" folder is a small copy of the tables with NULLs, repeated rows
    # and repeated keys; fall back to sf0.001 where it is absent.
    data_dir = os.path.join(data_root, "odd")
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(data_root, "sf0.001")
    assert_same(getattr(module, name)(spark, data_dir), data_dir, _sql(module, name))


def test_gold_stream_equals_batch_apply(spark, sf001):
    assert_same(streams.gold_alert_stream(spark, sf001), sf001, history.SCD2_APPLY_SQL)


def test_latest_state_stream_equals_batch(spark, sf001):
    assert_same(streams.streaming_latest_city_state(spark, sf001), sf001, readings.LATEST_READING_PER_CITY_SQL)
