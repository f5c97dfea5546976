"""Physical plans: no Python evaluation, no Cartesian products, pruned scans,
and ordered work partitioned finer than by city."""

import pytest

from heatline.plans import feed, history, readings

BATCH_JOBS = [
    (history, n) for n in ["heat_alerts", "alerts_unseen", "alerts_expired", "alert_changes", "scd2_apply",
                           "scd2_replay_batches", "current_alerts", "alerts_as_of", "history_integrity_report",
                           "city_id_alert_history", "alert_interval_stats"]
] + [
    (feed, n) for n in ["payload_decode", "marker_filter", "observation_flatten", "feed_quality_daily",
                        "feed_volume_per_city", "feed_arrival_lag", "late_messages", "duplicate_messages",
                        "extra_fields_report", "approx_heavy_cities", "reject_counts_by_reason"]
] + [
    (readings, n) for n in ["observation_dedup", "silver_quality_by_batch", "registry_mismatch", "alert_enrichment",
                            "city_namesakes", "feed_freshness", "latest_reading_per_city", "city_daily_summary",
                            "daily_alert_counts", "hottest_cities_daily_top10", "heatwave_episodes",
                            "longest_heatwave_per_city", "threshold_sensitivity", "country_daily_alert_rollup",
                            "approx_temperature_quantiles", "approx_distinct_cities_daily"]
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_or_cartesian(spark, sf001, module, name):
    text = plan_text(getattr(module, name)(spark, sf001))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert bad not in text


def test_alert_scan_reads_only_needed_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    text = history.heat_alerts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<city_name:string,temperature:double,humidity:int,weather_description:string," \
           "timestamp_epoch:bigint>" in text


def test_chaining_window_is_partitioned_by_city_and_time_bucket(spark, sf001):
    text = plan_text(history.scd2_apply(spark, sf001))
    assert "_seq_bucket" in text


def test_plain_scan_moves_no_rows(spark, sf001):
    from heatline.plans import readings

    plan = readings.silver_view_scan(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
