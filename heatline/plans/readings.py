"""Jobs over stored observations (the clean table) and the city registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.functions.rules import heat_filter, heat_rule, preference_key
from heatline.functions.timecols import (
    local_from_epoch,
    utc_date_of_epoch,
    utc_from_epoch,
)
from heatline.operators import messages as M
from heatline.operators import observations as O
from heatline.operators.choose import pick_one
from heatline.operators.sequence import max_at_or_before
from heatline.schemas import PAYLOAD_COLUMNS, SILVER_SCHEMA
from heatline.session import run_dir, written_once
from heatline.sources import tables

# Default instant at which the silence of each city is measured (UTC).
DEFAULT_FRESHNESS_AS_OF = "2025-07-01 00:00:00"
# Threshold grid for the sensitivity report: temperatures (degrees Celsius)
# and humidities (percent).
TEMP_GRID = [33.0, 34.0, 35.0, 36.0, 37.0]
HUMIDITY_GRID = [20, 25, 30, 35, 40]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.readings(spark, data_dir)


def _distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.distinct_payloads(_readings(spark, data_dir))


# -- the clean table itself --------------------------------------------------

def observation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct payload with its first insert time and number of copies."""
    return O.collapse_repeats(_readings(spark, data_dir))


def observation_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC and local observation, sunrise and sunset times of every stored row."""
    return O.with_local_times(_readings(spark, data_dir))


# View name under which analysts browse the clean table.
SILVER_VIEW = "weather_silver"


def silver_view_scan(spark: SparkSession, data_dir: str, view: str = SILVER_VIEW) -> DataFrame:
    """Every stored observation read through a named SQL view."""
    _readings(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def silver_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored micro-batch: rows, empty rows, repeats of earlier batches,
    repeats within the batch and late observations."""
    return O.quality_by_batch(_readings(spark, data_dir))


def silver_daily_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct observations to a Parquet folder partitioned by UTC
    observation date; a rerun replaces the dates it writes."""
    out = _distinct(spark, data_dir).withColumn("obs_date", utc_date_of_epoch("timestamp_epoch"))
    path = out_dir or run_dir(spark, "silver-export")
    (
        out.hint("rebalance", "obs_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("obs_date")
        .parquet(path)
    )
    schema = T.StructType(
        [f for f in SILVER_SCHEMA.fields if f.name in PAYLOAD_COLUMNS] + [T.StructField("obs_date", T.DateType())]
    )
    return spark.read.schema(schema).parquet(path)


def message_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every stored observation with a name and time as one JSON
    document in the feed layout, written as a text folder (one message per line)."""
    rows = _readings(spark, data_dir).where(F.col("city_name").isNotNull() & F.col("timestamp_epoch").isNotNull())
    messages = rows.select(M.to_document_json(rows).alias("value"))
    path = out_dir or run_dir(spark, "outbound")
    messages.write.mode("overwrite").text(path)
    return spark.read.schema("value string").text(path)


# -- registry checks ----------------------------------------------------------

def unknown_city_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose city id the registry lacks, per id."""
    r = _readings(spark, data_dir).where(F.col("city_id").isNotNull())
    unknown = r.join(tables.registry(spark, data_dir).select("city_id"), "city_id", "left_anti")
    return unknown.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("city_name")).alias("names"),
        utc_from_epoch(F.min("timestamp_epoch")).alias("first_observed"),
        utc_from_epoch(F.max("timestamp_epoch")).alias("last_observed"),
    )


def _differ(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def registry_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(city id, name, country) combinations of readings that disagree with the registry."""
    reg = tables.registry(spark, data_dir).select(
        "city_id", F.col("city_name").alias("registry_name"), F.col("country").alias("registry_country")
    )
    combos = _distinct(spark, data_dir).groupBy("city_id", "city_name", "country").agg(
        F.count(F.lit(1)).alias("readings")
    )
    joined = combos.join(reg, "city_id", "inner")
    name_differs = _differ(F.col("city_name"), F.col("registry_name"))
    country_differs = _differ(F.col("country"), F.col("registry_country"))
    return joined.where(name_differs | country_differs).select(
        "city_id",
        "city_name",
        "country",
        "registry_name",
        "registry_country",
        "readings",
        name_differs.alias("name_differs"),
        country_differs.alias("country_differs"),
    )


def alert_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct alerting readings with the registry's name, country and position."""
    alerts = _distinct(spark, data_dir).where(heat_filter())
    reg = tables.registry(spark, data_dir).select(
        "city_id",
        F.col("city_name").alias("registry_name"),
        F.col("country").alias("registry_country"),
        "latitude",
        "longitude",
    )
    joined = alerts.select(
        "city_id", "city_name", "temperature", "humidity", utc_from_epoch("timestamp_epoch").alias("start_date")
    ).join(reg, "city_id", "left")
    return joined.select(
        "city_id",
        "city_name",
        "temperature",
        "humidity",
        "start_date",
        "registry_name",
        "registry_country",
        "latitude",
        "longitude",
        (F.col("city_name") == F.col("registry_name")).alias("name_matches"),
    )


def city_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry names held by several city ids, with how many of them report."""
    reg = tables.registry(spark, data_dir)
    reporting = _readings(spark, data_dir).where(F.col("city_id").isNotNull()).select("city_id").distinct()
    flagged = reg.join(reporting.withColumn("_reports", F.lit(1)), "city_id", "left")
    agg = flagged.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("ids"),
        F.array_sort(F.collect_list("city_id")).alias("city_ids"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count("_reports").alias("reporting_ids"),
    )
    return agg.where(F.col("ids") > 1)


def feed_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """For every registered city: distinct readings, last observation and hours silent."""
    per_city = _distinct(spark, data_dir).where(F.col("city_id").isNotNull()).groupBy("city_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("timestamp_epoch").alias("_last")
    )
    reg = tables.registry(spark, data_dir).select("city_id", "city_name")
    joined = reg.join(per_city, "city_id", "left")
    last = utc_from_epoch("_last")
    as_of_ts = F.lit(as_of).cast("timestamp_ntz")
    return joined.select(
        "city_id",
        "city_name",
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        last.alias("last_observed"),
        (F.timestamp_diff("SECOND", last, as_of_ts) / F.lit(3600.0)).alias("silent_hours"),
    )


# -- current conditions --------------------------------------------------------

def _latest_order() -> Column:
    return F.struct((-F.col("timestamp_epoch")).alias("_newest"), preference_key().alias("_pref"))


def latest_per_city(readings: DataFrame) -> DataFrame:
    """Each city id's latest reading: greatest epoch, ties by the alert preference."""
    r = readings.where(F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull()).select(
        "city_id", "city_name", "timestamp_epoch", "temperature", "humidity", "weather_description"
    )
    latest = pick_one(r, ["city_id"], _latest_order())
    return latest.select(
        "city_id",
        "city_name",
        utc_from_epoch("timestamp_epoch").alias("observed_utc"),
        "temperature",
        "humidity",
        "weather_description",
    )


def latest_reading_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current conditions of every reporting city: its latest reading."""
    return latest_per_city(_readings(spark, data_dir))


def cities_hot_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose latest reading crosses the heat thresholds."""
    latest = latest_per_city(_readings(spark, data_dir))
    return latest.where(heat_filter()).select("city_id", "city_name", "observed_utc", "temperature", "humidity")


# -- daily and per-city summaries ---------------------------------------------

def city_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city id and local calendar day: readings, temperature range and mean,
    mean humidity and alert readings."""
    d = _distinct(spark, data_dir).where(
        F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull() & F.col("timezone_offset").isNotNull()
    )
    d = d.withColumn("local_date", F.to_date(local_from_epoch("timestamp_epoch", "timezone_offset")))
    return d.groupBy("city_id", "local_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.count(F.when(heat_rule(), 1)).alias("alert_readings"),
    )


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and UTC day with an alert: readings, alerts, hottest alert and driest alert."""
    d = _distinct(spark, data_dir).where(F.col("city_name").isNotNull() & F.col("timestamp_epoch").isNotNull())
    alert = heat_rule()
    agg = d.groupBy("city_name", utc_date_of_epoch("timestamp_epoch").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(alert, 1)).alias("alert_readings"),
        F.max(F.when(alert, F.col("temperature"))).alias("max_temperature"),
        F.min(F.when(alert, F.col("humidity"))).alias("min_humidity"),
    )
    return agg.where(F.col("alert_readings") > 0)


def hottest_cities_daily_top10(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Per UTC day, cities ranked by their highest temperature; the top ``top``
    ranks are kept, ties included."""
    d = _distinct(spark, data_dir).where(
        F.col("city_name").isNotNull() & F.col("timestamp_epoch").isNotNull() & F.col("temperature").isNotNull()
    )
    daily = d.groupBy(utc_date_of_epoch("timestamp_epoch").alias("obs_date"), "city_name").agg(
        F.max("temperature").alias("max_temperature")
    )
    # One row per (day, city) reaches the window, so a day's partition holds at
    # most one row per city.
    ranked = daily.withColumn(
        "rank", F.rank().over(Window.partitionBy("obs_date").orderBy(F.col("max_temperature").desc())).cast("int")
    )
    return ranked.where(F.col("rank") <= F.lit(top))


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatwave episodes: maximal runs of a city's alert readings with no
    non-alert reading between the first and last alert, inclusive.

    Each reading learns the latest non-alert epoch at or before its own (its
    "break"); alerts sharing a break, and not sharing their epoch with a
    non-alert, form one episode.  The break is found per (city, hour) with
    a small carry-over between hours, so a hot city is spread over many tasks.
    """
    d = _distinct(spark, data_dir).where(
        F.col("city_name").isNotNull()
        & F.col("timestamp_epoch").isNotNull()
        & F.col("temperature").isNotNull()
        & F.col("humidity").isNotNull()
    )
    r = d.select("city_name", "timestamp_epoch", "temperature", "humidity", heat_rule().alias("_alert"))
    r = r.withColumn("_break_epoch", F.when(~F.col("_alert"), F.col("timestamp_epoch")))
    marked = max_at_or_before(written_once(r), ["city_name"], "timestamp_epoch", "_break_epoch", "_break")
    alerts = marked.where(
        F.col("_alert") & (F.col("_break").isNull() | (F.col("_break") < F.col("timestamp_epoch")))
    )
    return alerts.groupBy("city_name", "_break").agg(
        F.min("timestamp_epoch").alias("_first"),
        F.max("timestamp_epoch").alias("_last"),
        F.count(F.lit(1)).alias("alert_readings"),
        F.max("temperature").alias("max_temperature"),
        F.min("humidity").alias("min_humidity"),
    )


def heatwave_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every heatwave episode of every city with its span, size and extremes."""
    e = _episodes(spark, data_dir)
    return e.select(
        "city_name",
        utc_from_epoch("_first").alias("episode_start"),
        utc_from_epoch("_last").alias("episode_end"),
        "alert_readings",
        "max_temperature",
        "min_humidity",
    )


def longest_heatwave_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's longest episode; ties go to the earliest."""
    e = _episodes(spark, data_dir).withColumn("duration_seconds", F.col("_last") - F.col("_first"))
    order = F.struct((-F.col("duration_seconds")).alias("_longest"), F.col("_first").alias("_earliest"))
    best = e.groupBy("city_name").agg(
        F.min(F.struct(order.alias("_o"), F.struct("_first", "_last", "duration_seconds", "alert_readings").alias("_e")))
        .alias("_b")
    )
    return best.select(
        "city_name",
        utc_from_epoch("_b._e._first").alias("episode_start"),
        utc_from_epoch("_b._e._last").alias("episode_end"),
        F.col("_b._e.duration_seconds").alias("duration_seconds"),
        F.col("_b._e.alert_readings").alias("alert_readings"),
    )


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    temps: list[float] | None = None,
    humidities: list[int] | None = None,
) -> DataFrame:
    """Alert readings and cities for every pair of a grid of thresholds.

    Readings are first reduced to (city, temperature cell, humidity cell)
    counts; each cell then contributes to the grid pairs it passes.
    """
    temps = sorted(temps or TEMP_GRID)
    humidities = sorted(humidities or HUMIDITY_GRID)
    d = _distinct(spark, data_dir).where(F.col("temperature").isNotNull() & F.col("humidity").isNotNull())
    t_cell = sum((F.col("temperature") > F.lit(t)).cast("int") for t in temps)
    h_cell = sum((F.col("humidity") < F.lit(h)).cast("int") for h in humidities)
    cells = d.groupBy("city_name", t_cell.alias("_t"), h_cell.alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    # A reading passes temperature threshold i (ascending) when more than i
    # thresholds lie below it, and humidity threshold j when at least
    # len(humidities) - j thresholds lie above it.
    grid = F.array(
        *[
            F.struct(F.lit(float(t)).alias("temp_threshold"), F.lit(int(h)).alias("humidity_threshold"),
                     F.lit(i).alias("_i"), F.lit(j).alias("_j"))
            for i, t in enumerate(temps)
            for j, h in enumerate(humidities)
        ]
    )
    n_h = len(humidities)
    passed = cells.select(
        "city_name",
        "_n",
        F.explode(
            F.filter(grid, lambda g: (F.col("_t") > g["_i"]) & (F.col("_h") >= F.lit(n_h) - g["_j"]))
        ).alias("_g"),
    )
    counts = passed.groupBy("_g.temp_threshold", "_g.humidity_threshold").agg(
        F.sum("_n").alias("alert_readings"), F.count_distinct("city_name").alias("cities")
    )
    full = spark.createDataFrame(
        [(float(t), int(h)) for t in temps for h in humidities], "temp_threshold double, humidity_threshold int"
    )
    out = full.join(counts, ["temp_threshold", "humidity_threshold"], "left")
    return out.select(
        "temp_threshold",
        "humidity_threshold",
        F.coalesce(F.col("alert_readings"), F.lit(0)).cast("long").alias("alert_readings"),
        F.coalesce(F.col("cities"), F.lit(0)).cast("long").alias("cities"),
    )


def country_daily_alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert readings and alerting cities by (country, UTC day), by country, and overall."""
    a = _distinct(spark, data_dir).where(heat_filter() & F.col("timestamp_epoch").isNotNull())
    a = a.withColumn("obs_date", utc_date_of_epoch("timestamp_epoch"))
    agg = a.rollup("country", "obs_date").agg(
        F.count(F.lit(1)).alias("alert_readings"),
        F.count_distinct("city_id").alias("cities"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country_day"))
        .when(F.col("_gid") == 1, F.lit("country"))
        .otherwise(F.lit("all"))
    )
    return agg.select(level.alias("level"), "country", "obs_date", "alert_readings", "cities")


# -- approximate summaries ----------------------------------------------------

def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per city id: distinct readings and approximate median, 90th and 99th
    percentile temperature (rank error about 1 / accuracy of the readings)."""
    d = _distinct(spark, data_dir).where(F.col("city_id").isNotNull() & F.col("temperature").isNotNull())
    agg = d.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "city_id", "readings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_cities_daily(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: stored rows and an estimate of the distinct reporting cities."""
    r = _readings(spark, data_dir).where(F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull())
    return r.groupBy(utc_date_of_epoch("timestamp_epoch").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("city_id", rsd).alias("cities")
    )


def cold_and_storm_warnings(spark: SparkSession, data_dir: str, cold_below: float = 10.0, storm: str = "Thunderstorm") -> DataFrame:
    """Cold and storm warnings per city: each lasts from the first observation that meets it to the next that doesn't.

    All observations of one warning have the same next clear one, so this one names the warning.
    """
    types = F.array(
        F.struct(F.lit("cold").alias("warning_type"), (F.col("temperature") < F.lit(cold_below)).alias("meets")),
        F.struct(F.lit("storm").alias("warning_type"), (F.col("weather_main") == F.lit(storm)).alias("meets")),
    )
    seen = _readings(spark, data_dir).where(F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull())
    seen = seen.select("city_id", "timestamp_epoch", F.inline(types)).where("meets IS NOT NULL")
    seen = seen.groupBy("city_id", "warning_type", "timestamp_epoch").agg(F.max("meets").alias("meets"))
    back = -F.col("timestamp_epoch")
    seen = written_once(seen.withColumns({"_back": back, "_clear": F.when(~F.col("meets"), back)}))
    ends = max_at_or_before(seen, ["city_id", "warning_type"], "_back", "_clear", "_end").where("meets")
    warnings = ends.groupBy("city_id", "warning_type", "_end").agg(F.min("timestamp_epoch").alias("_start"), F.count(F.lit(1)).alias("observations"))
    return warnings.select(
        "city_id", "warning_type", utc_from_epoch("_start").alias("started_at"), utc_from_epoch(-F.col("_end")).alias("ended_at"), "observations"
    )


def temperature_anomalies(spark: SparkSession, data_dir: str, spreads: float = 3.0) -> DataFrame:
    """Readings more than ``spreads`` standard deviations from their city's usual temperature at that local hour.

    Groups are summed up first and joined back, so a city with very many readings is spread over tasks.
    """
    whole = F.col("city_id").isNotNull() & F.col("timestamp_epoch").isNotNull() & F.col("timezone_offset").isNotNull() & F.col("temperature").isNotNull()
    hour = F.floor(F.pmod(F.col("timestamp_epoch") + F.col("timezone_offset"), F.lit(86400)) / 3600).cast("int")
    obs = O.distinct_payloads(tables.readings(spark, data_dir).where(whole)).select(
        "city_id", "timestamp_epoch", hour.alias("local_hour"), "temperature", heat_rule().alias("heat_alert")
    )
    obs = written_once(obs)
    usual = obs.groupBy("city_id", "local_hour").agg(
        F.avg("temperature").alias("usual_temperature"), F.stddev_pop("temperature").alias("_spread"),
        (F.min("temperature") < F.max("temperature")).alias("_varies"),
    ).where("_varies").drop("_varies")
    deviation = (F.col("temperature") - F.col("usual_temperature")) / F.col("_spread")
    return obs.join(usual, ["city_id", "local_hour"]).where(F.abs(deviation) > F.lit(spreads)).select(
        "city_id", utc_from_epoch("timestamp_epoch").alias("observed_utc"), "local_hour", "temperature", "usual_temperature",
        deviation.alias("deviation"), "heat_alert",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job returns.

_P = ", ".join(PAYLOAD_COLUMNS)
_DISTINCT = f"d AS (SELECT DISTINCT {_P} FROM weather_readings)"
_ALERT = "(temperature > 35 AND humidity < 30)"
_PREF = "temperature DESC NULLS LAST, humidity ASC NULLS LAST, weather_description ASC NULLS LAST"


def _utc(e: str) -> str:
    return f"make_timestamp(({e}) * 1000000)"


OBSERVATION_DEDUP_SQL = f"""SELECT {_P}, min(insert_timestamp) AS first_insert_timestamp, count(*) AS copies
FROM weather_readings GROUP BY ALL"""

OBSERVATION_LOCAL_TIME_SQL = f"""SELECT city_id, city_name, timestamp_epoch, timezone_offset, sunrise_epoch, sunset_epoch,
  {_utc("timestamp_epoch")} AS observed_utc, {_utc("timestamp_epoch + timezone_offset")} AS observed_local,
  {_utc("sunrise_epoch")} AS sunrise_utc, {_utc("sunrise_epoch + timezone_offset")} AS sunrise_local,
  {_utc("sunset_epoch")} AS sunset_utc, {_utc("sunset_epoch + timezone_offset")} AS sunset_local
FROM weather_readings"""

SILVER_VIEW_SCAN_SQL = "SELECT * FROM weather_readings"

SILVER_QUALITY_BY_BATCH_SQL = f"""WITH r AS (
  SELECT *, min(insert_timestamp) OVER (PARTITION BY {_P}) AS first_ts,
         ({" AND ".join(f"{c} IS NULL" for c in PAYLOAD_COLUMNS)}) AS all_null
  FROM weather_readings)
SELECT insert_timestamp, count(*) AS rows,
       count(*) FILTER (WHERE all_null) AS null_rows,
       count(*) FILTER (WHERE insert_timestamp > first_ts) AS earlier_repeats,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_P} FROM weather_readings w
                                          WHERE w.insert_timestamp = r.insert_timestamp)) AS in_batch_repeats,
       count(*) FILTER (WHERE timestamp_epoch IS NOT NULL
                        AND timestamp_epoch < epoch_us(insert_timestamp) / 1e6 - 3600) AS late_rows
FROM r GROUP BY insert_timestamp"""

SILVER_DAILY_EXPORT_SQL = f"""WITH {_DISTINCT}
SELECT *, CAST({_utc("timestamp_epoch")} AS DATE) AS obs_date FROM d"""

UNKNOWN_CITY_READINGS_SQL = f"""SELECT city_id, count(*) AS rows,
  coalesce(list_sort(list_distinct(list(city_name) FILTER (WHERE city_name IS NOT NULL))), []) AS names,
  {_utc("min(timestamp_epoch)")} AS first_observed, {_utc("max(timestamp_epoch)")} AS last_observed
FROM weather_readings
WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city_registry)
GROUP BY city_id"""

REGISTRY_MISMATCH_SQL = f"""WITH {_DISTINCT}
SELECT d.city_id, d.city_name, d.country, r.city_name AS registry_name, r.country AS registry_country,
       count(*) AS readings,
       d.city_name IS DISTINCT FROM r.city_name AS name_differs,
       d.country IS DISTINCT FROM r.country AS country_differs
FROM d JOIN city_registry r ON d.city_id = r.city_id
WHERE d.city_name IS DISTINCT FROM r.city_name OR d.country IS DISTINCT FROM r.country
GROUP BY ALL"""

ALERT_ENRICHMENT_SQL = f"""WITH {_DISTINCT}
SELECT d.city_id, d.city_name, d.temperature, d.humidity, {_utc("d.timestamp_epoch")} AS start_date,
       r.city_name AS registry_name, r.country AS registry_country, r.latitude, r.longitude,
       d.city_name = r.city_name AS name_matches
FROM d LEFT JOIN city_registry r ON d.city_id = r.city_id
WHERE d.temperature > 35 AND d.humidity < 30"""

CITY_NAMESAKES_SQL = """SELECT city_name, count(*) AS ids, list_sort(list(city_id)) AS city_ids,
       list_sort(list_distinct(list(country) FILTER (WHERE country IS NOT NULL))) AS countries,
       count(*) FILTER (WHERE city_id IN (SELECT city_id FROM weather_readings WHERE city_id IS NOT NULL))
         AS reporting_ids
FROM city_registry GROUP BY city_name HAVING count(*) > 1"""

FEED_FRESHNESS_SQL = f"""WITH {_DISTINCT},
c AS (SELECT city_id, count(*) AS n, max(timestamp_epoch) AS last_e FROM d WHERE city_id IS NOT NULL GROUP BY 1)
SELECT r.city_id, r.city_name, coalesce(c.n, 0) AS readings, {_utc("c.last_e")} AS last_observed,
       (epoch(TIMESTAMP '{DEFAULT_FRESHNESS_AS_OF}') - c.last_e) / 3600.0 AS silent_hours
FROM city_registry r LEFT JOIN c ON r.city_id = c.city_id"""

_LATEST = f"""latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY timestamp_epoch DESC, {_PREF}) AS rn
    FROM weather_readings WHERE city_id IS NOT NULL AND timestamp_epoch IS NOT NULL)
  WHERE rn = 1)"""

LATEST_READING_PER_CITY_SQL = f"""WITH {_LATEST}
SELECT city_id, city_name, {_utc("timestamp_epoch")} AS observed_utc, temperature, humidity, weather_description
FROM latest"""

CITIES_HOT_NOW_SQL = f"""WITH {_LATEST}
SELECT city_id, city_name, {_utc("timestamp_epoch")} AS observed_utc, temperature, humidity
FROM latest WHERE {_ALERT}"""

CITY_DAILY_SUMMARY_SQL = f"""WITH {_DISTINCT}
SELECT city_id, CAST({_utc("timestamp_epoch + timezone_offset")} AS DATE) AS local_date, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       count(*) FILTER (WHERE {_ALERT}) AS alert_readings
FROM d WHERE city_id IS NOT NULL AND timestamp_epoch IS NOT NULL AND timezone_offset IS NOT NULL
GROUP BY 1, 2"""

DAILY_ALERT_COUNTS_SQL = f"""WITH {_DISTINCT}
SELECT city_name, CAST({_utc("timestamp_epoch")} AS DATE) AS obs_date, count(*) AS readings,
       count(*) FILTER (WHERE {_ALERT}) AS alert_readings,
       max(temperature) FILTER (WHERE {_ALERT}) AS max_temperature,
       min(humidity) FILTER (WHERE {_ALERT}) AS min_humidity
FROM d WHERE city_name IS NOT NULL AND timestamp_epoch IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE {_ALERT}) > 0"""

HOTTEST_CITIES_DAILY_TOP10_SQL = f"""WITH {_DISTINCT},
m AS (SELECT CAST({_utc("timestamp_epoch")} AS DATE) AS obs_date, city_name, max(temperature) AS max_temperature
      FROM d WHERE city_name IS NOT NULL AND timestamp_epoch IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY obs_date ORDER BY max_temperature DESC) AS INTEGER) AS rank FROM m)
SELECT * FROM r WHERE rank <= 10"""

_EPISODES = f"""{_DISTINCT},
r AS (SELECT city_name, timestamp_epoch, temperature, humidity, {_ALERT} AS alert FROM d
      WHERE city_name IS NOT NULL AND timestamp_epoch IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL),
b AS (SELECT a.*, (SELECT max(n.timestamp_epoch) FROM r n WHERE n.city_name = a.city_name AND NOT n.alert
                   AND n.timestamp_epoch <= a.timestamp_epoch) AS brk FROM r a WHERE a.alert),
e AS (SELECT city_name, brk, min(timestamp_epoch) AS first_e, max(timestamp_epoch) AS last_e, count(*) AS alert_readings,
             max(temperature) AS max_temperature, min(humidity) AS min_humidity
      FROM b WHERE brk IS NULL OR brk < timestamp_epoch GROUP BY city_name, brk)"""

HEATWAVE_EPISODES_SQL = f"""WITH {_EPISODES}
SELECT city_name, {_utc("first_e")} AS episode_start, {_utc("last_e")} AS episode_end, alert_readings,
       max_temperature, min_humidity FROM e"""

LONGEST_HEATWAVE_PER_CITY_SQL = f"""WITH {_EPISODES},
x AS (SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY last_e - first_e DESC, first_e) AS rn FROM e)
SELECT city_name, {_utc("first_e")} AS episode_start, {_utc("last_e")} AS episode_end,
       last_e - first_e AS duration_seconds, alert_readings FROM x WHERE rn = 1"""

THRESHOLD_SENSITIVITY_SQL = f"""WITH {_DISTINCT},
g AS (SELECT * FROM (VALUES {", ".join(f"({t}, {h})" for t in TEMP_GRID for h in HUMIDITY_GRID)}) g(t, h))
SELECT CAST(g.t AS DOUBLE) AS temp_threshold, CAST(g.h AS INTEGER) AS humidity_threshold,
       count(d.temperature) AS alert_readings, count(DISTINCT d.city_name) AS cities
FROM g LEFT JOIN d ON d.temperature > g.t AND d.humidity < g.h
GROUP BY 1, 2"""

COUNTRY_DAILY_ALERT_ROLLUP_SQL = f"""WITH {_DISTINCT},
a AS (SELECT country, CAST({_utc("timestamp_epoch")} AS DATE) AS obs_date, city_id FROM d
      WHERE {_ALERT} AND timestamp_epoch IS NOT NULL)
SELECT 'country_day' AS level, country, obs_date, count(*) AS alert_readings, count(DISTINCT city_id) AS cities
FROM a GROUP BY country, obs_date
UNION ALL
SELECT 'country', country, NULL, count(*), count(DISTINCT city_id) FROM a GROUP BY country
UNION ALL
SELECT 'all', NULL, NULL, count(*), count(DISTINCT city_id) FROM a"""

APPROX_DISTINCT_CITIES_DAILY_SQL = f"""SELECT CAST({_utc("timestamp_epoch")} AS DATE) AS obs_date, count(*) AS rows,
       count(DISTINCT city_id) AS cities
FROM weather_readings WHERE city_id IS NOT NULL AND timestamp_epoch IS NOT NULL GROUP BY 1"""

TEMPERATURE_ANOMALIES_SQL = """WITH d AS (
  SELECT *, ((timestamp_epoch + timezone_offset) % 86400 + 86400) % 86400 // 3600 AS local_hour
  FROM (SELECT DISTINCT * EXCLUDE (insert_timestamp) FROM weather_readings)
  WHERE city_id IS NOT NULL AND timestamp_epoch IS NOT NULL AND timezone_offset IS NOT NULL AND temperature IS NOT NULL),
u AS (SELECT city_id, local_hour, avg(temperature) AS usual_temperature, stddev_pop(temperature) AS spread
      FROM d GROUP BY 1, 2 HAVING min(temperature) < max(temperature))
SELECT city_id, make_timestamp(timestamp_epoch * 1000000) AS observed_utc, local_hour, temperature, usual_temperature,
       (temperature - usual_temperature) / spread AS deviation, coalesce(temperature > 35 AND humidity < 30, false) AS heat_alert
FROM d JOIN u USING (city_id, local_hour) WHERE abs(temperature - usual_temperature) > 3 * spread"""

COLD_AND_STORM_WARNINGS_SQL = """WITH r AS (SELECT * FROM weather_readings WHERE city_id IS NOT NULL AND timestamp_epoch IS NOT NULL),
o AS (
  SELECT city_id, 'cold' AS warning_type, timestamp_epoch AS t, bool_or(temperature < 10) AS meets FROM r WHERE temperature IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT city_id, 'storm', timestamp_epoch, bool_or(weather_main = 'Thunderstorm') FROM r WHERE weather_main IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT *, min(CASE WHEN NOT meets THEN t END) OVER (PARTITION BY city_id, warning_type ORDER BY t ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS e FROM o)
SELECT city_id, warning_type, make_timestamp(min(t) * 1000000) AS started_at, make_timestamp(e * 1000000) AS ended_at, count(*) AS observations
FROM n WHERE meets GROUP BY city_id, warning_type, e"""
