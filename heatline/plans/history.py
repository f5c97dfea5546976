"""Alert jobs: detect alerts, maintain and inspect the type 2 alert history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.rules import (
    DEFAULT_HUMIDITY_THRESHOLD,
    DEFAULT_TEMP_THRESHOLD,
    heat_filter,
    preference_key,
)
from heatline.functions.timecols import utc_from_epoch
from heatline.operators import alerts as A
from heatline.operators.arrivals import first_stored, merge_log
from heatline.operators.choose import pick_one
from heatline.operators.sequence import next_greater
from heatline.schemas import ALERT_COLUMNS
from heatline.session import run_dir, written_once
from heatline.sources import tables

# Default cut-off of the one-off backfill, as a UTC date-time.
DEFAULT_INITIAL_CUTOFF = "2025-05-16 00:00:00"
# Default instant for the as-of lookup, as a UTC date-time.
DEFAULT_AS_OF = "2025-03-01 00:00:00"
# The earlier of two compared versions holds what was stored before this instant.
DEFAULT_EARLIER_VERSION = "2025-06-01 00:00:00"


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alerts_from_readings(tables.readings(spark, data_dir))


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.normalise_history(tables.stored_history(spark, data_dir))


def _stored(history: DataFrame, folder: str) -> DataFrame:
    """``history`` written to a new folder and read from there."""
    history.write.parquet(folder)
    return history.sparkSession.read.schema(history.schema).parquet(folder)


def heat_alerts(
    spark: SparkSession,
    data_dir: str,
    temp_threshold: float = DEFAULT_TEMP_THRESHOLD,
    humidity_threshold: int = DEFAULT_HUMIDITY_THRESHOLD,
) -> DataFrame:
    """Open alert rows for every stored reading above the temperature and below
    the humidity threshold, repeats kept."""
    return A.alerts_from_readings(tables.readings(spark, data_dir), temp_threshold, humidity_threshold)


def alert_initial_load(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_INITIAL_CUTOFF, out_dir: str | None = None
) -> DataFrame:
    """One-off bounded backfill: every alert before ``cutoff``, one per key,
    flagged inactive and unchained, written as the initial history snapshot.

    The snapshot folder is separate from any stream's checkpoint; the live
    alert stream starts from it.
    """
    rows = A.initial_load(_alerts(spark, data_dir), cutoff)
    return _stored(rows, out_dir or run_dir(spark, "alert-history"))


def alerts_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts whose (city_name, start_date) the stored history does not hold,
    repeats kept; replaying them is harmless."""
    return A.unseen(_alerts(spark, data_dir), _history(spark, data_dir))


def _fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh alerts, written once to the shared checkpoint folder: the jobs
    below read them twice (touched cities and the new rows), and the alerts
    are a small part of the readings they come from."""
    return written_once(A.fresh_alerts(_alerts(spark, data_dir), _history(spark, data_dir)))


def alerts_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored active alerts of cities with fresh alerts, closed at the city's
    earliest fresh start."""
    return A.expired(_history(spark, data_dir), _fresh(spark, data_dir))


def alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change set of one batch: closed stored versions plus fresh alerts chained per city."""
    return A.change_set(_history(spark, data_dir), _fresh(spark, data_dir))


def keyed_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the keyed alerts into the stored history by (city_name, start_date)
    and write the result as a new table version, a folder of its own."""
    changes = written_once(A.keyed(_alerts(spark, data_dir)))
    return _stored(A.upsert(_history(spark, data_dir), changes), out_dir or run_dir(spark, "alert-history"))


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stored alerts as one batch to the stored history: fresh alerts
    are spliced into each touched city's chain in time order."""
    return A.apply_alerts(_history(spark, data_dir), _fresh(spark, data_dir))


def scd2_replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history built from empty by applying the stored micro-batches in
    insert order.

    A key keeps the values of the earliest batch holding it (preferred row
    within that batch), and the final chain depends only on the keys, so the
    sequential replay equals one grouped pick followed by one chain.
    """
    r = tables.readings(spark, data_dir)
    alerts = A.alerts_from_readings(r.withColumnRenamed("insert_timestamp", "_batch"), key_col="_batch")
    alerts = alerts.where(F.col("city_name").isNotNull() & F.col("start_date").isNotNull())
    order = F.struct(F.col("_batch"), preference_key())
    first = pick_one(alerts, A.KEY, order).drop("_batch")
    return A.chain(written_once(first.select(*ALERT_COLUMNS)))


def city_alert_history(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """One city's stored versions, newest first (NULL start last).

    Without ``city``, the city with the most rows is shown, ties to the
    smallest name.
    """
    h = _history(spark, data_dir)
    if city is None:
        top = (
            h.where(F.col("city_name").isNotNull())
            .groupBy("city_name")
            .count()
            .orderBy(F.col("count").desc(), F.col("city_name").asc())
            .limit(1)
            .select("city_name")
        )
        rows = h.join(top, "city_name", "left_semi")
    else:
        rows = h.where(F.col("city_name") == F.lit(city))
    return rows.select(*ALERT_COLUMNS).orderBy(F.col("start_date").desc_nulls_last())


def _newest_first_order() -> Column:
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("start_date"))
    return F.struct((-us).alias("_newest"), preference_key().alias("_pref"))


def current_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's latest stored version, whatever its flag, and its number of versions."""
    h = _history(spark, data_dir).where(F.col("city_name").isNotNull() & F.col("start_date").isNotNull())
    rest = [c for c in ALERT_COLUMNS if c != "city_name"]
    agg = h.groupBy("city_name").agg(
        F.min(F.struct(_newest_first_order().alias("_o"), F.struct(*rest).alias("_row"))).alias("_best"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select("city_name", *[F.col(f"_best._row.{c}").alias(c) for c in rest], "versions")


def alerts_as_of(spark: SparkSession, data_dir: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """For every city, the version in effect at ``at`` (UTC date-time text).

    The version is the latest start at or before ``at``; it is valid until the
    city's next start, which is the smallest start after ``at``.  Stored ends
    and flags are not trusted.
    """
    at_ts = F.lit(at).cast("timestamp_ntz")
    h = _history(spark, data_dir).where(F.col("city_name").isNotNull())
    rest = ["temperature", "humidity", "weather_description", "start_date"]
    on_or_before = F.col("start_date") <= at_ts
    agg = h.groupBy("city_name").agg(
        F.min(
            F.when(on_or_before, F.struct(_newest_first_order().alias("_o"), F.struct(*rest).alias("_row")))
        ).alias("_best"),
        F.min(F.when(F.col("start_date") > at_ts, F.col("start_date"))).alias("valid_until"),
    )
    return agg.where(F.col("_best").isNotNull()).select(
        "city_name", *[F.col(f"_best._row.{c}").alias(c) for c in rest], "valid_until"
    )


def history_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city (NULL city as its own row): rows, active rows, initial-load rows,
    NULL starts, repeated keys, ends before starts and broken links."""
    h = written_once(_history(spark, data_dir).select("city_name", "start_date", "end_date", "is_active"))
    us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("start_date"))
    end_us = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("end_date"))
    linked = next_greater(
        h.withColumn("_us", us).withColumn("_end_us", end_us), ["city_name"], "_us", "_next_us",
        bucket_width=3_600_000_000, null_groups=True,
    )
    broken = (
        F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("_next_us").isNull() | (F.col("_end_us") != F.col("_next_us")))
    )
    per_key = linked.groupBy("city_name", "start_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("is_active") == F.lit("yes")).cast("long")).alias("_active"),
        F.sum(A.is_initial_load().cast("long")).alias("_initial"),
        F.sum(broken.cast("long")).alias("_broken"),
        F.sum(F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)).cast("long")).alias("_backward"),
    )
    return per_key.groupBy("city_name").agg(
        F.sum("_n").alias("rows"),
        F.sum("_active").alias("active_rows"),
        F.sum("_initial").alias("initial_rows"),
        F.sum(F.when(F.col("start_date").isNull(), F.col("_n")).otherwise(F.lit(0))).alias("null_start_rows"),
        F.count(F.when(F.col("start_date").isNotNull() & (F.col("_n") > 1), F.lit(1))).alias("repeated_keys"),
        F.sum("_backward").alias("backward_rows"),
        F.sum("_broken").alias("broken_links"),
    )


def history_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild a consistent history from the legacy table and write it as a new table."""
    return _stored(A.repair(_history(spark, data_dir)), out_dir or run_dir(spark, "alert-history-repaired"))


def city_id_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history built from empty keyed by city id, so namesakes keep separate chains."""
    alerts = A.alerts_from_readings(tables.readings(spark, data_dir), key_col="city_id")
    alerts = alerts.where(F.col("city_id").isNotNull() & F.col("start_date").isNotNull())
    # Readings of one id and time that tie on every measure may still differ in
    # name; the name then decides, ascending with NULL last.
    name_last = F.struct(F.col("city_name").isNull(), F.col("city_name"))
    one = pick_one(alerts, ["city_id", "start_date"], F.struct(preference_key(), name_last))
    return A.chain(written_once(one), ["city_id"]).select("city_id", *ALERT_COLUMNS)


def alert_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: distinct alerts, first and last alert, mean and largest gap in hours."""
    r = tables.readings(spark, data_dir)
    keys = (
        r.where(heat_filter() & F.col("city_name").isNotNull() & F.col("timestamp_epoch").isNotNull())
        .select("city_name", "timestamp_epoch")
        .distinct()
    )
    gaps = next_greater(written_once(keys), ["city_name"], "timestamp_epoch", "_next")
    agg = gaps.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("timestamp_epoch").alias("_first"),
        F.max("timestamp_epoch").alias("_last"),
        F.max(F.col("_next") - F.col("timestamp_epoch")).alias("_max_gap"),
    )
    return agg.select(
        "city_name",
        "alerts",
        utc_from_epoch("_first").alias("first_alert"),
        utc_from_epoch("_last").alias("last_alert"),
        F.when(F.col("alerts") > 1, (F.col("_last") - F.col("_first")) / (F.col("alerts") - 1) / F.lit(3600.0))
        .alias("mean_gap_hours"),
        (F.col("_max_gap") / F.lit(3600.0)).alias("max_gap_hours"),
    )


def alert_history_merge_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every row that the stored micro-batches merged into the alert history, built from empty, with its values after the batch.

    Merging the log by key in batch order gives the history of :func:`scd2_replay_batches`. The log is written once.
    """
    return _stored(merge_log(first_stored(tables.readings(spark, data_dir))), out_dir or run_dir(spark, "alert-merge-log"))


def history_changes_between_versions(
    spark: SparkSession, data_dir: str, earlier: str = DEFAULT_EARLIER_VERSION, out_dir: str | None = None
) -> DataFrame:
    """Rows that the current alert history has and the one stored before ``earlier`` (UTC) lacks or holds with another end or flag.

    Both versions are written, and stay readable, as ``version=earlier`` and ``version=later`` of one table.
    """
    stored = written_once(first_stored(tables.readings(spark, data_dir)))
    cut = F.unix_micros("batch_time") < F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.lit(earlier).cast("timestamp_ntz"))
    folder = out_dir or run_dir(spark, "alert-history-versions")
    versions = {n: _stored(A.chain(rows.select(*ALERT_COLUMNS)), f"{folder}/version={n}") for n, rows in {"earlier": stored.where(cut), "later": stored}.items()}
    old = versions["earlier"].select(*A.KEY, F.struct("end_date", "is_active").alias("_old"))
    rows = versions["later"].join(old, A.KEY, "left").where(F.col("_old").isNull() | ~F.col("_old").eqNullSafe(F.struct("end_date", "is_active")))
    return rows.select(F.when(F.col("_old").isNull(), "insert").otherwise("update").alias("change_type"), *ALERT_COLUMNS)


def alert_version_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long alert versions stay in effect, per city, in the repaired history.

    The legacy history is first made consistent (unique keys, one chain per
    city); initial-load rows carry no end and are left out.  closed_versions
    have an end: their mean and longest duration in hours; open_since is the
    start of the city's active version.
    """
    repaired = A.repair(_history(spark, data_dir)).where(~A.is_initial_load())
    hours = F.timestamp_diff("SECOND", F.col("start_date"), F.col("end_date")) / F.lit(3600.0)
    return repaired.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("end_date").alias("closed_versions"),
        F.avg(hours).alias("mean_hours"),
        F.max(hours).alias("max_hours"),
        F.max(F.when(F.col("is_active") == F.lit("yes"), F.col("start_date"))).alias("open_since"),
    )

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what each job returns; the tests compare the jobs with it.

_ALERTS_CTE = """
alerts AS (
  SELECT city_name, temperature, humidity, weather_description,
         make_timestamp(timestamp_epoch * 1000000) AS start_date,
         CAST(NULL AS TIMESTAMP) AS end_date, 'yes' AS is_active
  FROM weather_readings WHERE temperature > 35 AND humidity < 30),
hist AS (
  SELECT city_name, temperature, humidity, weather_description,
         TRY_CAST(start_date AS TIMESTAMP) AS start_date,
         make_timestamp(epoch_us(end_date)) AS end_date, is_active
  FROM heat_alert_history)"""

_PREF = "temperature DESC NULLS LAST, humidity ASC NULLS LAST, weather_description ASC NULLS LAST"

_FRESH_CTE = _ALERTS_CTE + f""",
fresh AS (
  SELECT city_name, temperature, humidity, weather_description, start_date, end_date, is_active FROM (
    SELECT a.*, row_number() OVER (PARTITION BY city_name, start_date ORDER BY {_PREF}) AS rn
    FROM alerts a
    WHERE city_name IS NOT NULL AND start_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM hist h WHERE h.city_name = a.city_name AND h.start_date = a.start_date))
  WHERE rn = 1)"""

HEAT_ALERTS_SQL = f"WITH {_ALERTS_CTE} SELECT * FROM alerts"

ALERTS_UNSEEN_SQL = f"""WITH {_ALERTS_CTE}
SELECT a.* FROM alerts a
WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.city_name = a.city_name AND h.start_date = a.start_date)"""

ALERTS_EXPIRED_SQL = f"""WITH {_FRESH_CTE}
SELECT h.city_name, h.temperature, h.humidity, h.weather_description, h.start_date,
       f.first_fresh AS end_date, 'no' AS is_active
FROM hist h JOIN (SELECT city_name, min(start_date) AS first_fresh FROM fresh GROUP BY 1) f
  ON h.city_name = f.city_name
WHERE h.is_active = 'yes'"""

ALERT_CHANGES_SQL = f"""WITH {_FRESH_CTE}
SELECT h.city_name, h.temperature, h.humidity, h.weather_description, h.start_date,
       f.first_fresh AS end_date, 'no' AS is_active
FROM hist h JOIN (SELECT city_name, min(start_date) AS first_fresh FROM fresh GROUP BY 1) f
  ON h.city_name = f.city_name
WHERE h.is_active = 'yes'
UNION ALL
SELECT city_name, temperature, humidity, weather_description, start_date,
       lead(start_date) OVER w AS end_date,
       CASE WHEN lead(start_date) OVER w IS NULL THEN 'yes' ELSE 'no' END AS is_active
FROM fresh WINDOW w AS (PARTITION BY city_name ORDER BY start_date)"""

SCD2_APPLY_SQL = f"""WITH {_FRESH_CTE},
touched AS (SELECT DISTINCT city_name FROM fresh),
fixed AS (
  SELECT * FROM hist
  WHERE city_name IS NULL OR start_date IS NULL OR (is_active = 'no' AND end_date IS NULL)
     OR city_name NOT IN (SELECT city_name FROM touched)),
others AS (
  SELECT city_name, temperature, humidity, weather_description, start_date FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name, start_date ORDER BY {_PREF}) AS rn
    FROM hist
    WHERE city_name IN (SELECT city_name FROM touched) AND start_date IS NOT NULL
      AND NOT (is_active = 'no' AND end_date IS NULL))
  WHERE rn = 1),
merged AS (
  SELECT * FROM others
  UNION ALL SELECT city_name, temperature, humidity, weather_description, start_date FROM fresh)
SELECT * FROM fixed
UNION ALL
SELECT city_name, temperature, humidity, weather_description, start_date,
       lead(start_date) OVER w AS end_date,
       CASE WHEN lead(start_date) OVER w IS NULL THEN 'yes' ELSE 'no' END AS is_active
FROM merged WINDOW w AS (PARTITION BY city_name ORDER BY start_date)"""

SCD2_REPLAY_BATCHES_SQL = f"""WITH firsts AS (
  SELECT * FROM (
    SELECT city_name, temperature, humidity, weather_description,
           make_timestamp(timestamp_epoch * 1000000) AS start_date,
           row_number() OVER (PARTITION BY city_name, timestamp_epoch
                              ORDER BY insert_timestamp, {_PREF}) AS rn
    FROM weather_readings
    WHERE temperature > 35 AND humidity < 30 AND city_name IS NOT NULL AND timestamp_epoch IS NOT NULL)
  WHERE rn = 1)
SELECT city_name, temperature, humidity, weather_description, start_date,
       lead(start_date) OVER w AS end_date,
       CASE WHEN lead(start_date) OVER w IS NULL THEN 'yes' ELSE 'no' END AS is_active
FROM firsts WINDOW w AS (PARTITION BY city_name ORDER BY start_date)"""

CITY_ALERT_HISTORY_SQL = f"""WITH {_ALERTS_CTE},
top AS (SELECT city_name FROM hist WHERE city_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, city_name ASC LIMIT 1)
SELECT * FROM hist WHERE city_name = (SELECT city_name FROM top)"""

CURRENT_ALERTS_SQL = f"""WITH {_ALERTS_CTE}
SELECT city_name, temperature, humidity, weather_description, start_date, end_date, is_active, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY start_date DESC, {_PREF}) AS rn,
         count(*) OVER (PARTITION BY city_name) AS versions
  FROM hist WHERE city_name IS NOT NULL AND start_date IS NOT NULL)
WHERE rn = 1"""

ALERTS_AS_OF_SQL = f"""WITH {_ALERTS_CTE},
pick AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY start_date DESC, {_PREF}) AS rn
    FROM hist WHERE city_name IS NOT NULL AND start_date <= TIMESTAMP '{DEFAULT_AS_OF}')
  WHERE rn = 1)
SELECT p.city_name, p.temperature, p.humidity, p.weather_description, p.start_date,
       (SELECT min(h.start_date) FROM hist h
        WHERE h.city_name = p.city_name AND h.start_date > p.start_date) AS valid_until
FROM pick p"""

HISTORY_INTEGRITY_REPORT_SQL = f"""WITH {_ALERTS_CTE},
nexts AS (
  SELECT h.*, (SELECT min(g.start_date) FROM hist g
               WHERE g.city_name IS NOT DISTINCT FROM h.city_name AND g.start_date > h.start_date) AS next_start
  FROM hist h),
rep AS (
  SELECT city_name, count(*) AS repeated_keys FROM (
    SELECT city_name, start_date FROM hist WHERE start_date IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) > 1) GROUP BY 1)
SELECT n.city_name, count(*) AS rows,
       count(*) FILTER (WHERE is_active = 'yes') AS active_rows,
       count(*) FILTER (WHERE is_active = 'no' AND end_date IS NULL) AS initial_rows,
       count(*) FILTER (WHERE start_date IS NULL) AS null_start_rows,
       coalesce(any_value(r.repeated_keys), 0) AS repeated_keys,
       count(*) FILTER (WHERE end_date < start_date) AS backward_rows,
       count(*) FILTER (WHERE start_date IS NOT NULL AND end_date IS NOT NULL
                        AND (next_start IS NULL OR end_date <> next_start)) AS broken_links
FROM nexts n LEFT JOIN rep r ON n.city_name IS NOT DISTINCT FROM r.city_name
GROUP BY n.city_name"""

HISTORY_REPAIR_SQL = f"""WITH {_ALERTS_CTE},
one AS (
  SELECT * FROM (
    SELECT *, (is_active = 'no' AND end_date IS NULL) AS initial,
           row_number() OVER (PARTITION BY city_name, start_date
                              ORDER BY (is_active = 'no' AND end_date IS NULL), {_PREF}) AS rn
    FROM hist WHERE city_name IS NOT NULL AND start_date IS NOT NULL)
  WHERE rn = 1)
SELECT city_name, temperature, humidity, weather_description, start_date, end_date, is_active
FROM one WHERE initial
UNION ALL
SELECT city_name, temperature, humidity, weather_description, start_date,
       lead(start_date) OVER w AS end_date,
       CASE WHEN lead(start_date) OVER w IS NULL THEN 'yes' ELSE 'no' END AS is_active
FROM one WHERE NOT initial WINDOW w AS (PARTITION BY city_name ORDER BY start_date)"""

CITY_ID_ALERT_HISTORY_SQL = f"""WITH one AS (
  SELECT * FROM (
    SELECT city_id, city_name, temperature, humidity, weather_description,
           make_timestamp(timestamp_epoch * 1000000) AS start_date,
           row_number() OVER (PARTITION BY city_id, timestamp_epoch
                              ORDER BY {_PREF}, city_name ASC NULLS LAST) AS rn
    FROM weather_readings
    WHERE temperature > 35 AND humidity < 30 AND city_id IS NOT NULL AND timestamp_epoch IS NOT NULL)
  WHERE rn = 1)
SELECT city_id, city_name, temperature, humidity, weather_description, start_date,
       lead(start_date) OVER w AS end_date,
       CASE WHEN lead(start_date) OVER w IS NULL THEN 'yes' ELSE 'no' END AS is_active
FROM one WINDOW w AS (PARTITION BY city_id ORDER BY start_date)"""

ALERT_INTERVAL_STATS_SQL = """WITH k AS (
  SELECT DISTINCT city_name, timestamp_epoch FROM weather_readings
  WHERE temperature > 35 AND humidity < 30 AND city_name IS NOT NULL AND timestamp_epoch IS NOT NULL),
g AS (SELECT *, lead(timestamp_epoch) OVER (PARTITION BY city_name ORDER BY timestamp_epoch) AS nxt FROM k)
SELECT city_name, count(*) AS alerts,
       make_timestamp(min(timestamp_epoch) * 1000000) AS first_alert,
       make_timestamp(max(timestamp_epoch) * 1000000) AS last_alert,
       CASE WHEN count(*) > 1 THEN (max(timestamp_epoch) - min(timestamp_epoch)) / (count(*) - 1) / 3600.0 END
         AS mean_gap_hours,
       max(nxt - timestamp_epoch) / 3600.0 AS max_gap_hours
FROM g GROUP BY city_name"""

ALERT_INITIAL_LOAD_SQL = f"""WITH one AS (
  SELECT * FROM (
    SELECT city_name, temperature, humidity, weather_description,
           make_timestamp(timestamp_epoch * 1000000) AS start_date,
           row_number() OVER (PARTITION BY city_name, timestamp_epoch ORDER BY {_PREF}) AS rn
    FROM weather_readings
    WHERE temperature > 35 AND humidity < 30 AND city_name IS NOT NULL AND timestamp_epoch IS NOT NULL)
  WHERE rn = 1 AND start_date < TIMESTAMP '{DEFAULT_INITIAL_CUTOFF}')
SELECT city_name, temperature, humidity, weather_description, start_date,
       CAST(NULL AS TIMESTAMP) AS end_date, 'no' AS is_active FROM one"""

KEYED_UPSERT_SQL = f"""WITH {_ALERTS_CTE},
changes AS (
  SELECT city_name, temperature, humidity, weather_description, start_date, end_date, is_active FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name, start_date ORDER BY {_PREF}) AS rn
    FROM alerts WHERE city_name IS NOT NULL AND start_date IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM hist h
WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.city_name = h.city_name AND c.start_date = h.start_date)
UNION ALL SELECT * FROM changes"""

ALERT_VERSION_DURATIONS_SQL = f"""WITH {_ALERTS_CTE},
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY city_name, start_date
                              ORDER BY (is_active = 'no' AND end_date IS NULL), {_PREF}) AS rn
    FROM hist WHERE city_name IS NOT NULL AND start_date IS NOT NULL)
  WHERE rn = 1 AND NOT (is_active = 'no' AND end_date IS NULL)),
chained AS (
  SELECT city_name, start_date, lead(start_date) OVER (PARTITION BY city_name ORDER BY start_date) AS end_date
  FROM one)
SELECT city_name, count(*) AS versions, count(end_date) AS closed_versions,
       avg(epoch(end_date) - epoch(start_date)) / 3600.0 AS mean_hours,
       max(epoch(end_date) - epoch(start_date)) / 3600.0 AS max_hours,
       max(start_date) FILTER (WHERE end_date IS NULL) AS open_since
FROM chained GROUP BY city_name"""

_STORED_CTE = f"""k AS (
  SELECT * FROM (SELECT insert_timestamp AS b, city_name, temperature, humidity, weather_description,
      make_timestamp(timestamp_epoch * 1000000) AS s,
      row_number() OVER (PARTITION BY city_name, timestamp_epoch ORDER BY insert_timestamp, {_PREF}) AS rn
    FROM weather_readings WHERE temperature > 35 AND humidity < 30 AND city_name IS NOT NULL AND timestamp_epoch IS NOT NULL)
  WHERE rn = 1)"""

ALERT_HISTORY_MERGE_LOG_SQL = f"""WITH {_STORED_CTE},
ins AS (SELECT k.b AS batch_time, 'insert' AS change_type, k.city_name, k.temperature, k.humidity, k.weather_description, k.s,
               (SELECT min(j.s) FROM k j WHERE j.city_name = k.city_name AND j.s > k.s AND j.b <= k.b) AS e FROM k),
upd AS (SELECT j.b AS batch_time, 'update' AS change_type, k.city_name, k.temperature, k.humidity, k.weather_description, k.s, min(j.s) AS e
        FROM k JOIN k j ON j.city_name = k.city_name AND j.s > k.s AND j.b > k.b GROUP BY ALL)
SELECT batch_time, change_type, city_name, temperature, humidity, weather_description, s AS start_date, e AS end_date,
       CASE WHEN e IS NULL THEN 'yes' ELSE 'no' END AS is_active
FROM (SELECT * FROM ins UNION ALL
      SELECT u.* FROM upd u WHERE NOT EXISTS (SELECT 1 FROM k j WHERE j.city_name = u.city_name AND j.s > u.s AND j.s < u.e AND j.b < u.batch_time))"""

HISTORY_CHANGES_BETWEEN_VERSIONS_SQL = f"""WITH {_STORED_CTE},
later AS (SELECT *, lead(s) OVER (PARTITION BY city_name ORDER BY s) AS e FROM k),
earlier AS (SELECT city_name, s, lead(s) OVER (PARTITION BY city_name ORDER BY s) AS e FROM k WHERE epoch_us(b) < epoch_us(TIMESTAMP '2025-06-01'))
SELECT CASE WHEN o.s IS NULL THEN 'insert' ELSE 'update' END AS change_type, n.city_name, n.temperature, n.humidity, n.weather_description,
       n.s AS start_date, n.e AS end_date, CASE WHEN n.e IS NULL THEN 'yes' ELSE 'no' END AS is_active
FROM later n LEFT JOIN earlier o ON n.city_name = o.city_name AND n.s = o.s WHERE o.s IS NULL OR o.e IS DISTINCT FROM n.e"""
