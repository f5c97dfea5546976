"""Heat alerts and the type 2 alert history.

An alert history row is ``(city_name, temperature, humidity,
weather_description, start_date, end_date, is_active)``.  ``start_date`` is the
UTC date-time of the alerting reading; a version is valid over
``[start_date, end_date)``; ``is_active`` is ``'yes'`` for a city's latest
version.  Rows flagged ``'no'`` with a NULL ``end_date`` come from an initial
load: they block their key but are never chained.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.functions.rules import (
    DEFAULT_HUMIDITY_THRESHOLD,
    DEFAULT_TEMP_THRESHOLD,
    heat_filter,
    preference_key,
)
from heatline.functions.timecols import parse_start_text, utc_from_epoch, utc_from_instant
from heatline.operators.choose import pick_one
from heatline.operators.sequence import next_greater
from heatline.schemas import ACTIVE, ALERT_COLUMNS, INACTIVE

KEY = ["city_name", "start_date"]

# One hour in microseconds: the time bucket used when chaining versions.
_HOUR_US = 3_600_000_000


def _epoch0() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _micros(ts: str) -> Column:
    return F.timestamp_diff("MICROSECOND", _epoch0(), F.col(ts))


def _from_micros(us: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(us), _epoch0())


def alerts_from_readings(
    readings: DataFrame,
    temp_threshold: float = DEFAULT_TEMP_THRESHOLD,
    humidity_threshold: int = DEFAULT_HUMIDITY_THRESHOLD,
    flag: str = ACTIVE,
    key_col: str = "city_name",
    start_col: str | None = None,
) -> DataFrame:
    """One open alert row per alerting reading, repeats kept.

    ``key_col`` other than ``city_name`` is carried in front, for histories
    keyed by another column.  The start is the UTC date-time of
    ``timestamp_epoch``, or the UTC date-time column ``start_col`` when the
    readings carry a finer observation time.
    """
    extra = [F.col(key_col)] if key_col != "city_name" else []
    start = utc_from_epoch("timestamp_epoch") if start_col is None else F.col(start_col).cast("timestamp_ntz")
    return readings.where(heat_filter(temp_threshold, humidity_threshold)).select(
        *extra,
        F.col("city_name"),
        F.col("temperature"),
        F.col("humidity"),
        F.col("weather_description"),
        start.alias("start_date"),
        F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit(flag).alias("is_active"),
    )


def normalise_history(stored: DataFrame) -> DataFrame:
    """Stored history with start_date text read as UTC and end_date as its UTC date-time."""
    return stored.select(
        F.col("city_name"),
        F.col("temperature"),
        F.col("humidity"),
        F.col("weather_description"),
        parse_start_text("start_date").alias("start_date"),
        utc_from_instant("end_date").alias("end_date"),
        F.col("is_active"),
    )


def keyed(alerts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Alerts with a complete key, one per key by the alert preference."""
    keys = keys or KEY
    complete = alerts
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    return pick_one(complete, keys)


def is_initial_load() -> Column:
    """Initial-load rows: flagged inactive with no end."""
    return F.coalesce(F.col("is_active") == F.lit(INACTIVE), F.lit(False)) & F.col("end_date").isNull()


def initial_load(alerts: DataFrame, cutoff: str) -> DataFrame:
    """Every alert before ``cutoff`` (UTC date-time text), one per key, flagged inactive, not chained."""
    before = alerts.where(F.col("start_date") < F.lit(cutoff).cast("timestamp_ntz"))
    return keyed(before).withColumn("end_date", F.lit(None).cast("timestamp_ntz")).withColumn(
        "is_active", F.lit(INACTIVE)
    )


def unseen(alerts: DataFrame, history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Alerts whose key the history does not hold.  A NULL key never matches, so it stays."""
    keys = keys or KEY
    known = history.select(*keys).where(F.col(keys[0]).isNotNull())
    return alerts.join(known, keys, "left_anti").select(*alerts.columns)


def fresh_alerts(alerts: DataFrame, history: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Alerts with a complete key not held by the history, one per key."""
    return keyed(unseen(alerts, history, keys), keys)


def chain(versions: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Link versions of each group by start_date.

    Input is unique by (group, start_date).  Each row's end_date becomes the
    group's next start_date with flag ``'no'``; the group's last row gets a NULL
    end_date and ``'yes'``.
    """
    group_cols = group_cols or ["city_name"]
    with_us = versions.withColumn("_start_us", _micros("start_date"))
    linked = next_greater(with_us, group_cols, "_start_us", "_next_us", bucket_width=_HOUR_US)
    out = linked.withColumn("end_date", _from_micros("_next_us")).withColumn(
        "is_active", F.when(F.col("_next_us").isNull(), F.lit(ACTIVE)).otherwise(F.lit(INACTIVE))
    )
    return out.select(*versions.columns)


def expired(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Active history rows of cities with fresh alerts, closed at the city's earliest fresh start."""
    earliest = fresh.groupBy("city_name").agg(F.min("start_date").alias("_first_fresh"))
    active = history.where(F.col("is_active") == F.lit(ACTIVE))
    closed = active.join(earliest, "city_name", "inner")
    return closed.select(
        "city_name",
        "temperature",
        "humidity",
        "weather_description",
        "start_date",
        F.col("_first_fresh").alias("end_date"),
        F.lit(INACTIVE).alias("is_active"),
    )


def change_set(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Closed versions of stored active alerts plus the fresh alerts chained per city."""
    return expired(history, fresh).unionByName(chain(fresh.select(*ALERT_COLUMNS)))


def upsert(target: DataFrame, changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Replace target rows whose key the changes hold and insert the rest; never delete."""
    keys = keys or KEY
    change_keys = changes.select(*keys).where(F.col(keys[0]).isNotNull())
    return target.join(change_keys, keys, "left_anti").select(*target.columns).unionByName(changes)


def apply_alerts(history: DataFrame, fresh: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Apply fresh alerts (unique keys, none held by the history) to a history.

    Rows of untouched groups, initial-load rows and rows with a NULL group or
    start pass unchanged.  For each touched group, its other rows (one per key)
    and the fresh alerts are re-chained by start_date, which also splices late
    alerts into time order.
    """
    group_cols = group_cols or ["city_name"]
    cols = history.columns
    touched = fresh.select(*group_cols).distinct()
    has_group = F.lit(True)
    for g in group_cols:
        has_group = has_group & F.col(g).isNotNull()
    chainable = has_group & F.col("start_date").isNotNull() & ~is_initial_load()
    candidates = history.where(chainable)
    fixed = history.where(~chainable)
    untouched = candidates.join(touched, group_cols, "left_anti")
    rechain = candidates.join(touched, group_cols, "left_semi")
    keys = group_cols + ["start_date"]
    merged = pick_one(rechain, keys).unionByName(fresh.select(*cols))
    return fixed.unionByName(untouched).unionByName(chain(merged, group_cols).select(*cols))


def history_changes(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """What a merge by key must write to apply fresh alerts to a history with unique keys:
    the new versions, and the stored ones whose end or flag they change."""
    return apply_alerts(history, fresh).exceptAll(history)


def repair(history: DataFrame) -> DataFrame:
    """A consistent history from a legacy one: unique keys, one chain and one active row per city.

    Rows with a NULL city or start are dropped.  Per key the preferred row wins,
    but a key held by an initial-load row and another row keeps the other.
    Initial-load rows stay unchained; all others are chained per city.
    """
    complete = history.where(F.col("city_name").isNotNull() & F.col("start_date").isNotNull())
    order = F.struct(is_initial_load().alias("_initial"), preference_key().alias("_pref"))
    one = pick_one(complete, KEY, order)
    initial = one.where(is_initial_load())
    return initial.unionByName(chain(one.where(~is_initial_load())))


def history_from_alerts(alerts: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """A history built from empty: one row per key by preference, chained per group."""
    group_cols = group_cols or ["city_name"]
    return chain(keyed(alerts, group_cols + ["start_date"]), group_cols)


def city_versions(history: DataFrame, city: str) -> DataFrame:
    """One city's versions, newest first (NULL start last); names compare exactly."""
    return history.where(F.col("city_name") == F.lit(city)).orderBy(F.col("start_date").desc_nulls_last())
