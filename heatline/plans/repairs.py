"""Jobs that mend the clean table afterwards: dates parsed afresh, messages recovered from quarantine."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatline.functions.rules import heat_rule
from heatline.functions.timecols import utc_from_epoch
from heatline.operators import messages as M
from heatline.operators.repair import repair
from heatline.plans.feed import _MESSAGES_CTE, valid_observations, validated
from heatline.schemas import PAYLOAD_COLUMNS, SILVER_SCHEMA
from heatline.session import run_dir
from heatline.sources import tables
from heatline.streaming import layers as L

# Dates that a backfill replaces unless told otherwise, both included.
FIRST_DATE, LAST_DATE = "2025-05-01", "2025-05-31"


def _epoch(date: str, days: int = 0) -> int:
    return calendar.timegm((dt.date.fromisoformat(date) + dt.timedelta(days)).timetuple())


def backfilled(clean: DataFrame, observations: DataFrame, first_date: str, last_date: str) -> DataFrame:
    """The clean table with its rows of some UTC observation dates replaced by the distinct ``observations`` of these dates.

    Rows of other dates and rows without a time stay as they are, repeats included.
    """
    inside = F.col("timestamp_epoch").between(_epoch(first_date), _epoch(last_date, 1) - 1)
    columns = [f.name for f in SILVER_SCHEMA.fields]
    fresh = observations.where(inside).select(*PAYLOAD_COLUMNS).distinct().withColumn("insert_timestamp", F.current_timestamp())
    return clean.where(F.col("timestamp_epoch").isNull() | ~inside).select(*columns).unionByName(fresh.select(*columns))


def clean_table_backfill(
    spark: SparkSession, data_dir: str, first_date: str = FIRST_DATE, last_date: str = LAST_DATE
) -> DataFrame:
    """Replace a range of dates in the clean table with observations parsed afresh from the raw messages.

    The result is written as a new table in the layout of the cleansing stream, partitioned
    by observation date; readers change over when it is complete, so a run that fails
    half-way harms nothing, and a rerun gives the same payloads.
    """
    layout = L.Layout(run_dir(spark, "backfill"))
    table = backfilled(tables.readings(spark, data_dir), valid_observations(spark, data_dir), first_date, last_date)
    L.stored_form(table).hint("rebalance", L.SILVER_PARTITION).write.partitionBy(L.SILVER_PARTITION).parquet(layout.silver)
    return L.read_silver(spark, layout)


def quarantine_recovery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Repair rejected messages, and add the recovered observations to the clean table under ``root``.

    All rejected messages are written to a quarantine table, in one part those recovered
    and in the other those beyond repair. A rerun appends no observation twice.
    """
    rejects = validated(spark, data_dir).where(~F.col("valid")).select("msg_offset", "value_text", "reason")
    quarantine = run_dir(spark, "quarantine")
    mended = repair(rejects, tables.registry(spark, data_dir))
    mended.write.partitionBy("recovered").parquet(quarantine)
    recovered = spark.read.schema(mended.schema).parquet(quarantine).where("recovered")
    L.append_new(recovered, L.Layout(root or run_dir(spark, "chain")))
    return recovered.select(
        "msg_offset", "city_id", "city_name", utc_from_epoch("timestamp_epoch").alias("observed_utc"), "temperature", "humidity",
        heat_rule().alias("heat_alert"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_COLUMNS = ", ".join(PAYLOAD_COLUMNS)

#: Without the processing time, which differs in every run.
BACKFILLED_PAYLOADS_SQL = f"""WITH {_MESSAGES_CTE},
inside AS (SELECT {_epoch(FIRST_DATE)} AS lo, {_epoch(LAST_DATE, 1)} AS hi)
SELECT {_COLUMNS} FROM weather_readings, inside WHERE timestamp_epoch IS NULL OR timestamp_epoch < lo OR timestamp_epoch >= hi
UNION ALL
SELECT DISTINCT {_COLUMNS} FROM flat, inside WHERE reason IS NULL AND timestamp_epoch >= lo AND timestamp_epoch < hi"""


def _number(path: str, sql_type: str) -> str:
    value = f"CAST(json_extract_string(j, '{path}') AS DOUBLE)"
    value = value if sql_type == "DOUBLE" else f"TRY_CAST(trunc({value}) AS {sql_type})"
    return f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value} END"


QUARANTINE_RECOVERY_SQL = f"""WITH {_MESSAGES_CTE},
r AS (
  SELECT msg_offset, {_number("$.id", "BIGINT")} AS city_id, CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS own_name,
         {_number("$.dt", "BIGINT")} AS dt, {_number("$.main.temp", "DOUBLE")} AS temperature, {_number("$.main.humidity", "INTEGER")} AS humidity
  FROM labelled WHERE is_object AND reason IN ('{M.MALFORMED}', '{M.MISSING_REQUIRED}'))
SELECT msg_offset, r.city_id, coalesce(own_name, city_name) AS city_name, make_timestamp(dt * 1000000) AS observed_utc, temperature, humidity,
       temperature > 35 AND humidity < 30 AS heat_alert
FROM r LEFT JOIN city_registry c ON r.city_id = c.city_id
WHERE coalesce(own_name, city_name) IS NOT NULL AND dt IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL"""
