"""Jobs over raw topic messages: decoding, validation, quarantine, feed quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatline.functions.timecols import (
    epoch_seconds_of_instant,
    utc_date_of_instant,
    utc_from_epoch,
)
from heatline.operators import messages as M
from heatline.operators.quantiles import lower_quantiles
from heatline.schemas import DOCUMENT_FIELDS, PAYLOAD_COLUMNS
from heatline.session import run_dir, written_once
from heatline.sources import tables

# Messages reaching the broker more than this many seconds after their
# observation time count as late.
DEFAULT_LATE_SECONDS = 3600


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_payload(tables.feed(spark, data_dir))


def validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its parsed document, ``reason`` and ``valid``."""
    return M.validate_messages(decoded(spark, data_dir))


def valid_observations(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Valid messages flattened to the 25 payload columns, repeats kept."""
    keep = keep or ["msg_offset", "broker_ts"]
    return M.flatten(validated(spark, data_dir).where(F.col("valid")), keep)


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message body as UTF-8 text beside its offset and broker time."""
    return decoded(spark, data_dir).select("msg_offset", "value_text", "broker_ts")


def marker_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose text contains the quoted coordinate marker."""
    return M.marker_filter(decoded(spark, data_dir)).select("msg_offset", "value_text")


def observation_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marked messages parsed permissively and flattened to the 25 payload columns.

    A field of the wrong type is NULL; text that is not one JSON object gives
    NULL in every column.
    """
    marked = M.marker_filter(decoded(spark, data_dir))
    parsed = M.parse_messages(marked)
    # Spark reads the first JSON value of the text; text after it means the
    # message is not one object, and nothing of it is kept.
    one_object = F.col("value_text").rlike(r"\}\s*$")
    parsed = parsed.withColumn(M.DOC, F.when(one_object, F.col(M.DOC)))
    return M.flatten(parsed, ["msg_offset"])


def message_validation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Label every message valid or with its first rejection reason, and write
    the rejected messages with their reason to a quarantine table.

    Labels and the texts of rejects are kept from one parse; a quarantine folder that exists gets the rejects added.
    """
    text = F.when(~F.col("valid"), F.col("value_text")).alias("value_text")
    labelled = written_once(validated(spark, data_dir).select("msg_offset", "msg_partition", "broker_ts", text, "reason", "valid"))
    rejects = labelled.where(~F.col("valid")).drop("valid")
    rejects.write.mode("append").parquet(quarantine_dir or run_dir(spark, "quarantine"))
    return labelled.select("msg_offset", "valid", "reason")


def class_counts(labelled: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    group_cols = group_cols or []
    return labelled.groupBy(*group_cols, M.class_column().alias("class")).agg(F.count(F.lit(1)).alias("messages"))


def reject_counts(messages: DataFrame, text: str = "value_text") -> DataFrame:
    """Messages per validation class; all four classes present, zero included."""
    counts = class_counts(M.validate_messages(messages, text))
    classes = messages.sparkSession.createDataFrame([(c,) for c in M.CLASSES], "class string")
    return classes.join(counts, "class", "left").select(
        "class", F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages")
    )


def reject_counts_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages per validation class; all four classes present, zero included."""
    return reject_counts(decoded(spark, data_dir))


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of broker time: all messages, valid, each rejection reason,
    and valid messages repeating the payload of an earlier valid message.

    One parse, one scan: messages are first counted per (day, class, payload)
    with map-side combining (rejects carry no payload).  A payload's earliest
    message (smallest offset) is its only non-repeat, so a window over that
    aggregate (one row per day a payload was seen) finds each payload's first
    day, and repeats per day are its valid messages minus the payloads first
    seen that day.
    """
    v = validated(spark, data_dir).withColumn("arrival_date", utc_date_of_instant("broker_ts"))
    valid = F.col("valid")
    flat = v.select(
        "arrival_date",
        "msg_offset",
        M.class_column().alias("class"),
        *[F.when(valid, c) for c in M.payload_columns()],
    ).toDF("arrival_date", "msg_offset", "class", *PAYLOAD_COLUMNS)
    per_group = flat.groupBy("arrival_date", "class", *PAYLOAD_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.min("msg_offset").alias("_first_offset")
    )
    first_of_payload = F.min(F.struct("_first_offset", "arrival_date")).over(Window.partitionBy("class", *PAYLOAD_COLUMNS))
    marked = per_group.withColumn(
        "_first_here",
        F.when(
            (F.col("class") == M.VALID) & (first_of_payload.getField("arrival_date") == F.col("arrival_date")), 1
        ).otherwise(0),
    )
    def n_of(cls: str) -> Column:
        return F.sum(F.when(F.col("class") == cls, F.col("_n")).otherwise(0))

    return marked.groupBy("arrival_date").agg(
        F.sum("_n").alias("messages"),
        n_of(M.VALID).alias("valid"),
        n_of(M.NO_MARKER).alias("no_marker"),
        n_of(M.MALFORMED).alias("malformed"),
        n_of(M.MISSING_REQUIRED).alias("missing_required"),
        (n_of(M.VALID) - F.sum("_first_here")).alias("repeated_valid"),
    )


def _valid_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_observations(spark, data_dir, ["msg_offset", "broker_ts"])


def feed_volume_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per city id (NULL as its own row), share of all valid
    messages and rank by volume."""
    counts = written_once(_valid_flat(spark, data_dir).groupBy("city_id").agg(F.count(F.lit(1)).alias("messages")))
    # Ids with equal volume share a rank, so only distinct volumes are ranked in
    # one task: n of them take at least n * n / 2 messages.
    volumes = counts.groupBy("messages").agg(F.count(F.lit(1)).alias("_ids"))
    larger = Window.orderBy(F.col("messages").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = volumes.select(
        "messages",
        F.sum(F.col("messages") * F.col("_ids")).over(Window.partitionBy()).alias("_total"),
        (F.coalesce(F.sum("_ids").over(larger), F.lit(0)) + 1).cast("int").alias("rank"),
    )
    return counts.join(ranked, "messages").select("city_id", "messages", (F.col("messages") / F.col("_total")).alias("share"), "rank")


def _lag(df: DataFrame) -> DataFrame:
    return df.withColumn("lag_seconds", epoch_seconds_of_instant("broker_ts") - F.col("timestamp_epoch"))


def feed_arrival_lag(spark: SparkSession, data_dir: str, late_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Per UTC day of broker time: valid messages, median and 95th percentile
    lag (exact lower quantiles), largest lag and late messages."""
    lagged = _lag(_valid_flat(spark, data_dir)).select(
        utc_date_of_instant("broker_ts").alias("arrival_date"), "lag_seconds"
    )
    # The exact quantiles read the lags twice (bin counts, then the located
    # bins); keep the two-column projection in the shared checkpoint folder
    # rather than parsing the feed again.
    lagged = written_once(lagged)
    daily = lagged.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("lag_seconds").alias("max_lag"),
        F.count(F.when(F.col("lag_seconds") > F.lit(late_seconds), 1)).alias("late_messages"),
    )
    qs = lower_quantiles(lagged, ["arrival_date"], "lag_seconds", {"p50_lag": 0.5, "p95_lag": 0.95})
    return daily.join(qs, "arrival_date", "left").select(
        "arrival_date", "messages", "p50_lag", "p95_lag", "max_lag", "late_messages"
    )


def late_messages(spark: SparkSession, data_dir: str, threshold_seconds: int = DEFAULT_LATE_SECONDS) -> DataFrame:
    """Valid messages that reached the broker more than ``threshold_seconds``
    after their observation time."""
    lagged = _lag(_valid_flat(spark, data_dir))
    return lagged.where(F.col("lag_seconds") > F.lit(threshold_seconds)).select(
        "msg_offset",
        "city_id",
        "city_name",
        utc_from_epoch("timestamp_epoch").alias("observed_utc"),
        "broker_ts",
        "lag_seconds",
    )


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bodies sent more than once, byte for byte: copies, offsets, broker times, spread."""
    f = tables.feed(spark, data_dir).where(F.col("value").isNotNull())
    agg = f.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("broker_ts").alias("first_broker_ts"),
        F.max("broker_ts").alias("last_broker_ts"),
    )
    return agg.where(F.col("copies") > 1).select(
        "first_offset",
        "last_offset",
        "copies",
        "first_broker_ts",
        "last_broker_ts",
        (epoch_seconds_of_instant("last_broker_ts") - epoch_seconds_of_instant("first_broker_ts")).alias(
            "spread_seconds"
        ),
    )


def extra_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of valid messages beyond the document schema, with the
    number of messages carrying each and the first offset."""
    valid = validated(spark, data_dir).where(F.col("valid"))
    keys = valid.select(
        "msg_offset", F.explode(F.array_distinct(F.json_object_keys("value_text"))).alias("field_name")
    )
    extra = keys.where(~F.col("field_name").isin(DOCUMENT_FIELDS))
    return extra.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("messages"), F.min("msg_offset").alias("first_offset")
    )


def approx_heavy_cities(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """City ids sending at least ``share`` of all valid messages.

    Counts per id are exact: the aggregation combines map-side, so it costs one
    partial row per id and task, and the result has at most 1 / share rows.
    """
    counts = written_once(_valid_flat(spark, data_dir).groupBy("city_id").agg(F.count(F.lit(1)).alias("estimated_messages")))
    total = counts.select(F.sum("estimated_messages")).scalar()
    return counts.where(
        F.col("city_id").isNotNull() & (F.col("estimated_messages") >= total * F.lit(share))
    ).select("city_id", "estimated_messages")


def _payload_hash() -> Column:
    """Equal for equal observations; the NULL flags tell which columns are NULL."""
    return F.xxhash64(*[x for c in PAYLOAD_COLUMNS for x in (F.col(c).isNull(), F.col(c))])


def source_offsets(messages: DataFrame, observations: DataFrame) -> DataFrame:
    """``msg_offset`` of valid messages with the ``source_offset`` of the observation that each carries.

    Both inputs have the payload columns and ``payload_hash``; observations are distinct. Messages find their observation
    by the hash alone, so that no payloads are shuffled. Only where different observations share a hash, which hardly
    ever happens, are whole payloads compared.
    """
    counts = observations.groupBy("payload_hash").agg(F.count(F.lit(1)).alias("_n"))
    shared = F.broadcast(counts.where("_n > 1").select("payload_hash"))
    alone = observations.join(shared, "payload_hash", "left_anti").select("payload_hash", "source_offset")
    by_hash = messages.join(alone, "payload_hash").select("msg_offset", "source_offset")
    same = F.col("m.payload_hash") == F.col("o.payload_hash")
    for c in PAYLOAD_COLUMNS:
        same = same & F.col(f"m.{c}").eqNullSafe(F.col(f"o.{c}"))
    left, right = (df.join(shared, "payload_hash", "left_semi") for df in (messages, observations))
    return by_hash.unionByName(left.alias("m").join(right.alias("o"), same).select("msg_offset", "source_offset"))


def message_lineage(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """What became of every raw message: stored, a repeat of a stored one, or rejected with a reason.

    Keeps three tables in the catalog: ``<name>_raw`` names the feed itself, ``<name>_observations`` holds each distinct
    observation with its ``source_offset``, and ``<name>_quarantine`` the rejects with offset and reason.
    """
    folder = run_dir(spark, "lineage")
    name = name or f"lineage_{folder[-12:]}"
    spark.catalog.createTable(f"{name}_raw", path=tables.table_path(data_dir, tables.FEED), source="parquet")
    labelled = M.validate_messages(M.decode_payload(spark.table(f"{name}_raw")))
    valid = F.col("valid")
    parsed = labelled.select(
        "msg_offset", "reason", F.when(~valid, F.col("value_text")).alias("value_text"),
        *[F.when(valid, c).alias(n) for c, n in zip(M.payload_columns(), PAYLOAD_COLUMNS)],
    )
    parsed = parsed.withColumn("payload_hash", _payload_hash())
    parsed.write.parquet(f"{folder}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{folder}/parsed")
    messages, rejects = parsed.where("reason IS NULL"), parsed.where("reason IS NOT NULL")
    # Copies are merged before the shuffle: an observation sent very often costs one row per task.
    observations = messages.groupBy(*PAYLOAD_COLUMNS).agg(F.min("msg_offset").alias("source_offset"))
    for table, rows in {"observations": observations, "quarantine": rejects.select("msg_offset", "reason", "value_text")}.items():
        rows.write.option("path", f"{folder}/{table}").saveAsTable(f"{name}_{table}")
    observations = spark.read.schema(observations.schema).parquet(f"{folder}/observations")
    sources = source_offsets(messages, observations.withColumn("payload_hash", _payload_hash()))
    outcome = F.when(F.col("source_offset") == F.col("msg_offset"), "stored").otherwise("repeat")
    return sources.select("msg_offset", outcome.alias("outcome"), F.lit(None).cast("string").alias("reason"), "source_offset").unionByName(
        rejects.select("msg_offset", F.lit("rejected").alias("outcome"), "reason", F.lit(None).cast("bigint").alias("source_offset"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each job returns.  Validation is
# written with DuckDB's own JSON functions, from the document schema.

def _duck_leaf_ok(path: str, dtype: str) -> str:
    jt = f"coalesce(json_type(j, '{path}'), 'NULL')"
    if dtype in ("integer", "long"):
        sql_type = "INTEGER" if dtype == "integer" else "BIGINT"
        return (f"({jt} = 'NULL' OR ({jt} IN ('BIGINT', 'UBIGINT') "
                f"AND TRY_CAST(json_extract_string(j, '{path}') AS {sql_type}) IS NOT NULL))")
    if dtype == "double":
        return f"{jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')"
    return f"{jt} IN ('VARCHAR', 'NULL')"


def _duck_types_ok() -> str:
    from heatline.schemas import DOCUMENT_SCHEMA

    checks = []
    for field in DOCUMENT_SCHEMA.fields:
        path = f"$.{field.name}"
        kind = field.dataType.typeName()
        if kind == "struct":
            checks.append(f"coalesce(json_type(j, '{path}'), 'NULL') IN ('OBJECT', 'NULL')")
            for sub in field.dataType.fields:
                checks.append(_duck_leaf_ok(f"{path}.{sub.name}", sub.dataType.typeName()))
        elif kind == "array":
            checks.append(f"coalesce(json_type(j, '{path}'), 'NULL') IN ('ARRAY', 'NULL')")
            elem = []
            for sub in field.dataType.elementType.fields:
                leaf = _duck_leaf_ok(f"$.{sub.name}", sub.dataType.typeName()).replace("(j, ", "(x, ")
                elem.append(leaf)
            cond = " AND ".join(elem)
            checks.append(
                f"len(list_filter(coalesce(json_extract(j, '{path}[*]'), []), "
                f"lambda x: NOT (coalesce(json_type(x), 'NULL') IN ('OBJECT', 'NULL') AND {cond}))) = 0"
            )
        else:
            checks.append(_duck_leaf_ok(path, kind))
    return "\n      AND ".join(checks)


def _duck_payload() -> str:
    from heatline.schemas import PAYLOAD_PATHS

    cols = []
    for name, path, dtype in PAYLOAD_PATHS:
        p = "$." + path
        jt = f"json_type(j, '{p}')"
        kind = dtype.typeName()
        if kind in ("integer", "long"):
            sql_type = "INTEGER" if kind == "integer" else "BIGINT"
            expr = f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(j, '{p}') AS {sql_type}) END"
        elif kind == "double":
            expr = f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '{p}') AS DOUBLE) END"
        else:
            expr = f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(j, '{p}') END"
        cols.append(f"CASE WHEN is_object THEN {expr} END AS {name}")
    return ",\n  ".join(cols)


_MESSAGES_CTE = f"""
m AS (SELECT msg_offset, msg_partition, broker_ts,
             CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS t FROM weather_feed),
mv AS (SELECT *, CASE WHEN coalesce(json_valid(t), false) THEN t END AS j FROM m),
mo AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM mv),
labelled AS (
  SELECT *, CASE
    WHEN t IS NULL OR position('"coord"' IN t) = 0 THEN 'no_marker'
    WHEN NOT is_object OR NOT (
      {_duck_types_ok()}) THEN 'malformed'
    WHEN coalesce(json_type(j, '$.name'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.dt'), 'NULL') = 'NULL'
      OR coalesce(json_type(j, '$.main.temp'), 'NULL') = 'NULL'
      OR coalesce(json_type(j, '$.main.humidity'), 'NULL') = 'NULL' THEN 'missing_required'
    END AS reason
  FROM mo),
flat AS (
  SELECT msg_offset, broker_ts, reason, t, j,
  {_duck_payload()}
  FROM labelled)"""

PAYLOAD_DECODE_SQL = """SELECT msg_offset, CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS value_text,
       broker_ts FROM weather_feed"""

MARKER_FILTER_SQL = """SELECT msg_offset, decode(value) AS value_text FROM weather_feed
WHERE value IS NOT NULL AND position('"coord"' IN decode(value)) > 0"""

OBSERVATION_FLATTEN_SQL = f"""WITH {_MESSAGES_CTE}
SELECT msg_offset, {", ".join(c for c in PAYLOAD_COLUMNS)} FROM flat
WHERE t IS NOT NULL AND position('"coord"' IN t) > 0"""

MESSAGE_VALIDATION_SQL = f"""WITH {_MESSAGES_CTE}
SELECT msg_offset, reason IS NULL AS valid, reason FROM labelled"""

REJECT_COUNTS_BY_REASON_SQL = f"""WITH {_MESSAGES_CTE}
SELECT c.class, count(l.msg_offset) AS messages
FROM (VALUES ('valid'), ('no_marker'), ('malformed'), ('missing_required')) c(class)
LEFT JOIN labelled l ON coalesce(l.reason, 'valid') = c.class
GROUP BY c.class"""

FEED_QUALITY_DAILY_SQL = f"""WITH {_MESSAGES_CTE},
v AS (SELECT *, CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date FROM flat),
rep AS (
  SELECT a.msg_offset FROM v a
  WHERE a.reason IS NULL AND EXISTS (
    SELECT 1 FROM v b WHERE b.reason IS NULL AND b.msg_offset < a.msg_offset
      AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in PAYLOAD_COLUMNS)}))
SELECT arrival_date, count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'no_marker') AS no_marker,
       count(*) FILTER (WHERE reason = 'malformed') AS malformed,
       count(*) FILTER (WHERE reason = 'missing_required') AS missing_required,
       count(*) FILTER (WHERE msg_offset IN (SELECT msg_offset FROM rep)) AS repeated_valid
FROM v GROUP BY arrival_date"""

FEED_VOLUME_PER_CITY_SQL = f"""WITH {_MESSAGES_CTE},
c AS (SELECT city_id, count(*) AS messages FROM flat WHERE reason IS NULL GROUP BY city_id)
SELECT city_id, messages, messages / sum(messages) OVER () AS share,
       CAST(rank() OVER (ORDER BY messages DESC) AS INTEGER) AS rank FROM c"""

_LAGGED = f"""WITH {_MESSAGES_CTE},
lagged AS (
  SELECT *, epoch_us(broker_ts) / 1e6 - timestamp_epoch AS lag_seconds,
         CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS arrival_date
  FROM flat WHERE reason IS NULL)"""

FEED_ARRIVAL_LAG_SQL = f"""{_LAGGED}
SELECT arrival_date, count(*) AS messages,
       quantile_disc(lag_seconds, 0.5) AS p50_lag, quantile_disc(lag_seconds, 0.95) AS p95_lag,
       max(lag_seconds) AS max_lag, count(*) FILTER (WHERE lag_seconds > 3600) AS late_messages
FROM lagged GROUP BY arrival_date"""

LATE_MESSAGES_SQL = f"""{_LAGGED}
SELECT msg_offset, city_id, city_name, make_timestamp(timestamp_epoch * 1000000) AS observed_utc,
       broker_ts, lag_seconds
FROM lagged WHERE lag_seconds > 3600"""

DUPLICATE_MESSAGES_SQL = """SELECT min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS copies,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts,
       (epoch_us(max(broker_ts)) - epoch_us(min(broker_ts))) / 1e6 AS spread_seconds
FROM weather_feed WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1"""

EXTRA_FIELDS_REPORT_SQL = f"""WITH {_MESSAGES_CTE},
k AS (SELECT DISTINCT msg_offset, unnest(json_keys(j)) AS field_name FROM labelled WHERE reason IS NULL)
SELECT field_name, count(*) AS messages, min(msg_offset) AS first_offset FROM k
WHERE field_name NOT IN ({", ".join(f"'{f}'" for f in DOCUMENT_FIELDS)})
GROUP BY field_name"""

APPROX_HEAVY_CITIES_SQL = f"""WITH {_MESSAGES_CTE},
c AS (SELECT city_id, count(*) AS n FROM flat WHERE reason IS NULL GROUP BY city_id)
SELECT city_id, n AS estimated_messages FROM c
WHERE city_id IS NOT NULL AND n >= 0.01 * (SELECT sum(n) FROM c)"""

MESSAGE_LINEAGE_SQL = f"""WITH {_MESSAGES_CTE},
f AS (SELECT msg_offset, min(msg_offset) OVER (PARTITION BY {", ".join(PAYLOAD_COLUMNS)}) AS source_offset FROM flat WHERE reason IS NULL)
SELECT l.msg_offset, CASE WHEN l.reason IS NOT NULL THEN 'rejected' WHEN f.source_offset = l.msg_offset THEN 'stored' ELSE 'repeat' END AS outcome,
       l.reason, f.source_offset FROM labelled l LEFT JOIN f ON l.msg_offset = f.msg_offset"""
