"""The three chained streams: raw messages -> raw text table -> clean
observations (with quarantine) -> type 2 alert history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from heatline.functions.timecols import utc_date_of_epoch
from heatline.operators import alerts as A
from heatline.operators import messages as M
from heatline.schemas import ALERT_COLUMNS, BRONZE_SCHEMA, MESSAGE_SCHEMA, PAYLOAD_COLUMNS, SILVER_SCHEMA
from heatline.session import shared_dir
from heatline.sources.merge import merge_changes
from heatline.sources.streams import append_parquet, read_stream, stream_id, with_trigger
from heatline.sources.tables import exists, is_table_name, read_stored

# The clean table is partitioned by UTC observation date: repeats of a reading
# share its date, so the exact repeat check reads only the dates of a batch.
SILVER_PARTITION = "obs_date"
# A hash of the payload finds possible repeats without reading the payloads.
PAYLOAD_HASH = "payload_hash"
SILVER_STORED_SCHEMA = T.StructType(
    SILVER_SCHEMA.fields + [T.StructField(PAYLOAD_HASH, T.LongType()), T.StructField(SILVER_PARTITION, T.DateType())]
)
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
)


@dataclass(frozen=True)
class Layout:
    """Where one deployment of the chain keeps its data: folders under a root folder.

    With a ``database``, the raw and the clean table are tables of that name in
    the catalog; the root holds the rest.
    """

    root: str
    database: str | None = None

    def _p(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _table(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else self._p(name)

    @property
    def bronze(self) -> str:
        return self._table("bronze")

    @property
    def silver(self) -> str:
        return self._table("silver")

    @property
    def quarantine(self) -> str:
        return self._p("quarantine")

    @property
    def gold(self) -> str:
        return self._p("gold")

    def checkpoint(self, stream: str) -> str:
        return self._p(f"_checkpoints/{stream}")


# -- raw ingest -----------------------------------------------------------------

def raw_text(messages: DataFrame) -> DataFrame:
    """Message body as UTF-8 text; nothing trimmed, parsed or dropped."""
    return messages.select(F.col("value").cast("string").alias("value"))


def start_bronze(
    messages: DataFrame, layout: Layout, available_now: bool = True, name: str = "bronze-ingest"
) -> StreamingQuery:
    """Append every message, valid or not, as text to the raw table."""
    return append_parquet(raw_text(messages), layout.bronze, layout.checkpoint("bronze"), name, available_now)


def feed_stream(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table read as a stream, standing in for the topic."""
    return read_stream(spark, feed_path, MESSAGE_SCHEMA, max_files_per_trigger)


def read_bronze(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_stored(spark, layout.bronze, BRONZE_SCHEMA)


# -- cleansing ------------------------------------------------------------------

def stored_payloads(spark: SparkSession, layout: Layout, dates: list) -> DataFrame:
    """Payloads and their hashes already in the clean table, for the given observation dates only.

    None among the dates stands for readings whose time is no date (for example milliseconds).
    """
    wanted = F.col(SILVER_PARTITION).isin([d for d in dates if d is not None])
    if None in dates:
        wanted = wanted | F.col(SILVER_PARTITION).isNull()
    stored = read_stored(spark, layout.silver, SILVER_STORED_SCHEMA).where(wanted)
    return stored.select(*PAYLOAD_COLUMNS, PAYLOAD_HASH, SILVER_PARTITION)


def _same(columns: list[str]) -> Column:
    """Rows ``f`` and ``s`` are equal in ``columns``, NULLs equal."""
    return reduce(and_, [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in columns])


def _dates(rows: DataFrame) -> list:
    return [r[0] for r in rows.select(SILVER_PARTITION).distinct().collect()]


def without_stored(spark: SparkSession, fresh: DataFrame, layout: Layout) -> DataFrame:
    """The payloads of ``fresh`` that the clean table lacks.

    The observation dates of one batch are few; filtering the partition column
    by them prunes the clean table to those folders. Of these, only the hashes
    are read first, and whole payloads only for dates on which a hash recurs.
    """
    key = [SILVER_PARTITION, PAYLOAD_HASH]
    hashes = stored_payloads(spark, layout, _dates(fresh)).select(*key)
    recurring = _dates(fresh.alias("f").join(hashes.alias("s"), _same(key), "left_semi"))
    if not recurring:
        return fresh
    stored = stored_payloads(spark, layout, recurring)
    return fresh.alias("f").join(stored.alias("s"), _same(key + PAYLOAD_COLUMNS), "left_anti")


def stored_form(observations: DataFrame) -> DataFrame:
    """Observations with the hash and date that the clean table keeps beside them."""
    return observations.withColumn(SILVER_PARTITION, utc_date_of_epoch("timestamp_epoch")).withColumn(
        PAYLOAD_HASH, F.xxhash64(*[x for c in PAYLOAD_COLUMNS for x in (F.col(c).isNull(), F.col(c))])
    )


def append_new(observations: DataFrame, layout: Layout) -> None:
    """Append each distinct payload that the clean table lacks, once."""
    spark = observations.sparkSession
    fresh = distinct = stored_form(observations.select(*PAYLOAD_COLUMNS).distinct()).persist()
    try:
        if exists(spark, layout.silver):
            fresh = without_stored(spark, fresh, layout)
        writer = (
            fresh.withColumn("insert_timestamp", F.current_timestamp())
            .select(*[fld.name for fld in SILVER_STORED_SCHEMA.fields])
            .hint("rebalance", SILVER_PARTITION)
            .write.mode("append")
            .format("parquet")
            .partitionBy(SILVER_PARTITION)
        )
        if is_table_name(layout.silver):
            writer.saveAsTable(layout.silver)
        else:
            writer.save(layout.silver)
    finally:
        distinct.unpersist()


def cleanse_batch(batch: DataFrame, batch_id: int, layout: Layout) -> None:
    """Validate one batch of raw text, quarantine rejects, append new readings.

    Rejects go to a quarantine folder of the stream and batch (overwritten on retry).  Valid
    messages are flattened and collapsed to distinct payloads; payloads already
    in the clean table (same observation date partition, all 25 columns equal,
    NULLs equal) are dropped, so repeats are removed however far apart they
    arrive and a retried batch appends nothing twice.  The clean table itself
    is the dedup state: nothing grows in the stream's state store.
    """
    validated = M.validate_messages(batch.select(F.col("value").alias("value_text")))
    # Keep only what the two writes need: the text of rejects, the payload of
    # valid messages.
    valid = F.col("valid")
    labelled = validated.select(
        "valid",
        "reason",
        F.when(~valid, F.col("value_text")).alias("value_text"),
        *[F.when(valid, c).alias(name) for c, name in zip(M.payload_columns(), PAYLOAD_COLUMNS)],
    ).persist()
    try:
        rejects = labelled.where(~F.col("valid")).select(F.col("value_text").alias("value"), "reason")
        rejects.write.mode("overwrite").parquet(f"{layout.quarantine}/batch={stream_id(batch)}-{batch_id}")
        append_new(labelled.where(F.col("valid")), layout)
    finally:
        labelled.unpersist()


def start_silver(
    spark: SparkSession,
    layout: Layout,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    name: str = "silver-cleanse",
) -> StreamingQuery:
    """Read the raw table as a stream and cleanse each micro-batch into the clean table."""
    raw = read_stream(spark, layout.bronze, BRONZE_SCHEMA, max_files_per_trigger)
    writer = (
        raw.writeStream.queryName(name)
        .option("checkpointLocation", layout.checkpoint("silver"))
        .foreachBatch(lambda df, batch_id: cleanse_batch(df, batch_id, layout))
    )
    return with_trigger(writer, available_now).start()


def read_silver(spark: SparkSession, layout: Layout) -> DataFrame:
    """The clean table: 25 payload columns and insert_timestamp."""
    cols = [f.name for f in SILVER_SCHEMA.fields]
    if not exists(spark, layout.silver):
        return spark.createDataFrame([], SILVER_SCHEMA)
    return read_stored(spark, layout.silver, SILVER_STORED_SCHEMA).select(*cols)


def read_quarantine(spark: SparkSession, layout: Layout) -> DataFrame:
    if not exists(spark, layout.quarantine):
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(layout.quarantine)


# -- alert history in a table format with row-level merges --------------------------------------------------------------

def merge_batch(batch: DataFrame, table: str, merge: Callable[[DataFrame, str], None] = merge_changes) -> None:
    """Apply one micro-batch of observations to a history kept in a catalog table with unique keys.

    Only the rows that change are merged, late alerts' predecessors included. A
    repeated batch finds its keys stored and merges nothing.
    """
    spark = batch.sparkSession
    keyed = A.keyed(A.alerts_from_readings(batch)).persist()
    try:
        cities = keyed.select("city_name").distinct()
        history = spark.table(table).select(*ALERT_COLUMNS).join(cities, "city_name", "left_semi")
        shared_dir(spark)
        # Written out first: the merge changes the table that the changes come from.
        merge(A.history_changes(history, A.unseen(keyed, history)).checkpoint(), table)
    finally:
        keyed.unpersist()


def start_gold_table(
    observations: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    name: str = "gold-history",
    merge: Callable[[DataFrame, str], None] = merge_changes,
) -> StreamingQuery:
    """Keep a history in a catalog table current; its format must support row-level merges."""
    writer = (
        observations.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, _: merge_batch(df, table, merge))
    )
    return with_trigger(writer, available_now).start()


def silver_stream(spark: SparkSession, layout: Layout, max_files_per_trigger: int | None = None) -> DataFrame:
    """The clean table read as a stream."""
    stream = read_stream(spark, layout.silver, SILVER_STORED_SCHEMA, max_files_per_trigger)
    return stream.select(*[f.name for f in SILVER_SCHEMA.fields])
