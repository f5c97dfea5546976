"""Kafka-compatible topic source and sink settings.

Connection details (servers, credentials) always come from the caller.  Reading
starts at the earliest offset and fails on lost data by default, so no message
is skipped silently; both are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    fail_on_data_loss: bool = True,
    sasl_username: str | None = None,
    sasl_password: str | None = None,
    timeout_ms: int = 60000,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict[str, str]:
    """Reader options for one topic; SASL PLAIN over TLS when credentials are given."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
        "kafka.request.timeout.ms": str(timeout_ms),
        "kafka.session.timeout.ms": str(timeout_ms),
    }
    if sasl_username is not None:
        jaas = (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            f'username="{sasl_username}" password="{sasl_password}";'
        )
        opts.update(
            {
                "kafka.security.protocol": "SASL_SSL",
                "kafka.sasl.mechanism": "PLAIN",
                "kafka.sasl.jaas.config": jaas,
            }
        )
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The topic as a stream with the message columns of the feed table.

    Needs Spark's Kafka connector on the classpath.
    """
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").alias("msg_key"),
        F.col("value"),
        F.col("timestamp").alias("broker_ts"),
    )


def publish_options(bootstrap_servers: str, topic: str, **extra: str) -> dict[str, str]:
    """Writer options for an outbound topic."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **extra}


def publish(df: DataFrame, options: dict[str, str]) -> None:
    """Write a ``value`` column (and optional ``key``) to a topic as one batch."""
    df.write.format("kafka").options(**options).save()
