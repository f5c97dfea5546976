"""Batch access to the stored tables of a data folder.

Each table is one Parquet file or folder named ``<table>.parquet`` under a data
directory.  Reads name no columns: Spark prunes columns and pushes filters into
the scan from the query that uses the DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED = "weather_feed"
REGISTRY = "city_registry"
READINGS = "weather_readings"
HISTORY = "heat_alert_history"


def is_table_name(source: str) -> bool:
    """True for a catalog table's name (``table``, ``database.table``), false for the path of a folder or file."""
    return "/" not in source


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, local or shared, and the path as it knows it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, source: str) -> bool:
    if is_table_name(source):
        return spark.catalog.tableExists(source)
    fs, p = hadoop_path(spark, source)
    return fs.exists(p)


def read_stored(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """A catalog table or a Parquet folder."""
    return spark.table(source) if is_table_name(source) else spark.read.schema(schema).parquet(source)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic messages: msg_offset, msg_partition, msg_key, value (binary), broker_ts."""
    return read_table(spark, data_dir, FEED)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed list of polled cities, unique by city_id."""
    return read_table(spark, data_dir, REGISTRY)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened observations as the cleansing stream appended them."""
    return read_table(spark, data_dir, READINGS)


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored type 2 alert history, start_date as text."""
    return read_table(spark, data_dir, HISTORY)
