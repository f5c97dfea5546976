"""What the micro-batches of a stream changed, as plain Parquet.

Every batch has a partition of its own, named by stream and batch number, and
Spark replaces it as a whole. So a batch that is repeated after a failure leaves
the same rows, and nothing ever rewrites what earlier batches stored. The current
state follows at read, by grouping: the reader knows which change of a key counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.sources.tables import exists

#: When a batch was stored, and the partition it is stored in.
STORED_AT, STREAM, BATCH = "stored_at", "stream", "batch"


class Changes:
    """The changes under ``folder``; ``schema`` tells their columns."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder = spark, folder
        self.schema = T.StructType([
            *schema.fields, T.StructField(STORED_AT, T.TimestampType()), T.StructField(STREAM, T.StringType()), T.StructField(BATCH, T.LongType())
        ])

    def write(self, rows: DataFrame, stream: str, batch: int) -> None:
        """Store what a batch changed; once more for the same batch replaces it."""
        named = rows.withColumns({STORED_AT: F.current_timestamp(), STREAM: F.lit(stream), BATCH: F.lit(batch).cast("bigint")})
        named.select(*self.schema.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(STREAM, BATCH).parquet(self.folder)

    def read(self) -> DataFrame:
        """All changes, each with ``stored_at``, ``stream`` and ``batch``."""
        if not exists(self.spark, self.folder):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder)
