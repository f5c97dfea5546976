"""The alert history as a stream maintains it.

A batch adds its alerts and touches nothing else. Which alert of a key counts and
how the versions of a city follow each other is worked out when the history is
read, for all alerts at once: late alerts need no rewriting of earlier versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from heatline.functions.rules import preference_key
from heatline.operators import alerts as A
from heatline.operators.choose import pick_one
from heatline.schemas import ALERT_COLUMNS, ALERT_SCHEMA
from heatline.session import written_once
from heatline.sources.changes import BATCH, STORED_AT, STREAM, Changes
from heatline.sources.streams import stream_id, with_trigger

#: Stands for the stream of the rows that a history starts from.
START = "start"


class AlertHistory:
    """A type 2 alert history under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.changes = Changes(spark, folder, ALERT_SCHEMA)

    def start_from(self, rows: DataFrame) -> None:
        """Store the rows that the history starts from, unless it has some."""
        if self.changes.read().where(F.col(STREAM) == START).isEmpty():
            self.changes.write(rows, START, 0)

    def add(self, readings: DataFrame, stream: str, batch: int) -> None:
        """Add the alerts of one batch of readings, one per key."""
        self.changes.write(A.keyed(A.alerts_from_readings(readings)), stream, batch)

    def read(self) -> DataFrame:
        """The current versions. A key keeps the values of the batch that stored it first."""
        stored = self.changes.read()
        start = stored.where(F.col(STREAM) == START).select(*ALERT_COLUMNS)
        first = pick_one(stored.where(F.col(STREAM) != START), A.KEY, F.struct(F.col(STORED_AT), F.col(BATCH), preference_key()))
        return A.apply_alerts(start, written_once(A.unseen(first.select(*ALERT_COLUMNS), start)))


def start_history(
    observations: DataFrame, history: AlertHistory, checkpoint: str, available_now: bool = True, name: str = "alert-history"
) -> StreamingQuery:
    """Keep the history current from a stream of observations."""
    writer = (
        observations.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch: history.add(df, stream_id(df), batch))
    )
    return with_trigger(writer, available_now).start()
