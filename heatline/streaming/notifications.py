"""Heat alert notifications: at most one a day per city, however long the heat lasts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heatline.functions.rules import heat_filter
from heatline.functions.timecols import epoch_seconds_of_instant, utc_from_epoch
from heatline.sources.streams import append_parquet

#: A city is not notified again before so many hours have passed.
QUIET_HOURS = 24
#: Readings that were stored more than this many seconds after their observation are old news.
FRESH_SECONDS = 3600

NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("city_id", T.LongType()), T.StructField("notified_at", T.TimestampType()), T.StructField("city_name", T.StringType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("humidity", T.IntegerType()), T.StructField("observed_utc", T.TimestampNTZType()),
])
_CHOSEN = "city_id bigint, stored_us bigint, temperature double, humidity int, timestamp_epoch bigint"


def strongest(alerts: pd.DataFrame) -> pd.DataFrame:
    """One alert per time of storage, in that order: the hottest, then driest, then latest."""
    order = ["stored_us", "temperature", "humidity", "timestamp_epoch"]
    return alerts.sort_values(order, ascending=[True, False, True, False]).drop_duplicates("stored_us")


def notifications(observations: DataFrame, registry: DataFrame, quiet_hours: int = QUIET_HOURS, fresh_seconds: int = FRESH_SECONDS) -> DataFrame:
    """The notifications that a stream of stored observations gives rise to.

    The state holds one number per city, the time of its last notification. A task
    keeps one alert per city and time of storage, so its memory grows with the clean
    table's batches in one micro-batch and not with the readings.
    """
    quiet = quiet_hours * 3_600_000_000

    def notify(city: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alerts = None
        for part in parts:
            alerts = strongest(part if alerts is None else pd.concat([alerts, part]))
        last, chosen = state.get[0] if state.exists else None, []
        for at, stored in enumerate(alerts["stored_us"].tolist()):
            if last is None or stored >= last + quiet:
                last = stored
                chosen.append(at)
        state.update((last,))
        if chosen:
            yield alerts.iloc[chosen]

    fresh = F.col("timestamp_epoch") >= epoch_seconds_of_instant("insert_timestamp") - fresh_seconds
    current = observations.where(heat_filter() & F.col("city_id").isNotNull() & fresh).select(
        "city_id", F.unix_micros("insert_timestamp").alias("stored_us"), "temperature", "humidity", "timestamp_epoch"
    )
    chosen = current.groupBy("city_id").applyInPandasWithState(notify, _CHOSEN, "last_us bigint", "append", GroupStateTimeout.NoTimeout)
    # Times are worked out before the join: rows straight from Python cannot be shuffled.
    timed = chosen.select(
        "city_id", F.timestamp_micros("stored_us").alias("notified_at"), "temperature", "humidity", utc_from_epoch("timestamp_epoch").alias("observed_utc")
    )
    return timed.join(registry.select("city_id", "city_name"), "city_id", "left").select(*NOTIFICATION_SCHEMA.names)


def start_notifications(observations: DataFrame, registry: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Send the notifications to an outbound folder; each is written once, also after a stop."""
    return append_parquet(notifications(observations, registry), folder, checkpoint, "heat-notifications", available_now)
