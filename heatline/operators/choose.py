"""Pick one row per key with map-side combining.

The choice is a grouped aggregation, so repeated keys are merged before the
shuffle: a key held by a huge number of copies costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.functions.rules import preference_key


def pick_one(df: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value.

    ``order`` defaults to the alert preference: highest temperature, then
    lowest humidity, then description ascending with NULL last.  All other
    columns come from the chosen row.  Column order is kept.
    """
    order = preference_key() if order is None else order
    rest = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(order.alias("_order"), F.struct(*rest).alias("_row"))).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best._row.{c}").alias(c) for c in df.columns])
