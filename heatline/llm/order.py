"""Places of rows in sorted groups, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatline.llm.store import saved


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``rows`` with ``at``, the place in its group from 0, and ``total``, the rows of the group.

    ``group`` holds no NULL. Rows are dealt out in ranges of group and order, so a
    group of any size spreads over many tasks; only the number of rows that each
    group has in each range is added up. Rows equal in ``order`` get places in any order.
    """
    kept = [F.col(c) for c in rows.columns]
    # A number for every row, to cut ranges also within equal rows. Saved, as dealing out in ranges reads its input twice.
    once = saved(rows.withColumn("range_row", F.monotonically_increasing_id()))
    keys = [F.col(group), *order, F.col("range_row")]
    # The generated number counts up within a range, from a start that belongs to the range.
    placed = once.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = saved(placed.select(*kept, F.monotonically_increasing_id().alias("place")).withColumn("range", F.shiftright("place", 33)))
    parts = placed.groupBy(group, "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        group, "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy(group)).alias("total"),
    )
    return placed.join(parts, [group, "range"]).select(*kept, (F.col("place") + F.col("shift")).alias("at"), "total")
