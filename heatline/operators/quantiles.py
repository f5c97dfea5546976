"""Exact lower quantiles per group without holding a group's values in one task.

The q-quantile of n values is the smallest value L with at least q * n values
at or below L, i.e. the value of rank ceil(q * n).  Values are first counted
per (group, coarse bin) with map-side combining; a window over those small
counts locates the bin holding the wanted rank, and only the rows of that one
bin are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    qs: dict[str, float],
    bin_width: float = 1.0,
) -> DataFrame:
    """One row per group with a column per entry of ``qs`` (name -> q in (0, 1]).

    NULL values are ignored; groups with no values are absent.
    """
    v = F.col(value_col)
    values = df.where(v.isNotNull()).select(*group_cols, v.alias("_v"), F.floor(v / F.lit(bin_width)).alias("_bin"))
    bins = values.groupBy(*group_cols, "_bin").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy("_bin")
    cum = (
        bins.withColumn("_cum", F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_n", F.sum("_cnt").over(Window.partitionBy(*group_cols)))
    )
    targets = []
    for name, q in qs.items():
        k = F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1))
        hit = cum.where((F.col("_cum") - F.col("_cnt") < k) & (k <= F.col("_cum")))
        targets.append(
            hit.select(*group_cols, "_bin", (k - (F.col("_cum") - F.col("_cnt"))).alias("_rank"), F.lit(name).alias("_q"))
        )
    wanted = targets[0]
    for t in targets[1:]:
        wanted = wanted.unionByName(t)
    # Only the values of the located bins are looked at, one row per distinct value.
    in_bins = values.join(wanted.select(*group_cols, "_bin").distinct(), group_cols + ["_bin"], "left_semi")
    per_value = in_bins.groupBy(*group_cols, "_bin", "_v").agg(F.count(F.lit(1)).alias("_vc"))
    running = per_value.withColumn(
        "_upto",
        F.sum("_vc").over(
            Window.partitionBy(*group_cols, "_bin").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    picked = running.join(wanted, group_cols + ["_bin"], "inner").where(
        (F.col("_upto") - F.col("_vc") < F.col("_rank")) & (F.col("_rank") <= F.col("_upto"))
    )
    return picked.groupBy(*group_cols).pivot("_q", list(qs)).agg(F.first("_v"))
