"""Ordered operations per group that stay parallel when one group is huge.

A window partitioned only by a city puts all of that city's rows into one task,
and one city may send a large share of all messages.  These helpers partition by
(group, time bucket) instead: each bucket is handled by an ordinary window, and
the links between buckets come from a small per-(group, bucket) summary whose
size grows with the number of buckets, not with the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default width of a time bucket, in the unit of the ordering column.
DEFAULT_BUCKET = 3600


def _bucket(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(width))


def _join_back(left: DataFrame, right: DataFrame, group_cols: list[str], bucket: str, null_groups: bool) -> DataFrame:
    """Left join of the per-(group, bucket) summary onto the rows.

    With non-NULL groups this is a plain equi-join on (group, bucket), whose
    hash partitioning is the one the bucket window already produced, so the
    large side is not shuffled again.  NULL groups need null-safe keys.
    """
    keys = group_cols + [bucket]
    if not null_groups:
        return left.join(right, keys, "left")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(
        lambda a, b: a & b,
        [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in group_cols] + [F.col(bucket) == F.col(f"_r_{bucket}")],
    )
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in keys])


def next_greater(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    out_col: str,
    bucket_width: int = DEFAULT_BUCKET,
    null_groups: bool = False,
    carry: list[str] | None = None,
) -> DataFrame:
    """Add ``out_col``: the smallest ``value_col`` of the same group that is
    strictly greater than the row's own, NULL when there is none.  With
    ``carry``, a struct of that value and these columns of its row.

    ``value_col`` must be integral (epoch seconds or microseconds).  Rows with
    a NULL value get NULL.  Set ``null_groups`` when a NULL group value forms a
    group of its own; otherwise rows with a NULL group get NULL.
    """
    b = "_seq_bucket"
    v = F.col(value_col)
    data = df.withColumn(b, _bucket(v, bucket_width))
    # Descending order with a frame ending one unit before the current value:
    # the frame holds exactly the strictly greater values of the bucket, and it
    # only grows, so Spark evaluates it incrementally.
    w = (
        Window.partitionBy(*group_cols, b)
        .orderBy(v.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    found = F.struct(v, *carry) if carry else v
    data = data.withColumn("_seq_in_bucket", F.min(found).over(w))
    firsts = data.where(v.isNotNull()).groupBy(*group_cols, b).agg(F.min(found).alias("_seq_first"))
    follow = firsts.withColumn(
        "_seq_next_bucket",
        F.lead("_seq_first").over(Window.partitionBy(*group_cols).orderBy(b)),
    ).select(*group_cols, b, "_seq_next_bucket")
    out = _join_back(data, follow, group_cols, b, null_groups)
    out = out.withColumn(
        out_col,
        F.when(v.isNotNull(), F.coalesce(F.col("_seq_in_bucket"), F.col("_seq_next_bucket"))),
    )
    return out.drop(b, "_seq_in_bucket", "_seq_next_bucket")


def max_at_or_before(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    out_col: str,
    bucket_width: int = DEFAULT_BUCKET,
    null_groups: bool = False,
) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over the rows of the same
    group whose ``order_col`` is at or before the row's own (ties included).
    ``null_groups`` as in :func:`next_greater`.

    ``order_col`` must be integral.  NULL values of ``value_col`` are ignored;
    rows with a NULL ``order_col`` get NULL.
    """
    b = "_seq_bucket"
    o = F.col(order_col)
    data = df.withColumn(b, _bucket(o, bucket_width))
    w = (
        Window.partitionBy(*group_cols, b)
        .orderBy(o)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    data = data.withColumn("_seq_in_bucket", F.max(value_col).over(w))
    per_bucket = data.where(o.isNotNull()).groupBy(*group_cols, b).agg(F.max(value_col).alias("_seq_bucket_max"))
    earlier = per_bucket.withColumn(
        "_seq_before",
        F.max("_seq_bucket_max").over(
            Window.partitionBy(*group_cols).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*group_cols, b, "_seq_before")
    out = _join_back(data, earlier, group_cols, b, null_groups)
    out = out.withColumn(out_col, F.when(o.isNotNull(), F.greatest(F.col("_seq_in_bucket"), F.col("_seq_before"))))
    return out.drop(b, "_seq_in_bucket", "_seq_before")
