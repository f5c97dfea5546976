"""Connected components of a graph given by its links, by repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.session import written_once


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``; nodes are integers. Nodes that are
    their own component may be missing. Each round hangs every node's larger
    neighbours, then its smaller ones, on its smallest neighbour, until only stars
    are left; the number of rounds grows with the logarithm of the longest path.
    """
    now = written_once(_down(links).distinct())
    before = None
    while (mark := _mark(now)) != before:
        before = mark
        now = written_once(_small_star(_large_star(now)))
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _down(links: DataFrame) -> DataFrame:
    """Links from the larger to the smaller node."""
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", "least")).distinct()
