"""Repeated lines across documents: each keeps its place in one document only.

Lines travel as hashes, never as text. They are dealt out in ranges of the hash
and sorted by document and position, so that a running window sees the first
document of each line and marks the others. What comes back is a bitmap of kept
lines per document; ``drop_repeated_lines`` applies it to the texts.

A line that stands in a large share of all documents is split by blocks of
documents: the first document of each block is found first, and only those
firsts meet in a second, equally streamed step.

Defined results: a NULL or empty text is one empty line. Rows that share a
``doc_id`` are one document; rows without one are one document that comes last.
A document that loses every line stays, with an empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatline.llm.store import saved
from heatline.llm.text import WHITE, ascii_lower, free_name, let

MIN_CHARS = 10
#: Parts into which the documents holding one line are split before their firsts are compared.
BLOCKS = 64


def _text(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def line_bitmaps(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """Kept lines of every document that loses some.

    Columns: the key, ``text_hash`` (of the row's text, as rows may share a key)
    and ``keep``, a map from *n* to a long whose bit *b* says that line
    ``64 * n + b`` stays. Numbers that the map lacks stand for 64 kept lines.
    """
    # The outer form keeps Spark from splitting each text a second time, to see whether there are lines at all.
    lines = docs.select(
        F.col(key).alias("doc"), F.xxhash64(_text(text)).alias("text_hash"), F.posexplode_outer(F.split(ascii_lower(_text(text)), "\n")).alias("at", "line")
    ).withColumn("line", F.btrim("line", F.lit(WHITE)))
    # Two hashes of different seeds: 64 bits alone would confuse lines of a very large corpus.
    hashed = lines.where(F.length("line") >= min_chars).select(
        F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
        F.pmod(F.xxhash64("doc"), F.lit(BLOCKS)).cast("int").alias("block"), "doc", "text_hash", "at",
    )
    order = [F.asc_nulls_last("doc"), F.asc("text_hash"), F.asc("at")]
    in_block = Window.partitionBy("h1", "h2", "block").orderBy(*order)
    # The firsts of all blocks meet in part -1; what isn't first in its block stays apart and goes anyway.
    # Dealing out in ranges reads its input twice, to sample and to send; the saved hashes spare the second reading of texts.
    parts = saved(hashed).repartitionByRange("h1", "h2", "block").select(
        "*", F.when(F.col("doc").eqNullSafe(F.first("doc").over(in_block)), F.lit(-1)).otherwise(F.col("block")).alias("part")
    )
    over_blocks = Window.partitionBy("h1", "h2", "part").orderBy(*order)
    repeated = parts.select("*", F.first("doc").over(over_blocks).alias("first")).where(
        (F.col("part") >= 0) | ~F.col("doc").eqNullSafe(F.col("first"))
    )
    gone = F.bit_or(F.expr("shiftleft(1L, at % 64)"))
    return (
        repeated.groupBy("doc", "text_hash", F.expr("at div 64").cast("int").alias("n")).agg(F.bitwise_not(gone).alias("bits"))
        .groupBy("doc", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("n", "bits"))).alias("keep"))
        .withColumnRenamed("doc", key)
    )


def kept_lines(lines: Column, keep: Column) -> Column:
    """The entries of ``lines`` whose bit in ``keep`` is set; all of them where ``keep`` is NULL."""
    dense = F.transform(F.sequence(F.lit(0), F.floor((F.size(lines) - 1) / 64).cast("int")), lambda n: F.coalesce(F.try_element_at(keep, n), F.lit(-1)))
    stays = lambda bits: F.filter(lines, lambda _, i: F.getbit(F.get(bits, F.floor(i / 64).cast("int")), i % 64) == 1)
    return F.when(keep.isNull(), lines).otherwise(let(dense, stays))


def with_kept_lines(docs: DataFrame, kept: str, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with a new column ``kept``: the array of the lines that stay."""
    bitmaps = line_bitmaps(docs, key, text, min_chars)
    names = {c: free_name(docs.columns, c) for c in ("keep", "text_hash", "other")}
    bitmaps = bitmaps.select(F.col(key).alias(names["other"]), F.col("text_hash").alias(names["text_hash"]), F.col("keep").alias(names["keep"]))
    same = F.col(key).eqNullSafe(F.col(names["other"])) & (F.xxhash64(_text(text)) == F.col(names["text_hash"]))
    lines = let(F.split(_text(text), "\n"), lambda lines: kept_lines(lines, F.col(names["keep"])))
    return docs.join(bitmaps, same, "left").select(*[F.col(f"`{c}`") for c in docs.columns], lines.alias(kept))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with the repeated lines gone from ``text``."""
    kept = free_name(docs.columns, "kept")
    return with_kept_lines(docs, kept, key, text, min_chars).withColumn(text, F.array_join(kept, "\n")).drop(kept)
