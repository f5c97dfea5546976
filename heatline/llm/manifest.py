"""A manifest that proves which rows a dataset holds: a hash tree over all of them.

Every row is a leaf: the hash of its fields. The leaves of a group (a source)
ascend by key; runs of three neighbours are hashed to one parent until one node
is left, the group's ``subroot``. The subroots, by name of the group, form a tree
of their own, up to the ``root``. A row's ``proof`` lists what stands left and
right of it in its run at every level; with it, anybody can compute the root from
that row alone and see whether the row is as it was.

Nodes are worked on in aligned blocks of ``3 ** LEVELS`` neighbours. A block keeps
each level as one string of hexadecimal digests, so that a parent is the hash of a
piece of fixed width and a proof consists of the pieces beside a node. What
remains of the blocks is treated the same way, until each tree has one node.

Defined results: NULL fields count as such and differ from empty ones. Rows with a
NULL group form a group of their own, the first. Equal rows are leaves of their
own, side by side. A dataset without rows has no root and gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.order import numbered
from heatline.llm.store import saved

FAN = 3
#: Characters of a digest.
DIGEST = 64
LEVELS = 5
WIDTH = FAN**LEVELS
#: Bytes in front of group names, to tell a NULL from an empty name and sort it first.
NAMED = "="
NO_PROOF = "array<struct<left string, right string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(*fields: Column | str) -> Column:
    """The hash of a row: each field as its length in bytes, a colon and its text, or ``-`` for NULL."""

    def framed(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return digest(*map(framed, fields))


def _parents(level: Column) -> Column:
    """The next level of a block: hashes of neighbouring pieces, each of ``FAN`` digests or what is left."""
    piece = FAN * DIGEST
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / piece).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda k: F.sha2(F.substring(level, k * piece + 1, F.lit(piece)), 256)), "")


def _levels(level: Column, alone: Column) -> Column:
    """All levels of a block. A block that is its whole tree ends with one node; others rise by ``LEVELS``."""

    def rise(done: Column, _: Column) -> Column:
        last = F.element_at(done, -1)
        return F.when(alone & (F.length(last) == DIGEST), done).otherwise(F.concat(done, F.array(_parents(last))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), F.array(level), rise)


def _beside(levels: Column, place: Column) -> Column:
    """What stands left and right of a node in its run, on every level of its block but the last."""

    def pieces(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(FAN), height)).cast("int")
        run = at - at % FAN
        left = F.substring(level, run * DIGEST + 1, (at - run) * DIGEST)
        right = F.substring(level, (at + 1) * DIGEST + 1, (run + FAN - 1 - at) * DIGEST)
        return F.struct(left.alias("left"), right.alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), pieces)


def _proven(nodes: DataFrame, most: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``row``, ``subroot``, ``root`` and ``proof`` of every node.

    ``nodes`` has ``tree``, ``at``, ``total``, ``node`` and ``row``, what to carry along; ``most`` is the
    size of the largest tree. ``finish`` tells of the last node of each tree how it goes on from there.
    """
    members = F.array_sort(F.collect_list(F.struct("at", "node", "row")))
    blocks = nodes.groupBy("tree", "total", F.floor(F.col("at") / WIDTH).alias("block")).agg(members.alias("members"))
    level = F.array_join(F.transform("members", lambda m: m["node"]), "")
    blocks = saved(blocks.withColumn("levels", _levels(level, F.col("total") <= WIDTH)))
    tops = blocks.select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("total") / WIDTH).alias("total"), F.element_at("levels", -1).alias("node"), F.lit(0).alias("row")
    )
    above = finish(tops) if most <= WIDTH else _proven(tops.withColumn("row", F.struct("tree", "at")), math.ceil(most / WIDTH), finish).select("row.*", "subroot", "root", "proof")
    above = above.withColumnRenamed("at", "block").withColumnRenamed("proof", "rest")
    proven = F.transform("members", lambda m, place: F.struct(m["row"].alias("row"), F.concat(_beside(F.col("levels"), place), "rest").alias("proof")))
    return blocks.join(above, ["tree", "block"]).select("subroot", "root", F.inline(proven))


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", key: str = "doc_id") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, an array of (left, right).

    All columns travel with their leaf, so leave out texts; they must be of types that can be sorted.
    """
    tree = F.coalesce(F.concat(F.lit(NAMED), F.col(group).cast("string")), F.lit(""))
    nodes = numbered(rows.select(tree.alias("tree"), F.struct("*").alias("row")), "tree", [F.col(f"row.{key}"), F.col(f"row.{leaf}")])
    nodes = saved(nodes.withColumn("node", F.col(f"row.{leaf}")))

    def to_root(subroots: DataFrame) -> DataFrame:
        groups = numbered(subroots.select(F.lit("").alias("tree"), "node", F.struct("tree", "at", F.col("node").alias("subroot")).alias("row")), "tree", [F.col("row.tree")])
        end = lambda last: last.select("tree", "at", F.col("node").alias("subroot"), F.col("node").alias("root"), F.array().cast(NO_PROOF).alias("proof"))
        return _proven(groups, subroots.count(), end).select("row.*", "root", "proof")

    most = nodes.agg(F.max("total")).first()[0] or 0
    return _proven(nodes, most, to_root).select("row.*", "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def audit(docs: DataFrame, found: str, fields: list[str], text: str = "text", group: str = "source", key: str = "doc_id") -> DataFrame:
    """Whether the text found for each document, in column ``found``, is the one that the manifest of ``docs`` tells of.

    Columns: the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a digest of the proof), ``folded_root``
    (computed from the text found) and ``verified``. ``fields`` names what a leaf covers, ``text`` among them.
    """
    now = [found if f == text else f for f in fields]
    leaves = docs.select(F.col(key).alias("key"), F.col(group).alias("group"), leaf_hash(*fields).alias("leaf"), leaf_hash(*now).alias("now"))
    proofs = with_proofs(leaves, "leaf", "group", "key")
    siblings = F.array_join(F.transform("proof", lambda p: F.concat(p["left"], p["right"])), "")
    result = proofs.select(F.col("key").alias(key), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("now"), F.col("proof")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
