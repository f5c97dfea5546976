"""Documents that share most of their word shingles, found by a join on adaptive multi-match prefixes.

A document is the set of its shingles, as 64-bit hashes, in one order for all
documents: common ones last. If two sets are similar enough to link, they share at
least one shingle of a short prefix of each, and at least *k* of prefixes that are
*k - 1* longer. How long a prefix pays is decided for each document by the
candidates to expect from it: the commoner its shingles, the longer its prefix and
the more of it another document must share (``need``) before the two are compared.

Documents that have too few prefix shingles in common with any other are done. The
rest is compared with whole sets. A group of near copies shares nearly all of its
prefixes, so its members meet in a few ``homes``, their most shared shingles, and are
compared there in memory, all at once; only links that connect them come out.
Pairs that share enough of their prefixes but no home, and that nothing connects
so far, are counted and compared by themselves. So no link is lost, whatever the order.

How common a shingle is, is read from a table of fixed size that counts all
documents. It steers the cost only, never the result.

Defined results: a text of fewer words than a shingle is one shingle. A text
without words, also NULL, links nothing and is its own component. Rows count by
their text: equal rows give equal results, and a row without an id has the component
of the texts that link to it, if any of these has one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatline.operators.components import components
from heatline.llm.simhash import _unite
from heatline.llm.store import map_batches, saved, stored

#: Cells of the table of frequencies, sent in so many parts.
CELLS, PARTS = 1 << 20, 64
#: Shingles at which a document meets others to be compared in memory.
HOMES = 3
#: Documents of one home compared in one piece; larger homes are cut into pieces that meet in pairs.
PIECE = 1024
#: Shingles of a piece looked at together.
COLUMNS = 4096
STEP = np.uint64(0x9E3779B97F4A7C15)  # an odd number that mixes the bits of word hashes


def shingles(text: bytes | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as ascending hashes, A-Z in lower case."""
    words = (text or b"").lower().split()  # bytes know ASCII letters and white space only
    if len(words) < width:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)] if words else [], np.uint64)
    one = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes = one[: len(one) - width + 1]
    for k in range(1, width):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * STEP + one[k : len(one) - width + 1 + k]
    return np.unique(hashes)


def _least_shared(n: int, percent: int) -> int:
    """What a set of ``n`` shares at least with one that it links to."""
    return -(-n * percent // 100)


def _least_need(n: int) -> int:
    return 1 + n // 20


def usual_count(counts: np.ndarray) -> int:
    """What other shingles add to a cell, and the document itself."""
    return 1 + int(2 * counts.sum() / len(counts))


def prefix(hashes: np.ndarray, counts: np.ndarray, usual: int, percent: int) -> tuple[int, np.ndarray]:
    """How many shingles of its prefix a document must share, and the prefix.

    Each ``need`` is weighed by the entries to send, and by the comparisons to expect: if common shingles bring so many
    documents together, at most one in ``need`` of these meetings becomes a candidate.
    """
    common = np.maximum(counts[(hashes & np.uint64(len(counts) - 1)).astype(np.int64)] - usual, 0)
    order = np.lexsort((hashes, common))
    meetings, n = np.cumsum(common[order]), len(hashes)
    least = _least_shared(n, percent)
    needs = [min(k * _least_need(n), least) for k in (1, 2, 4)]
    cost = [n - least + k + meetings[n - least + k - 1] * (1 + n / k) for k in needs]
    need = needs[int(np.argmin(cost))]
    return need, hashes[order[: n - least + need]]


def _counted(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    cells = np.zeros(CELLS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            np.add.at(cells, (shingles(text.as_py(), width) & np.uint64(CELLS - 1)).astype(np.int64), 1)
    yield _parts(cells.reshape(PARTS, -1), range(PARTS))


def _parts(cells: np.ndarray, numbers: range | list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([c.tobytes() for c in cells], pa.binary())], names=["part", "cells"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, cells in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(cells.as_py(), np.int64)
    if sums:
        yield _parts(np.array(list(sums.values())), list(sums))


def frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """In how many documents the shingles of each cell are; ``texts`` has one column."""
    rows = map_batches(texts, lambda b: _counted(b, width), "part int, cells binary").repartition(PARTS, "part")
    cells = {r.part: np.frombuffer(r.cells, np.int64) for r in map_batches(rows, _summed, "part int, cells binary").collect()}
    return np.concatenate([cells[k] for k in range(PARTS)]) if cells else np.zeros(CELLS, np.int64)


def _prefixes(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    usual = usual_count(counts)
    for batch in batches:
        rows = []
        for text in batch.column(2):
            found = shingles(text.as_py(), width)
            need, first = prefix(found, counts, usual, percent) if len(found) else (0, found)
            rows.append((xxhash.xxh64_intdigest(found.tobytes()), len(found), need, _least_need(_least_shared(len(found), percent)), first.view(np.int64)))
        ids, n, need, least, first = zip(*rows, strict=True) if rows else [()] * 5
        columns = [pa.array(np.array(ids, np.uint64).view(np.int64)), *(pa.array(c, pa.int32()) for c in (n, need, least)), pa.array(first, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc", "mark", "id", "n", "need", "least", "prefix"])


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the first one that it is connected to by links."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    both = uses[column] > 1  # the others are in no intersection
    owner, column = owner[both], np.unique(column[both], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [low, low + COLUMNS])
        has = np.zeros((len(sets), int(column[b - 1]) - low + 1), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        shared += has @ has.T
    parent = np.arange(len(sets))
    shared = shared.astype(np.int64)
    _unite(parent, *np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1)))
    _unite(parent, parent[:0], parent[:0])
    return parent


def _links(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the documents of each meeting; those of one meeting follow each other."""
    now, held = None, {}

    def found() -> list[tuple[int, int]]:
        ids = list(held)
        return [(ids[k], ids[to]) for k, to in enumerate(linked(list(held.values()), percent)) if k != to] if len(ids) > 1 else []

    for batch in batches:
        out = []
        for *place, doc, text in zip(*(batch.column(c).to_pylist() for c in ("home", "one", "two", "id", "text")), strict=True):
            if place != now:
                out += found()
                now, held = place, {}
            if doc not in held:
                held[doc] = shingles(text, width)
        yield _pairs(out)
    yield _pairs(found())


def _pairs(rows: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _compared(meetings: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among the documents of each meeting: rows of ``home`` and ``id``."""
    sizes = meetings.groupBy("home").agg(F.ceil(F.count("*") / PIECE).cast("int").alias("pieces"), F.count("*").alias("met")).where("met > 1")
    rows = meetings.join(sizes, "home").withColumn("own", F.pmod(F.hash("id"), "pieces"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)"))).select(
        "home", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id"
    )
    place = ["home", "one", "two"]
    rows = rows.join(texts, "id").repartition(*place).sortWithinPartitions(*place)
    return map_batches(rows, lambda b: _links(b, width, percent), "a bigint, b bigint")


def _apart(members: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough of their prefixes, but no home, and that nothing connects yet; as meetings of two."""
    rows = members.join(groups, F.col("id") == F.col("node"), "left").select(
        "id", "n", "need", "homes", F.coalesce("component", "id").alias("component"), F.explode("shared").alias("token")
    )
    here = Window.partitionBy("token")
    rows = rows.withColumn("mixed", F.min("component").over(here) != F.max("component").over(here)).where("mixed").drop("mixed")
    new = (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component")) & ~F.arrays_overlap("a.homes", "b.homes")
    sizes = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
    pairs = rows.alias("a").join(rows.alias("b"), (F.col("a.token") == F.col("b.token")) & new & sizes)
    pairs = pairs.groupBy(F.col("a.id").alias("a"), F.col("b.id").alias("b")).agg(F.count("*").alias("shared"), F.first(F.least("a.need", "b.need")).alias("need"))
    return pairs.where("shared >= need").select(F.xxhash64("a", "b").alias("home"), F.explode(F.array("a", "b")).alias("id"))


def similar_documents(docs: DataFrame, width: int = 3, percent: int = 90, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_shingles`` and ``component_id``, the smallest key it can reach over links.

    Two documents link if at least ``percent`` of all their shingles are in both.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.xxhash64(text).alias("mark"), F.col(text).cast("binary").alias("text"))
    counts = frequencies(texts.select("text"), width)
    run: Callable = lambda b: _prefixes(b, width, percent, counts)
    sets = stored(map_batches(texts, run, "doc bigint, mark bigint, id bigint, n int, need int, least int, prefix array<bigint>"), "prefixes")

    tokens = sets.dropDuplicates(["id"]).select("id", "n", "need", "least", F.explode("prefix").alias("token"))
    tokens = tokens.withColumn("documents", F.count("*").over(Window.partitionBy("token"))).where("documents > 1")
    members = tokens.groupBy("id", "n", "need", "least").agg(F.sort_array(F.collect_list(F.struct("documents", "token")), False).alias("shared"))
    members = members.where(F.size("shared") >= F.col("least")).withColumn("shared", F.col("shared.token"))
    members = saved(members.withColumn("homes", F.slice("shared", 1, HOMES)))
    first = sets.groupBy("id").agg(F.min(F.struct("doc", "mark")).alias("first")).join(members.select("id"), "id", "left_semi")
    first = first.select("id", F.col("first.doc").alias("its_doc"), F.col("first.mark").alias("its_mark"))
    same = F.col("doc").eqNullSafe(F.col("its_doc")) & (F.col("mark") == F.col("its_mark"))
    compared = stored(texts.join(first, same).select("id", "text"), "texts")

    links = saved(_compared(members.select("id", F.explode("homes").alias("home")), compared, width, percent))
    more = _compared(_apart(members, components(links), percent), compared, width, percent)
    groups = components(saved(links.union(more)))

    ids = sets.where("n > 0").groupBy("id").agg(F.min("doc").alias("doc")).join(groups, F.col("id") == F.col("node"), "left")
    ids = saved(ids.select("id", "doc", F.coalesce("component", "id").alias("component")))
    smallest = ids.groupBy("component").agg(F.min("doc").alias("component_id"))
    rooted = ids.join(smallest, "component").select("id", "component_id")
    found = sets.select("doc", "id", "n").join(rooted, "id", "left")
    return found.select(F.col("doc").alias(key), F.col("n").cast("bigint").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"))
