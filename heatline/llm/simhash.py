"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A fingerprint has 64 bits taken by majority from the hashes of word shingles.
Two fingerprints that differ in few bits agree wholly in some of the six blocks
into which their bits are cut, so only those that share blocks are compared.

Within such a bucket, fingerprints are stored vertically: word *k* of a block
holds bit *k* of 64 fingerprints. One fingerprint is compared with all 64 at
once: the differing bits of each plane are added to 64 counters kept as bit
slices (carry-save), and a block is abandoned as soon as all its counters are
over the radius.

Defined results: a text without words, also NULL, has fingerprint zero and is
linked like any other. Documents without an id get a fingerprint and the
component of equal ones, but link nothing. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.operators.components import components
from heatline.llm.store import map_batches, saved
from heatline.llm.text import free_name

SEED = 42
BLOCKS = 6
#: Fingerprints of one bucket compared in one piece; larger buckets are cut into pieces that meet in pairs.
PIECE = 4096
#: (fingerprint, block of 64) comparisons held in memory at once.
AT_ONCE = 1 << 15
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes know ASCII letters and white space only
    if not words:
        return 0
    joined, sizes = b" ".join(words), np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, n, 1 << 14):
        spans = zip(starts[k : min(n, k + (1 << 14))].tolist(), ends[shingle - 1 :][k : k + (1 << 14)].tolist() or [len(joined)], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """Columns ``doc`` (the key) and ``fp``, the fingerprint's bits as a bigint; on request ``digest``, a hash of the text."""

    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found), *batch.columns[2:]], names=["doc", "fp", "digest"][: len(batch.columns)])

    if digest:
        return map_batches(docs.select(F.col(key).cast("bigint"), text, F.xxhash64(text)), simhash, "doc bigint, fp bigint, digest bigint")
    return map_batches(docs.select(F.col(key).cast("bigint"), text), simhash, "doc bigint, fp bigint")


def _masks(radius: int) -> list[int]:
    """Bit masks such that two fingerprints within the radius agree under at least one."""
    if radius >= BLOCKS:
        raise ValueError(f"the radius must be under {BLOCKS}")
    cuts = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, BLOCKS - radius)]


def near_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of values of one group that differ in at most ``radius`` bits, in chunks.

    ``group`` is ascending. Each group is stored in blocks of 64 lanes.
    """
    firsts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[firsts, len(group)])
    n_blocks = (sizes + 63) // 64
    first_block = np.cumsum(n_blocks) - n_blocks
    within = np.arange(len(group)) - np.repeat(firsts, sizes)
    block, lane = np.repeat(first_block, sizes) + within // 64, within % 64
    planes = np.zeros((64, int(n_blocks.sum())), np.uint64)
    for bit in range(64):  # vertical storage: plane x block, one lane for each value
        np.bitwise_or.at(planes[bit], block, ((values >> np.uint64(bit)) & np.uint64(1)) << lane.astype(np.uint64))
    starts = np.repeat(firsts, n_blocks) + 64 * (np.arange(n_blocks.sum()) - np.repeat(first_block, n_blocks))
    left = np.repeat(firsts + sizes, n_blocks) - starts
    lanes = np.where(left >= 64, ALL, (np.uint64(1) << np.minimum(left, 63).astype(np.uint64)) - np.uint64(1))
    # Every value meets its own block, for the lanes after it, and all later blocks of its group.
    meets = np.repeat(first_block + n_blocks, sizes) - block
    ends = np.cumsum(meets)
    low = 0
    while low < len(values):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + AT_ONCE, "right")))
        query = np.repeat(np.arange(low, high), meets[low:high])
        nth = np.arange(len(query)) - np.repeat(np.cumsum(meets[low:high]) - meets[low:high], meets[low:high])
        target = block[query] + nth
        alive = lanes[target] & np.where(nth == 0, ALL << lane[query].astype(np.uint64) << np.uint64(1), ALL)
        alive = np.where((nth == 0) & (lane[query] == 63), np.uint64(0), alive)
        yield from _compare(values, planes, starts, query, target, alive, radius)
        low = high


def _compare(values, planes, starts, query, target, alive, radius) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count differing bits of each query and the 64 lanes of its target, all lanes at once."""
    slices = [np.zeros(len(query), np.uint64) for _ in range((radius + 1).bit_length())]
    for bit in range(64):
        if bit % 4 == 0:  # abandon blocks in which no lane is still within the radius
            on = np.flatnonzero(alive)
            if len(on) < len(alive):
                query, target, alive, slices = query[on], target[on], alive[on], [s[on] for s in slices]
            if not len(query):
                return
        carry = planes[bit][target] ^ (np.uint64(0) - ((values[query] >> np.uint64(bit)) & np.uint64(1)))
        for k, s in enumerate(slices):
            slices[k], carry = s ^ carry, s & carry
        over = ALL  # lanes whose counter stands at radius + 1: they are out before it can overflow
        for k, s in enumerate(slices):
            over = over & (s if (radius + 1) >> k & 1 else ~s)
        alive = alive & ~over
    item, lane = np.nonzero(np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    yield query[item], starts[target[item]] + lane


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of a[k] and b[k] in ``parent``, whose roots are their smallest positions."""
    while True:
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = up
        a, b = parent[a], parent[b]
        if not (apart := a != b).any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def _links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links that join what is near in each bucket; batches arrive sorted by bucket."""
    names = ("table", "share", "one", "two")

    def joined(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        changes = np.zeros(len(rows["fp"]), bool)
        for name in names:
            changes[1:] |= rows[name][1:] != rows[name][:-1]
        parent = np.arange(len(changes))
        for i, j in near_pairs(rows["fp"].view(np.uint64), np.cumsum(changes), radius):
            _unite(parent, i, j)
        _unite(parent, parent[:0], parent[:0])
        moved = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_arrays([pa.array(rows["doc"][moved]), pa.array(rows["doc"][parent[moved]])], names=["a", "b"])

    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in (*names, "fp", "doc")}
        held = rows if held is None else {name: np.concatenate([held[name], rows[name]]) for name in rows}
        last = np.ones(len(held["fp"]), bool)  # the last bucket may go on in the next batch
        for name in names:
            last &= held[name] == held[name][-1:]
        done = int(np.argmax(last)) if len(last) else 0
        if done:
            yield joined({name: held[name][:done] for name in held})
            held = {name: held[name][done:] for name in held}
    if held is not None and len(held["fp"]):
        yield joined(held)


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within the radius of each other.

    ``prints`` has one row per distinct ``fp``, with a document ``doc`` that stands for it.
    """
    rows = prints.select("fp", "doc", F.posexplode(F.array(*[F.lit(m if m < 1 << 63 else m - (1 << 64)).cast("bigint") for m in _masks(radius)])).alias("table", "mask"))
    rows = rows.select("table", F.col("fp").bitwiseAND(F.col("mask")).alias("share"), "fp", "doc")
    shared = rows.groupBy("table", "share").agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    rows = rows.join(shared, ["table", "share"]).withColumn("pieces", pieces).withColumn("own", F.pmod(F.hash("fp"), "pieces"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)"))).select(
        "table", "share", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "fp", "doc"
    )
    bucket = ["table", "share", "one", "two"]
    return map_batches(rows.repartition(*bucket).sortWithinPartitions(*bucket), lambda b: _links(b, radius), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``fingerprint`` (a bigint) and ``component_id``.

    A component holds all documents that can be reached over fingerprints at most
    ``radius`` bits apart; its id is the smallest key in it.
    """
    prints = saved(fingerprints(docs, shingle, key, text))
    firsts = saved(prints.groupBy("fp").agg(F.min("doc").alias("doc")))
    groups = components(near_links(firsts.where("doc is not null"), radius))
    rooted = firsts.join(groups, F.col("doc") == F.col("node"), "left").select("fp", F.coalesce("component", "doc").alias("component_id"))
    return prints.join(rooted, "fp").select(F.col("doc").alias(key), F.col("fp").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int, radius: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of texts linked by their fingerprints: the one with the smallest key.

    Groups are made of texts, not of keys: rows that share a key, or have none, go only as near copies of a row
    that stays. Rows with a key are preferred to rows without.
    """
    own, digest = free_name(docs.columns, "own_key"), free_name(docs.columns, "text_digest")
    kept_digest = free_name([*docs.columns, digest], "kept_digest")
    first = F.min(F.struct(F.col("doc").isNull().alias("no_key"), "doc", "digest")).alias("first")
    firsts = saved(fingerprints(docs, shingle, key, text, digest=True).groupBy("fp").agg(first))
    groups = components(near_links(firsts.select("fp", F.col("fp").alias("doc")), radius))
    chosen = firsts.join(groups, F.col("fp") == F.col("node"), "left").groupBy(F.coalesce("component", "fp")).agg(F.min("first").alias("first"))
    chosen = chosen.select(F.col("first.doc").alias(own), F.col("first.digest").alias(kept_digest))
    same = F.col(key).eqNullSafe(F.col(own)) & (F.col(digest) == F.col(kept_digest))
    kept = docs.withColumn(digest, F.xxhash64(text)).join(chosen, same, "left_semi")
    return kept.dropDuplicates([key, digest]).drop(digest)
