"""Packing of tokenised documents into training windows with little padding.

A document fills whole windows first. What is left of it is shorter than a
window, so the lengths of all rests form a histogram of bounded size. Pairs and
triples of lengths that fill a window exactly are enumerated; non-negative least
squares finds how often each should be used to exhaust the histogram; the counts
are rounded and applied. Rests that remain are packed greedily, largest first,
and only there is a document cut to close a window.

Every task packs its own documents in bounded portions, so nothing is shuffled
and a lost task repeats only its part, with the same result. What is left at a
task's end goes into sequences whose lengths are powers of two.

Defined results: a NULL or empty text is the end id alone. Repeated rows are
packed each for itself.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm.store import map_batches
from heatline.llm.tokens import encoder

#: Tokens packed together; more make better fits and take more memory (4 bytes each, twice).
PORTION = 4_000_000
STEPS = 40
SCHEMA = "doc bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"

Piece = tuple[int, int, int]  # length, document, start


def fillings(histogram: np.ndarray) -> np.ndarray:
    """Rows (a, b, c), a <= b <= c, of present lengths that add up to a window; a is 0 for pairs."""
    window = len(histogram)
    there = histogram > 0
    there[0] = True
    present = np.flatnonzero(there)
    a, b = (x.ravel() for x in np.meshgrid(present, present[1:], indexing="ij"))
    c = window - a - b
    ok = (a <= b) & (b <= c)
    a, b, c = a[ok], b[ok], c[ok]
    ok = (c < window) & there[np.minimum(c, window - 1)]
    return np.stack([a[ok], b[ok], c[ok]], 1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """How often to use each combination: minimises |Ax - histogram| over x >= 0 by multiplicative steps."""
    target = histogram.astype(float)
    target[0] = 0
    weigh = lambda per_length: np.where(combinations > 0, per_length[combinations], 0).sum(1)
    x, goal = np.ones(len(combinations)), weigh(target)
    for _ in range(steps):
        used = np.bincount(combinations.ravel(), np.repeat(x, 3), len(target))
        used[0] = 0
        x *= goal / np.maximum(weigh(used), 1e-9)
    return x


def pack(rests: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows filled exactly, and the pieces left over, together shorter than a window."""
    by_length: list[list[Piece]] = [[] for _ in range(window)]
    for piece in rests:
        by_length[piece[0]].append(piece)
    histogram = np.array([len(x) for x in by_length])
    combinations, full = fillings(histogram), []
    if len(combinations):
        x = repeat_counts(combinations, histogram)
        order = np.argsort(-x, kind="stable")
        for lengths, times in zip(combinations[order].tolist(), np.maximum(1, np.rint(x[order])).astype(int).tolist(), strict=True):
            lengths = [n for n in lengths if n]
            for _ in range(times):
                if any(len(by_length[n]) < lengths.count(n) for n in lengths):
                    break
                full.append([by_length[n].pop() for n in lengths])
    left = sorted(piece for pieces in by_length for piece in pieces)
    room = sum(piece[0] for piece in left)
    while room >= window:
        room -= window
        gap, chosen = window, []
        while gap:
            k = bisect_right(left, (gap, 1 << 62, 0))
            if k:
                chosen.append(left.pop(k - 1))
            else:  # nothing fits: the smallest is cut to close the window
                length, doc, start = left.pop(0)
                chosen.append((gap, doc, start))
                insort(left, (length - gap, doc, start + gap))
            gap -= chosen[-1][0]
        full.append(chosen)
    return full, left


def by_powers(left: list[Piece]) -> list[list[Piece]]:
    """Sequences whose lengths are falling powers of two, from pieces cut where needed."""
    out, left = [], list(reversed(left))
    total = sum(piece[0] for piece in left)
    for gap in (1 << k for k in reversed(range(total.bit_length())) if total >> k & 1):
        chosen = []
        while gap:
            length, doc, start = left.pop()
            chosen.append((min(length, gap), doc, start))
            if length > gap:
                left.append((length - gap, doc, start + gap))
            gap -= chosen[-1][0]
        out.append(chosen)
    return out


def _batch(sequences: list[list[Piece]], first: int, tokens: dict[int, np.ndarray], keys: dict[int, int | None]) -> pa.RecordBatch:
    rows = []
    for k, sequence in enumerate(sequences, first):
        offset = 0
        for length, doc, start in sequence:
            rows.append((keys[doc], start, length, tokens[doc][start : start + length].tobytes(), len(tokens[doc]), k, offset))
            offset += length
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts in the document and where it lies in which sequence.

    ``tokenizer`` is the path of a tokenizers file. Columns: the key, ``start``,
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        tokens, keys, rests, full, held, n_docs = {}, {}, [], [], 0, 0
        number = TaskContext.get().partitionId() << 33

        def portion(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal number, rests, full, held, tokens, keys
            packed, rests = pack(rests, window)
            full += packed
            if last:
                full += by_powers(rests)
            for k in range(0, len(full), 1000):
                yield _batch(full[k : k + 1000], number + k, tokens, keys)
            number += len(full)
            on = {piece[1] for piece in rests}
            tokens, keys = {d: tokens[d] for d in on}, {d: keys[d] for d in on}
            full, held = [], 0

        for batch in batches:
            for low in range(0, len(batch), 500):
                part = batch.slice(low, 500)
                for doc, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, np.uint32(end_id))
                    tokens[n_docs], keys[n_docs] = ids, doc
                    whole = len(ids) // window * window
                    full += [[(window, n_docs, start)] for start in range(0, whole, window)]
                    if len(ids) > whole:
                        rests.append((len(ids) - whole, n_docs, whole))
                    held, n_docs = held + len(ids), n_docs + 1
                if held >= PORTION:
                    yield from portion(last=False)
        yield from portion(last=True)

    return map_batches(docs.select(F.col(key).cast("bigint"), text), run, SCHEMA).withColumnRenamed("doc", key)
