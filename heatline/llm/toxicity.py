"""Toxicity categories by a chain of linear classifiers.

The categories are predicted one after the other. Each later model also sees the
probabilities of the earlier categories; while it is trained, these come from
models that have not seen the row (out-of-fold), so it learns to trust them as
far as they deserve on new texts.

Features are telling words and telling word starts, so that a word form no labelled
text holds still counts by its start. Training uses a bounded sample of labelled rows; every document is scored over
its whole text. Defined results: a NULL or empty text has no words and gets the
probabilities of a text without telling words. Rows without a label in any
category, or without a text row, don't train.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm.store import map_batches

WORD = re.compile(r"[^\W\d_]+")
#: Labelled rows used for training, at most.
SAMPLE = 8_000
#: Telling words and word starts kept for each category.
FEATURES = 400
#: Lengths of word starts, in letters.
STARTS = range(4, 11)
#: Words whose codes a Python worker remembers.
REMEMBERED = 1 << 16
FOLDS = 5
PENALTY = 1.0


@lru_cache(REMEMBERED)
def codes_of(word: str) -> tuple[int, ...]:
    """A word and its starts as 32-bit codes; a start differs from the same letters as a whole word."""
    return (zlib.crc32(word.encode()), *(zlib.crc32(f"{word[:n]}-".encode()) for n in STARTS if n <= len(word)))


def distinct_words(text: str | None) -> set[str]:
    """The distinct words of a text, in lower case."""
    return set(WORD.findall((text or "").lower()))


def word_codes(text: str | None) -> np.ndarray:
    """The distinct codes of a text's words and word starts, ascending."""
    return np.unique(np.fromiter((c for w in distinct_words(text) for c in codes_of(w)), np.uint32))


def fit(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None) -> np.ndarray:
    """Logistic regression with an L2 penalty, by Newton's method from ``start``; the last weight is the intercept."""
    x = np.c_[x, np.ones(len(x))]
    w, penalty = np.zeros(x.shape[1]) if start is None else start.copy(), np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-3
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        # Single precision does for the curvature: it shapes the steps, not the point where they end.
        scaled = np.multiply(x, np.sqrt(p * (1 - p) + 1e-6)[:, None], dtype=np.float32, casting="same_kind")
        step = np.linalg.solve((scaled.T @ scaled).astype(float) + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


def places(codes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Where those of ``codes`` that ``among`` holds stand in it; both ascending."""
    at = np.searchsorted(among, codes)
    return at[among[np.minimum(at, len(among) - 1)] == codes] if len(among) else at[:0]


@dataclass
class Chain:
    """Codes that are features, ascending, and one weight vector per category."""

    codes: np.ndarray
    weights: list[np.ndarray]

    def features(self, texts: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.codes)))
        for row, codes in zip(x, texts, strict=True):
            row[places(codes, self.codes)] = 1
        return x

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        earlier = np.zeros((len(x), 0))
        for w in self.weights:
            earlier = np.c_[earlier, predict(np.c_[x, earlier], w)]
        return earlier


def train(texts: list[np.ndarray], labels: np.ndarray) -> Chain:
    """A chain over the columns of ``labels`` (0 or 1), in their order."""
    seen, held = np.unique(np.concatenate([np.zeros(0, np.uint32), *texts]), return_counts=True)
    common, counts = seen[held >= 5], held[held >= 5]
    totals = np.zeros((len(common), labels.shape[1]))
    for codes, row in zip(texts, labels, strict=True):
        if row.any():
            totals[places(codes, common)] += row
    rate = labels.mean(0)
    strength = np.abs(totals - counts[:, None] * rate) / np.sqrt(counts[:, None] * rate * (1 - rate) + 1e-9)
    chosen = {k for column in strength.T for k in np.argsort(-column, kind="stable")[:FEATURES].tolist()}
    chain = Chain(common[sorted(chosen)], [])
    x, fold = chain.features(texts), np.arange(len(texts)) % FOLDS
    earlier = np.zeros((len(texts), 0))
    for y in labels.T:
        own = np.c_[x, earlier]
        unseen = np.zeros(len(texts))
        chain.weights.append(whole := fit(own, y))
        for k in range(FOLDS):  # each ends at its own optimum; the start only saves steps
            unseen[fold == k] = predict(own[fold == k], fit(own[fold != k], y[fold != k], whole))
        earlier = np.c_[earlier, unseen]
    return chain


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str], key: str, text: str) -> tuple[list[np.ndarray], np.ndarray]:
    """At most ``SAMPLE`` labelled documents, chosen by a hash of their key, as codes and labels."""
    labels = labels.select(F.col(key), *[F.col(c).cast("int").alias(f"label_{k}") for k, c in enumerate(categories)]).dropna()
    chosen = labels.orderBy(F.xxhash64(key), *labels.columns).limit(SAMPLE)
    names = [c for c in chosen.columns if c != key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([word_codes(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())
            yield pa.RecordBatch.from_arrays([codes, *batch.columns[1:]], names=["codes", *names])

    # At most SAMPLE small rows: safe to send to every executor, so that no text moves.
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(text, *names)
    found = map_batches(rows, run, "codes binary, " + ", ".join(f"{n} int" for n in names)).collect()
    return [np.frombuffer(r[0], np.uint32) for r in found], np.array([r[1:] for r in found], float).reshape(len(found), len(names))


def score(docs: DataFrame, chain: Chain, categories: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key and the probability of each category, named ``p_<category>``."""
    names = [f"p_{c}" for c in categories]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature = {int(c): k for k, c in enumerate(chain.codes)}
        telling = lru_cache(REMEMBERED)(lambda word: [feature[c] for c in codes_of.__wrapped__(word) if c in feature])
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, len(batch), 1000)):
                x = np.zeros((len(part), len(feature)))
                for row, value in zip(x, part.column(1), strict=True):
                    row[[k for w in distinct_words(value.as_py()) for k in telling(w)]] = 1
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, chain.probabilities(x).T.copy())], names=["doc_id", *names])

    schema = "doc_id bigint, " + ", ".join(f"{n} double" for n in names)
    return map_batches(docs.select(F.col(key).cast("bigint"), text), run, schema).withColumnRenamed("doc_id", key)
