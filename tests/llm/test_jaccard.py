"""The join on shared shingles against comparing all pairs. All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest

from heatline.llm import jaccard

SCHEMA = "doc_id bigint, text string, id int, n string"  # two columns whose names the operator uses itself


def expected(rows, width=3, percent=90):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    part = list(range(len(rows)))

    def root(k):
        while part[k] != k:
            k = part[k]
        return k

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                part[root(i)] = root(j)
    least = collections.defaultdict(list)
    for k, r in enumerate(rows):
        least[root(k)] += [r[0]] if r[0] is not None else []
    return collections.Counter((r[0], len(sets[k]), min(least[root(k)], default=None)) for k, r in enumerate(rows))


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdeEé", k=chance.randint(2, 7))) for _ in range(3000)]
    text = lambda n: chance.choices(words, k=n)
    passage, found = text(60), []
    for size in (2, 3, 40):  # near copies, most of them just inside or outside of the limit
        first = text(150)
        for _ in range(size):
            copy = list(first)
            for k in chance.sample(range(150), chance.randint(0, 4)):
                copy[k] = chance.choice(words)
            found.append(copy)
    found += [text(chance.randint(1, 80)) for _ in range(60)] + [text(20) + passage for _ in range(60)] + [passage] * 3
    found = [(k, " ".join(x), 1, "n") for k, x in enumerate(found)]
    found += [(900, None, 1, "n"), (901, "", 1, "n"), (902, " \t", 1, "n"), (903, "Two words", 1, "n"), (904, "two\nWORDS ", 1, "n"), (905, "one", None, None)]
    found += [(906, "word " * 50_000, 1, "n"), (907, "word word word", 1, "n"), (None, found[0][1], 1, "n"), (None, "no id at all here", 1, "n")]
    return found + [found[5]] * 2


def test_equals_comparing_all_pairs(spark, rows):
    found = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(6))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert collections.Counter(map(tuple, found.collect())) == expected(rows)


def test_pieces_and_pairs_without_a_home(spark, rows, monkeypatch):
    monkeypatch.setattr(jaccard, "PIECE", 7)
    monkeypatch.setattr(jaccard, "HOMES", 1)
    found = jaccard.similar_documents(spark.createDataFrame(rows, SCHEMA), width=2, percent=80)
    assert collections.Counter(map(tuple, found.collect())) == expected(rows, 2, 80)


def test_no_documents(spark):
    assert jaccard.similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_linked_sets_share_as_much_of_their_prefixes_as_they_need():
    chance = np.random.default_rng(1)
    counts = chance.integers(0, 50, jaccard.CELLS)
    for _ in range(300):
        n = int(chance.integers(1, 200))
        a = np.unique(chance.integers(0, 1 << 63, n).astype(np.uint64))
        keep = a[chance.random(len(a)) > 0.06 * chance.random()]
        b = np.unique(np.concatenate([keep, chance.integers(0, 1 << 63, int(0.05 * n * chance.random())).astype(np.uint64)]))
        if 100 * len(np.intersect1d(a, b)) >= 90 * len(np.union1d(a, b)):
            (need_a, first_a), (need_b, first_b) = (jaccard.prefix(s, counts, jaccard.usual_count(counts), 90) for s in (a, b))
            assert len(np.intersect1d(first_a, first_b)) >= min(need_a, need_b) >= jaccard._least_need(jaccard._least_shared(max(len(a), len(b)), 90))
