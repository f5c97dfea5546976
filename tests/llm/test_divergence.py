"""Divergence of sources against plain counting. All texts are made up for the tests."""

import collections
import random
import re

import pytest

from heatline.llm import divergence

SCHEMA = "text string, lang string, source string, term string, uses int"  # two columns whose names the operator uses itself


def expected(rows):
    groups, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in ((x or "" for x in r[:3]) for r in rows):
        terms = re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups[lang, source].update(terms)
        docs[lang].update(set(terms))
    for (lang, source), counts in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(counters):
            total = {t: sum(c[t] for c in counters) for t in kept}
            return {t: 1 + 1_000_000_000 * (n + 1) // (sum(total.values()) + len(kept)) for t, n in total.items()}

        p = shares([counts])
        f = lambda q, t: (p[t] - q[t]) ** 2 // q[t]
        others = {s: shares([c]) for (x, s), c in groups.items() if x == lang and s != source}
        pairs = [(sum(f(q, t) for t in kept), s) for s, q in others.items()]
        usual = shares([c for (x, _), c in groups.items() if x == lang])
        terms = [(f(usual, t), t) for t in kept if counts[t] and p[t] > usual[t]]
        for part, found in (("pair", pairs), ("term", terms)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            for rank, (value, item) in enumerate(found[: 200 if part == "term" else None], 1):
                yield lang, source, part, item, value, rank


def test_equals_plain_counting(spark):
    chance = random.Random(5)
    words = ["".join(chance.choices("abcDéß", k=chance.randint(1, 4))) for _ in range(500)]
    rows = [(" ".join(chance.choices(words[k % 7 :], k=60)) + "; it's 4x4", f"l{k % 2}", f"s{k % 5}", "t", 1) for k in range(150)]
    rows += [(None, "l0", "empty", None, None), ("", "l0", None, None, None), ("one two", "alone", "s1", None, None), ("1 2 3", "alone", "s2", None, None)]
    rows += [("same same", None, "s1", None, None)] * 3 + [("long " * 30_000, "l1", "s1", None, None)]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert collections.Counter(map(tuple, found.collect())) == collections.Counter(expected(rows))


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 2000])
def test_transducer_numbers_its_terms(n):
    chance = random.Random(n)
    terms = sorted({bytes(chance.choices(b"abc\xc3\xa9", k=chance.randint(1, 9))) for _ in range(n)})
    first = divergence.transducer(terms)
    assert [divergence.place(first, t) for t in terms] == list(range(len(terms)))
    others = {bytes(chance.choices(b"abc", k=chance.randint(0, 9))) for _ in range(500)} - set(terms)
    assert all(divergence.place(first, t) is None for t in others)


def test_transducer_stores_common_endings_once():
    states, todo = set(), [divergence.transducer([b"stop", b"stops", b"top", b"tops"])]
    while todo:
        state = todo.pop()
        if id(state) not in states:
            states.add(id(state))
            todo += [to for _, to in state.next.values()]
    assert len(states) == 6
