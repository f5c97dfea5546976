"""How the sources of each language differ in their words.

A language's vocabulary are the terms that stand in at least ``MIN_DOCS`` of its
documents. Every source gets a share for each of these terms, in billionths and
smoothed, so that absent terms count too. Sources are compared in pairs over the
whole vocabulary, and each source with its language term by term, by the squared
difference of shares over the expected share. All arithmetic is in whole numbers.

The kept terms, sorted, make a minimal acyclic transducer: common starts and ends
of terms are stored once, and the numbers along a term's path add up to its place
in the alphabet. The words of the texts pass through it: what it accepts is
counted under the term's number, and these numbers also break ties. A vocabulary
grows with the corpus, so no task and no broadcast holds all of it: terms are
dealt out by hash, and every task builds the transducer of its part and counts the
words that belong there.

Defined results: NULL texts, languages and sources are read as empty. A source
without any term takes part with a count of zero everywhere. Repeated rows count
as documents of their own.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatline.llm.order import numbered
from heatline.llm.store import map_batches, saved, stored

MIN_DOCS = 3
TOP = 200
#: The whole of all shares.
WHOLE = 1_000_000_000
#: Letters A to Z in lower case, and every byte of characters beyond ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Distinct terms counted in one task before they are passed on.
HELD = 1_000_000


class State:
    """A state of a transducer: whether a term ends here, how many terms go on from here, and for every next byte
    how many terms come before that way, and where it leads."""

    __slots__ = ("ends", "next", "terms")

    def __init__(self, ends: bool, ways: dict[int, State]):
        self.ends, self.terms, self.next = ends, int(ends), {}
        for byte, state in ways.items():
            self.next[byte] = self.terms, state
            self.terms += state.terms


def transducer(terms: Iterable[bytes]) -> State:
    """The first state of the minimal acyclic transducer of ascending, distinct terms."""
    known: dict[tuple, State] = {}
    open_states: list[tuple[list[bool], dict[int, State]]] = [([False], {})]  # those along the last term
    last = b""

    def close(depth: int) -> State:
        """End the states of the last term beyond ``depth``; equal ones become one."""
        while True:
            (ends,), ways = open_states[-1]
            if len(open_states) - 1 > depth:
                state = known.setdefault((ends, *((byte, id(to)) for byte, to in ways.items())), State(ends, ways))
                open_states.pop()
                open_states[-1][1][last[len(open_states) - 1]] = state
            else:
                return State(ends, ways)

    for term in terms:
        shared = next((k for k, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        close(shared)
        open_states.extend(([False], {}) for _ in term[shared:])
        open_states[-1][0][0] = True
        last = term
    return close(0)


def place(first: State, term: bytes) -> int | None:
    """How many terms of the transducer come before ``term``; None if it isn't one of them."""
    state, before = first, 0
    for byte in term:
        if byte not in state.next:
            return None
        skipped, state = state.next[byte]
        before += skipped
    return before if state.ends else None


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term, by language and source."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            terms = pa.array(uses, pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(uses.values(), pa.int64()), pa.array([docs[t] for t in uses], pa.int64())]
            for at in range(0, len(terms), 10_000):
                yield pa.RecordBatch.from_arrays([c.slice(at, 10_000) for c in columns], names=["lang", "source", "term", "uses", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            found = TERM.findall(text.lower())  # bytes know ASCII letters only
            uses, docs = counts[lang, source]
            uses.update(found)
            docs.update(set(found))
        if sum(len(uses) for uses, _ in counts.values()) > HELD:
            yield from rows()
    yield from rows()


def _recounted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of kept terms by number. Of each language, the kept terms come first, ascending, then the words of the texts."""
    lang, terms, numbers, first, seen, at = None, [], [], None, None, None
    for batch in batches:
        out: list[tuple] = []
        for now, source, term, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "term", "uses")), strict=True):
            if now != lang:
                lang, terms, numbers, first, seen = now, [], [], None, None
            if source is None:
                terms.append(term.encode())
                numbers.append(n)
                continue
            if first is None:
                first, terms = transducer(terms), []
            if term != seen:  # equal words follow each other
                seen, at = term, place(first, term.encode())
            if at is not None:
                out.append((lang, source, numbers[at], n))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names=["lang", "source", "term_no", "uses"])


def vocabulary_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """The kept terms (``lang``, ``term``, ``term_no`` in alphabetical order from 0, ``terms`` of the language) and
    their uses (``lang``, ``source``, ``term_no``, ``uses``) where there are any."""
    read = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    texts = docs.select(read(lang).alias("lang"), read(source).alias("source"), read(text).cast("binary").alias("text"))
    words = map_batches(texts, _words, "lang string, source string, term string, uses bigint, docs bigint")
    words = stored(words.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")), "words")
    kept = words.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= MIN_DOCS)
    kept = stored(numbered(kept.select("lang", "term"), "lang", [F.col("term")]).withColumnsRenamed({"at": "term_no", "total": "terms"}), "vocabulary")
    both = kept.select("lang", F.lit(None).cast("string").alias("source"), "term", F.col("term_no").alias("uses")).unionByName(words.drop("docs"))
    both = both.repartition("lang", "term").sortWithinPartitions("lang", F.col("source").isNotNull(), "term")
    return kept, stored(map_batches(both, _recounted, "lang string, source string, term_no bigint, uses bigint"), "uses")


def _share(uses: Column, all_uses: Column, terms: Column) -> Column:
    """The smoothed share of a term, in billionths and at least 1; exact for any count."""
    part = (uses + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", part, F.greatest(all_uses + terms, F.lit(1)).cast("decimal(20,0)")) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _ranked(rows: DataFrame, part: str, order: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc(order)))
    return rows.select("*", F.lit(part).alias("part"), place.alias("rank"))


def _pairs(uses: DataFrame, groups: DataFrame) -> DataFrame:
    """Every two sources of a language and the sum over its vocabulary.

    A term that neither source has adds the same each time. So the sum starts as if there were no other terms, and is
    put right for the terms that one has (by their distinct shares) and for those that both have.
    """
    one, two = groups.alias("one"), groups.alias("two")
    pairs = one.join(two, "lang").where("one.source != two.source").select(
        "lang", F.col("one.source").alias("source"), F.col("two.source").alias("item"), F.col("one.none").alias("p0"), F.col("two.none").alias("q0"),
        (F.col("one.terms") * _apart(F.col("one.none"), F.col("two.none"))).alias("value"),
    )
    p, q, p0, q0 = map(F.col, ("p", "q", "p0", "q0"))
    shares = saved(uses.groupBy("lang", "source", "p").agg(F.count("*").alias("n")))
    own = pairs.join(shares, ["lang", "source"]).select("lang", "source", "item", (F.col("n") * (_apart(p, q0) - _apart(p0, q0))).alias("value"))
    other = shares.withColumnsRenamed({"source": "item", "p": "q"})
    other = pairs.join(other, ["lang", "item"]).select("lang", "source", "item", (F.col("n") * (_apart(p0, q) - _apart(p0, q0))).alias("value"))
    shared = uses.select("lang", "term_no", "source", "p", F.col("none").alias("p0")).join(
        uses.select("lang", "term_no", F.col("source").alias("item"), F.col("p").alias("q"), F.col("none").alias("q0")), ["lang", "term_no"]
    ).where("source != item").select("lang", "source", "item", (_apart(p, q) - _apart(p, q0) - _apart(p0, q) + _apart(p0, q0)).alias("value"))
    parts = [pairs.select("lang", "source", "item", "value"), own, other, shared]
    sums = [part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")) for part in parts]
    return sums[0].unionByName(sums[1]).unionByName(sums[2]).unionByName(sums[3]).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", top: int = TOP) -> DataFrame:
    """Rows of two kinds for every language and source, ranked by ``value``.

    ``part`` "pair": ``item`` is another source of the language, ``value`` how far this one is from it. ``part``
    "term": ``item`` is a term that this source uses more than its language does, the ``top`` of them.
    """
    kept, uses = vocabulary_counts(docs, text, lang, source)
    sizes = kept.groupBy("lang").agg(F.first("terms").alias("terms"))
    read = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    groups = docs.select(read(lang), read(source)).toDF("lang", "source").distinct()
    groups = groups.join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("all_uses")), ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.na.fill(0, ["all_uses", "terms"])
    groups = saved(groups.withColumn("none", _share(F.lit(0).cast("bigint"), F.col("all_uses"), F.col("terms"))))
    uses = uses.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("uses"), F.col("all_uses"), F.col("terms")))
    uses = stored(uses.select("lang", "source", "term_no", "uses", "p", "none"), "shares")

    langs = groups.groupBy("lang").agg(F.sum("all_uses").alias("all_uses"), F.first("terms").alias("terms"))
    usual = uses.groupBy("lang", "term_no").agg(F.sum("uses").alias("lang_uses")).join(langs, "lang")
    usual = usual.select("lang", "term_no", _share(F.col("lang_uses"), F.col("all_uses"), F.col("terms")).alias("q"))
    more = uses.join(usual, ["lang", "term_no"]).where("p > q").select("lang", "source", "term_no", _apart(F.col("p"), F.col("q")).alias("value"))
    terms = _ranked(more, "term", "term_no").where(F.col("rank") <= top).join(kept.withColumnRenamed("term", "item"), ["lang", "term_no"])
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return _ranked(_pairs(uses, groups), "pair", "item").select(*columns).unionByName(terms.select(*columns))
