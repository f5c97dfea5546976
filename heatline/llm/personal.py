"""Personal data in texts: exact patterns, and further spans found by weak supervision.

Four kinds have exact patterns: email, ip, card and phone. Other candidates
(long codes, grouped numbers, names, addresses, account numbers, national phone
numbers) are judged by labelers that look at the shape, at lists of given names
and towns (gazetteers) and at the context; each votes for, against or not at
all. Expectation-maximisation estimates from all votes of the corpus how
reliable each labeler is, and its posteriors train the final span classifier,
a logistic regression over votes and shape. Codes and grouped numbers share one
classifier; each other kind has its own, as its labelers look at other things.

Votes and shapes take few values, so the corpus reaches the driver as counts of
distinct combinations, however large it is. Defined results: a NULL or empty
text has no spans. Of overlapping spans the exact ones stay.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm import details
from heatline.llm.store import map_batches, saved
from heatline.llm.toxicity import predict

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Starts of numbers only: from inside a run of digits nothing matches that does not match from its start.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
#: Candidates without an exact pattern.
CODE = re.compile(r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*[0-9])(?=[0-9_]*[A-Za-z])[A-Za-z0-9_]{16,}(?![A-Za-z0-9_])")
GROUPED = re.compile(r"(?<![0-9+.(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{2,3}[ .-][0-9]{4}(?![0-9])")

#: Words before a span that speak for a secret or a number of a person, and words that speak against it.
FOR = frozenset("token key secret password passwd pwd apikey auth bearer credential tel phone call fax mobile cell ssn passport iban account".split())
AGAINST = frozenset("isbn doi commit sha sha1 sha256 md5 checksum hash version build figure page order part serial".split())
LABELERS = 5
#: Numbers that votes and shape can make; each classifier's candidates have a range of this size.
RANGE = 3 ** (LABELERS + 2)
SPAN = "struct<kind:string,start:bigint,end:bigint,votes:bigint>"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping; each @ is looked at once, so long runs of letters cost no more than their length."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four exact kinds, by kind, then start."""
    found = [("email", a, b) for a, b in emails(text)]
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def votes_of(text: str, start: int, end: int) -> list[int]:
    """For each labeler 2 (personal), 1 (not) or 0 (no vote), then two facts of the shape for the classifier."""
    span, before = text[start:end], text[max(0, start - 40) : start]
    words = [w.lower() for w in re.findall(r"[A-Za-z0-9]+", before)[-3:]]
    digits, distinct = sum(c.isdigit() for c in span), len(set(span.lower()))
    return [
        2 if re.fullmatch(r"[0-9a-fA-F]{32,}|.*[0-9].*[a-z].*[A-Z].*|[(0-9) .-]+", span) else 1 if span.isdigit() else 0,
        2 if FOR & set(words) else 0,
        1 if AGAINST & set(words) else 0,
        2 if before.rstrip("\"' ")[-1:] in ("=", ":") else 0,
        2 if 3 * distinct > len(span) or distinct > 9 else 1,
        min(2, len(span) // 20),
        3 * digits // (len(span) + 1),
    ]


def candidates(text: str, exact: list[tuple[str, int, int]], lists: details.Gazetteers) -> list[tuple[str, int, int, int]]:
    """Further spans with their votes and shape as one number in base 3, in the range of their classifier."""
    number = lambda votes: sum(v * 3**k for k, v in enumerate(votes))
    taken, out = [(a, b) for _, a, b in exact], []
    starts, ends = details.merged(taken)
    if DIGIT.search(text):
        for kind, pattern in (("secret", CODE), ("number", GROUPED)):
            for m in pattern.finditer(text):
                before = bisect_right(starts, m.end() - 1) - 1
                if (before < 0 or ends[before] <= m.start()) and not (kind == "secret" and details.PATTERNS["iban"].fullmatch(m[0]) and details.passes_mod_97(m[0])):
                    out.append((kind, *m.span(), number(votes_of(text, *m.span()))))
    taken += [(a, b) for _, a, b, _ in out]
    for kind, start, end, votes in details.candidates(text, taken, lists):
        out.append((kind, start, end, (details.KINDS.index(kind) + 1) * RANGE + number(votes)))
    return out


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior of each vote pattern being personal, by EM over labelers that err independently.

    ``votes`` holds 0, 1 or 2 per pattern and labeler. Starts from the majority of votes,
    a tie counting against. Labelers are taken to be no worse than chance and to
    abstain for reasons of their own; else a corpus without personal data would be
    split into two halves, and one of them called personal.
    """
    posterior = np.clip(0.45 + 0.2 * ((votes == 2).sum(1) - (votes == 1).sum(1)), 0.05, 0.95)
    for _ in range(rounds):
        sides = counts * (1 - posterior), counts * posterior
        odds = np.full(len(votes), np.log((sides[1].sum() + 4) / (sides[0].sum() + 4)))  # with the four votes added below
        for labeler in votes.T:
            # Four votes on each side, more of them right than wrong, keep rare labelers near what they were written for.
            rates = [np.bincount(labeler, weight, 3) + np.array([1.0, 2.0 - side, 1.0 + side]) for side, weight in enumerate(sides)]
            ratio = np.log(rates[1] / rates[1].sum()) - np.log(rates[0] / rates[0].sum())
            odds += np.array([0.0, min(ratio[1], 0.0), max(ratio[2], 0.0)])[labeler]
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def train(patterns: dict[int, int]) -> set[int]:
    """Vote numbers that the span classifier takes for personal data; ``patterns`` counts them over the corpus."""
    if not patterns:
        return set()
    codes, counts = np.array(list(patterns)), np.array(list(patterns.values()), float)
    digits = codes[:, None] // 3 ** np.arange(LABELERS + 2) % 3
    target = reliabilities(digits[:, :LABELERS], counts)
    x = np.concatenate([digits == 1, digits == 2], 1).astype(float)
    own = np.c_[x, np.ones(len(x))]
    w, weight = np.zeros(own.shape[1]), counts / counts.sum()
    for _ in range(500):
        w += 2.0 * (own.T @ (weight * (target - predict(x, w))) - 1e-4 * w)
    return set(codes[predict(x, w) > 0.5].tolist())


def train_all(patterns: dict[int, int]) -> set[int]:
    """As :func:`train`, with a classifier for each range of vote numbers."""
    ranges: dict[int, dict[int, int]] = {}
    for votes, count in patterns.items():
        ranges.setdefault(votes // RANGE, {})[votes % RANGE] = count
    return {k * RANGE + votes for k, own in ranges.items() for votes in train(own)}


def personal_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", lists: details.Gazetteers = details.Gazetteers()) -> DataFrame:
    """Per row of ``docs``: its key, ``exact`` and ``more``, arrays of spans (kind, start, end) in code points."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.int64())]))
    as_rows = lambda spans: [dict(zip(("kind", "start", "end", "votes"), (*s, 0)[:4], strict=True)) for s in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, more = [], []
            for value in batch.column(1):
                content = value.as_py() or ""
                exact.append(as_rows(found := exact_spans(content)))
                more.append(as_rows(candidates(content, found, lists)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(exact, kind), pa.array(more, kind)], names=["doc", "exact", "more"])

    chosen = docs.select(F.col(key).cast("bigint"), text)
    found = saved(map_batches(chosen, run, f"doc bigint, exact array<{SPAN}>, more array<{SPAN}>"))
    counted = found.select(F.explode("more.votes").alias("votes")).groupBy("votes").count()  # 6 * RANGE rows at most
    personal = train_all({row["votes"]: row["count"] for row in counted.collect()})
    kept = F.filter("more", lambda s: s["votes"].isin(personal)) if personal else F.slice("more", 1, 0)
    plain = lambda spans: F.transform(spans, lambda s: s.dropFields("votes"))
    return found.select(F.col("doc").alias(key), plain("exact").alias("exact"), plain(kept).alias("more"))
