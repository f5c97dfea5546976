"""Licence notices found through a positional index of their rare words.

The index holds, for every licence word, where it stands in which notice. Of a
notice's words the rarest (by documents of the corpus that hold them) are looked
up: each place where one stands in a text proposes where the notice would start,
and the second rarest must propose the same start. What remains is verified: the
key phrase must stand there word by word, and the share of the notice's words
that agree is its score.

Defined results: a NULL or empty text has no words and no notice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatline.llm.store import map_batches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Label, notice, key phrase that must stand in it. Notices of common licences, as words in lower case.
NOTICES = [
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("mit", "released under the mit license", "mit license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    ("mpl-2.0", "mozilla public license version 2 0", "mozilla public license version 2 0"),
    ("epl-2.0", "eclipse public license v 2 0", "eclipse public license v 2 0"),
    ("cc0-1.0", "creative commons cc0 1 0 universal", "cc0 1 0"),
    # Texts and file headers that don't name their licence.
    (
        "mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction", "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies", "distribute this software for any purpose with or without fee",
    ),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    (
        "gpl-2.0", "under the terms of the gnu general public license as published by the free software foundation either version 2 of the license",
        "general public license as published by the free software foundation either version 2",
    ),
    (
        "gpl-3.0", "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
        "general public license as published by the free software foundation either version 3",
    ),
]
#: Short names after "SPDX-License-Identifier:", as words.
IDENTIFIERS = {
    "mit": "mit", "isc": "isc", "unlicense": "unlicense", "apache-2.0": "apache 2 0", "bsd": "bsd", "mpl-2.0": "mpl 2 0", "epl-2.0": "epl 2 0", "cc0-1.0": "cc0 1 0",
    "gpl-2.0": "gpl 2 0", "gpl-3.0": "gpl 3 0", "lgpl": "lgpl", "agpl": "agpl", "cc-by-4.0": "cc by 4 0", "cc-by-sa-4.0": "cc by sa 4 0", "cc-by-nc-4.0": "cc by nc 4 0",
}
NOTICES += [(label, f"spdx license identifier {name}", f"identifier {name}") for label, name in IDENTIFIERS.items()]
BASE = ("cc-by", "gpl", "reserved")


def words_of(text: str | None) -> list[str]:
    """Words of letters and digits, A-Z in lower case; letters beyond ASCII belong to words as they are."""
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass"))


def word_documents(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """For each licence word, how many documents of the corpus hold it. One entry per licence word, whatever the corpus."""
    vocabulary = {w for _, notice, _ in NOTICES for w in notice.split()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, int] = defaultdict(int)
        for batch in batches:
            for value in batch.column(0):
                for word in vocabulary.intersection(words_of(value.as_py())):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    counted = map_batches(docs.select(text), run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {w: 0 for w in vocabulary} | {row["word"]: row["n"] for row in counted.collect()}


class Index:
    """Licence notices by the positions of their rarest words."""

    def __init__(self, documents: dict[str, int]):
        self.notices = [(label, notice.split(), key.split()) for label, notice, key in NOTICES]
        self.anchors: dict[str, list[tuple[int, int, int]]] = defaultdict(list)  # word -> (notice, start of its key phrase before it, second rarest there)
        for n, (_, _, key) in enumerate(self.notices):
            rare = sorted(range(len(key)), key=lambda k: (documents[key[k]], k))
            self.anchors[key[rare[0]]].append((n, rare[0], rare[1]))
        self.key_at = [next(k for k in range(len(w)) if w[k : k + len(key)] == key) for _, w, key in self.notices]

    def places(self, words: list[str]) -> Iterator[tuple[str, int, float]]:
        """Label, start of the key phrase and share of the notice's words found around it."""
        for anchor in self.anchors.keys() & set(words):
            at = -1
            for _ in range(words.count(anchor)):
                at = words.index(anchor, at + 1)
                for n, before, second in self.anchors[anchor]:
                    label, notice, key = self.notices[n]
                    start = at - before
                    if start < 0 or words[start + second : start + second + 1] != [key[second]] or words[start : start + len(key)] != key:
                        continue
                    first = start - self.key_at[n]
                    agree = sum(0 <= first + k < len(words) and words[first + k] == w for k, w in enumerate(notice))
                    yield label, start, agree / len(notice)


FOUND = "doc_id bigint, n_words bigint, places array<struct<label:string,word:bigint,score:double>>"


def licence_places(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, ``n_words`` and ``places``, every licence phrase found with its label, first word and score."""
    index = Index(word_documents(docs, text))
    kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places = [], []
            for value in batch.column(1):
                words = words_of(value.as_py())
                sizes.append(len(words))
                places.append([{"label": a, "word": b, "score": c} for a, b, c in sorted(index.places(words), key=lambda p: (p[1], p[0]))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, kind)], names=["doc_id", "n_words", "places"])

    return map_batches(docs.select(F.col(key).cast("bigint"), text), run, FOUND).withColumnRenamed("doc_id", key)
