"""Licences of texts that don't name them."""

import pytest

from heatline.llm import licences


@pytest.mark.parametrize(("text", "label"), [
    ('Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software")', "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("CC0 1.0 Universal", "cc0-1.0"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("# SPDX-License-Identifier: MIT", "mit"),
    ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "gpl-2.0"),
    ("it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or", "gpl-2.0"),
])
def test_label_of(text, label):
    index = licences.Index(dict.fromkeys({w for _, notice, _ in licences.NOTICES for w in notice.split()}, 1))
    assert label in {found for found, _, _ in index.places(licences.words_of(f"Some words before. {text} And some after."))}


def test_repeated_rows_and_very_long_texts(spark):
    text = "word " * 300_000 + "all rights reserved"
    rows = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, "MIT License", "x")], "doc_id bigint, text string, places string")
    found = [(r.doc_id, r.n_words, [(p.label, p.word) for p in r.places]) for r in licences.licence_places(rows).collect()]
    assert found == [(1, 300_003, [("reserved", 300_000)])] * 2 + [(None, 2, [("mit", 0)])]
