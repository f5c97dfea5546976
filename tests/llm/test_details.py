"""Personal details without an exact pattern. All names, numbers and addresses are made up for the test."""

import uuid

from heatline.llm import details, personal

FOUND = {  # text -> the span that must be found
    "Yesterday Natalia Brenner came back.": "Natalia Brenner",
    "We asked Dr. Quillfeather about it.": "Quillfeather",
    "She lives at 12 Old Mill Road, Leeds.": "12 Old Mill Road",
    "Er wohnt in der Lindenstraße 5 in Hamburg.": "Lindenstraße 5",
    "Il habite 7 rue de Clairval, Lyon.": "7 rue de Clairval",
    "Pay to IBAN GB82 WEST 1234 5698 7654 32 today.": "GB82 WEST 1234 5698 7654 32",
    "Pay to GB82WEST12345698765432 today.": "GB82WEST12345698765432",
    "Call me: 0171 2345678.": "0171 2345678",
    "Tel 01 23 45 67 89, please.": "01 23 45 67 89",
    f"session token {uuid.UUID(int=0x1234567890ABCDEF1234567890ABCDEF)} expired": str(uuid.UUID(int=0x1234567890ABCDEF1234567890ABCDEF)),
}
CLEAN = [
    "Licensed under the Apache License, Version 2.0.", "The General Public License applies.", "The United States Senate met.", "In 1850 the bridge fell.",
    "Order part GB83 WEST 1234 5698 7654 32 again.", "See page 12 of 300.", "Green Valley School opened.", "", None, "Il y a 7 rues.",
]


def test_details_are_found_and_clean_texts_left_alone(spark):
    rows = [(k, t, "x") for k, t in enumerate([*FOUND, *CLEAN] * 3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kind string")  # a column named like a part of the spans
    found = {r.doc_id: [rows[r.doc_id][1][s.start : s.end] for s in r.more] for r in personal.personal_spans(docs).collect()}
    assert len(found) == len(rows)
    for k, text, _ in rows:
        assert found[k] == ([FOUND[text]] if text in FOUND else []), text


def test_a_corpus_without_names_has_none(spark):
    lines = ["Then Ulm Aber came. ", "Reports from Das Ulm say so. ", "The Ulm Ulm Ulm. ", "All: Ulm Aber. "]
    docs = spark.createDataFrame([(k, lines[k % 4] * (1 + k % 7)) for k in range(400)], "doc_id bigint, text string")
    assert all(r.more == [] for r in personal.personal_spans(docs).collect())


def test_own_word_lists():
    lists = details.Gazetteers(given_names=frozenset(["Zorbla"]))
    votes = lambda lists: [v[0] for _, _, _, v in details.candidates("met Zorbla Quux there", [], lists)]
    assert (votes(lists), votes(details.Gazetteers())) == ([2], [1])


def test_candidates_never_overlap():
    text = "Dr Anna Berg 12 Anna Berg Road GB82 WEST 1234 5698 7654 32 0171 2345678 " * 3
    spans = sorted((a, b) for _, a, b, _ in details.candidates(text, [(0, 5), (3, 7)], details.Gazetteers()))
    assert spans and all(b <= c for (_, b), (c, _) in zip(spans, spans[1:], strict=False)) and spans[0][0] >= 7
