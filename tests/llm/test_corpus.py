"""Corpus operators against plain Python on small rows, odd ones among them. All texts are made up for the tests."""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatline.llm import arrow_tokens, benchmarks, licences, lines, packing, pages, personal, quality, simhash, toxicity
from heatline.llm.tokens import Encoder, default_tokenizer
from heatline.operators.components import components

WHITE = " \t\n\x0b\x0c\r"
A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, keep string, row int"  # two columns whose names operators use themselves


def prose(seed, n):
    chance = random.Random(seed)
    return " ".join("".join(chance.choices("abcdeérstu", k=chance.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = "A line that stands in several texts."
    rows = [
        (1, prose(1, 60) + "\n" + shared + "\nshort\n" + shared), (2, shared.upper() + "  \n" + prose(2, 40) + "\nshort"),
        (3, prose(1, 60) + "\n" + shared + "\nshort\n" + shared), (4, None), (5, ""), (6, " \t\n "), (7, prose(3, 40) + " " + "x" * 50_000),
        (8, "one two three four five " * 400), (8, "one two three four five " * 400), (None, prose(4, 30) + "\n" + shared), (9, "Élan élan " + prose(5, 20)),
    ]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "keep", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measurements(docs, texts):
    got = collections.Counter(tuple(r) for r in quality.rule_ledger(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    want = collections.Counter()
    for i, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        at = collections.defaultdict(list)
        for k in range(len(words) - 4):
            at[tuple(words[k : k + 5])].append(k)
        repeated = {k + j for ks in at.values() if len(ks) > 1 for k in ks for j in range(5)}
        filled = [x for x in (t or "").split("\n") if x.strip(WHITE)]
        want[i, len(words), sum(map(len, words)), sum(map((t or "").count, "#*$%&|<>")), len(filled) - len(set(filled)), len(repeated)] += 1
    assert got == want


def test_quality_policies_keep_columns(docs, empty):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 9, None}  # 7 has a word of 50,000 characters
    assert quality.keep_good(empty).count() == 0
    report = {(r.policy, r.rule): r.rejected_by_it_alone for r in quality.ablation(quality.rule_ledger(docs), [quality.BASE]).collect()}
    assert report == {("base", "few_words"): 3, ("base", "repeated_windows"): 2}


def test_repeated_lines(docs, texts, empty):
    key = lambda x: x.strip(WHITE).translate(A_Z)
    owners = collections.defaultdict(set)
    for i, t in texts:
        for x in (t or "").split("\n"):
            owners[key(x)].add(i)
    first = lambda ids: min(ids, key=lambda i: (i is None, i or 0))
    want = collections.Counter(
        (i, "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or first(owners[key(x)]) == i)) for i, t in texts
    )
    kept = lines.drop_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == want
    assert lines.drop_repeated_lines(empty).count() == 0


def test_near_pairs_equal_brute_force():
    chance = np.random.default_rng(3)
    centres = chance.integers(0, 1 << 63, 6, np.uint64)
    flips = [sum(1 << int(b) for b in chance.choice(64, chance.integers(0, 5), replace=False)) for _ in range(400)]
    values = np.array([int(centres[k % 6]) ^ f for k, f in enumerate(flips)], np.uint64)
    group = np.sort(chance.integers(0, 4, 400))
    for radius in (0, 2, 4):
        got = {(int(a), int(b)) for i, j in simhash.near_pairs(values, group, radius) for a, b in zip(i, j, strict=True)}
        want = {(i, j) for i in range(400) for j in range(i + 1, 400) if group[i] == group[j] and int(values[i] ^ values[j]).bit_count() <= radius}
        assert got == want


def test_near_duplicates(docs, empty):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert {(1, 1), (3, 1), (4, 4), (5, 4), (6, 4), (8, 8), (7, 7)} <= found
    kept = simhash.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect())[-6:] == [1, 2, 4, 7, 8, 9]
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


def test_unlike_texts_stay_without_keys_or_with_a_shared_one(spark):
    long = prose(21, 400)
    rows = [(None, prose(22, 60)), (None, prose(23, 60)), (None, prose(23, 60)), (5, prose(24, 60)), (5, prose(25, 60)), (5, prose(25, 60)), (7, long), (None, long)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame([(i, t, "", 1) for i, t in rows], SCHEMA), 4, 4)
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == collections.Counter(set(rows) - {(None, long)})


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7)], "a bigint, b bigint")
    assert {r.node: r.component for r in components(links).collect()} == {k: 0 for k in range(1, 41)} | {101: 100}


def test_benchmark_items_with_other_numbers_and_names(spark, docs, empty):
    item = "The train to Paris leaves at 12 and Anna takes 3 bags of 20 kg each, so how many kilos leave at 12 in total?"
    other = item.replace("12", "15").replace("Anna", "Maria").replace("20 kg", "50 lb")
    mixed = item.replace("at 12 and", "at 15 and")  # one value of the item would stand for two of the document
    items = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id bigint, text string")
    held = spark.createDataFrame([(20, prose(7, 30) + " " + other + " " + prose(8, 5), "", 1), (21, item, "", 1), (22, mixed, "", 1)], SCHEMA)
    found = {(r.doc_id, r.item_id, r.changed > 0) for r in benchmarks.benchmark_matches(docs.union(held), items).collect()}
    assert found == {(20, 1, True), (21, 1, False)}
    kept = benchmarks.drop_benchmark_documents(docs.union(held), items)
    assert kept.columns == docs.columns and kept.count() == docs.count() + 1
    assert benchmarks.benchmark_matches(empty, items).count() == 0 == benchmarks.benchmark_matches(docs, items.limit(0)).count()


def test_encoder_equals_library():
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    chance = random.Random(1)
    texts = [None, "", " ", "a  b", "don't", "<|endoftext|> x", *("".join(chance.choices(list(" \n\t'aséÖ1½_-., 😀"), k=20)) for _ in range(3000))]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.whole.encode(text or "", add_special_tokens=False).ids


def library_ids(encoder, text, end):
    return np.array([*encoder.whole.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


def test_packing_round_trip(docs, texts, empty):
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    pieces = packing.pack_documents(docs, default_tokenizer(), window=64).collect()
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and (ends[-1] == 64 or int(ends[-1]).bit_count() == 1)
    joined = b"".join(p.ids for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.start)) if p.doc_id != 8)
    assert joined == b"".join(library_ids(encoder, t, 0) for i, t in sorted(texts, key=lambda x: x[0] or 0) if i != 8)
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0


def test_token_files_round_trip(docs, texts, empty, tmp_path):
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    files = arrow_tokens.write_sequences(docs, str(tmp_path / "tokens"), default_tokenizer(), end_id=2, length=32)
    got = sorted(((r.doc is not None, r.doc), r.start, r.ids) for r in arrow_tokens.read_documents(files, str(tmp_path / "tokens")).collect())
    start = 0
    for (i, t), (key, at, ids) in zip(sorted(texts, key=lambda x: (x[0] is not None, x[0])), got, strict=True):
        assert (key[1], at, bytes(ids)) == (i, start, library_ids(encoder, t, 2))
        start += len(ids) // 4
    many = files.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(19))))  # stands for a list of 20 files
    assert arrow_tokens.read_documents(many, str(tmp_path / "tokens")).rdd.getNumPartitions() == 20
    ids, mask = arrow_tokens.Sequences(files.first().path)[0]
    assert len(ids) == len(mask) == 32
    none = arrow_tokens.write_sequences(empty, str(tmp_path / "none"), default_tokenizer(), end_id=2)
    assert arrow_tokens.read_documents(none, str(tmp_path / "none")).count() == 0


def test_licence_places(spark, empty):
    texts = ["Released under the MIT License.", "cc  by CC-BY cc. by", "GNU general public license, all rights reserved", None, "", "cc", "rights reserved all"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [(p.label, p.word) for p in r.places] for r in licences.licence_places(rows).collect()}
    assert got == {0: [("mit", 3)], 1: [("cc-by", 0), ("cc-by", 2), ("cc-by", 4)], 2: [("gpl", 1), ("reserved", 4)], 3: [], 4: [], 5: [], 6: []}
    assert licences.licence_places(empty).count() == 0


def test_exact_personal_spans_equal_plain_patterns():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def right(kind, span):
        digits = re.sub(r"\D", "", span)
        if kind == "ip":
            return all(int(p) < 256 for p in span.split("."))
        return kind == "email" or (13 <= len(digits) <= 19 and personal.passes_luhn(digits) if kind == "card" else 9 <= len(digits) <= 15)

    chance = random.Random(5)
    for _ in range(5000):
        text = "".join(chance.choices("a.@-1 2+(03)9", k=chance.randint(0, 45)))
        assert personal.exact_spans(text) == [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text) if right(k, m[0])]
    # A run of zeros longer than Python turns into a number by default is still the number zero.
    assert personal.exact_spans(f"{'0' * 5000}.1.1.1") == [("ip", 0, 5006)]
    assert personal.passes_luhn("4111111111111111") and not personal.passes_luhn("4111111111111112")


def test_personal_spans_by_votes(spark, docs, empty):
    secret = hashlib.sha1(b"made up").hexdigest()
    more = spark.createDataFrame([(30 + k, f'token = "{secret}" and mail a{k}@b.example', "", 1) for k in range(5)], SCHEMA)
    found = {r.doc_id: r for r in personal.personal_spans(docs.union(more)).collect()}
    assert [s.kind for s in found[30].exact] == ["email"] and [(s.kind, s.start, s.end) for s in found[30].more] == [("secret", 9, 49)]
    assert found[4].exact == found[4].more == []
    assert personal.personal_spans(empty).count() == 0


def test_toxicity_chain_on_held_out_texts(spark, empty):
    chance, insults = random.Random(2), ["oaf", "dunce", "twit"]
    rows = []
    for k in range(600):
        rude, loud = k % 3 == 0, k % 2 == 0
        rows.append((k, " ".join([prose(k, 20), *(chance.choices(insults, k=2) if rude else []), *(["SHOUT"] if loud else [])]), int(rude), int(loud and rude)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, rude int, threat int")
    chain = toxicity.train(*toxicity.labelled_sample(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "rude", "threat"), ["rude", "threat"], "doc_id", "text"))
    scored = toxicity.score(table.select("doc_id", "text"), chain, ["rude", "threat"]).join(table, "doc_id").where("doc_id >= 400").collect()
    assert np.mean([(r.p_rude > 0.5) == r.rude for r in scored]) > 0.95 and np.mean([(r.p_threat > 0.5) == r.threat for r in scored]) > 0.95
    assert toxicity.score(empty, chain, ["rude", "threat"]).count() == 0


def test_toxicity_of_word_forms_not_seen_in_training():
    chance = random.Random(6)
    form = lambda: "dunder" + "".join(chance.choices("abcdefgh", k=5))  # a made-up insult with endings that hardly recur
    labels = np.array([[k % 3 == 0] for k in range(600)], float)
    texts = [toxicity.word_codes(f"{prose(k, 20)} {form() if toxic else ''}") for k, toxic in enumerate(labels[:, 0])]
    chain = toxicity.train(texts[:400], labels[:400])
    assert np.mean((chain.probabilities(chain.features(texts[400:]))[:, 0] > 0.5) == labels[400:, 0]) > 0.95


def test_page_text():
    page = """<!DOCTYPE html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies for many good reasons, dear reader of this page.</div><article><h1>Head &amp; line</h1><p>First   paragraph,
    with <b>bold</b> words.<p>Second one &lt;here&gt;.</p><aside>Read more about this and that and everything else.</aside><form>Your name</form></article>
    <div id="comments"><p>A reader's comment of some length, which is not part of the text.</p></div><footer>&copy; Us</footer><!-- never closed"""
    assert pages.main_text(page) == "Head & line\n\nFirst paragraph, with bold words.\n\nSecond one <here>."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>Home</nav>") == ""


def test_page_text_keeps_parts_of_the_article_named_like_boilerplate():
    long = "The notice of 1850 is the first source that names the bridge, and all later maps follow it. " * 5
    page = f"""<body><article><header class="entry-header"><h1 class="entry-title">The title</h1></header><h2 id="navier-stokes">Equations</h2>
    <p>They describe how fluids move.</p><section id="related-work"><h2 id="social-ties">Before</h2><p>Others wrote on it.</p></section>
    <div class="notice"><p>{long}</p></div><div class="related"><a href="/x">Ten more bridges</a></div><div class="ad">Buy a boat today.</div></article></body>"""
    want = ["The title", "Equations", "They describe how fluids move.", "Before", "Others wrote on it.", long.strip()]
    assert pages.main_text(page).split("\n\n") == want


def test_page_text_after_unclosed_and_self_closed_elements():
    text = "<article><p>Some text that is long enough to be content.</p>{}<p>More text that is long enough as well.</p></article>"
    both = "Some text that is long enough to be content.\n\nMore text that is long enough as well."
    for between in ("", "<svg/>", '<svg class="icon" />', "<svg>", "<iframe src='x'>", "<svg><svg></svg><text>A</text></svg>", "<svg/><svg><text>A</text></svg>"):
        assert pages.main_text(text.format(between)) == both
    assert pages.main_text("<html><head><title>T</title><meta charset=utf-8><body>" + text.format("")) == both
    assert pages.main_text("<head><style>p {}</style>" + text.format("")) == both
    assert pages.main_text(text.format("<script>var a")) == both.split("\n")[0]


def test_minimum_cut_equals_brute_force():
    chance = random.Random(4)
    for _ in range(60):
        wish = [chance.randint(-9, 9) for _ in range(7)]
        edges = [(a, b, chance.randint(0, 6)) for a in range(7) for b in range(a + 1, 7) if chance.random() < 0.4]
        cost = lambda side, wish=wish, edges=edges: sum(abs(w) for w, s in zip(wish, side, strict=True) if s != (w > 0) and w) + sum(c for a, b, c in edges if side[a] != side[b])
        best = min(cost([bool(m >> k & 1) for k in range(7)]) for m in range(128))
        assert cost(pages.source_side(wish, edges)) == best


def test_page_rows(spark):
    rows = spark.createDataFrame([(1, "u", None), (None, None, "<article><p>Some text that is long enough to be content.</p></article>")], "page_id bigint, url string, html string")
    assert {r.page_id: len(r.text) for r in pages.page_texts(rows).collect()} == {1: 0, None: 44}


def test_crc_of_ids_is_that_of_the_bytes(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"\x01\x00\x00\x00"))).first()[0] == zlib.crc32(b"\x01\x00\x00\x00")
