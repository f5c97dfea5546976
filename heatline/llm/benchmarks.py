"""Documents that hold benchmark items, also with other numbers, names or units.

Texts are brought to a template: numbers, names (capitalised words, wherever they
stand) and units (after a number) become typed placeholders. Windows of five
template words are hash-joined with those of the benchmark; so are plain windows,
in which names stay words, to find copies in other case. Windows that line up in one
place must also agree on their slots: one value of the item stands for one value of
the document throughout. A document holds an item if at least 0.8 of the item's
windows are found so.

Before the join, documents drop the windows whose bit in a table of fixed size is
not set; the benchmark's windows set these bits. The join decides.

Defined results: NULL or empty texts, and items under five words, hold and match
nothing. Windows of placeholders alone don't count. Rows that share an id are
one document, or one item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatline.llm.store import saved
from heatline.llm.text import free_name, let, window_hashes

WIDTH = 5
SHARE = 0.8
#: Marks a name until it becomes a placeholder, and a separator inside a number.
NAME, POINT = "\x01", "\x02"
#: Words that are units when they follow a number.
UNITS = (
    "mm cm m km in ft mi miles mg g kg lb lbs t ml l s sec seconds min minutes h hours days weeks months years "
    "hz khz mhz ghz w kw kwh v a c f k usd eur gbp dollars euros pounds percent kb mb gb tb"
).split()
#: Bits of the table that tells documents which windows may be in the benchmark.
BITS = 1 << 22


def _words(text: Column) -> Column:
    """Words without punctuation, in lower case, names marked; "1,200" and "2.5" are one word."""
    named = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(?=\p{Lu})", NAME)
    whole = F.regexp_replace(named, r"(?<=\p{Nd})[.,](?=\p{Nd})", POINT)
    return F.split(F.btrim(F.lower(F.regexp_replace(whole, rf"[^\p{{L}}\p{{N}}{NAME}{POINT}]+", " "))), " ")


def _unmarked(word: Column) -> Column:
    return F.ltrim(word, F.lit(NAME))


def _is_number(word: Column) -> Column:
    return word.between("0", ":")


def _template(words: Column, names: bool) -> Column:
    """Placeholders for numbers, units and, if wanted, names."""

    def form(word: Column, i: Column) -> Column:
        unit = _unmarked(word).isin(UNITS) & _is_number(F.get(words, i - 1))
        name = F.lit("<name>") if names else _unmarked(word)
        return F.when(unit, "<unit>").when(word.startswith(NAME), name).when(_is_number(word), "<number>").otherwise(word)

    return F.transform(words, form)


def _windows(text: Column, wanted: Column | None) -> Column:
    """An array of (hash, at, words) of the windows of both forms, of those with a bit in ``wanted`` if given."""

    def flagged(hash_: Column) -> Column:
        bit = F.pmod(hash_, F.lit(BITS))
        return F.getbit(F.get(wanted, F.shiftright(bit, 6).cast("int")), (bit % 64).cast("int")) == 1

    def located(words: Column, hashes: Column) -> Column:
        places = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        chosen = places if wanted is None else F.filter(places, lambda p: flagged(p["hash"]))
        return F.transform(chosen, lambda p: F.struct(p["hash"], p["at"], F.slice(words, p["at"] + 1, F.lit(WIDTH)).alias("words")))

    def of(words: Column) -> Column:
        forms = [let(let(_template(words, names), lambda f: window_hashes(f, WIDTH)), lambda h: located(words, h)) for names in (True, False)]
        return F.concat(*forms)

    return let(_words(text), of)


def _item_windows(items: DataFrame, key: str, text: str) -> DataFrame:
    """One row per item, window and hash, with the item's number of windows."""
    windows = items.select(F.col(key).alias("item"), F.inline(_windows(F.col(text), None))).distinct()
    plain = F.exists("words", lambda w: ~w.startswith(NAME) & ~_is_number(w) & ~w.isin(UNITS))
    total = F.size(F.collect_set("at").over(Window.partitionBy("item")))
    return windows.where(plain).select("item", "hash", F.col("at").alias("item_at"), F.col("words").alias("item_words"), total.alias("total"))


def _bits(hashes: DataFrame) -> Column:
    """The table of bits that the hashes set, as a constant of ``BITS`` / 64 numbers."""
    bit = F.pmod("hash", F.lit(BITS))
    rows = hashes.select(F.shiftright(bit, 6).alias("n"), F.expr(f"shiftleft(1L, cast(pmod(hash, {BITS}) % 64 as int))").alias("bit"))
    found = dict(rows.groupBy("n").agg(F.bit_or("bit")).collect())
    return F.split(F.lit(",".join(str(found.get(n, 0)) for n in range(BITS // 64))), ",").cast("array<bigint>")


def benchmark_matches(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row per document and item it holds: both keys, ``share`` of the item's windows, and ``changed``, the slots with other values."""
    wanted = saved(_item_windows(items, item_key, item_text))
    # The outer form keeps Spark from computing the windows a second time, to see whether there are any.
    found = docs.select(F.col(key).alias("doc"), F.inline_outer(_windows(F.col(text), _bits(wanted)))).join(wanted, "hash")
    pairs = F.arrays_zip("item_words", F.transform("words", _unmarked).alias("words"))
    places = found.groupBy("doc", "item", "total", (F.col("at") - F.col("item_at")).alias("offset")).agg(
        F.collect_set("item_at").alias("windows"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("slots")
    )
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["item_words"])))
    changed = F.size(F.filter("slots", lambda s: _unmarked(s["item_words"]) != s["words"]))
    return (
        places.where(consistent).groupBy("doc", "item", "total")
        .agg((F.size(F.array_distinct(F.flatten(F.collect_list("windows")))) / F.col("total")).alias("share"), F.min(changed).alias("changed"))
        .where(F.col("share") >= SHARE)
        .select(F.col("doc").alias(key), F.col("item").alias(item_key if item_key != key else "item"), "share", "changed")
    )


def drop_benchmark_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    other = free_name(docs.columns, "held")
    held = benchmark_matches(docs, items, key, text).select(F.col(key).alias(other)).distinct()
    return docs.join(held, F.col(key).eqNullSafe(F.col(other)), "left_anti")
