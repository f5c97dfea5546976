"""Rule ledger: every quality rule is evaluated once, policies choose among the stored results.

``rule_ledger`` reads each text once and stores its measurements and one long
whose bit *k* says that rule *k* failed. A policy is a mask of rules, so a new
policy version, or the question what one rule contributes, needs the ledger
alone and no text.

Defined results: a NULL or empty text has no words, so it fails ``few_words``.
Repeated rows are judged each for itself. Other columns, whatever their names,
pass through ``keep_good`` untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.text import WHITE, free_name, let, white_words, window_hashes

WINDOW = 5

#: Rule name -> failing condition over the measurements. The order gives the bits; add new rules at the end.
RULES = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "10 * n_capitals > 3 * word_chars",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules: a document that fails any of them goes."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_windows"))
PROSE = Policy("prose", 1, tuple(RULES))


def _repeated(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda v, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - v, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    def twice(ranked: Column) -> Column:
        same = lambda e, k: e["h"] == F.get(ranked, k)["h"]
        found = F.transform(
            ranked, lambda e, k: F.when(F.coalesce(same(e, k - 1), F.lit(False)) | F.coalesce(same(e, k + 1), F.lit(False)), e["i"])
        )
        return let(F.sort_array(F.filter(found, lambda i: i.isNotNull())), covered)

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ranked, twice))

    return let(window_hashes(words, WINDOW), count)


def measurements(text: Column) -> Column:
    """A struct of counts of one text, all bigint."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE)) != "")

    def of(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_repeat_words": _repeated(words),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")),
        }
        by_line = let(lines, lambda x: F.struct(F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
        rest = let(by_line, lambda x: F.struct(x["all"].cast("bigint").alias("n_lines"), x["dup"].cast("bigint").alias("n_dup_lines")))
        return F.struct(*[c.cast("bigint").alias(name) for name, c in counts.items()], rest.alias("by_line"))

    return let(white_words(text), of)


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, the measurements and ``fail_bits``."""
    measured = docs.select(F.col(key), F.inline(F.array(measurements(F.col(text))))).select(key, "*", "by_line.*").drop("by_line")
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("bigint") for k, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("fail_bits", total)


def passes(policy: Policy, fail_bits: Column | str = "fail_bits") -> Column:
    bits = F.col(fail_bits) if isinstance(fail_bits, str) else fail_bits
    return bits.bitwiseAND(F.lit(policy.mask)) == 0


def keep_good(docs: DataFrame, policy: Policy = PROSE, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass ``policy``, with all their columns."""
    row, key = free_name(docs.columns, "row"), "row"
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias(key), F.col(text).alias("judged"))
    ledger = rule_ledger(packed, key, "judged").where(passes(policy))
    return ledger.select(F.col(key).alias(row)).select(f"{row}.*")


def ablation(ledger: DataFrame, policies: list[Policy]) -> DataFrame:
    """What each rule adds to each policy.

    One row per (policy, rule): documents that the policy rejects, and those that
    it rejects for this rule alone. The ledger shrinks to one row per distinct
    bit pattern first, so any number of policies costs one pass over it.
    """
    patterns = ledger.groupBy("fail_bits").agg(F.count("*").alias("docs"))
    cases = [
        F.struct(F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"), F.lit(rule).alias("rule"),
                 F.lit(p.mask).cast("bigint").alias("mask"), F.lit(1 << list(RULES).index(rule)).cast("bigint").alias("bit"))
        for p in policies for rule in p.rules
    ]
    failed = F.col("fail_bits").bitwiseAND(F.col("mask"))
    return (
        patterns.select("fail_bits", "docs", F.inline(F.array(*cases)))
        .groupBy("policy", "version", "rule")
        .agg(F.sum(F.when(failed != 0, F.col("docs")).otherwise(0)).alias("rejected"),
             F.sum(F.when(failed == F.col("bit"), F.col("docs")).otherwise(0)).alias("rejected_by_it_alone"))
    )
