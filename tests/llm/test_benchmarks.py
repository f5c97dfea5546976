"""Benchmark items found again after changes. All texts are made up for the tests."""

import pytest

from heatline.llm import benchmarks

ITEM = """Natalia sold 48 clips to her friends in April. Natalia then sold half as many clips in May, at 3 dollars each.
How many clips did Natalia sell altogether in April and May?"""
OTHERS = [
    "Natalia sold some things to her friends. Then she went home, and nobody knows how many clips were left in the box at the end of May.",
    "How many people live in April and May on the island? Many more than in 48 other months, said the mayor, who sold his house.",
]
SCHEMA = "doc_id bigint, text string, item string, hash int"  # two columns whose names the operator uses itself


def found(spark, texts, item=ITEM):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)
    return {r.doc_id: (r.share, r.changed) for r in benchmarks.benchmark_matches(docs, spark.createDataFrame([(7, item)], "item_id int, text string")).collect()}


def test_changed_items_are_found(spark):
    changed = ITEM.replace("Natalia", "Weng").replace("48", "1,200").replace("April", "June").replace("3 dollars", "2.5 euros")
    texts = [ITEM, changed, ITEM.lower(), ITEM.upper(), ITEM.replace(" ", "\n  "), f"{OTHERS[0]} {changed} {OTHERS[1]}", *OTHERS, None, "", "Natalia"]
    got = found(spark, texts)
    assert set(got) == set(range(6)) and all(share == 1 for share, _ in got.values())
    assert [got[k][1] > 0 for k in range(6)] == [False, True, False, False, False, True]


def test_slots_must_agree(spark):
    mixed = ITEM.replace("Natalia", "Weng", 1).replace("many clips did Natalia", "many clips did Ada")
    assert found(spark, [mixed]) == {}


def test_same_plan_for_any_benchmark(spark, monkeypatch):
    docs = spark.createDataFrame([(1, ITEM, "x", 1)], SCHEMA)
    plans = set()
    for n in (1, 3000):
        items = spark.range(n).selectExpr("id as item_id", "concat('item ', id, ' asks ', id * 7, ' times what word comes after word ', chr(97 + id % 26), id) as text")
        plan = benchmarks.benchmark_matches(docs, items)._jdf.queryExecution().optimizedPlan()
        plans.add(tuple(line.strip(" :+-").split(" ")[0] for line in plan.toString().splitlines()))
    assert len(plans) == 1


@pytest.mark.parametrize("bits", [64, 1 << 12])
def test_size_of_the_bit_table_changes_no_result(spark, monkeypatch, bits):
    monkeypatch.setattr(benchmarks, "BITS", bits)
    assert set(found(spark, [ITEM, *OTHERS])) == {0}
