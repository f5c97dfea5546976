"""The skew-safe ordered helpers against brute force, with buckets small
enough that most links cross buckets."""

import random

from heatline.operators.sequence import max_at_or_before, next_greater


def _rows(n=300, seed=3):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        g = rnd.choice(["a", "b", None])
        v = rnd.choice([None] + list(range(0, 200, 3)))
        x = rnd.choice([None, rnd.randint(0, 50)])
        rows.append((g, v, x))
    return rows


def test_next_greater(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v long, x long")
    got = sorted(
        ((r["g"], r["v"], r["n"]) for r in next_greater(df, ["g"], "v", "n", bucket_width=7, null_groups=True).collect()),
        key=repr,
    )
    want = []
    for g, v, _ in rows:
        later = [w for h, w, _ in rows if h == g and v is not None and w is not None and w > v]
        want.append((g, v, min(later) if later else None))
    assert got == sorted(want, key=repr)


def test_max_at_or_before(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "g string, v long, x long")
    got = sorted(
        ((r["g"], r["v"], r["x"], r["m"]) for r in max_at_or_before(df, ["g"], "v", "x", "m", bucket_width=5, null_groups=True).collect()),
        key=repr,
    )
    want = []
    for g, v, x in rows:
        seen = [y for h, w, y in rows if h == g and v is not None and w is not None and w <= v and y is not None]
        want.append((g, v, x, max(seen) if seen else None))
    assert got == sorted(want, key=repr)


def test_lower_quantiles_with_a_hot_value(spark):
    import math

    from heatline.operators.quantiles import lower_quantiles

    rnd = random.Random(11)
    rows = [("d1", rnd.uniform(0, 50)) for _ in range(300)] + [("d1", 7.25)] * 400 + [("d2", 3.0)]
    rows += [("d3", None)] + [("d2", float(v)) for v in range(20)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in lower_quantiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95}, bin_width=5.0).collect()}
    assert set(got) == {"d1", "d2"}
    for g in ["d1", "d2"]:
        vals = sorted(v for h, v in rows if h == g and v is not None)
        for name, q in [("p50", 0.5), ("p95", 0.95)]:
            assert got[g][name] == vals[max(1, math.ceil(q * len(vals))) - 1]


def test_next_greater_carries_columns_of_its_row(spark):
    rows = [("a", 1, "x"), ("a", 9, "y"), ("a", 4, "z"), ("b", 2, "w")]
    found = next_greater(spark.createDataFrame(rows, "g string, v int, name string"), ["g"], "v", "n", bucket_width=3, carry=["name"])
    assert {r["name"]: r["n"] and tuple(r["n"]) for r in found.collect()} == {"x": (4, "z"), "z": (9, "y"), "y": None, "w": None}
