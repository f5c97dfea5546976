"""Jobs over neighbouring cities against comparing all cities with each other."""

import datetime as dt
import math
import random
from collections import defaultdict

from heatline.plans import regions

READINGS = "city_id bigint, timestamp_epoch bigint, temperature double, humidity int"
REGISTRY = "city_id bigint, latitude double, longitude double, temperature int"  # a column that clashes with one of the readings
DAY = 86400


def km(a, b):
    (la, oa), (lb, ob) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def places(chance, n):
    """Positions all over the earth, many of them around the date line and the poles."""
    found = {}
    for k in range(n):
        lat, lon = chance.choice([(0, 180), (89, 0), (-88, 90), (50, 10), (chance.uniform(-80, 80), chance.uniform(-180, 180))])
        lat, lon = lat + chance.uniform(-9, 9), lon + chance.uniform(-9, 9)
        found[k] = (max(-89.5, min(89.5, lat)), (lon + 180) % 360 - 180)
    return found


def test_heatwave_events_equal_comparing_all_city_days(spark):
    chance = random.Random(2)
    at = places(chance, 150)
    days = {(c, d): round(chance.uniform(35.1, 45), 1) for c in at for d in range(6) if chance.random() < 0.3}
    rows = [(c, d * DAY + chance.randrange(DAY), t, 20) for (c, d), t in days.items()]
    rows += rows[:20] + [(5, 100, 50.0, 30), (5, 100, 35.0, 10), (None, 100, 40.0, 10), (5, None, 40.0, 10), (999, 100, 40.0, 10), (998, 100, 40.0, 10)]
    registry = [(c, *p, 0) for c, p in at.items()] + [(998, None, 3.0, 0)]
    found = regions.heatwave_events(spark.createDataFrame(rows, READINGS), spark.createDataFrame(registry, REGISTRY))

    todo, want = set(days), set()
    while todo:
        event, edge = set(), [todo.pop()]
        while edge:
            c, d = edge.pop()
            event.add((c, d))
            near = {(x, y) for x, y in todo if x == c and abs(y - d) == 1 or y == d and km(at[x], at[c]) <= 500}
            todo -= near
            edge += near
        first = min(d for _, d in event)
        date = lambda d: dt.date(1970, 1, 1) + dt.timedelta(days=d)
        want.add((date(first), min(c for c, d in event if d == first), date(max(d for _, d in event)), len({c for c, _ in event}), len(event), max(days[x] for x in event)))
    assert len(want) > 20 and {tuple(r) for r in found.collect()} == want and found.count() == len(want)


def test_nearest_reports_equal_comparing_all_cities(spark):
    chance = random.Random(4)
    at = places(chance, 300)
    reporting = {c for c in at if chance.random() < 0.3}
    rows = [(c, k, chance.uniform(20, 40), 20) for c in reporting for k in range(3)] + [(None, 1, 1.0, 1), (7777, 1, 1.0, 1)]
    registry = [(c, *p, 0) for c, p in at.items()] + [(998, None, None, 0)]
    found = regions.nearest_reports(spark.createDataFrame(rows, READINGS), spark.createDataFrame(registry, REGISTRY))
    got = defaultdict(list)
    for r in found.collect():
        got[r.city_id].append((r.source_city_id, r.distance_km, r.observed_utc))
    assert set(got) == {*at, 998} and got[998] == [(None, None, None)]
    for c, p in at.items():
        [(source, distance, observed)] = got[c]
        near = (0.0, c) if c in reporting else min(((km(p, at[x]), x) for x in reporting if km(p, at[x]) <= 500), default=(None, None))
        assert source == near[1] and (source is None or abs(distance - near[0]) < 1e-6 and observed == dt.datetime(1970, 1, 1, 0, 0, 2))


def test_no_pairs_of_all_cities(spark, sf001):
    plan = regions.nearest_report_per_city(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
