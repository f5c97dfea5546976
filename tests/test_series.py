"""Courses in time, compared with walking through each city's observations one by one."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from heatline.plans import series

READINGS = "city_id bigint, timestamp_epoch bigint, temperature double, humidity int, timezone_offset int"
REGISTRY = "city_id bigint, timezone_offset int, temperature double"  # a column that clashes with one of the readings
HOUR = 3600


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(4)
    found = []
    for city in range(6):
        t = chance.randrange(5 * HOUR) - 86400  # also before 1970
        for _ in range(60):
            t += chance.choice([1, 600, HOUR, 2 * HOUR + 7, 6 * HOUR, 6 * HOUR + 1, 9 * HOUR]) if chance.random() < 0.9 else HOUR - t % HOUR
            found.append((city, t, chance.choice([34.0, 35.0, 35.5, 41.25]), chance.choice([10, 29, 30, 80]), 7))
    found += [(c, t, temp - chance.randrange(3), h + chance.randrange(-5, 5), 7) for c, t, temp, h, _ in found[::5]] + found[:20]
    return found + [(None, 5, 40.0, 10, 7), (1, None, 40.0, 10, 7), (1, 50, None, 10, 7), (1, 51, 40.0, None, 7), (1, 1_700_000_000_000_000, 40.0, 10, 7)]


def courses(rows):
    """Per city its observations in time order, one per time."""
    best = {}
    for city, t, temp, humidity, _ in rows:
        if None not in (city, t, temp, humidity) and t < 10**12:
            best[city, t] = max(best.get((city, t), (temp, -humidity)), (temp, -humidity))
    out = defaultdict(list)
    for (city, t), (temp, dryness) in sorted(best.items()):
        out[city].append((t, temp, -dryness))
    return out


def test_hourly_series(spark, rows):
    want = {}
    for city, course in courses(rows).items():
        for (t, temp, hum), (n, temp2, hum2) in zip(course, course[1:] + [(None, 0, 0)], strict=True):
            for at in range(-(-t // HOUR) * HOUR, n if n and n - t <= 6 * HOUR else t + 1, HOUR):
                part = (at - t) / (n - t) if at > t else 0
                want[city, at] = (temp + (temp2 - temp) * part, hum + (hum2 - hum) * part, (n - t) / HOUR if at > t else 0.0)
    got = series.hourly_series(spark.createDataFrame(rows, READINGS)).collect()
    assert len(got) == len(want) > 400
    for r in got:
        at = int((r.hour_utc - dt.datetime(1970, 1, 1)).total_seconds())
        assert (r.temperature, r.humidity, r.gap_hours) == pytest.approx(want[r.city_id, at])


def test_heat_exposure(spark, rows):
    offsets = {0: 0, 1: 5 * HOUR + 1800, 2: -11 * HOUR, 3: 14 * HOUR, 4: 60}  # city 5 is not registered
    covered, alert = defaultdict(int), defaultdict(int)
    for city, course in courses(rows).items():
        for (t, temp, hum), (n, *_) in zip(course, course[1:] + [(10**12, 0, 0)], strict=True):
            for second in range(t, min(n, t + 3 * HOUR)) if city in offsets else ():
                day = (second + offsets[city]) // 86400
                covered[city, day] += 1
                alert[city, day] += temp > 35 and hum < 30
    registry = spark.createDataFrame([(c, o, 1.0) for c, o in offsets.items()] + [(77, 0, 1.0)], REGISTRY)
    got = series.heat_exposure(spark.createDataFrame(rows, READINGS), registry).collect()
    day = lambda date: (date - dt.date(1970, 1, 1)).days
    assert {(r.city_id, day(r.local_date)): r.covered_hours for r in got} == pytest.approx({k: v / HOUR for k, v in covered.items()})
    assert {(r.city_id, day(r.local_date)): r.alert_hours for r in got} == pytest.approx({k: v / HOUR for k, v in alert.items()})


def test_courses_of_an_empty_table(spark):
    empty = spark.createDataFrame([], READINGS)
    assert series.hourly_series(empty).count() == series.heat_exposure(empty, spark.createDataFrame([], REGISTRY)).count() == 0
