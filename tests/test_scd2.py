"""Type 2 history cases: batches applied one by one through the stream's
per-batch step."""

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from heatline.operators import alerts as A
from heatline.schemas import ALERT_SCHEMA, SILVER_SCHEMA
from heatline.streaming.history import AlertHistory

T1, T2, T3 = 1747288800, 1747289100, 1747289400


def ts(epoch):
    return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=epoch)


def readings(spark, rows):
    """rows: (city, epoch, temperature, humidity, description)."""
    names = [f.name for f in SILVER_SCHEMA.fields]
    data = []
    for city, epoch, temp, hum, desc in rows:
        rec = dict.fromkeys(names)
        rec.update(city_name=city, timestamp_epoch=epoch, temperature=temp, humidity=hum, weather_description=desc)
        data.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(data, SILVER_SCHEMA)


def hot(city, epoch, temp=38.0, hum=20, desc="clear sky"):
    return (city, epoch, temp, hum, desc)


def run(spark, root, batches, initial=None):
    store = AlertHistory(spark, root)
    store.start_from(initial if initial is not None else spark.createDataFrame([], ALERT_SCHEMA))
    for i, batch in enumerate(batches):
        store.add(readings(spark, batch), "stream", i)
    return store


def rows_of(store, city="A"):
    out = store.read().where(F.col("city_name").eqNullSafe(F.lit(city))).orderBy("start_date").collect()
    return [(r["start_date"], r["end_date"], r["is_active"]) for r in out]


def chain_of(*epochs):
    out = []
    for i, e in enumerate(epochs):
        last = i == len(epochs) - 1
        out.append((ts(e), None if last else ts(epochs[i + 1]), "yes" if last else "no"))
    return out


def test_first_alert(spark, scratch):
    assert rows_of(run(spark, scratch, [[hot("A", T1)]])) == chain_of(T1)


def test_succession_replay_empty_and_cool(spark, scratch):
    store = run(spark, scratch, [[hot("A", T1)], [hot("A", T2)], [hot("A", T1)], [], [hot("A", T3, temp=30.0)]])
    assert rows_of(store) == chain_of(T1, T2)


def test_correction_keeps_first_values(spark, scratch):
    store = run(spark, scratch, [[hot("A", T1, temp=38.0)], [hot("A", T1, temp=41.0)]])
    assert [r["temperature"] for r in store.read().collect()] == [38.0]


def test_two_cities(spark, scratch):
    store = run(spark, scratch, [[hot("A", T1), hot("B", T1)], [hot("A", T2)]])
    assert rows_of(store, "A") == chain_of(T1, T2)
    assert rows_of(store, "B") == chain_of(T1)


def test_initial_load_rows_block_their_key_and_stay_unchained(spark, scratch):
    initial = spark.createDataFrame([("A", 38.0, 20, "clear sky", ts(T1), None, "no")], ALERT_SCHEMA)
    store = run(spark, scratch, [[hot("A", T1), hot("A", T2)]], initial)
    assert rows_of(store) == [(ts(T1), None, "no"), (ts(T2), None, "yes")]


def test_bursts_are_chained(spark, scratch):
    assert rows_of(run(spark, scratch + "/a", [[hot("A", T1), hot("A", T2)]])) == chain_of(T1, T2)
    assert rows_of(run(spark, scratch + "/b", [[hot("A", T1)], [hot("A", T2), hot("A", T3)]])) == chain_of(T1, T2, T3)


def test_late_alerts_are_spliced_in(spark, scratch):
    assert rows_of(run(spark, scratch + "/a", [[hot("A", T2)], [hot("A", T1)]])) == chain_of(T1, T2)
    assert rows_of(run(spark, scratch + "/b", [[hot("A", T1)], [hot("A", T3)], [hot("A", T2)]])) == chain_of(
        T1, T2, T3
    )


def test_conflict_in_batch_takes_preferred_row(spark, scratch):
    store = run(spark, scratch, [[hot("A", T1, temp=38.0), hot("A", T1, temp=39.0), hot("A", T1, temp=39.0, hum=10)]])
    [row] = store.read().collect()
    assert (row["temperature"], row["humidity"], row["is_active"]) == (39.0, 10, "yes")


def test_null_city_never_enters(spark, scratch):
    store = run(spark, scratch, [[hot(None, T1)], [hot(None, T1)]])
    assert store.read().count() == 0


def test_threshold_edges(spark, scratch):
    store = run(spark, scratch, [[hot("A", T1, temp=35.0, hum=29), hot("A", T2, temp=36.0, hum=30),
                                  hot("A", T3, temp=35.01, hum=29)]])
    assert rows_of(store) == chain_of(T3)


def test_retried_batch_changes_nothing(spark, scratch):
    store = run(spark, scratch, [[hot("A", T1)], [hot("A", T2)]])
    before = Counter(store.read().collect())
    # The same batch id again, as after a failure between the write and the
    # progress commit.
    store.add(readings(spark, [hot("A", T2)]), "stream", 1)
    assert Counter(store.read().collect()) == before


def test_a_batch_writes_only_its_own_alerts(spark, scratch):
    store = run(spark, scratch, [[hot(c, T1) for c in "ABCDEFGH"], [hot("A", T2)]])
    assert store.changes.read().where("batch = 1").count() == 1
    assert rows_of(store) == chain_of(T1, T2)


def test_a_key_keeps_the_values_of_the_batch_that_stored_it_first(spark, scratch):
    store = run(spark, scratch, [[hot("A", T1, temp=36.0)], [hot("A", T1, temp=40.0)]])
    store.add(readings(spark, [hot("A", T1, temp=41.0)]), "another stream", 0)
    assert [r["temperature"] for r in store.read().collect()] == [36.0]


@settings(max_examples=4, deadline=None)
@given(
    epochs=st.lists(st.integers(0, 20), min_size=1, max_size=8, unique=True),
    cuts=st.lists(st.integers(0, 8), max_size=3),
    seed=st.randoms(use_true_random=False),
)
def test_any_batching_gives_one_shot_history(spark, tmp_path_factory, epochs, cuts, seed):
    rows = [hot("A" if e % 3 else "B", T1 + 300 * e, temp=36.0 + e % 4) for e in epochs]
    seed.shuffle(rows)
    bounds = sorted({min(c, len(rows)) for c in cuts})
    batches, start = [], 0
    for b in bounds + [len(rows)]:
        batches.append(rows[start:b])
        start = b
    root = str(tmp_path_factory.mktemp("prop"))
    store = run(spark, root, batches)
    expected = A.history_from_alerts(A.alerts_from_readings(readings(spark, rows)))
    assert Counter(store.read().collect()) == Counter(expected.collect())
