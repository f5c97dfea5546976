"""Laws of the configurable heat rule."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from heatline.plans import history, readings


@settings(max_examples=3, deadline=None)
@given(low=st.floats(30, 38), step=st.floats(0, 4), humidity=st.integers(10, 50))
def test_raising_the_temperature_threshold_never_adds_alerts(spark, sf001, low, step, humidity):
    loose = Counter(history.heat_alerts(spark, sf001, low, humidity).collect())
    strict = Counter(history.heat_alerts(spark, sf001, low + step, humidity).collect())
    assert not strict - loose
    rows = history.heat_alerts(spark, sf001, low + step, humidity).collect()
    assert all(r["temperature"] > low + step and r["humidity"] < humidity for r in rows)


def test_sensitivity_grid_is_monotone(spark, sf001):
    grid = {(r["temp_threshold"], r["humidity_threshold"]): r for r in
            readings.threshold_sensitivity(spark, sf001).collect()}
    temps = sorted({t for t, _ in grid})
    hums = sorted({h for _, h in grid})
    assert len(grid) == 25
    for i, t in enumerate(temps):
        for j, h in enumerate(hums):
            here = grid[(t, h)]
            if i + 1 < len(temps):
                assert grid[(temps[i + 1], h)]["alert_readings"] <= here["alert_readings"]
                assert grid[(temps[i + 1], h)]["cities"] <= here["cities"]
            if j + 1 < len(hums):
                assert grid[(t, hums[j + 1])]["alert_readings"] >= here["alert_readings"]
