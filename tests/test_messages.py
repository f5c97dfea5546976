"""Parsing, validation and flattening of single messages."""

import json

import pytest

from heatline.operators import messages as M

# A made-up observation document for the tests.
BASE = {
    "coord": {"lon": 78.5, "lat": 17.25},
    "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}],
    "base": "stations",
    "main": {"temp": 38.5, "feels_like": 37.0, "temp_min": 36.5, "temp_max": 40.5,
             "pressure": 1005, "humidity": 20, "sea_level": 1005, "grnd_level": 945},
    "visibility": 10000, "wind": {"speed": 3.5, "deg": 290, "gust": 5.5}, "clouds": {"all": 5},
    "dt": 1747288800, "sys": {"country": "IN", "sunrise": 1747268100, "sunset": 1747314600},
    "timezone": 19800, "id": 1003, "name": "Hyderabad", "cod": 200,
}


def doc(**changes):
    d = json.loads(json.dumps(BASE))
    for path, value in changes.items():
        node = d
        parts = path.split("__")
        for p in parts[:-1]:
            node = node[p]
        if value is _DROP:
            node.pop(parts[-1], None)
        else:
            node[parts[-1]] = value
    return json.dumps(d)


_DROP = object()


def classify(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_offset long, value_text string")
    out = M.validate_messages(df).select("msg_offset", M.class_column().alias("class"))
    return [r["class"] for r in out.orderBy("msg_offset").collect()]


CASES = [
    (doc(), "valid"),
    (doc(wind__gust=_DROP, main__sea_level=_DROP, main__grnd_level=_DROP), "valid"),
    (doc(rain={"1h": 0.5}), "valid"),
    (doc(weather=[BASE["weather"][0], {"id": 500, "main": "Rain", "description": "light rain", "icon": "10d"}]),
     "valid"),
    (doc(weather=[]), "valid"),
    (doc(weather=_DROP), "valid"),
    (doc(weather=None), "valid"),
    ('{"cod":404}', "no_marker"),
    ("", "no_marker"),
    (None, "no_marker"),
    (doc().replace('"coord"', '"COORD"'), "no_marker"),
    ('{"note":"coord"}', "missing_required"),
    (doc()[:40], "malformed"),
    (doc(main__humidity=20.5), "malformed"),
    (doc(main__temp="hot"), "malformed"),
    (doc(main__temp="NaN"), "malformed"),
    (doc(name=5), "malformed"),
    (doc(name=True), "malformed"),
    (doc(name={"a": 1}), "malformed"),
    (doc(sys__country=1), "malformed"),
    (doc(weather=[{"main": "A"}, {"main": 2}]), "malformed"),
    (doc(name="5"), "valid"),
    (doc() + " trailing", "malformed"),
    ('["coord"]', "malformed"),
    (doc(name=_DROP), "missing_required"),
    (doc(name=None), "missing_required"),
    (doc(dt=_DROP), "missing_required"),
    (doc(main__humidity=None), "missing_required"),
    (json.dumps(BASE, indent=2), "valid"),
    (doc(name="  Hyderabad "), "valid"),
    (doc(main__temp=38), "valid"),
]


def test_validation_classes(spark):
    texts = [t for t, _ in CASES]
    assert classify(spark, texts) == [c for _, c in CASES]


def test_flatten_first_condition_and_types(spark):
    texts = [doc(weather=[{"main": "A", "description": "a", "icon": "x"}, {"main": "B"}]), doc(weather=[]),
             doc(main__humidity=20.5), doc()[:40], doc(name=5), doc() + doc()]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "msg_offset long, value_text string")
    flat = M.flatten(M.parse_messages(df), ["msg_offset"]).orderBy("msg_offset").collect()
    assert (flat[0]["weather_main"], flat[0]["weather_description"]) == ("A", "a")
    assert flat[1]["weather_main"] is None and flat[1]["temperature"] == 38.5
    # A mistyped field is NULL; the rest of the document stays.
    assert flat[2]["humidity"] is None and flat[2]["temperature"] == 38.5
    # Truncated text gives NULL everywhere.
    assert all(flat[3][c] is None for c in ["city_name", "temperature", "timestamp_epoch"])
    assert flat[4]["city_name"] is None and flat[4]["temperature"] == 38.5
    assert all(v is None for c, v in flat[5].asDict().items() if c != "msg_offset")


def test_unicode_escapes_decode_to_same_text(spark):
    raw = doc(name="Wénaskot")
    escaped = json.dumps(json.loads(raw), ensure_ascii=True)
    df = spark.createDataFrame([(0, raw), (1, escaped)], "msg_offset long, value_text string")
    names = [r["city_name"] for r in M.flatten(M.parse_messages(df), ["msg_offset"]).collect()]
    assert names == ["Wénaskot", "Wénaskot"]


@pytest.mark.parametrize("text", [doc(), doc(wind__gust=_DROP), doc(weather=[]), doc(name="  X ")])
def test_publish_round_trip(spark, text):
    df = spark.createDataFrame([(0, text)], "msg_offset long, value_text string")
    flat = M.flatten(M.parse_messages(df), ["msg_offset"])
    encoded = flat.select("msg_offset", M.to_document_json().alias("value_text"))
    again = M.flatten(M.parse_messages(encoded), ["msg_offset"])
    assert flat.collect() == again.collect()
    assert '"coord"' in encoded.first()["value_text"]


def test_only_one_json_value_is_a_message(spark):
    from heatline.operators import messages

    good = '{"coord": {"lon": 1.0, "lat": 2.0}, "main": {"temp": 20.5, "humidity": 40}, "dt": 1748736000, "name": "A"}'
    # Made up for the test: texts that a lenient parser would take.
    texts = [good, good + good, good + " x}", good.replace('"A"', "'A'"), good.replace("}, \"main\"", ', "x": NaN}, "main"'), good.replace("40", "040"),
             good + "] [" + good, good + "} {" + good, good + ', "x": ' + good]
    rows = messages.validate_messages(spark.createDataFrame([(t,) for t in texts], "value_text string")).select("reason").collect()
    assert [r[0] for r in rows] == [None] + ["malformed"] * 8
