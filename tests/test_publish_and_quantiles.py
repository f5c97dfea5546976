"""Jobs without reference SQL, checked by round trip and by their error bound."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from heatline.operators import messages as M
from heatline.operators.observations import distinct_payloads
from heatline.plans import readings
from heatline.schemas import PAYLOAD_COLUMNS
from heatline.sources import tables


def test_published_messages_parse_back_to_their_rows(spark, sf01, scratch):
    published = readings.message_publish(spark, sf01, out_dir=scratch)
    assert published.where(~F.col("value").contains('"coord"')).count() == 0
    parsed = M.flatten(M.parse_messages(published.withColumnRenamed("value", "value_text")))
    source = tables.readings(spark, sf01).where("city_name IS NOT NULL AND timestamp_epoch IS NOT NULL")
    assert Counter(parsed.collect()) == Counter(source.select(*PAYLOAD_COLUMNS).collect())


def test_temperature_quantiles_within_rank_error(spark, sf01):
    got = {r["city_id"]: r for r in readings.approx_temperature_quantiles(spark, sf01).collect()}
    temps = defaultdict(list)
    rows = distinct_payloads(tables.readings(spark, sf01)).where("city_id IS NOT NULL AND temperature IS NOT NULL")
    for r in rows.select("city_id", "temperature").collect():
        temps[r["city_id"]].append(r["temperature"])
    assert set(got) == set(temps)
    for city, values in temps.items():
        values.sort()
        n = len(values)
        assert got[city]["readings"] == n
        slack = max(1, math.floor(0.01 * n))
        for col, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            target = math.ceil(q * n)
            allowed = {values[k - 1] for k in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got[city][col] in allowed, (city, col)


def test_distinct_cities_within_five_percent(spark, sf01):
    got = {r["obs_date"]: r for r in readings.approx_distinct_cities_daily(spark, sf01).collect()}
    exact = (
        tables.readings(spark, sf01)
        .where("city_id IS NOT NULL AND timestamp_epoch IS NOT NULL")
        .withColumn("d", F.to_date(F.timestamp_add("SECOND", "timestamp_epoch",
                                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))))
        .groupBy("d")
        .agg(F.count_distinct("city_id").alias("c"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    for r in exact:
        assert got[r["d"]]["rows"] == r["n"]
        assert abs(got[r["d"]]["cities"] - r["c"]) <= 0.05 * r["c"]
