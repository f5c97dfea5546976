"""The stored tables have the layout the jobs assume."""

import pytest

from heatline.schemas import CITY_REGISTRY_SCHEMA, MESSAGE_SCHEMA, SILVER_SCHEMA, STORED_ALERT_SCHEMA
from heatline.sources import tables


@pytest.mark.parametrize(
    "name,schema",
    [
        (tables.FEED, MESSAGE_SCHEMA),
        (tables.READINGS, SILVER_SCHEMA),
        (tables.HISTORY, STORED_ALERT_SCHEMA),
        (tables.REGISTRY, CITY_REGISTRY_SCHEMA),
    ],
)
def test_stored_layout(spark, sf001, name, schema):
    got = tables.read_table(spark, sf001, name).schema
    assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in schema.fields]
