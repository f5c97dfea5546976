"""Schemas of the observation document, the clean table and the alert history."""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the column that receives the text of a document Spark could not
# parse completely (truncated text, or a field holding a value of the wrong type).
CORRUPT_COLUMN = "_corrupt_record"


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The observation document a producer sends, one JSON object per message.
DOCUMENT_SCHEMA = _struct(
    ("coord", _struct(("lon", T.DoubleType()), ("lat", T.DoubleType()))),
    (
        "weather",
        T.ArrayType(
            _struct(
                ("id", T.IntegerType()),
                ("main", T.StringType()),
                ("description", T.StringType()),
                ("icon", T.StringType()),
            )
        ),
    ),
    ("base", T.StringType()),
    (
        "main",
        _struct(
            ("temp", T.DoubleType()),
            ("feels_like", T.DoubleType()),
            ("temp_min", T.DoubleType()),
            ("temp_max", T.DoubleType()),
            ("pressure", T.IntegerType()),
            ("humidity", T.IntegerType()),
            ("sea_level", T.IntegerType()),
            ("grnd_level", T.IntegerType()),
        ),
    ),
    ("visibility", T.IntegerType()),
    ("wind", _struct(("speed", T.DoubleType()), ("deg", T.IntegerType()), ("gust", T.DoubleType()))),
    ("clouds", _struct(("all", T.IntegerType()))),
    ("dt", T.LongType()),
    ("sys", _struct(("country", T.StringType()), ("sunrise", T.LongType()), ("sunset", T.LongType()))),
    ("timezone", T.IntegerType()),
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("cod", T.IntegerType()),
)

# Top-level field names of the document, in document order.
DOCUMENT_FIELDS = [f.name for f in DOCUMENT_SCHEMA.fields]


def _texts_as_they_come(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return _struct(*[(f.name, _texts_as_they_come(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_texts_as_they_come(dtype.elementType))
    return T.VariantType() if isinstance(dtype, T.StringType) else dtype


# For permissive parsing: the document schema plus the corrupt-record column.  Text
# fields are variants, which keep apart the text "5" and the number 5.
PARSE_SCHEMA = T.StructType(
    _texts_as_they_come(DOCUMENT_SCHEMA).fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)]
)

# Clean-table column -> (document path, type).  Paths into ``weather`` read the
# first condition only.
PAYLOAD_PATHS: list[tuple[str, str, T.DataType]] = [
    ("city_name", "name", T.StringType()),
    ("city_id", "id", T.LongType()),
    ("country", "sys.country", T.StringType()),
    ("latitude", "coord.lat", T.DoubleType()),
    ("longitude", "coord.lon", T.DoubleType()),
    ("temperature", "main.temp", T.DoubleType()),
    ("feels_like", "main.feels_like", T.DoubleType()),
    ("temp_min", "main.temp_min", T.DoubleType()),
    ("temp_max", "main.temp_max", T.DoubleType()),
    ("pressure", "main.pressure", T.IntegerType()),
    ("humidity", "main.humidity", T.IntegerType()),
    ("sea_level", "main.sea_level", T.IntegerType()),
    ("grnd_level", "main.grnd_level", T.IntegerType()),
    ("weather_main", "weather[0].main", T.StringType()),
    ("weather_description", "weather[0].description", T.StringType()),
    ("weather_icon", "weather[0].icon", T.StringType()),
    ("visibility", "visibility", T.IntegerType()),
    ("wind_speed", "wind.speed", T.DoubleType()),
    ("wind_deg", "wind.deg", T.IntegerType()),
    ("wind_gust", "wind.gust", T.DoubleType()),
    ("cloud_coverage", "clouds.all", T.IntegerType()),
    ("timestamp_epoch", "dt", T.LongType()),
    ("timezone_offset", "timezone", T.IntegerType()),
    ("sunrise_epoch", "sys.sunrise", T.LongType()),
    ("sunset_epoch", "sys.sunset", T.LongType()),
]

# The 25 payload columns of an observation, in clean-table order.
PAYLOAD_COLUMNS = [name for name, _, _ in PAYLOAD_PATHS]

# The clean (silver) table: payload plus the processing time of its micro-batch.
SILVER_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, _, dtype in PAYLOAD_PATHS]
    + [T.StructField("insert_timestamp", T.TimestampType(), True)]
)

# The raw (bronze) table holds the message body as text.
BRONZE_SCHEMA = _struct(("value", T.StringType()))

# A topic message as the feed table and a topic source carry it.
MESSAGE_SCHEMA = _struct(
    ("msg_offset", T.LongType()),
    ("msg_partition", T.IntegerType()),
    ("msg_key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("broker_ts", T.TimestampType()),
)

# The alert history (gold) in its normalised form: both times are UTC date-times.
ALERT_COLUMNS = [
    "city_name",
    "temperature",
    "humidity",
    "weather_description",
    "start_date",
    "end_date",
    "is_active",
]

ALERT_SCHEMA = _struct(
    ("city_name", T.StringType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("weather_description", T.StringType()),
    ("start_date", T.TimestampNTZType()),
    ("end_date", T.TimestampNTZType()),
    ("is_active", T.StringType()),
)

# The alert history as stored by the legacy job: start_date is text.
STORED_ALERT_SCHEMA = _struct(
    ("city_name", T.StringType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("weather_description", T.StringType()),
    ("start_date", T.StringType()),
    ("end_date", T.TimestampType()),
    ("is_active", T.StringType()),
)

CITY_REGISTRY_SCHEMA = _struct(
    ("city_id", T.LongType()),
    ("city_name", T.StringType()),
    ("country", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timezone_offset", T.IntegerType()),
)

# Flag values of the history's is_active column.
ACTIVE = "yes"
INACTIVE = "no"
