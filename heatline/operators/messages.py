"""Raw topic messages: decode, marker filter, permissive parse, validation, flatten.

Parsing runs once per message: :func:`parse_messages` keeps the parsed struct
in a column, and validation and flattening read fields from it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.schemas import CORRUPT_COLUMN, DOCUMENT_SCHEMA, PARSE_SCHEMA, PAYLOAD_PATHS

# The cheap test before parsing: the seven characters "coord", quotes included.
MARKER = '"coord"'

# Validation classes, in the order they are tested.
VALID = "valid"
NO_MARKER = "no_marker"
MALFORMED = "malformed"
MISSING_REQUIRED = "missing_required"
CLASSES = [VALID, NO_MARKER, MALFORMED, MISSING_REQUIRED]

# Document paths that a valid message must carry.
REQUIRED_PATHS = ["name", "dt", "main.temp", "main.humidity"]

DOC = "_doc"


def decode_payload(df: DataFrame, value: str = "value", out: str = "value_text") -> DataFrame:
    """Replace the binary body with its UTF-8 text; NULL stays NULL, empty stays empty."""
    return df.withColumn(out, F.col(value).cast("string"))


def has_marker(text: Column | str) -> Column:
    """True when the text contains the quoted marker, case-sensitive; NULL text is False."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(t.contains(MARKER), F.lit(False))


def marker_filter(df: DataFrame, text: str = "value_text") -> DataFrame:
    """Keep rows whose text contains the marker.  Spark pushes the test to the scan."""
    return df.where(F.col(text).contains(MARKER))


def parse_document(text: Column | str) -> Column:
    """Permissive parse with the fixed schema plus the corrupt-record column."""
    t = F.col(text) if isinstance(text, str) else text
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(t, PARSE_SCHEMA, options)


def is_one_value(text: Column | str) -> Column:
    """True if the text is one JSON value; Spark's parser alone reads the first and ignores the rest.

    A text that closes the array put around it breaks the object put around it, and the other way round.
    """
    t = F.col(text) if isinstance(text, str) else text
    in_array = F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"d":'), t, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def parse_messages(df: DataFrame, text: str = "value_text") -> DataFrame:
    """Add the parsed document as column ``_doc`` (NULL for texts without the marker or that are not one JSON value).

    The parse runs inside a one-element ``explode``: a generator is a barrier
    the optimizer does not inline through, so filters on validity and the
    25 field reads all use one parse per message instead of one per reference.
    """
    parsed = F.when(has_marker(text) & is_one_value(text), parse_document(text))
    return df.select("*", F.explode(F.array(parsed)).alias(DOC))


def _paths_of(wanted: type[T.DataType], schema: T.StructType = DOCUMENT_SCHEMA, prefix: str = "") -> list[str]:
    """Document paths of all fields of a type, those inside ``weather`` left out."""
    out = []
    for field in schema.fields:
        if isinstance(field.dataType, T.StructType):
            out += _paths_of(wanted, field.dataType, f"{prefix}{field.name}.")
        elif isinstance(field.dataType, wanted):
            out.append(prefix + field.name)
    return out


TEXT_PATHS = _paths_of(T.StringType)
DOUBLE_PATHS = _paths_of(T.DoubleType)
WEATHER_TEXTS = [f.name for f in DOCUMENT_SCHEMA["weather"].dataType.elementType.fields if isinstance(f.dataType, T.StringType)]


def _text_of(value: Column) -> Column:
    """The text in a field parsed as it came, NULL if it holds another type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _is_no_text(value: Column) -> Column:
    return F.coalesce(~F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(False))


def _path(path: str) -> Column:
    if path.startswith("weather[0]."):
        field = path.split(".", 1)[1]
        value = F.get(F.col(f"{DOC}.weather"), 0).getField(field)
        return _text_of(value) if field in WEATHER_TEXTS else value
    value = F.col(f"{DOC}.{path}")
    return _text_of(value) if path in TEXT_PATHS else value


def payload_columns() -> list[Column]:
    """The 25 flattened payload columns read from ``_doc``."""
    return [_path(path).cast(dtype).alias(name) for name, path, dtype in PAYLOAD_PATHS]


def _is_malformed(text: Column) -> Column:
    doc = F.col(DOC)
    # Spark reads the first JSON value and ignores what follows, so text after
    # the closing brace is tested separately.
    trailing = ~text.rlike(r"\}\s*$")
    # A quoted "NaN" or "Infinity" is accepted for doubles by Spark's parser;
    # a JSON number can be neither, so such a value is text of the wrong type.
    not_number = [F.isnan(_path(p)) | (F.abs(_path(p)) == F.lit(float("inf"))) for p in DOUBLE_PATHS]
    # Spark's parser would render a number or object in a text field as text.
    not_text = [_is_no_text(F.col(f"{DOC}.{p}")) for p in TEXT_PATHS]
    in_weather = F.exists(F.col(f"{DOC}.weather"), lambda w: reduce(or_, [_is_no_text(w.getField(f)) for f in WEATHER_TEXTS]))
    wrong_type = reduce(or_, [F.coalesce(c, F.lit(False)) for c in [*not_number, *not_text, in_weather]])
    return doc.isNull() | F.col(f"{DOC}.{CORRUPT_COLUMN}").isNotNull() | trailing | wrong_type


def reason_column(text: str = "value_text") -> Column:
    """First rejection reason of a parsed message, NULL when it is valid."""
    t = F.col(text)
    missing = F.lit(False)
    for p in REQUIRED_PATHS:
        missing = missing | _path(p).isNull()
    return (
        F.when(~has_marker(t), F.lit(NO_MARKER))
        .when(_is_malformed(t), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_REQUIRED))
    )


def validate_messages(df: DataFrame, text: str = "value_text") -> DataFrame:
    """Parse once and add ``reason`` and ``valid``; ``_doc`` stays for flattening."""
    parsed = parse_messages(df, text)
    return parsed.withColumn("reason", reason_column(text)).withColumn("valid", F.col("reason").isNull())


def flatten(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Select ``keep`` columns plus the 25 payload columns from ``_doc``."""
    keep = keep or []
    return df.select(*[F.col(c) for c in keep], *payload_columns())


def class_column() -> Column:
    """Validation class: ``valid`` or the rejection reason."""
    return F.coalesce(F.col("reason"), F.lit(VALID))


def to_document_json(df: DataFrame | None = None, overrides: dict[str, Column] | None = None) -> Column:
    """Encode the 25 payload columns of a clean row as one document in the feed layout.

    ``overrides`` replaces payload columns by other expressions (for example a
    NULL name).
    """
    overrides = overrides or {}

    def col(name: str) -> Column:
        return overrides.get(name, F.col(name))

    weather = F.when(
        col("weather_main").isNotNull()
        | col("weather_description").isNotNull()
        | col("weather_icon").isNotNull(),
        F.array(
            F.struct(
                col("weather_main").alias("main"),
                col("weather_description").alias("description"),
                col("weather_icon").alias("icon"),
            )
        ),
    )
    doc = F.struct(
        F.struct(col("longitude").alias("lon"), col("latitude").alias("lat")).alias("coord"),
        weather.alias("weather"),
        F.struct(
            col("temperature").alias("temp"),
            col("feels_like").alias("feels_like"),
            col("temp_min").alias("temp_min"),
            col("temp_max").alias("temp_max"),
            col("pressure").alias("pressure"),
            col("humidity").alias("humidity"),
            col("sea_level").alias("sea_level"),
            col("grnd_level").alias("grnd_level"),
        ).alias("main"),
        col("visibility").alias("visibility"),
        F.struct(
            col("wind_speed").alias("speed"),
            col("wind_deg").alias("deg"),
            col("wind_gust").alias("gust"),
        ).alias("wind"),
        F.struct(col("cloud_coverage").alias("all")).alias("clouds"),
        col("timestamp_epoch").alias("dt"),
        F.struct(
            col("country").alias("country"),
            col("sunrise_epoch").alias("sunrise"),
            col("sunset_epoch").alias("sunset"),
        ).alias("sys"),
        col("timezone_offset").alias("timezone"),
        col("city_id").alias("id"),
        col("city_name").alias("name"),
    )
    # ignoreNullFields=false writes "coord" even when both coordinates are NULL,
    # so every published message carries the marker.
    return F.to_json(doc, {"ignoreNullFields": "false"})
