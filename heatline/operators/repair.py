"""Repair of rejected messages: fields of the wrong type and missing names.

The document is parsed once more with every field as it came. Then a number in a
whole-number field loses its fraction, any other value of the wrong type becomes
NULL, and a missing name is looked up in the city registry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from heatline.operators.messages import MALFORMED, MISSING_REQUIRED, is_one_value
from heatline.schemas import DOCUMENT_SCHEMA, PAYLOAD_COLUMNS, PAYLOAD_PATHS

#: What a payload must have to be an observation.
REQUIRED = ["city_name", "timestamp_epoch", "temperature", "humidity"]


def _as_it_comes(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_it_comes(f.dataType)) for f in dtype.fields])
    return T.ArrayType(T.VariantType()) if isinstance(dtype, T.ArrayType) else T.VariantType()


def _repaired(path: str, dtype: T.DataType) -> Column:
    """The field at ``path`` of column ``_doc`` as ``dtype``, NULL if it holds another type or doesn't fit."""
    if path.startswith("weather[0]."):
        value = F.try_variant_get(F.get("_doc.weather", F.lit(0)), f"$.{path.split('.', 1)[1]}", "variant")
    else:
        value = F.col(f"_doc.{path}")
    found = F.schema_of_variant(value)
    right = found == "STRING" if isinstance(dtype, T.StringType) else found.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(right, F.try_variant_get(value, "$", dtype.simpleString()))


def repair(rejects: DataFrame, registry: DataFrame, text: str = "value_text") -> DataFrame:
    """Add the 25 payload columns, as far as they can be read, and ``recovered``: whether they make an observation.

    ``rejects`` are messages with their ``reason``. Messages without the marker
    and texts that are not one JSON object are beyond repair.
    """
    one_object = F.col("reason").isin(MALFORMED, MISSING_REQUIRED) & is_one_value(text) & F.col(text).rlike(r"\}\s*$")
    document = F.when(one_object, F.from_json(text, _as_it_comes(DOCUMENT_SCHEMA), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}))
    # A generator keeps the parse from being repeated for every field.
    parsed = rejects.select("*", F.explode(F.array(document)).alias("_doc"))
    fields = parsed.select(*rejects.columns, *[_repaired(path, dtype).alias(name) for name, path, dtype in PAYLOAD_PATHS])
    names = registry.select("city_id", F.col("city_name").alias("_registered"))
    named = fields.join(names, "city_id", "left").withColumn("city_name", F.coalesce("city_name", "_registered"))
    complete = F.lit(True)
    for name in REQUIRED:
        complete = complete & F.col(name).isNotNull()
    return named.select(*rejects.columns, *PAYLOAD_COLUMNS, complete.alias("recovered"))
