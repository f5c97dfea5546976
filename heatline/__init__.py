"""heatline: weather-alert data processing on Spark.

Raw topic messages are stored as text (bronze), parsed, validated, flattened
and deduplicated into observations (silver), and turned into a type 2 history
of heat alerts per city (gold).  Every step is a DataFrame function that the
batch jobs in :mod:`heatline.plans` and the streams in :mod:`heatline.streaming`
share.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
