"""Row-level upsert into a catalog table whose format supports it.

Where the history lives in a table format with row-level operations, the
changes of a batch (unique by key, see ``operators.alerts.history_changes``) are
merged in place: a key match replaces the row, a miss inserts it, nothing is
deleted.  Plain Parquet tables do not support this; there the changes of each batch
are kept (:mod:`heatline.sources.changes`) and the current rows follow at read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_changes(changes: DataFrame, table: str, keys: list[str] | None = None) -> None:
    """Merge ``changes`` into catalog table ``table`` on ``keys``."""
    keys = keys or ["city_name", "start_date"]
    source = changes.alias("s")
    cond = reduce(lambda a, b: a & b, [F.col(f"{table}.{k}") == F.col(f"s.{k}") for k in keys])
    source.mergeInto(table, cond).whenMatched().updateAll().whenNotMatched().insertAll().merge()
