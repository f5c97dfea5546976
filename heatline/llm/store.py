"""Intermediate results in the folder that all executors share, and Python code on the executors."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from heatline.session import run_dir, shared_dir

PACKAGE = Path(__file__).parents[1]


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under ``spark.checkpoint.dir``, where it outlives any executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and kept as Parquet under ``spark.checkpoint.dir``: for many rows, far smaller than ``saved``."""
    folder = run_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow(run, schema)``, after sending this package to the Python workers once per application."""
    context = df.sparkSession.sparkContext
    name = f"{PACKAGE.name}-package.zip"
    if name not in context._python_includes:
        packed = Path(tempfile.mkdtemp(), name)
        shutil.make_archive(str(packed.with_suffix("")), "zip", PACKAGE.parent, PACKAGE.name)
        context.addPyFile(str(packed))
    return df.mapInArrow(run, schema)
