"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import hoopstack
from hoopstack.sources.workspace import scratch_path

_shared: dict[str, tempfile.TemporaryDirectory] = {}


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared work folder and read back.

    Cuts the lineage: later steps reread the file instead of repeating the
    work, also after an executor is lost.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def slices(batches: Iterator[pd.Series], rows: int = 500) -> Iterator[pd.Series]:
    """The batches of a column in smaller parts, so that results take little memory at a time."""
    for column in batches:
        for start in range(0, max(len(column), 1), rows):
            yield column.iloc[start : start + rows]


def share_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's cluster.

    Spark's file server sends it once per application. A package that itself
    came as an archive was already sent that way.
    """
    package = Path(hoopstack.__file__).parent
    application = spark.sparkContext.applicationId
    if application in _shared or not package.is_dir():
        return
    # Executors fetch the archive when they start, so it stays until this process ends.
    folder = _shared[application] = tempfile.TemporaryDirectory()
    archive = shutil.make_archive(f"{folder.name}/{package.name}", "zip", package.parent, package.name)
    spark.sparkContext.addPyFile(archive)
