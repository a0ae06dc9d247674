"""Reading the text tables and cutting lineage in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyarrow import RecordBatch
from pyspark.sql import DataFrame, SparkSession

from settlekit.session import run_folder, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_batches(frame: DataFrame, function: Callable[[Iterator[RecordBatch]], Iterator[RecordBatch]],
                schema: str) -> DataFrame:
    """``frame`` through a function over Arrow batches, in workers that get this package first."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(function, schema)


def stored(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and kept as a table under the shared checkpoint folder.

    Use it for narrow tables that several later steps read: they survive the loss
    of executors and are not computed again. A written table is computed once, where
    ``checkpoint()`` computes its last stage twice, and its small files are read together.
    """
    spark = frame.sparkSession
    path = run_folder(spark, "step")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
