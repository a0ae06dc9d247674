"""Readers for the raw inputs: API polls, earlier staging and the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlekit.schemas import RAW_TABLES


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table, stored as ``<folder>/<name>.parquet``, with its declared schema."""
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_location(folder: str, name: str) -> str:
    """Where a raw table lies: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
