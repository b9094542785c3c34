"""Parquet tables stored as ``<base>/<name>.parquet`` (a file or a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def from_rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small literal table (lookup values, a demo graph) with a declared schema."""
    return spark.createDataFrame(list(rows), schema)
