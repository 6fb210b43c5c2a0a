"""Scans of the warehouse's raw tables and CSV lookup files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Location of raw table ``name`` (one Parquet file or folder) under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw table; Catalyst pushes later filters and projections into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             infer: bool = False) -> DataFrame:
    """Read a headered CSV file.

    With a ``schema`` the columns get the declared types (no extra pass over
    the file); with ``infer=True`` Spark samples the file to pick types;
    otherwise every column is a string.
    """
    reader = spark.read.option("header", "true").option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_partition(spark: SparkSession, path: str, column: str,
                   value: dt.date | int | str, schema: StructType | str | None = None) -> DataFrame:
    """Scan one partition of a partitioned table.

    The partition folder is read directly (with the table as base path), so
    only that folder is listed however many partitions the table has.  A
    known ``schema`` (including the partition column) skips reading footers
    to infer it, which matters in day-by-day loops.
    """
    base = path.rstrip("/")
    reader = spark.read.option("basePath", base)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base}/{column}={value}")
