"""Readers for the landed tables, always with an explicit schema (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridematch.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Parquet keeps predicate pushdown and column pruning, so callers select only what they use.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read an existing database table, e.g. a legacy state or match table."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
