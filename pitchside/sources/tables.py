"""Scans of the landed tables.

Each landed table is a Parquet dataset under one root folder, named after the
table.  ``read_table`` applies the declared schema, so column pruning and
filter pushdown reach the Parquet reader and types never drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchside.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the landed tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
