"""Readers for the trial tables.

Every table is read from ``<root>/<name>.parquet`` with its declared schema, so a column that drifts
in type fails at the scan instead of deep inside a job. Catalyst prunes columns and pushes filters
into these scans, so callers select only what they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trialspark.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one trial table with its declared schema; other tables are read as stored."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_cohort_csv(spark: SparkSession, path: str, schema, id_col: str = "ptid") -> DataFrame:
    """Read a headed CSV extract with ``NA`` as null; the id column must exist."""
    df = spark.read.csv(path, header=True, nullValue="NA", schema=schema)
    if id_col not in df.columns:
        raise ValueError(f"id column {id_col!r} missing from {path}")
    return df


class Tables:
    """Lazy access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
