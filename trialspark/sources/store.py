"""Sinks: versioned publishing with a changelog, and one output per subgroup.

A store is a folder with two parts:

* ``versions/version=<n>/run=<id>/`` - the Parquet files of each published version;
* ``changelog/`` - one Parquet row per published version (version, reason, n_rows, n_columns,
  published_at, path), appended only after the version's files are completely written.

Readers look up the highest logged version and read the path recorded in its changelog row, so a
version becomes visible only once its row exists, and a run that fails or is stopped part-way leaves
nothing readable behind: its files sit under a run id no changelog row names. Older versions are
never touched. One writer per store at a time is assumed (the version number is read, then used).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_columns", T.IntegerType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("path", T.StringType()),
    ]
)


def _changelog_path(store: str) -> str:
    return os.path.join(store, "changelog")


def read_changelog(spark: SparkSession, store: str) -> DataFrame:
    """The store's changelog; empty for a new store."""
    path = _changelog_path(store)
    try:
        return spark.read.schema(CHANGELOG_SCHEMA).parquet(path)
    except Exception as exc:  # a store with nothing published yet has no changelog folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], CHANGELOG_SCHEMA)
        raise


def publish_version(spark: SparkSession, df: DataFrame, store: str, reason: str) -> DataFrame:
    """Write ``df`` as the next version of ``store`` and log it; returns the changelog after the run."""
    latest = read_changelog(spark, store).agg(F.max("version")).first()[0]
    version = int(latest or 0) + 1
    path = os.path.join(store, "versions", f"version={version}", f"run={uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    row = written.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(version).cast("int").alias("version"),
        F.lit(reason).cast("string").alias("reason"),
        F.col("n_rows").cast("long"),
        F.lit(len(written.columns)).cast("int").alias("n_columns"),
        F.current_timestamp().alias("published_at"),
        F.lit(path).alias("path"),
    )
    row.coalesce(1).write.mode("append").parquet(_changelog_path(store))
    return read_changelog(spark, store)


def read_current_version(spark: SparkSession, store: str) -> DataFrame:
    """The table of the highest logged version."""
    last = read_changelog(spark, store).orderBy(F.col("version").desc()).select("path").first()
    if last is None:
        raise FileNotFoundError(f"nothing published in {store}")
    return spark.read.parquet(last[0])


def write_split(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write one output folder per value of ``by`` (``<path>/<by>=<value>/``); returns what was written."""
    df.write.mode("errorifexists").partitionBy(by).parquet(path)
    return df.sparkSession.read.parquet(path)
