"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.session import run_folder, setting

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def single_row_batches(spark: SparkSession):
    """Queries that run inside hand rows to Python one by one: for rows as large as files."""
    return setting(spark, _BATCH_ROWS, "1")


def brief_shuffles(spark: SparkSession):
    """Removes the shuffle files of each query inside when it ends; otherwise they stay until the driver collects garbage.

    For steps that leave their result in files: nothing reads their shuffles again.
    """
    return setting(spark, _CLEANUP, "true")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new shared folder and reads it back.

    Later steps then read files instead of repeating the work, also after the loss of an executor.
    ``discard`` removes the files again.
    """
    path = run_folder(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes the files of tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_path)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name`` with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    name = f"_{name}"
    while name.lower() in taken:
        name = f"_{name}"
    return name
