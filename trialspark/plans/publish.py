"""Publishing jobs for the merged cohort: versioned store, split by age, content fingerprint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.operators.checks import table_fingerprint as fingerprint
from trialspark.operators.cohort import merge_data_cuts
from trialspark.session import run_folder
from trialspark.sources.store import publish_version, write_split
from trialspark.sources.tables import read_table

DEFAULT_REASON = "refresh from the latest data cut"
SPLIT_AGE = 60


def merged_cohort(spark: SparkSession, root: str) -> DataFrame:
    """The merged cohort: per participant the row of the newest data cut."""
    return merge_data_cuts(read_table(spark, root, "participants"))


def publish_analysis_version(
    spark: SparkSession, root: str, reason: str = DEFAULT_REASON, store: str | None = None
) -> DataFrame:
    """Publish the merged cohort as the next version of ``store`` (a new store when not given).

    Returns the changelog after the run: version, reason, n_rows, n_columns, published_at.
    """
    store = store or run_folder(spark, "analysis_store")
    log = publish_version(spark, merged_cohort(spark, root), store, reason)
    return log.select("version", "reason", "n_rows", "n_columns", "published_at")


def age_group() -> F.Column:
    """'age_60_plus', 'age_under_60' or 'age_unknown'."""
    age = F.col("age")
    return (
        F.when(age >= SPLIT_AGE, F.lit("age_60_plus"))
        .when(age < SPLIT_AGE, F.lit("age_under_60"))
        .otherwise(F.lit("age_unknown"))
    )


def write_split_by_age(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the merged cohort as one output per age group; return the rows written per group."""
    path = path or os.path.join(run_folder(spark, "split_by_age"), "cohort")
    written = write_split(merged_cohort(spark, root).withColumn("age_group", age_group()), path, "age_group")
    return written.groupBy("age_group").agg(F.count(F.lit(1)).alias("n_rows"))


WRITE_SPLIT_BY_AGE_SQL = """
WITH cur AS (SELECT * FROM participants QUALIFY row_number() OVER (PARTITION BY ptid ORDER BY data_cut DESC) = 1)
SELECT CASE WHEN age >= 60 THEN 'age_60_plus' WHEN age < 60 THEN 'age_under_60' ELSE 'age_unknown' END AS age_group,
  count(*) AS n_rows
FROM cur GROUP BY 1"""


def table_fingerprint(spark: SparkSession, root: str, pinned: str | None = None) -> DataFrame:
    """Order-free fingerprint of the merged cohort, compared with ``pinned`` when given."""
    return fingerprint(merged_cohort(spark, root), pinned)
