"""What the laboratory delivered: daily intake per assay, and values that changed between two data cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.operators import lab as lb
from trialspark.plans.lab import LAB_CLASSIFIED_SQL, classified
from trialspark.session import run_folder
from trialspark.sources.tables import read_table, table_path
from trialspark.streaming.lab_intake import read_intake, start_intake


def lab_intake_stream(spark: SparkSession, root: str) -> DataFrame:
    """Results received, rejected and below the limit, and the longest delay, per day and assay."""
    out = run_folder(spark, "lab_intake")
    start_intake(spark, table_path(root, "lab_readouts"), read_table(spark, root, "participants"), read_table(spark, root, "assay_limits"), out).awaitTermination()
    return read_intake(spark, out)


LAB_INTAKE_SQL = (
    "WITH "
    + LAB_CLASSIFIED_SQL
    + """,
x AS (SELECT cls.*, coalesce(lab_k.censored, false) AS censored FROM cls JOIN lab_k USING (result_id))
SELECT CAST(received_at AS DATE) AS received_on, assay, count(*) AS n_results,
  count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
  count(*) FILTER (WHERE reason IS NULL AND censored) AS n_below_limit,
  max(date_sub('day', run_at, received_at)) AS max_delay_days
FROM x GROUP BY 1, 2"""
)


def lab_changes_between_cuts(spark: SparkSession, root: str) -> DataFrame:
    """Laboratory values added, removed or replaced from the first data cut to the second."""
    cuts = read_table(spark, root, "participants")
    cutoffs = cuts.agg(*[F.max(F.when(F.col("data_cut") == i, F.col("extracted_at"))).alias(f"cutoff_{i}") for i in (1, 2)])
    return lb.changed_values(lb.accepted(classified(spark, root)), cutoffs)


LAB_CHANGES_BETWEEN_CUTS_SQL = (
    "WITH "
    + LAB_CLASSIFIED_SQL
    + """,
known AS (
  SELECT data_cut, acc.* FROM acc, (SELECT data_cut, max(extracted_at) AS cutoff FROM participants GROUP BY data_cut) c
  WHERE received_at <= cutoff
  QUALIFY row_number() OVER (PARTITION BY data_cut, ptid, visit, assay ORDER BY run_at DESC, result_id DESC) = 1
)
SELECT ptid, visit, assay,
  CASE WHEN a.result_id IS NULL THEN 'added' WHEN b.result_id IS NULL THEN 'removed' ELSE 'replaced' END AS change,
  a.result_id AS result_id_1, a.value AS value_1, b.result_id AS result_id_2, b.value AS value_2
FROM (SELECT * FROM known WHERE data_cut = 1) a FULL JOIN (SELECT * FROM known WHERE data_cut = 2) b USING (ptid, visit, assay)
WHERE a.result_id IS DISTINCT FROM b.result_id"""
)
