"""Shared inputs of the jobs and the SQL fragments their reference queries start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialspark.operators.cohort import current_rows
from trialspark.operators.design import DAY29, case_cohort_design
from trialspark.sources.schemas import main_marker_columns
from trialspark.sources.tables import read_table


def current(spark: SparkSession, root: str) -> DataFrame:
    """Current participant rows: per ptid, the row of the highest data cut."""
    return current_rows(read_table(spark, root, "participants"))


def design_day29(spark: SparkSession, root: str) -> DataFrame:
    """Current rows with the day-29 case-cohort design columns."""
    return case_cohort_design(current(spark, root), DAY29)


# Current rows in SQL.
CURRENT_SQL = """
cur AS (
  SELECT * FROM participants
  QUALIFY row_number() OVER (PARTITION BY ptid ORDER BY data_cut DESC) = 1
)"""

_REQ = " AND ".join(f"{c} IS NOT NULL" for c in main_marker_columns(("B", "Day29")))

# The day-29 case-cohort design in SQL, ending in the CTE ``design``.
DESIGN_SQL = (
    CURRENT_SQL
    + """,
d0 AS (
  SELECT *,
    CAST(age >= 65 AS INTEGER) AS senior,
    CASE WHEN age IS NULL THEN NULL WHEN age >= 65 THEN 1 WHEN high_risk_ind = 1 THEN 2 ELSE 3 END AS bstratum,
    CASE WHEN region = 0 THEN (CASE WHEN urm_for_subcohort_sampling = 1 THEN 0
                                    WHEN urm_for_subcohort_sampling = 0 THEN 1 END)
         WHEN region = 1 THEN 2 WHEN region = 2 THEN 3 END AS cell
  FROM cur WHERE bserostatus IS NOT NULL
),
d1 AS (SELECT *, bstratum + 3 * cell AS demo_stratum FROM d0),
kk AS (SELECT max(demo_stratum) AS k FROM d1),
d2 AS (
  SELECT d1.*, kk.k AS k, demo_stratum + (2 * trt + bserostatus) * kk.k AS tps_stratum,
    coalesce(perprotocol = 1 AND earlyinfection_d29 = 0
             AND NOT (event_ind_primary_d1 = 1 AND event_time_primary_d1 < numberdays_d1_to_d29 + 7)
             AND event_time_primary_d29 >= 7, false) AS eligible
  FROM d1, kk
),
d3 AS (SELECT *, eligible AND coalesce(event_ind_primary_d29 = 1, false) AS case_d29 FROM d2),
d4 AS (SELECT *, CAST(CASE WHEN case_d29 THEN 4 * k + 1 + 2 * trt + bserostatus ELSE tps_stratum END AS INTEGER)
            AS wstratum FROM d3),
d5 AS (SELECT *, eligible AND wstratum IS NOT NULL AS ph1 FROM d4),
d6 AS (SELECT *, coalesce(ph1 AND (subcohort_ind = 1 OR case_d29) AND """
    + _REQ
    + """, false) AS ph2 FROM d5),
strata AS (
  SELECT wstratum, count(*) FILTER (WHERE ph1) AS n_ph1, count(*) FILTER (WHERE ph2) AS n_ph2
  FROM d6 WHERE wstratum IS NOT NULL GROUP BY wstratum
),
design AS (
  SELECT d6.*, CASE WHEN ph1 THEN CAST(n_ph1 AS DOUBLE) / nullif(n_ph2, 0) END AS wt
  FROM d6 LEFT JOIN strata USING (wstratum)
)"""
)
