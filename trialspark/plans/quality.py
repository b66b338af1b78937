"""Data-quality jobs on the raw extract: curated corrections and validation of every raw row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trialspark.operators.checks import (
    AGE_RANGE,
    ENDPOINT_VISITS,
    REQUIRED_COLUMNS,
    apply_fixes,
    binary_columns,
    endpoint_violations,
    raw_violations,
)
from trialspark.plans.common import CURRENT_SQL, current
from trialspark.plans.design import enforce_report
from trialspark.session import run_folder
from trialspark.sources.schemas import PARTICIPANTS
from trialspark.sources.tables import read_table


class RawCohortError(RuntimeError):
    """The raw participant extract breaks at least one validation rule."""


def apply_participant_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the curated fix list to the current rows; write the corrected table and the fix log.

    Returns the log read back from where it was written: one row per changed or removed cell of a
    remaining participant, and one row per excluded participant.
    """
    corrected, log = apply_fixes(current(spark, root), read_table(spark, root, "participant_fixes"))
    out = run_folder(spark, "apply_participant_fixes")
    corrected.write.mode("errorifexists").parquet(os.path.join(out, "corrected"))
    log.write.mode("errorifexists").parquet(os.path.join(out, "fix_log"))
    return spark.read.parquet(os.path.join(out, "fix_log")).select(
        "ptid", "column_name", "action", "old_value", "new_value"
    )


def _fixable_text_map() -> str:
    names = [f.name for f in PARTICIPANTS.fields if f.name not in ("ptid", "data_cut", "extracted_at")]
    keys = ", ".join(f"'{n}'" for n in names)
    vals = ", ".join(f"CAST({n} AS VARCHAR)" for n in names)
    return f"map([{keys}], [{vals}])"


APPLY_PARTICIPANT_FIXES_SQL = (
    "WITH "
    + CURRENT_SQL
    + """,
f AS (SELECT DISTINCT ptid, fix_type, target_column, new_value, listed_at FROM participant_fixes
      WHERE ptid IN (SELECT ptid FROM cur)),
excl AS (SELECT DISTINCT ptid FROM f WHERE fix_type = 'exclude'),
cell AS (
  SELECT ptid, target_column AS column_name, fix_type AS action,
    CASE WHEN fix_type = 'clear_cohort' THEN '0'
         WHEN fix_type = 'set_value' THEN CAST(CAST(new_value AS INTEGER) AS VARCHAR) END AS new_value
  FROM f WHERE fix_type <> 'exclude' AND ptid NOT IN (SELECT ptid FROM excl)
  QUALIFY row_number() OVER (PARTITION BY ptid, target_column ORDER BY
    CASE fix_type WHEN 'null_marker' THEN 1 WHEN 'clear_cohort' THEN 2 ELSE 3 END,
    listed_at DESC, CAST(new_value AS INTEGER) DESC NULLS LAST, new_value DESC NULLS LAST) = 1
),
old AS (SELECT ptid, """
    + _fixable_text_map()
    + """ AS m FROM cur),
changed AS (
  SELECT cell.ptid, cell.column_name, cell.action, old.m[cell.column_name] AS old_value, cell.new_value
  FROM cell JOIN old USING (ptid)
)
SELECT ptid, column_name, action, old_value, new_value FROM changed WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT ptid, CAST(NULL AS VARCHAR), 'exclude', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) FROM excl"""
)


def raw_cohort_check(spark: SparkSession, root: str, fail: bool = False) -> DataFrame:
    """Validate every raw participant row; one row per (ptid, data_cut, rule, column) that fails.

    The report is always written first. With ``fail=True`` (the setting for a preparation run) the
    job then stops when the report has any row, so no later step sees a broken extract; the default
    returns the report for review.
    """
    report = raw_violations(read_table(spark, root, "participants"))
    if fail:
        return enforce_report(spark, report, "raw_cohort_check", RawCohortError)
    out = run_folder(spark, "raw_cohort_check")
    report.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("ptid", "data_cut", "rule", "column_name", "value")


def _raw_check_sql() -> str:
    cols = [f.name for f in PARTICIPANTS.fields]
    parts = []

    def add(rule, column, cond):
        val = f"CAST({column} AS VARCHAR)" if column else "CAST(NULL AS VARCHAR)"
        cname = f"'{column}'" if column else "CAST(NULL AS VARCHAR)"
        parts.append(f"SELECT ptid, data_cut, '{rule}' AS rule, {cname} AS column_name, {val} AS value FROM r WHERE coalesce({cond}, false)")

    for c in REQUIRED_COLUMNS:
        add("not_null", c, f"{c} IS NULL")
    for c in binary_columns(cols):
        add("binary", c, f"{c} NOT IN (0, 1)")
    add("age_range", "age", f"age NOT BETWEEN {AGE_RANGE[0]} AND {AGE_RANGE[1]}")
    for v in ENDPOINT_VISITS:
        add(f"endpoint_order_d{v}", None, f"event_ind_primary_d{v} = 1 AND event_ind_primary_d1 <> 1")
        add(f"endpoint_gap_d{v}", None, f"event_time_primary_d1 - event_time_primary_d{v} <> numberdays_d1_to_d{v}")
    parts.append(
        "SELECT ptid, data_cut, 'duplicate_ptid', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR) "
        "FROM r GROUP BY ptid, data_cut HAVING count(*) > 1"
    )
    return (
        "WITH r AS (SELECT DISTINCT * FROM participants),\nallf AS (\n"
        + "\nUNION ALL ".join(parts)
        + "\n)\nSELECT ptid, data_cut, rule, column_name, min(value) AS value FROM allf GROUP BY ptid, data_cut, rule, column_name"
    )


RAW_COHORT_CHECK_SQL = _raw_check_sql()


def check_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Participants whose endpoints from the day-29 or day-57 visit contradict those from day 1."""
    return endpoint_violations(current(spark, root))


CHECK_ENDPOINTS_SQL = (
    "WITH "
    + CURRENT_SQL
    + "\n"
    + "\nUNION ALL ".join(
        f"SELECT ptid, 'd{v}' AS origin, '{rule}' AS rule FROM cur WHERE {broken}"
        for v in ENDPOINT_VISITS
        for rule, broken in (
            ("later_without_earlier", f"event_ind_primary_d{v} = 1 AND event_ind_primary_d1 = 0"),
            ("time_not_shorter", f"event_time_primary_d{v} >= event_time_primary_d1"),
            ("gap_mismatch", f"event_time_primary_d1 - event_time_primary_d{v} <> numberdays_d1_to_d{v}"),
        )
    )
)
