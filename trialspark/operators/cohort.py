"""Cohort operators: current rows per participant, demographic labels, site labels, cohort flags and
curated corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialspark.functions.exprs import eq_int, is_true

# Race labels in first-match order: (indicator column, label).
RACE_LABELS = [
    ("race_black", "Black or African American"),
    ("race_asian", "Asian"),
    ("race_natamer", "American Indian or Alaska Native"),
    ("race_pacisl", "Native Hawaiian or Other Pacific Islander"),
    ("race_multiracial", "Multiracial"),
    ("race_other", "Other"),
]
RACE_UNKNOWN = "Not reported and unknown"
RACE_WHITE = "White"
ETHNICITY_UNKNOWN = "Not reported and unknown"
ETHNICITY_HISPANIC = "Hispanic or Latino"
ETHNICITY_NOT_HISPANIC = "Not Hispanic or Latino"


def current_rows(participants: DataFrame, key: str = "ptid", version: str = "data_cut") -> DataFrame:
    """One row per participant: the row of the latest data cut.

    Rows equal in (key, version) are copies, so any of them may be kept. The window is partitioned by
    the participant id, a high-cardinality key, so no task holds more than one participant's rows;
    Spark also applies a group limit before the shuffle, which drops most copies map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return participants.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def merge_data_cuts(participants: DataFrame) -> DataFrame:
    """The merged cohort: for each participant the newest cut's row, taken whole (nulls included)."""
    return current_rows(participants)


def age_flags(df: DataFrame, senior_cutoff: int = 65) -> DataFrame:
    return df.withColumns(
        {
            "age_geq_65": (F.col("age") >= 65).cast("int"),
            "senior": (F.col("age") >= senior_cutoff).cast("int"),
        }
    )


def ethnicity_label() -> F.Column:
    return (
        F.when(eq_int("ethnicity_not_reported", 1) | eq_int("ethnicity_unknown", 1), F.lit(ETHNICITY_UNKNOWN))
        .when(eq_int("ethnicity_hispanic", 1), F.lit(ETHNICITY_HISPANIC))
        .otherwise(F.lit(ETHNICITY_NOT_HISPANIC))
    )


def race_label() -> F.Column:
    expr = None
    for flag, label in RACE_LABELS:
        cond = eq_int(flag, 1)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(eq_int("race_not_reported", 1) | eq_int("race_unknown", 1), F.lit(RACE_UNKNOWN)).otherwise(
        F.lit(RACE_WHITE)
    )


def demographic_labels(current: DataFrame, sites: DataFrame, senior_cutoff: int = 65) -> DataFrame:
    """Age flags, ethnicity and race labels, White non-Hispanic and minority indicators.

    The minority indicator only applies in the domestic region of the site table; the site table is a
    fixed dimension (one row per site) and is broadcast.
    """
    dom = F.broadcast(sites.select("site_id", "domestic"))
    out = age_flags(current, senior_cutoff).withColumns({"ethnicity": ethnicity_label(), "race": race_label()})
    wnh = (
        F.when((F.col("race") == RACE_WHITE) & (F.col("ethnicity") == ETHNICITY_NOT_HISPANIC), F.lit(1))
        .otherwise(F.lit(0))
    )
    out = out.withColumn("white_non_hispanic", wnh).join(dom, "site_id", "left")
    return out.withColumn(
        "minority_ind",
        F.when(eq_int("domestic", 1), F.lit(1) - F.col("white_non_hispanic")).otherwise(F.lit(0)),
    )


def site_labels(current: DataFrame, sites: DataFrame) -> DataFrame:
    """Attach site code, country and region names and continent of each participant's site."""
    s = F.broadcast(sites.select("site_id", "site_code", "country_name", "region_name", "continent", "domestic"))
    return current.join(s, "site_id", "left")


def risk_cohort_flags(df: DataFrame, early_col: str = "early_d29") -> DataFrame:
    """Scoring cohort (per protocol, seronegative) and vaccine-arm evaluation cohort."""
    risk = eq_int("perprotocol", 1) & eq_int("bserostatus", 0)
    evalc = risk & eq_int("trt", 1) & eq_int(early_col, 0) & is_true(F.col("event_time_primary_d29") >= 7)
    return df.withColumns({"risk_cohort": risk, "eval_cohort": evalc}).withColumn(
        "eval_outcome", F.when(F.col("eval_cohort"), F.col("event_ind_primary_d29"))
    )


def keep_members(df: DataFrame, ids: DataFrame, on: str = "ptid") -> DataFrame:
    """Rows whose key appears in ``ids`` (semi join)."""
    return df.join(ids.select(on), on, "left_semi")


def drop_members(df: DataFrame, ids: DataFrame, on: str = "ptid") -> DataFrame:
    """Rows whose key does not appear in ``ids`` (anti join)."""
    return df.join(ids.select(on), on, "left_anti")
