"""Endpoint operators: early-endpoint flags, any-lineage events, censoring and calendar periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialspark.functions.exprs import eq_int

CASE_MARK_PREFIX = "VXT301-"
# Horizons in days from day 1; the day-29 origin uses the same horizons less 21 days.
HORIZONS_D1 = [150, 180, 360]
HORIZON_OFFSET_D29 = 21


def early_endpoint(visit_day: int, lag: int = 7) -> F.Column:
    """Infection before the visit, or an event less than ``lag`` days after it (three-valued)."""
    early_inf = F.col(f"earlyinfection_d{visit_day}") == 1
    soon = (F.col("event_ind_primary_d1") == 1) & (
        F.col("event_time_primary_d1") < F.col(f"numberdays_d1_to_d{visit_day}") + F.lit(lag)
    )
    return (early_inf | soon).cast("int")


def early_endpoint_flags(df: DataFrame, visits=(29, 57), lag: int = 7) -> DataFrame:
    return df.withColumns({f"early_d{v}": early_endpoint(v, lag) for v in visits})


def any_cause_event(df: DataFrame, origins=("d1", "d29")) -> DataFrame:
    """Any-lineage indicator per origin and its agreement with the primary endpoint."""
    cols = {}
    for o in origins:
        parts = [
            F.col(f"event_ind_known_lineage_omicron_{o}") == 1,
            F.col(f"event_ind_known_lineage_non_omicron_{o}") == 1,
            F.col(f"event_ind_missing_lineage_{o}") == 1,
        ]
        cols[f"any_event_{o}"] = reduce(lambda a, b: a | b, parts).cast("int")
    out = df.withColumns(cols)
    return out.withColumns(
        {f"agrees_{o}": F.col(f"any_event_{o}").eqNullSafe(F.col(f"event_ind_primary_{o}")) for o in origins}
    )


def case_marks_by_ptid(case_marks: DataFrame) -> DataFrame:
    """Case marks keyed by the participant id (the sequencing id less its study prefix)."""
    n = len(CASE_MARK_PREFIX)
    return case_marks.where(F.col("usubjid").startswith(CASE_MARK_PREFIX)).withColumn(
        "ptid", F.substring(F.col("usubjid"), n + 1, 1 << 20)
    )


def censor_unmarked(current: DataFrame, case_marks: DataFrame) -> DataFrame:
    """Cases without any measured viral load become non-cases; follow-up time is kept."""
    marked = (
        case_marks_by_ptid(case_marks)
        .groupBy("ptid")
        .agg(F.max(F.col("seq1_log10vl").isNotNull()).alias("_marked"))
    )
    out = current.join(marked, "ptid", "left")
    unmarked_case = eq_int("event_ind_primary_d1", 1) & ~F.coalesce(F.col("_marked"), F.lit(False))
    return out.withColumns(
        {
            "event_ind_d1": F.when(unmarked_case & eq_int("event_ind_primary_d1", 1), F.lit(0)).otherwise(
                F.col("event_ind_primary_d1")
            ),
            "event_time_d1": F.col("event_time_primary_d1"),
            "event_ind_d29": F.when(unmarked_case & eq_int("event_ind_primary_d29", 1), F.lit(0)).otherwise(
                F.col("event_ind_primary_d29")
            ),
            "event_time_d29": F.col("event_time_primary_d29"),
        }
    ).drop("_marked")


def censor_pair(event, time, horizon) -> tuple[F.Column, F.Column]:
    """Administrative censoring: past the horizon the event becomes 0 and the time the horizon."""
    event, time, horizon = F.col(event) if isinstance(event, str) else event, (
        F.col(time) if isinstance(time, str) else time
    ), F.lit(horizon) if isinstance(horizon, int) else horizon
    past = F.coalesce(time > horizon, F.lit(False))
    return (
        F.when(event.isNull(), F.lit(None).cast("int")).when(past, F.lit(0)).otherwise(event),
        F.when(past, horizon).otherwise(time),
    )


def horizon_grid(origins=("d1", "d29")) -> F.Column:
    """Array of (origin, horizon) structs for the administrative horizons."""
    items = []
    for o in origins:
        off = 0 if o == "d1" else HORIZON_OFFSET_D29
        for h in HORIZONS_D1:
            items.append(F.struct(F.lit(o).alias("origin"), F.lit(h - off).alias("horizon")))
    return F.array(*items)


def censor_at_horizon(current: DataFrame) -> DataFrame:
    """One row per (participant, origin, horizon) with the censored primary endpoint."""
    long = current.select(
        "ptid",
        "event_ind_primary_d1", "event_time_primary_d1", "event_ind_primary_d29", "event_time_primary_d29",
        F.inline(horizon_grid()),
    )
    ev = F.when(F.col("origin") == "d1", F.col("event_ind_primary_d1")).otherwise(F.col("event_ind_primary_d29"))
    tm = F.when(F.col("origin") == "d1", F.col("event_time_primary_d1")).otherwise(F.col("event_time_primary_d29"))
    e, t = censor_pair(ev, tm, F.col("horizon"))
    return long.select("ptid", "origin", "horizon", e.alias("event"), t.alias("time"))


def days_since_first(df: DataFrame, date_col: str = "enrollment_date", out: str = "enrol_day") -> DataFrame:
    """Days from the earliest date in the table (a scalar subquery, no cross join)."""
    day0 = df.agg(F.min(date_col)).scalar()
    return df.withColumn(out, F.datediff(F.col(date_col), day0))


def calendar_bins(day, width: int, n_bins: int = 8, span: int = 28) -> F.Column:
    """Zero-based left-closed bins of ``width`` days; days at or past ``n_bins * span`` are null."""
    day = F.col(day) if isinstance(day, str) else day
    return F.when((day >= 0) & (day < n_bins * span), F.floor(day / F.lit(width)).cast("int"))


def enrollment_periods(current: DataFrame) -> DataFrame:
    out = days_since_first(current)
    return out.withColumns(
        {"period14": calendar_bins("enrol_day", 14), "period28": calendar_bins("enrol_day", 28)}
    )


def first_case_mark(case_marks: DataFrame) -> DataFrame:
    """Per participant: the earliest sample (then earliest sequencing) and the number of samples."""
    cm = case_marks_by_ptid(case_marks)
    payload = F.struct(
        "seq1_who_label", "seq1_variant", "seq1_log10vl", "seq1_hamming_spike", "seq1_hamming_rbd",
        "seq1_hamming_ntd", "seq1_hamming_s2", "seq1_hamming_epitope_a", "seq1_hamming_epitope_b",
        "sample_date", "sequenced_at",
    )
    return cm.groupBy("ptid").agg(
        F.min_by(payload, F.struct("sample_date", "sequenced_at")).alias("_first"),
        F.count(F.lit(1)).alias("n_sequences"),
    ).select("ptid", "_first.*", "n_sequences")


def attach_case_marks(current: DataFrame, case_marks: DataFrame) -> DataFrame:
    marks = first_case_mark(case_marks)
    return current.drop("seq1_who_label", "seq1_variant").join(marks, "ptid", "left").withColumn(
        "n_sequences", F.coalesce(F.col("n_sequences"), F.lit(0).cast("long"))
    )
