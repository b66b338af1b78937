"""The whole preparation job: raw participant extract to the dated analysis-ready table.

Order matters and follows the study's data flow: the raw extract is validated first; curated fixes
apply to the current rows; design weights use marker availability *before* imputation; markers are
imputed among phase-2 participants, then floored at the detection limit, and fold rises use copies
capped at the upper limit; the late assay, composite score, marker thirds, enrolment periods, case
marks and baseline risk scores are attached by participant id; the design and floor checks are
written beside the table. Each stage is a lazy plan; the imputed markers and the finished table are
written (cutting lineage) before anything reads them twice.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.operators import cohort as co
from trialspark.operators import design as ds
from trialspark.operators import endpoints as ep
from trialspark.operators import markers as mk
from trialspark.operators.chained import impute_chained
from trialspark.operators.checks import apply_fixes, raw_violations
from trialspark.plans.design import design_failures
from trialspark.plans.lab import add_late_assay
from trialspark.plans.markers import BASELINE_MARKERS, DAY29_MARKERS, weighted_tertile_cuts
from trialspark.session import run_folder
from trialspark.sources.schemas import MAIN_ASSAYS, main_marker_columns
from trialspark.sources.tables import read_table

DESIGN_OUT = ["bstratum", "demo_stratum", "tps_stratum", "wstratum", "case_d29", "ph1", "ph2", "wt"]


def _imputed_markers(design: DataFrame, seed: int) -> DataFrame:
    """(ptid, fifteen main markers) with gaps of phase-2 rows filled by chained equations."""
    cols = main_marker_columns()
    ph2 = design.where(F.col("ph2")).select("ptid", (F.col("trt") * 2 + F.col("bserostatus")).cast("int").alias("g"), *cols)
    return impute_chained(ph2, cols, "g", "ptid", seed=seed).select("ptid", *cols)


def _marker_columns(cur: DataFrame, limits: DataFrame) -> DataFrame:
    """Floored main markers and their fold rises, back to one row per participant."""
    long = mk.marker_fold_changes(cur, limits)
    values = ["b", "day29", "day57", "delta29overb", "delta57overb", "delta57over29"]
    return long.groupBy("ptid").pivot("assay", MAIN_ASSAYS).agg(*[F.first(v).alias(v) for v in values]).select(
        "ptid", *[F.col(f"{a}_{v}").alias(f"{v}_{a}") for a in MAIN_ASSAYS for v in values]
    )


def _categories(table: DataFrame) -> DataFrame:
    """Weighted thirds of the baseline and day-29 markers (cut among vaccinee phase-2 rows)."""
    cols = BASELINE_MARKERS + DAY29_MARKERS
    items = [F.struct(F.lit(c).alias("marker"), F.col(c).alias("value")) for c in cols]
    long = table.select("ptid", "trt", "ph2", "wt", F.inline(F.array(*items)))
    ref = long.where(F.col("ph2") & (F.col("trt") == 1) & F.col("value").isNotNull())
    cuts = weighted_tertile_cuts(ref, ["marker"])
    level = mk.apply_cutpoints("value", F.filter(F.array("cut_low", "cut_high"), lambda c: c.isNotNull()))
    lv = long.join(F.broadcast(cuts), "marker", "left").select("ptid", "marker", level.alias("level"))
    wide = lv.groupBy("ptid").pivot("marker", cols).agg(F.first("level"))
    return wide.select("ptid", *[F.col(c).alias(f"{c}_cat") for c in cols])


def _panel_score(table: DataFrame) -> DataFrame:
    """Mean of the arm-standardised day-29 main markers; null if any is missing."""
    stats = table.groupBy("trt").agg(
        *[F.avg(c).alias(f"_m_{c}") for c in DAY29_MARKERS], *[F.stddev_samp(c).alias(f"_s_{c}") for c in DAY29_MARKERS]
    )
    j = table.select("ptid", "trt", *DAY29_MARKERS).join(F.broadcast(stats), "trt", "left")
    zs = [
        F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0))
        for c in DAY29_MARKERS
    ]
    total = zs[0]
    for z in zs[1:]:
        total = total + z
    return j.select("ptid", (total / F.lit(len(zs))).alias("day29_panel_score"))


def prepare_cohort(
    spark: SparkSession,
    root: str,
    out: str,
    score_risk: Callable[[DataFrame], DataFrame] | None = None,
    seed: int = 42,
    as_of: _dt.date | None = None,
) -> DataFrame:
    """Run the preparation job and write ``<out>/analysis_ready_<yyyymmdd>``; return the written table.

    ``score_risk`` gives the risk scores of the corrected rows, so excluded participants train no model.
    """
    parts = read_table(spark, root, "participants")
    raw_violations(parts).write.mode("errorifexists").parquet(os.path.join(out, "checks", "raw_cohort"))

    cur, fix_log = apply_fixes(co.current_rows(parts), read_table(spark, root, "participant_fixes"))
    fix_log.write.mode("errorifexists").parquet(os.path.join(out, "checks", "fix_log"))
    cur.write.mode("errorifexists").parquet(os.path.join(out, "stages", "corrected"))
    cur = spark.read.parquet(os.path.join(out, "stages", "corrected"))

    sites = read_table(spark, root, "trial_sites")
    limits = read_table(spark, root, "assay_limits")
    design = ds.case_cohort_design(cur)
    design.write.mode("errorifexists").parquet(os.path.join(out, "stages", "design"))
    design = spark.read.parquet(os.path.join(out, "stages", "design"))
    design_failures(design).write.mode("errorifexists").parquet(os.path.join(out, "checks", "design"))

    imputed = _imputed_markers(design, seed)
    imputed.write.mode("errorifexists").parquet(os.path.join(out, "stages", "imputed_markers"))
    imputed = spark.read.parquet(os.path.join(out, "stages", "imputed_markers"))
    marker_cols = main_marker_columns()
    patched = cur.join(imputed.select("ptid", *[F.col(c).alias(f"_i_{c}") for c in marker_cols]), "ptid", "left")
    patched = patched.withColumns({c: F.coalesce(F.col(f"_i_{c}"), F.col(c)) for c in marker_cols}).drop(
        *[f"_i_{c}" for c in marker_cols]
    )

    base = co.demographic_labels(patched.drop(*marker_cols), sites)
    base = base.drop("domestic").join(
        F.broadcast(sites.select("site_id", "site_code", "country_name", "region_name", "continent", "domestic")), "site_id", "left"
    )
    base = co.risk_cohort_flags(ep.early_endpoint_flags(base))
    base = base.join(ep.enrollment_periods(cur).select("ptid", "enrol_day", "period14", "period28"), "ptid", "left")
    marks = ep.first_case_mark(read_table(spark, root, "case_marks")).select(
        "ptid", "seq1_who_label", "seq1_variant", "seq1_log10vl", "sample_date", "n_sequences"
    )
    base = base.join(marks, "ptid", "left")
    base = base.join(design.select("ptid", *DESIGN_OUT), "ptid", "left")
    base = base.join(_marker_columns(patched, limits), "ptid", "left")
    base = base.join(add_late_assay(spark, root), "ptid", "left")
    if score_risk is not None:
        base = base.join(score_risk(cur).select("ptid", "risk_score", "standardized_risk_score"), "ptid", "left")

    staged = os.path.join(out, "stages", "joined")
    base.write.mode("errorifexists").parquet(staged)
    table = spark.read.parquet(staged)
    table = table.join(_panel_score(table), "ptid", "left").join(_categories(table), "ptid", "left")

    floors = mk.markers_by_assay(table.select("ptid", *[F.col(f"{p}_{a}") for p in ("b", "day29", "day57") for a in MAIN_ASSAYS]))
    lim = mk.limits_for(limits, MAIN_ASSAYS)
    chk = floors.join(F.broadcast(lim), "assay", "left")
    low = F.log10(F.col("lod") / 2)
    bad = [F.struct(F.lit(p).alias("visit"), F.col(p).alias("value")) for p in ("b", "day29", "day57")]
    chk.select("ptid", "assay", "lod", F.inline(F.array(*bad))).where(
        F.col("value") < low - F.lit(0.001) * F.abs(low)
    ).write.mode("errorifexists").parquet(os.path.join(out, "checks", "marker_floor"))

    day = (as_of or _dt.date.today()).strftime("%Y%m%d")
    final = os.path.join(out, f"analysis_ready_{day}")
    table.write.mode("errorifexists").parquet(final)
    return spark.read.parquet(final)


def analysis_ready_cohort(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The preparation job with baseline risk scores from the cross-validated ensemble."""
    from trialspark.plans.risk import BaselineRun

    out = run_folder(spark, "analysis_ready")
    return prepare_cohort(spark, root, out, lambda rows: BaselineRun(spark, rows, os.path.join(out, "risk"), seed).scores(), seed)
